"""The curated credits catalog: build it from the dumps, describe it, open it.

A build checks that all four dumps exist, then writes the people, titles, solo
creators, credit edges and postings tables into a new folder of its own
(``builds/<build id>/``), each range-partitioned and sorted by its natural id
so Parquet min/max statistics let a point lookup skip most files. The manifest
(parameters and ten statistics) is written last, as ``_manifests/<build id>``.
Opening a catalog takes the newest finished manifest; a catalog folder without
one is unfinished and cannot be opened. A build that stopped half way leaves
its folder behind and the next build starts a fresh one: nothing is ever
overwritten or deleted. A refresh writes only the key ranges that newer dumps
change and takes the other files from the build before it. Builds of the same
dumps under several settings share the tables on which those settings agree.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

import parcelreel
from parcelreel.operators import credits as cr
from parcelreel.operators.scalars import side_by_side
from parcelreel.operators.skew import balanced_join
from parcelreel.plans.paging import solo_page, store_ranked
from parcelreel.settings import DEFAULT_CATALOG, CatalogConfig
from parcelreel.sources.dumps import ingest
from parcelreel.sources.sorted_tables import file_sizes, hadoop_path, read_files, read_sorted, share_files, write_changes, write_sorted
from parcelreel.sources.tables import DUMP_SCHEMAS, read_table
from parcelreel.workspace import fresh_folder

log = logging.getLogger(__name__)

# Written tables and the natural id each one is sorted by.
TABLES = (
    ("people_dimension", "nconst"),
    ("titles_dimension", "tconst"),
    ("solo_creator_titles", "tconst"),
    ("credit_edges", "nconst"),
    ("credit_postings", "nconst"),
)

#: The parameters that each table depends on; the other two hold the dumps' rows under any settings.
DEPENDS_ON = {
    "solo_creator_titles": ("reference_year", "max_age", "require_birth_year"),
    "credit_edges": ("categories",),
    "credit_postings": ("categories",),
}

MANIFEST = StructType([
    StructField("version", StringType()),
    StructField("built_at", TimestampType()),
    StructField("build_seconds", DoubleType()),
    StructField("reference_year", IntegerType()),
    StructField("max_age", IntegerType()),
    StructField("require_birth_year", BooleanType()),
    StructField("categories", ArrayType(StringType())),
    *[StructField(name, LongType()) for name in (
        "n_names", "n_titles", "n_suspicious_start_year",
        "ep1_total", "ep1_distinct_people", "ep1_solo_pairs_before_alive", "ep1_loose_definition_total",
        "n_postings", "n_people_with_credits", "max_credits_for_one_person",
    )],
])


class CatalogNotReady(RuntimeError):
    """The catalog folder has no manifest: the build never finished."""


def exists(spark: SparkSession, folder: str) -> bool:
    fs, p = hadoop_path(spark, folder)
    return bool(fs.exists(p))


def _manifests(catalog_dir: str) -> str:
    return catalog_dir.rstrip("/") + "/_manifests"


def _build_dir(catalog_dir: str, build_id: str) -> str:
    return f"{catalog_dir.rstrip('/')}/builds/{build_id}"


def _table_path(build_dir: str, name: str) -> str:
    return f"{build_dir.rstrip('/')}/{name}"


def finished_builds(spark: SparkSession, catalog_dir: str) -> list[str]:
    """Ids of the builds whose manifest was written completely, oldest first."""
    fs, root = hadoop_path(spark, _manifests(catalog_dir))
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and fs.exists(p.suffix("/_SUCCESS")):
            ids.append(p.getName())
    return sorted(ids)


def _new_build_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def require_inputs(spark: SparkSession, tables_dir: str) -> None:
    """Fail before writing anything when a dump is missing."""
    from parcelreel.sources.tables import table_path

    missing = [n for n in DUMP_SCHEMAS if not exists(spark, table_path(tables_dir, n))]
    if missing:
        raise FileNotFoundError(f"missing input dumps in {tables_dir}: {missing}")


def build(
    spark: SparkSession, tables_dir: str, catalog_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG, force: bool = False
) -> DataFrame:
    """Build the catalog into ``catalog_dir`` unless a finished build is there.

    Returns (table_name, n_rows) for every table of the newest finished build.
    """
    require_inputs(spark, tables_dir)
    if force or not finished_builds(spark, catalog_dir):
        _write_build(spark, tables_dir, catalog_dir, cfg)
    return open_catalog(spark, catalog_dir).table_counts()


def build_each(
    spark: SparkSession, tables_dir: str, catalog_dir: str, settings: dict[str, CatalogConfig]
) -> dict[str, Catalog]:
    """A finished build of the same dumps for each of several settings, all in ``catalog_dir``.

    Every build is complete. Tables that come out the same under two settings are
    computed and written once, and both builds list their files.
    """
    require_inputs(spark, tables_dir)
    made: dict[str, Catalog] = {}
    for name, cfg in settings.items():
        _write_build(spark, tables_dir, catalog_dir, cfg, siblings=[(settings[n], c) for n, c in made.items()])
        made[name] = open_catalog(spark, catalog_dir)
    return made


def _write_build(
    spark: SparkSession, tables_dir: str, catalog_dir: str, cfg: CatalogConfig, earlier: Catalog | None = None,
    siblings: Sequence[tuple[CatalogConfig, Catalog]] = (),
) -> None:
    """Write all tables and then the manifest.

    With an ``earlier`` build, only what differs from it is written; tables that
    don't differ from those of ``siblings``, builds of the same dumps, are shared.
    """
    started = time.time()
    built_at = dt.datetime.now(dt.timezone.utc)
    build_id = _new_build_id()
    folder = _build_dir(catalog_dir, build_id)
    names = read_table(spark, tables_dir, "name_basics")
    titles = read_table(spark, tables_dir, "title_basics")
    crew = read_table(spark, tables_dir, "title_crew")
    principals = read_table(spark, tables_dir, "title_principals")

    def write(name: str, table: Callable[[], DataFrame], *keys: str) -> None:
        path = _table_path(folder, name)
        for other, sibling in siblings:
            if all(getattr(cfg, p) == getattr(other, p) for p in DEPENDS_ON.get(name, ())):
                return share_files(spark, _table_path(sibling.folder, name), path)
        if name == "solo_creator_titles":
            # One new title moves the ranks of all later ones, so this table is always written whole.
            store_ranked(table(), path)
        elif earlier:
            write_changes(table(), keys, _table_path(earlier.folder, name), path)
        else:
            write_sorted(table(), keys, path)

    def postings() -> DataFrame:
        return cr.credit_blocks(read_sorted(spark, _table_path(folder, "credit_edges")), names)

    # These tables depend only on the dumps: write them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(write, "people_dimension", lambda: cr.people_dimension(names), "nconst"),
            pool.submit(write, "titles_dimension", lambda: cr.titles_dimension(titles), "tconst"),
            # The titles of a very busy person spread over many files.
            pool.submit(
                write, "credit_edges", lambda: cr.credit_edges(principals, names, titles, cfg.categories), "nconst", "tconst"
            ),
            pool.submit(write, "solo_creator_titles", lambda: cr.solo_creator_titles(crew, titles, names, cfg)),
        ]
        for f in futures:
            f.result()
    write("credit_postings", postings, "nconst", "skipped")
    stats = _statistics(spark, folder, names, titles, crew, cfg)
    row = stats.select(
        F.lit(parcelreel.__version__).alias("version"),
        F.lit(built_at).alias("built_at"),
        F.lit(time.time() - started).alias("build_seconds"),
        F.lit(cfg.reference_year).alias("reference_year"),
        F.lit(cfg.max_age).alias("max_age"),
        F.lit(cfg.require_birth_year).alias("require_birth_year"),
        F.array(*[F.lit(c) for c in cfg.categories]).alias("categories"),
        *stats.columns,
    )
    row.coalesce(1).write.json(f"{_manifests(catalog_dir)}/{build_id}")


def _statistics(spark, build_dir, names, titles, crew, cfg) -> DataFrame:
    """The ten build statistics, read from the written tables where they hold the answer."""
    solo = read_sorted(spark, _table_path(build_dir, "solo_creator_titles"))
    postings = read_sorted(spark, _table_path(build_dir, "credit_postings")).where(F.col("skipped") == 0)
    before_alive = (
        cr.solo_crew_filter(crew)
        .join(cr.known_ids(titles, "tconst"), "tconst", "left_semi")
        .join(cr.known_ids(names, "nconst"), "nconst", "left_semi")
    )
    return side_by_side(
        cr.dimension_stats(names, titles),
        solo.agg(F.count("*").alias("ep1_total"), F.count_distinct("person_nconst").alias("ep1_distinct_people")),
        before_alive.agg(F.count("*").alias("ep1_solo_pairs_before_alive")),
        cr.director_writer_overlap(crew, titles, names, cfg).agg(F.count("*").alias("ep1_loose_definition_total")),
        postings.agg(
            F.coalesce(F.sum("n_credits"), F.lit(0)).cast("bigint").alias("n_postings"),
            F.count_if(F.col("n_credits") > 0).alias("n_people_with_credits"),
            F.coalesce(F.max("n_credits"), F.lit(0)).cast("bigint").alias("max_credits_for_one_person"),
        ),
    )


@dataclass
class Catalog:
    """An opened, finished catalog build."""

    spark: SparkSession
    folder: str
    manifest_dir: str

    def table(self, name: str) -> DataFrame:
        return read_sorted(self.spark, _table_path(self.folder, name))

    def files(self, name: str) -> dict[str, int]:
        """Bytes of every file of a table, by its path below the folder of all builds."""
        return file_sizes(self.spark, _table_path(self.folder, name))

    @property
    def manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST).json(self.manifest_dir)

    def table_counts(self) -> DataFrame:
        """(table_name, n_rows) of the build's tables; of the title lists, one row per person counts."""
        rows = None
        for name, _ in TABLES:
            table = self.credit_counts() if name == "credit_postings" else self.table(name)
            c = table.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
            rows = c if rows is None else rows.unionByName(c)
        return rows

    def solo_page(self, page: int = 1, page_size: int | None = None):
        """One page of the solo-creator titles: a filter on their stored ranks."""
        return solo_page(self.table("solo_creator_titles"), page, page_size or DEFAULT_CATALOG.default_page_size)

    def person(self, nconst: str) -> DataFrame:
        """The person's catalog row, or no row. The tables are sorted by id, so the
        pushed-down equality filter lets Parquet statistics skip most files."""
        return self.table("people_dimension").where(F.col("nconst") == nconst)

    def filmography(self, nconst: str) -> DataFrame:
        """The person's acting titles (ascending) and their count, or no row for an unknown id.

        A very long list comes in several rows; ``skipped`` is the number of titles in the rows before.
        """
        return self.table("credit_postings").where(F.col("nconst") == nconst)

    def credit_counts(self) -> DataFrame:
        """(nconst, n_credits) of every person."""
        return self.table("credit_postings").where(F.col("skipped") == 0).select("nconst", "n_credits")

    def lookup(self, nconst: str) -> DataFrame:
        """A person's catalog row repeated with each acting title, ranked from 1 in title id order.

        Someone without credits has one row of rank 0 without a title; an
        unknown id has no rows.
        """
        credits = self.filmography(nconst).select("nconst", "n_credits", "skipped", F.posexplode_outer("titles").alias("pos", "tconst"))
        titles = self.served_titles().where(self._title_range(nconst))
        return self.person(nconst).distinct().join(credits, "nconst").join(titles, "tconst", "left").select(
            "nconst", F.coalesce("primary_name", F.lit("")).alias("primary_name"), "birth_year", "death_year", "n_credits",
            F.coalesce(F.col("skipped") + F.col("pos") + 1, F.lit(0)).cast("bigint").alias("rank"),
            "tconst", "primary_title", "title_type", "start_year",
        )

    def lookup_cost(self, nconst: str) -> DataFrame:
        """(table_name, files_read, files, bytes_read, bytes) of the stored files that a person's lookup cannot skip."""
        here, cost = F.col("nconst") == nconst, None
        needed = {"people_dimension": here, "credit_postings": here, "titles_dimension": self._title_range(nconst)}
        for name, condition in needed.items():
            sizes = self.files(name).values()
            read = self.table(name).where(condition).select("_metadata.file_path", "_metadata.file_size").distinct()
            row = read.agg(F.count("*").alias("files_read"), F.coalesce(F.sum("file_size"), F.lit(0)).alias("bytes_read")).select(
                F.lit(name).alias("table_name"), "files_read", F.lit(len(sizes)).alias("files"),
                "bytes_read", F.lit(sum(sizes)).cast("bigint").alias("bytes"),
            )
            cost = row if cost is None else cost.unionByName(row)
        return cost

    def _title_range(self, nconst: str) -> Column:
        """Titles from a person's first to last one: a filter by which a scan skips the files before and after."""
        ends = self.filmography(nconst).agg(F.min(F.array_min("titles")), F.max(F.array_max("titles")))
        first, last = ends.first()
        return F.col("tconst").between(F.lit(first), F.lit(last))

    def served_titles(self) -> DataFrame:
        """One row per title with missing text as ''."""
        return self.table("titles_dimension").select(
            "tconst",
            F.coalesce("primary_title", F.lit("")).alias("primary_title"),
            F.coalesce("title_type", F.lit("")).alias("title_type"),
            "start_year",
        ).distinct()

    def co_starring(self, actor1: str, actor2: str) -> DataFrame:
        """Titles two actors share, ranked by title id; raises InvalidPair for a bad pair."""
        from parcelreel.operators import costars as cs
        from parcelreel.operators.ranking import with_global_position

        status = cs.validate_pair(self.table("people_dimension"), actor1, actor2)
        if status != "valid":
            raise cs.InvalidPair(status, actor1, actor2)
        edges = self.table("credit_edges")
        common = edges.where(F.col("nconst") == actor1).select("tconst").intersect(
            edges.where(F.col("nconst") == actor2).select("tconst")
        )
        ranked = with_global_position(common.join(self.served_titles(), "tconst"), ["tconst"], "_p")
        return ranked.select((F.col("_p") + 1).alias("rank"), "tconst", "primary_title", "title_type", "start_year")


def open_catalog(spark: SparkSession, catalog_dir: str) -> Catalog:
    """Open the newest finished build; a folder without a finished manifest is an error."""
    builds = finished_builds(spark, catalog_dir)
    if not builds:
        raise CatalogNotReady(f"no finished manifest in {catalog_dir}: no build has completed")
    latest = builds[-1]
    return Catalog(spark, _build_dir(catalog_dir, latest), f"{_manifests(catalog_dir)}/{latest}")


def catalog_build(
    spark: SparkSession, tables_dir: str, catalog_dir: str | None = None, force: bool = False,
    cfg: CatalogConfig = DEFAULT_CATALOG,
) -> DataFrame:
    """Build a catalog (into a fresh folder by default) and list its tables with row counts."""
    return build(spark, tables_dir, catalog_dir or fresh_folder(spark, "catalog"), cfg, force)


def catalog_manifest(
    spark: SparkSession, tables_dir: str, catalog_dir: str | None = None, cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """Build a catalog (into a fresh folder by default) and return its manifest record."""
    folder = catalog_dir or fresh_folder(spark, "catalog")
    build(spark, tables_dir, folder, cfg)
    return open_catalog(spark, folder).manifest


def catalog_point_lookup(
    spark: SparkSession, tables_dir: str, nconst: str = "nm0000001", catalog_dir: str | None = None
) -> DataFrame:
    """One person's row and filmography from the stored catalog (built into a fresh folder by default).

    Logs how much of each stored table holds the rows that the lookup needs.
    """
    folder = catalog_dir or fresh_folder(spark, "catalog")
    if not catalog_dir:
        build(spark, tables_dir, folder)
    catalog = open_catalog(spark, folder)
    for r in catalog.lookup_cost(nconst).collect():
        log.info("%s: %d of %d files, %d of %d bytes hold the answer", *r)
    return catalog.lookup(nconst)


def build_from_files(
    spark: SparkSession, files: dict[str, str], catalog_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG
) -> Catalog:
    """Build a catalog from the original tab-separated dump files, one path for each dump's name.

    The dumps are stored once as Parquet in a fresh shared folder and the
    catalog is built from those tables. A missing file fails the job before
    anything is written.
    """
    missing = [name for name in DUMP_SCHEMAS if name not in files or not exists(spark, files[name])]
    if missing:
        raise FileNotFoundError(f"missing dump files: {missing}")
    tables = fresh_folder(spark, "dumps")
    ingest(spark, files, tables)
    build(spark, tables, catalog_dir, cfg)
    return open_catalog(spark, catalog_dir)


def creators_with_credits(catalog: Catalog) -> DataFrame:
    """The catalog's solo creators with each one's number of acting credits."""
    counts = catalog.credit_counts().withColumnsRenamed({"nconst": "person_nconst", "n_credits": "person_credits"})
    creators = catalog.table("solo_creator_titles").drop("rank")
    return balanced_join(creators, counts, "person_nconst", "left").select(*creators.columns, "person_credits")


def built_with(catalog: Catalog) -> CatalogConfig:
    """The parameters in the catalog's own manifest."""
    made = catalog.manifest.first()
    return CatalogConfig(
        reference_year=made["reference_year"], max_age=made["max_age"], require_birth_year=made["require_birth_year"],
        categories=tuple(made["categories"]),
    )


def changes(earlier: Catalog, later: Catalog) -> DataFrame:
    """(table_name, n_keys, added, removed, changed) of every table between two builds.

    Files that both builds use are skipped: no other file holds their keys. Of
    the rest, each build sends one small row per stored row: its key and a hash
    of its other columns. Repeated rows count once.
    """
    report = None
    for name, key in TABLES:
        keys = ["nconst", "tconst"] if name == "credit_edges" else [key]
        before, after = earlier.files(name).keys(), later.files(name).keys()

        def marked(build: Catalog, files: set[str], new: bool) -> DataFrame:
            table = read_files(build.spark, _table_path(build.folder, name), sorted(files))
            # One new title moves the ranks of all later ones, which are not changes of their own.
            others = [c for c in table.columns if c not in (*keys, "rank")]
            # The hash passes over nulls, so it is also told where they are.
            content = F.xxhash64(F.lit(name), *others, *[F.col(c).isNull() for c in others])
            return table.select(*keys, content.alias("_content"), F.lit(new).alias("_new"))

        # A key may have several rows, such as the blocks of a long title list: it differs if only one build has one of them.
        contents = marked(earlier, before - after, False).unionByName(marked(later, after - before, True)).groupBy(
            *keys, "_content"
        ).agg(F.bool_or("_new").alias("now"), F.bool_or(~F.col("_new")).alias("before"))
        both = contents.groupBy(*keys).agg(
            F.bool_or("now").alias("now"), F.bool_or("before").alias("before"),
            F.bool_or(F.col("now") != F.col("before")).alias("differs"),
        )
        row = side_by_side(
            later.table(name).select(*keys).distinct().agg(F.count("*").alias("n_keys")),
            both.agg(
                F.count_if(F.col("now") & ~F.col("before")).alias("added"),
                F.count_if(F.col("before") & ~F.col("now")).alias("removed"),
                F.count_if(F.col("now") & F.col("before") & F.col("differs")).alias("changed"),
            ),
        ).select(F.lit(name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def refresh(spark: SparkSession, tables_dir: str, catalog_dir: str) -> DataFrame:
    """Bring a finished catalog up to date with newer dumps, under its own settings, and report the changes.

    Key ranges that the dumps change are written beside the earlier build, which
    serves lookups until the new manifest is complete; the files of all other
    ranges serve both builds. The tables equal those of a full build.
    """
    require_inputs(spark, tables_dir)
    earlier = open_catalog(spark, catalog_dir)
    _write_build(spark, tables_dir, catalog_dir, built_with(earlier), earlier)
    return changes(earlier, open_catalog(spark, catalog_dir))
