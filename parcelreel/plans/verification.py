"""Verification of a catalog against the raw dumps.

The recount derives six creator counters straight from the raw text with its
own rules (a year is accepted only when the whole trimmed text is an integer,
and anything else excludes the person), sharing no code with the catalog
build. The reconciliation compares catalog and recount metric by metric; the
co-star check compares served answers with titles derived from the raw
principal rows for logged pairs of well-credited people.
"""

from __future__ import annotations

import sys
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.operators import costars as cs
from parcelreel.operators.skew import balanced_join, heavy_keys_of
from parcelreel.plans import catalog as cat
from parcelreel.plans.catalog import built_with
from parcelreel.settings import DEFAULT_CATALOG, CatalogConfig
from parcelreel.sources.tables import read_table
from parcelreel.workspace import fresh_folder


def _year_ok(text: Column, lo: int, hi: int) -> Column:
    t = F.trim(text)
    return t.rlike(r"^-?[0-9]+\z") & t.try_cast("bigint").between(lo, hi)


def raw_recount(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Six creator counters recomputed from the raw dumps."""
    names = read_table(spark, tables_dir, "name_basics")
    titles = read_table(spark, tables_dir, "title_basics")
    crew = read_table(spark, tables_dir, "title_crew")
    birth_ok = _year_ok(F.col("birthYear"), cfg.min_birth_year, cfg.reference_year)
    if not cfg.require_birth_year:
        birth_ok = birth_ok | F.col("birthYear").isNull()
    alive = names.where(F.col("deathYear").isNull() & F.coalesce(birth_ok, F.lit(False))).select("nconst").distinct()
    title_ids = titles.select("tconst").distinct()
    rows = crew.where(F.col("directors").isNotNull() & F.col("writers").isNotNull()).join(title_ids, "tconst", "left_semi")
    solo = rows.where((F.col("directors") == F.col("writers")) & (F.instr("directors", ",") == 0))
    strict = solo.join(alive.withColumnRenamed("nconst", "directors"), "directors", "left_semi")
    loose = (
        rows.select("tconst", F.explode(F.split("directors", ",")).alias("nconst"), "writers")
        .where(F.array_contains(F.split("writers", ","), F.col("nconst")))
        .join(alive, "nconst", "left_semi")
        .select("tconst")
        .distinct()
    )
    from parcelreel.operators.scalars import side_by_side

    return side_by_side(
        names.agg(F.count("*").alias("n_names")),
        alive.agg(F.count("*").alias("n_alive")),
        title_ids.agg(F.count("*").alias("n_titles")),
        solo.agg(F.count("*").alias("solo_pairs_before_alive_filter")),
        strict.agg(F.count("*").alias("strict_total")),
        loose.agg(F.count("*").alias("loose_total")),
    )


# (metric, catalog counter, recount counter) compared by the reconciliation.
METRICS = (
    ("ep1_total", "ep1_total", "strict_total"),
    ("n_names", "n_names", "n_names"),
    ("n_titles", "n_titles", "n_titles"),
    ("ep1_solo_pairs_before_alive", "ep1_solo_pairs_before_alive", "solo_pairs_before_alive_filter"),
    ("served_solo_total", "served_solo_total", "strict_total"),
)


def reconcile(catalog: cat.Catalog, recount: DataFrame, metrics: tuple[tuple[str, str, str], ...] = METRICS) -> DataFrame:
    """One row per metric: catalog value, recount value, difference, ok."""
    served = catalog.table("solo_creator_titles").agg(F.count("*").alias("served_solo_total"))
    from parcelreel.operators.scalars import side_by_side

    both = side_by_side(catalog.manifest, served, recount.select(*[F.col(c).alias("r_" + c) for c in recount.columns]))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).cast("bigint").alias("catalog_value"), F.col("r_" + r).cast("bigint").alias("recount_value"))
        for m, c, r in metrics
    ]))
    return both.select(stacked.alias("m")).select(
        "m.metric", "m.catalog_value", "m.recount_value",
        (F.col("m.catalog_value") - F.col("m.recount_value")).alias("difference"),
        F.col("m.catalog_value").eqNullSafe(F.col("m.recount_value")).alias("ok"),
    )


def stats_reconciliation(spark: SparkSession, tables_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Catalog counters against the raw recount (builds the catalog when needed)."""
    folder = catalog_dir or fresh_folder(spark, "catalog")
    cat.build(spark, tables_dir, folder)
    catalog = cat.open_catalog(spark, folder)
    return reconcile(catalog, raw_recount(spark, tables_dir, built_with(catalog)))


#: Settings worth comparing: the defaults, people without a birth year, an earlier year and age, and people as themselves.
AUDITED = {
    "default": DEFAULT_CATALOG,
    "lenient": replace(DEFAULT_CATALOG, require_birth_year=False),
    "earlier": replace(DEFAULT_CATALOG, reference_year=2000, max_age=80),
    "self": replace(DEFAULT_CATALOG, categories=("actor", "actress", "self")),
}


def raw_postings(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Distinct (person, title) pairs of raw principal rows in the categories, with both ids known, counted."""
    rows = read_table(spark, tables_dir, "title_principals").where(F.col("category").isin(list(cfg.categories)))
    names, titles = read_table(spark, tables_dir, "name_basics"), read_table(spark, tables_dir, "title_basics")
    heavy = heavy_keys_of(rows, ["nconst", "tconst"])
    # Dealt by title, all copies of a pair are together: the deduplication needs no shuffle of its own.
    titled = balanced_join(
        rows.select("nconst", "tconst"), titles.select("tconst").distinct(), "tconst", "left_semi", keys=heavy["tconst"]
    )
    people = names.select("nconst").distinct()
    both = balanced_join(titled.distinct(), people, "nconst", "left_semi", keys=heavy["nconst"])
    return both.agg(F.count("*").alias("n_postings"))


def catalog_settings_audit(
    spark: SparkSession, tables_dir: str, settings: dict[str, CatalogConfig] = AUDITED
) -> DataFrame:
    """A catalog under each of several settings, recounted with the parameters in its own manifest.

    One row per setting and metric: catalog value, recount value, their difference and whether they agree.
    The catalogs share the tables on which their settings agree.
    """
    from parcelreel.operators.scalars import side_by_side

    audit, postings = None, {}
    for name, catalog in cat.build_each(spark, tables_dir, fresh_folder(spark, "catalogs"), settings).items():
        made = built_with(catalog)
        # Settings that name the same categories are checked against one recount of them.
        if made.categories not in postings:
            postings[made.categories] = raw_postings(spark, tables_dir, made)
        recount = side_by_side(raw_recount(spark, tables_dir, made), postings[made.categories])
        rows = reconcile(catalog, recount, (*METRICS, ("n_postings", "n_postings", "n_postings")))
        rows = rows.select(F.lit(name).alias("setting"), "*")
        audit = rows if audit is None else audit.unionByName(rows)
    return audit


def run_audit(spark: SparkSession, tables_dir: str, out=sys.stdout) -> int:
    """The command-line audit: print every metric that disagrees; 1 when any does."""
    failed = catalog_settings_audit(spark, tables_dir).where(~F.col("ok")).orderBy("setting", "metric").collect()
    for r in failed:
        print(f"FAIL {r['setting']} {r['metric']}: catalog {r['catalog_value']} recount {r['recount_value']}", file=out)
    return 1 if failed else 0


def check_costars(catalog: cat.Catalog, requests: DataFrame, principals: DataFrame, title_basics: DataFrame,
                  min_credits: int = 3) -> DataFrame:
    """Served co-star title sets against raw principal rows for logged pairs.

    Pairs: distinct (actor1, actor2) of valid log rows whose people both have
    at least ``min_credits`` credits in the catalog. Expected titles come from
    raw rows in the catalog's own categories for both people, known title or not.
    """
    people = catalog.table("people_dimension")
    postings = catalog.credit_counts()
    edges = catalog.table("credit_edges")
    checked = cs.classify_pairs(requests.select("actor1", "actor2").distinct(), people)
    busy = postings.where(F.col("n_credits") >= min_credits).select("nconst")
    pairs = (
        checked.where(F.col("status") == "valid")
        .join(busy.withColumnRenamed("nconst", "actor1"), "actor1", "left_semi")
        .join(busy.withColumnRenamed("nconst", "actor2"), "actor2", "left_semi")
        .select("actor1", "actor2")
    )
    keyed = pairs.select("actor1", "actor2", F.col("actor1").alias("a"), F.col("actor2").alias("b"))
    served = cs.shared_titles(keyed.select("a", "b").distinct(), edges)
    raw = principals.where(F.col("category").isin(list(built_with(catalog).categories))).select("nconst", "tconst").distinct()
    expected = cs.shared_titles(keyed.select("a", "b").distinct(), raw)
    known = title_basics.select("tconst").distinct().withColumn("_known", F.lit(True))
    expected = expected.join(known, "tconst", "left").select("a", "b", "tconst", F.coalesce("_known", F.lit(False)).alias("known"))
    s = served.select("a", "b", "tconst", F.lit(True).alias("_served"))
    cmp = expected.join(s, ["a", "b", "tconst"], "full_outer")
    per_pair = cmp.groupBy("a", "b").agg(
        F.count_if(F.col("_served").isNotNull()).alias("n_served"),
        F.count_if(F.col("known").isNotNull()).alias("n_expected"),
        F.count_if(F.col("known") == F.lit(False)).alias("n_unknown_title"),
        F.count_if(
            (F.col("_served").isNull() & (F.col("known") == F.lit(True)))
            | (F.col("_served").isNotNull() & F.col("known").isNull())
            | (F.col("_served").isNotNull() & (F.col("known") == F.lit(False)))
        ).alias("_mismatch"),
    )
    return keyed.join(per_pair, ["a", "b"], "left").select(
        "actor1", "actor2",
        F.coalesce("n_served", F.lit(0)).cast("bigint").alias("n_served"),
        F.coalesce("n_expected", F.lit(0)).cast("bigint").alias("n_expected"),
        F.coalesce("n_unknown_title", F.lit(0)).cast("bigint").alias("n_unknown_title"),
        (F.coalesce("_mismatch", F.lit(0)) == 0).alias("ok"),
    )


def costar_reconciliation(spark: SparkSession, tables_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Served co-star answers against raw principal rows for logged, well-credited pairs."""
    folder = catalog_dir or fresh_folder(spark, "catalog")
    cat.build(spark, tables_dir, folder)
    return check_costars(
        cat.open_catalog(spark, folder),
        read_table(spark, tables_dir, "costar_requests"),
        read_table(spark, tables_dir, "title_principals"),
        read_table(spark, tables_dir, "title_basics"),
    )


def verification_checks(spark: SparkSession, tables_dir: str, catalog_dir: str) -> DataFrame:
    """All checks of an opened catalog: metrics first, then one row per co-star pair."""
    catalog = cat.open_catalog(spark, catalog_dir)
    metrics = reconcile(catalog, raw_recount(spark, tables_dir, built_with(catalog))).select(
        F.col("metric").alias("check"), F.col("recount_value").alias("expected"),
        F.col("catalog_value").alias("actual"), "ok",
    )
    pairs = check_costars(
        catalog,
        read_table(spark, tables_dir, "costar_requests"),
        read_table(spark, tables_dir, "title_principals"),
        read_table(spark, tables_dir, "title_basics"),
    ).select(
        F.concat(F.lit("costar:"), "actor1", F.lit(":"), "actor2").alias("check"),
        (F.col("n_expected") - F.col("n_unknown_title")).alias("expected"),
        F.col("n_served").alias("actual"),
        "ok",
    )
    return metrics.unionByName(pairs)


def catalog_verification(spark: SparkSession, tables_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Build (when needed) and verify a catalog; one row per check."""
    folder = catalog_dir or fresh_folder(spark, "catalog")
    cat.build(spark, tables_dir, folder)
    return verification_checks(spark, tables_dir, folder)


def run(spark: SparkSession, tables_dir: str, catalog_dir: str, out=sys.stdout) -> int:
    """The command-line verification: print statistics, recount and failures; 1 when any check fails."""
    catalog = cat.open_catalog(spark, catalog_dir)
    print("catalog:", catalog.manifest.first().asDict(), file=out)
    print("recount:", raw_recount(spark, tables_dir, built_with(catalog)).first().asDict(), file=out)
    checks = verification_checks(spark, tables_dir, catalog_dir)
    failed = checks.where(~F.col("ok")).orderBy("check")
    n_failed = 0
    for r in failed.toLocalIterator():
        n_failed += 1
        print(f"FAIL {r['check']}: expected {r['expected']} actual {r['actual']}", file=out)
    print("OK" if n_failed == 0 else f"{n_failed} checks failed", file=out)
    return 1 if n_failed else 0
