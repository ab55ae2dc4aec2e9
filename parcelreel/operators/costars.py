"""Co-star questions: which titles two actors share, for one pair or many.

Pairs are validated first (malformed id, unknown first or second actor, same
actor). For a table of pairs, each distinct unordered pair is answered once:
the actor with fewer credits is expanded to their titles and those titles are
probed against the other actor's credits on the (person, title) key, so the
hot person is never expanded for a pair that contains someone lighter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreel.functions.text import PERSON_ID_PATTERN
from parcelreel.operators.credits import credit_counts, known_ids, served_titles
from parcelreel.operators.pairs import DEFAULT_BLOCK_SIZE, pairs_within_groups
from parcelreel.operators.ranking import with_global_position
from parcelreel.operators.skew import balanced_join, heavy_keys, heavy_keys_of
from parcelreel.workspace import checkpoint_root

STATUSES = ("malformed", "unknown_actor1", "unknown_actor2", "same_actor", "valid")


class InvalidPair(ValueError):
    """A pair of actor ids that cannot be answered; ``status`` says why."""

    def __init__(self, status: str, actor1: str | None, actor2: str | None):
        super().__init__(f"{status}: actor1={actor1!r} actor2={actor2!r}")
        self.status = status


def classify_pairs(pairs: DataFrame, name_basics: DataFrame, balanced: bool = True) -> DataFrame:
    """Add ``status`` to a table with ``actor1`` and ``actor2`` (precedence as in STATUSES).

    ``balanced`` salts people who appear in very many pairs; a handful of
    pairs does not need it.
    """
    people = known_ids(name_basics, "nconst")
    k1 = people.select(F.col("nconst").alias("actor1"), F.lit(True).alias("_k1"))
    k2 = people.select(F.col("nconst").alias("actor2"), F.lit(True).alias("_k2"))
    well_formed = F.coalesce(
        F.col("actor1").rlike(PERSON_ID_PATTERN) & F.col("actor2").rlike(PERSON_ID_PATTERN), F.lit(False)
    )
    status = (
        F.when(~well_formed, "malformed")
        .when(F.col("_k1").isNull(), "unknown_actor1")
        .when(F.col("_k2").isNull(), "unknown_actor2")
        .when(F.col("actor1") == F.col("actor2"), "same_actor")
        .otherwise("valid")
    )
    heavy = heavy_keys_of(pairs, ["actor1", "actor2"]) if balanced else {"actor1": [], "actor2": []}
    with_k1 = balanced_join(pairs, k1, "actor1", "left", keys=heavy["actor1"])
    return balanced_join(with_k1, k2, "actor2", "left", keys=heavy["actor2"]).withColumn("status", status).drop("_k1", "_k2")


def pair_validation(requests: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Status of every logged request (repeated log rows count once)."""
    # Rows sharing a request_id are identical copies, so a distinct over the
    # needed columns keeps one per request and plans as a hash aggregate.
    req = requests.select("request_id", "actor1", "actor2").distinct()
    return classify_pairs(req, name_basics).select("request_id", "actor1", "actor2", "status")


def shared_titles(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """(a, b, tconst) for every title both actors of a pair acted in.

    ``pairs`` holds distinct (a, b). The lighter actor of each pair is
    expanded; the heavier one is only probed on the (person, title) key.
    """
    counts = credit_counts(edges)
    ca = counts.select(F.col("nconst").alias("a"), F.col("n_credits").alias("_na"))
    cb = counts.select(F.col("nconst").alias("b"), F.col("n_credits").alias("_nb"))
    heavy = heavy_keys_of(pairs, ["a", "b"])
    with_na = balanced_join(pairs, ca, "a", "left", keys=heavy["a"])
    sized = (
        balanced_join(with_na, cb, "b", "left", keys=heavy["b"])
        .withColumn("_a_light", F.coalesce("_na", F.lit(0)) <= F.coalesce("_nb", F.lit(0)))
        .select(
            "a", "b",
            F.when(F.col("_a_light"), F.col("a")).otherwise(F.col("b")).alias("_light"),
            F.when(F.col("_a_light"), F.col("b")).otherwise(F.col("a")).alias("_heavy"),
        )
    )
    # An actor may be the lighter one of very many pairs: their pairs are dealt
    # over the salts, and their titles are repeated once for each. That adds
    # less than the answer's own rows, which are one per pair and title.
    checkpoint_root(edges.sparkSession)
    sized = sized.checkpoint(eager=True)
    busy = heavy_keys(sized, "_light")
    salts = F.lit(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    is_busy = F.coalesce(F.col("_light").isin(busy), F.lit(False))
    dealt = sized.withColumn("_salt", F.when(is_busy, F.pmod(F.xxhash64("a", "b"), salts)).otherwise(0))
    titles = edges.withColumnRenamed("nconst", "_light").withColumn(
        "_salt", F.explode(F.when(is_busy, F.sequence(F.lit(0), salts - 1)).otherwise(F.array(F.lit(0))))
    )
    expanded = dealt.join(titles, ["_light", "_salt"]).drop("_salt")
    probe = edges.select(F.col("nconst").alias("_heavy"), "tconst")
    return expanded.join(probe, ["_heavy", "tconst"], "left_semi").select("a", "b", "tconst")


def co_starring_batch(requests: DataFrame, name_basics: DataFrame, edges: DataFrame) -> DataFrame:
    """Per distinct request: status, number of shared titles and the smallest one.

    The validated requests are used four times (pair list, heavy-key passes,
    the join back), so they are checkpointed once to the shared folder instead
    of re-reading and re-validating the log each time.
    """
    checkpoint_root(requests.sparkSession)
    v = pair_validation(requests, name_basics).checkpoint(eager=True)
    valid = v.where(F.col("status") == "valid")
    pairs = valid.select(
        F.least("actor1", "actor2").alias("a"), F.greatest("actor1", "actor2").alias("b")
    ).distinct()
    shared = shared_titles(pairs, edges).groupBy("a", "b").agg(
        F.count("*").alias("_shared"), F.min("tconst").alias("_first")
    )
    answers = pairs.join(shared, ["a", "b"], "left").select(
        "a", "b", F.coalesce("_shared", F.lit(0)).cast("bigint").alias("_shared"), "_first"
    )
    # One pair may be asked for very often; the join back is salted on the pair.
    pair = F.concat(F.col("a"), F.lit("\u0000"), F.col("b"))
    keyed = (
        v.withColumn("a", F.least("actor1", "actor2")).withColumn("b", F.greatest("actor1", "actor2"))
        .withColumn("_pair", pair)
    )
    answers = answers.withColumn("_pair", pair).drop("a", "b")
    ok = F.col("status") == "valid"
    return balanced_join(keyed, answers, "_pair", "left").select(
        "request_id", "status",
        F.when(ok, F.col("_shared")).alias("shared"),
        F.when(ok, F.col("_first")).alias("first_tconst"),
    )


def validate_pair(name_basics: DataFrame, actor1: str, actor2: str) -> str:
    """Status of one pair; reads only the two ids' rows (the filter reaches the scan)."""
    spark = name_basics.sparkSession
    pair = spark.createDataFrame([(actor1, actor2)], "actor1 string, actor2 string")
    ids = [x for x in (actor1, actor2) if x is not None]
    people = name_basics.where(F.col("nconst").isin(ids))
    return classify_pairs(pair, people, balanced=False).select("status").first()["status"]


def co_starring(name_basics: DataFrame, title_basics: DataFrame, edges: DataFrame, actor1: str, actor2: str) -> DataFrame:
    """Titles both actors acted in, ranked by title id; an invalid pair raises InvalidPair."""
    status = validate_pair(name_basics, actor1, actor2)
    if status != "valid":
        raise InvalidPair(status, actor1, actor2)
    mine = edges.where(F.col("nconst") == actor1).select("tconst")
    theirs = edges.where(F.col("nconst") == actor2).select("tconst")
    common = mine.intersect(theirs).join(served_titles(title_basics), "tconst")
    ranked = with_global_position(common, ["tconst"], "_p")
    return ranked.select(
        (F.col("_p") + 1).alias("rank"), "tconst", "primary_title", "title_type", "start_year"
    )


def costar_pair_counts(edges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every unordered pair of different people sharing a title, with the count of shared titles."""
    pairs = pairs_within_groups(edges, "tconst", "nconst", block_size)
    return pairs.groupBy(F.col("left").alias("actor1"), F.col("right").alias("actor2")).agg(
        F.count("*").alias("shared")
    )


def top_costar_pairs(pair_counts: DataFrame, k: int = 100) -> DataFrame:
    """The k pairs sharing the most titles (ties by actor ids), ranked from 1."""
    from pyspark.sql import Window

    top = pair_counts.orderBy(F.desc("shared"), "actor1", "actor2").limit(k)
    w = Window.orderBy(F.desc("shared"), "actor1", "actor2")
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "actor1", "actor2", "shared")


def costar_degree(edges: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Per credited person: titles and distinct co-stars."""
    ends = pair_counts.select(F.explode(F.array("actor1", "actor2")).alias("nconst"))
    degree = ends.groupBy("nconst").agg(F.count("*").alias("n_costars"))
    return credit_counts(edges).join(degree, "nconst", "left").select(
        "nconst", F.col("n_credits").alias("n_titles"), F.coalesce("n_costars", F.lit(0)).cast("bigint").alias("n_costars")
    )

