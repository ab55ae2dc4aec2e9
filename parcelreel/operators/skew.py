"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key with a third of
the rows makes one task do a third of the work. Adaptive execution can split a
skewed partition, but only when the join's output partitioning is not reused
by the next operator. Here the heavy keys are found first with a one-pass
frequent-items sketch (at most ``1 / share`` of them, so the list is bounded),
and the join is salted for those keys only: each heavy row gets a salt from a
hash of the row, the other side's row for a heavy key is repeated once per
salt (bounded by heavy keys x salts rows), and the join runs on (key, salt).
It stays one shuffle join over one pass of each input; ordinary keys keep
salt 0 and are unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.001


def heavy_keys(df: DataFrame, key: str, share: float = DEFAULT_SHARE) -> list:
    """Non-null values of ``key`` on more than ``share`` of the rows (at most 1/share values).

    One pass with a frequent-items sketch (``approx_top_k``): each task keeps a
    bounded summary, summaries merge, and the driver receives at most 1/share
    candidates. The sketch's counts are estimates; which keys count as heavy
    only decides how a join is balanced, never its result, so ``df`` may be
    any cheap stand-in with the same key distribution (a column-pruned scan).
    """
    return heavy_keys_of(df, [key], share)[key]


def heavy_keys_of(df: DataFrame, keys: list[str], share: float = DEFAULT_SHARE) -> dict[str, list]:
    """``heavy_keys`` for several columns of one table in a single pass."""
    k = max(int(1 / share), 1)
    tracked = max(10 * k, 10_000)
    row = df.select(*keys).agg(
        F.count("*").alias("_total"),
        *[F.expr(f"approx_top_k({c}, {k}, {tracked})").alias(f"_top{i}") for i, c in enumerate(keys)],
    ).first()
    out: dict[str, list] = {c: [] for c in keys}
    if not row or not row["_total"]:
        return out
    floor = row["_total"] * share
    for i, c in enumerate(keys):
        out[c] = [t["item"] for t in row[f"_top{i}"] or [] if t["item"] is not None and t["count"] > floor]
    return out


def _is_heavy(col: Column, keys: list) -> Column:
    return F.coalesce(col.isin(keys), F.lit(False))


def balanced_join(
    big: DataFrame, keyed: DataFrame, key: str, how: str = "inner", share: float = DEFAULT_SHARE,
    keys: list | None = None, salts: int | None = None,
) -> DataFrame:
    """``big.join(keyed, key, how)`` with the rows of heavy keys spread over ``salts`` tasks.

    ``keyed`` must hold at most one row per key. ``how`` is inner, left,
    left_semi or left_anti. Pass ``keys`` when the heavy keys are known already
    (found on a cheaper stand-in, or once for an iterative job).
    """
    keys = heavy_keys(big, key, share) if keys is None else keys
    if not keys:
        return big.join(keyed, key, how)
    n = salts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = _is_heavy(F.col(key), keys)
    salted_big = big.withColumn("_salt", F.when(heavy, F.pmod(F.xxhash64(*big.columns), F.lit(n))).otherwise(F.lit(0)))
    fanned = keyed.withColumn(
        "_salt", F.explode(F.when(heavy, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0))))
    )
    joined = salted_big.join(fanned, [key, "_salt"], how)
    return joined.drop("_salt")
