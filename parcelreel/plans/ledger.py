"""The shipping ledger: one standing price for every delivered order record.

A batch file may be delivered again, and the latest valid file of a delivery
replaces the earlier ones as a whole. The ledger is a folder to which every run
adds what it was given: priced records, the accepted files and the rejected
ones. Which file of a delivery stands is decided when the ledger is read, so
runs may come in any order, and one that is repeated changes nothing.

A run's files are listed after its records are complete; until then a run that
was interrupted does not count.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelreel.operators import shipments as ship
from parcelreel.operators.skew import balanced_join
from parcelreel.plans.batches import accepted, read_once
from parcelreel.settings import DEFAULT_TARIFF, Tariff
from parcelreel.sources import order_records as rec
from parcelreel.sources.tables import read_table
from parcelreel.workspace import fresh_folder

log = logging.getLogger(__name__)


def delivery_of(batch_file: Column) -> Column:
    """The name that a file shares with its repeats: without any '-redo' before the final '.json'."""
    return F.regexp_replace(batch_file, r"(-redo)+\.json$", ".json")


def add_records(records: DataFrame, ledger_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> None:
    """Judge and price the records of newly arrived batch files and add them to the ledger."""
    run = f"run=r{uuid.uuid4().hex}"
    read = read_once(records.select("record_id", "batch_file", "line_no", "received_at", "body"))
    orders = accepted(read)
    priced = ship.priced_orders(orders, tariff, keys=("record_id", "batch_file", "line_no"))
    priced.select("record_id", "batch_file", "line_no", "order_id", "status", "total_shipping_fee").write.parquet(
        f"{ledger_dir}/records/{run}"
    )
    rec.first_faults(read).write.parquet(f"{ledger_dir}/rejected/{run}")
    files = orders.groupBy("batch_file").agg(F.max("received_at").alias("received_at"))
    files.select("batch_file", delivery_of(F.col("batch_file")).alias("delivery"), "received_at").write.parquet(
        f"{ledger_dir}/files/{run}"
    )


def _ranked_files(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every accepted file once, from one of the runs that had it, with its delivery's standing file."""
    files = spark.read.parquet(f"{ledger_dir}/files").groupBy("delivery", "batch_file").agg(
        F.max(F.struct("received_at", "run")).alias("_last")
    )
    order = Window.partitionBy("delivery").orderBy(F.desc("_last.received_at"), F.desc("batch_file"))
    return files.select("delivery", "batch_file", "_last.run", F.first("batch_file").over(order).alias("standing_file"))


def standing_records(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """(record_id, delivery, batch_file, line_no, order_id, status, total_shipping_fee) of all standing files."""
    place = F.concat_ws("/", "run", "batch_file")
    standing = _ranked_files(spark, ledger_dir).where(F.col("batch_file") == F.col("standing_file"))
    standing = standing.select(place.alias("_place"), "delivery")
    records = spark.read.parquet(f"{ledger_dir}/records").withColumn("_place", place)
    return balanced_join(records, standing, "_place").select(
        "record_id", "delivery", "batch_file", "line_no", "order_id", "status", "total_shipping_fee"
    )


def files_not_standing(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """(batch_file, outcome, replaced_by, line_no, fault): files that were replaced, and rejected ones with their first fault."""
    replaced = _ranked_files(spark, ledger_dir).where(F.col("batch_file") != F.col("standing_file")).select(
        "batch_file", F.lit("replaced").alias("outcome"), F.col("standing_file").alias("replaced_by"),
        F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("fault"),
    )
    rejected = spark.read.parquet(f"{ledger_dir}/rejected").select("batch_file", "line_no", "fault").distinct()
    return replaced.unionByName(rejected.withColumn("outcome", F.lit("rejected")), allowMissingColumns=True)


def shipping_ledger(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Add all order batches to the ledger (a new one by default) and return its standing records."""
    folder = ledger_dir or fresh_folder(spark, "shipping-ledger")
    add_records(read_table(spark, tables_dir, "order_batches"), folder, tariff)
    for r in files_not_standing(spark, folder).orderBy("batch_file").toLocalIterator():
        log.info("%s %s: %s", r["outcome"], r["batch_file"], r["replaced_by"] or f"line {r['line_no']}, {r['fault']}")
    return standing_records(spark, folder)
