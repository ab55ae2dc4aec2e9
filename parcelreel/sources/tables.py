"""Declared schemas of every input table and a reader that never infers.

Credit dumps are all text, exactly as the tab-separated dump files deliver
them. Shop orders are typed and nested; order batch records carry the raw
JSON text of one order per line of a batch file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


NAME_BASICS = _text("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles")
TITLE_BASICS = _text(
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres",
)
TITLE_CREW = _text("tconst", "directors", "writers")
TITLE_PRINCIPALS = _text("tconst", "ordering", "nconst", "category", "job", "characters")

DUMP_SCHEMAS: dict[str, StructType] = {
    "name_basics": NAME_BASICS,
    "title_basics": TITLE_BASICS,
    "title_crew": TITLE_CREW,
    "title_principals": TITLE_PRINCIPALS,
}

COSTAR_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("run_id", StringType()),
    StructField("profile", StringType()),
    StructField("warmup", BooleanType()),
    StructField("actor1", StringType()),
    StructField("actor2", StringType()),
    StructField("sent_at", TimestampType()),
    StructField("logged_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("latency_ms", DoubleType()),
    StructField("result_total", LongType()),
])

ITEM = StructType([
    StructField("item_id", StringType()),
    StructField("seller_id", StringType()),
    StructField("category", StringType()),
    StructField("is_bulky", BooleanType()),
    StructField("weight_grams", LongType()),
    StructField("unit_price", LongType()),
    StructField("quantity", LongType()),
    StructField("discount", LongType()),
])

ORDER_FIELDS = [
    StructField("order_id", StringType()),
    StructField("created_at", StringType()),
    StructField("destination_city", StringType()),
    StructField("city_tier", StringType()),
    StructField("membership", StringType()),
    StructField("payment_method", StringType()),
    StructField("items", ArrayType(ITEM)),
]
ORDER = StructType(ORDER_FIELDS)
SHOP_ORDERS = StructType([StructField("order_pos", LongType())] + ORDER_FIELDS)

ORDER_BATCHES = StructType([
    StructField("record_id", LongType()),
    StructField("batch_file", StringType()),
    StructField("line_no", LongType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

BATCH_SCHEDULE = StructType([
    StructField("batch_file", StringType()),
    StructField("expected_lag_minutes", LongType()),
])

SCHEMAS: dict[str, StructType] = {
    **DUMP_SCHEMAS,
    "costar_requests": COSTAR_REQUESTS,
    "shop_orders": SHOP_ORDERS,
    "order_batches": ORDER_BATCHES,
    "batch_schedule": BATCH_SCHEDULE,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema.

    A declared column missing from the file fails the read instead of turning
    into a column of nulls.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: declared columns missing from input: {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores, or deal it by a hash of ``by``.

    A small unsplittable file (one Parquet row group, a gzip file) is read by a
    single task; CPU-heavy per-row work after it then runs serially. Large
    inputs already have enough splits and are left alone, so this never adds a
    shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return df.repartition(cores, *by) if splits < cores else df
