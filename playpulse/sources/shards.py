"""Landing daily shards into a table partitioned by shard date.

Landing is idempotent per shard: each write replaces exactly the shards it carries (dynamic partition overwrite), so landing shards in any order or
batches, or twice, gives the same table, and a job stopped midway can simply be rerun.
The incremental ingest records landed shards in a ledger *after* their rows are
committed; a crash between the two steps re-lands those shards, which replaces them.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from playpulse.schema import RAW_EVENT
from playpulse.sources.tables import is_daily_shard, path_exists, shard_date

LANDED = StructType(RAW_EVENT.fields + [StructField("shard_date", DateType())])
LEDGER = StructType([StructField("source_table", StringType()), StructField("landed_at", TimestampType())])

#: Shards that a task writes side by side.
OPEN_SHARDS = 200


@contextlib.contextmanager
def open_shards(spark: SparkSession) -> Iterator[None]:
    """Writes in here keep a file open for each of a task's shards, up to ``OPEN_SHARDS``.

    Otherwise a task sorts its rows by shard first, and holds all of them with their parameters
    in memory for that. Open files hold encoded columns, a small part of it. Only the rows of
    further shards are sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_SHARDS)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def landable_rows(raw: DataFrame, start_date: dt.date | str | None = None) -> DataFrame:
    """Rows of daily shards whose name is a valid date not before ``start_date``, with ``shard_date``."""
    rows = raw if "shard_date" in raw.columns else raw.withColumn("shard_date", shard_date())
    rows = rows.where(F.col("shard_date").isNotNull())
    if start_date is not None:
        if isinstance(start_date, str):
            start_date = dt.date.fromisoformat(start_date)
        rows = rows.where(F.col("shard_date") >= F.lit(start_date))
    return rows


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows into ``path`` partitioned by date and shard, replacing only the shards written."""
    landed = rows.select(*[f.name for f in LANDED.fields]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with open_shards(rows.sparkSession):
        landed.partitionBy("shard_date", "source_table").parquet(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed table; ``shard_date`` reads back as a date."""
    return spark.read.schema(LANDED).parquet(path).select(*LANDED.names)


def land_daily_shards(raw: DataFrame, path: str, start_date: dt.date | str | None = None) -> DataFrame:
    """Land the daily shards from ``start_date`` into ``path``; returns the landed table."""
    write_shards(landable_rows(raw, start_date), path)
    return read_landed(raw.sparkSession, path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(path)


def seed_ledger(ledger: DataFrame, path: str) -> None:
    """Start a ledger folder from an existing ledger table."""
    ledger.select(F.col("source_table").cast("string"), F.col("landed_at").cast("timestamp")).write.mode(
        "errorifexists"
    ).parquet(path)


def incremental_shard_ingest(
    raw: DataFrame, landed_path: str, ledger_path: str, initial_ledger: DataFrame | None = None
) -> DataFrame:
    """Land the daily shards missing from the ledger and record them; returns this run's rows.

    A shard is a ``source_table`` named ``events_`` plus 8 digits; a name already in the
    ledger is skipped even if the export carries rows for it again.
    """
    spark = raw.sparkSession
    if not path_exists(spark, ledger_path):
        if initial_ledger is None:
            initial_ledger = spark.createDataFrame([], LEDGER)
        seed_ledger(initial_ledger, ledger_path)
    done = read_ledger(spark, ledger_path).select("source_table").where(F.col("source_table").isNotNull()).distinct()
    pending = raw.where(is_daily_shard()).join(done, "source_table", "left_anti").withColumn("shard_date", shard_date())
    if pending.isEmpty():
        return spark.createDataFrame([], LANDED)
    write_shards(pending, landed_path)
    # Names that the ledger lacks are this run's, and those of a run that ended before its entries.
    stamp = F.lit(dt.datetime.now(dt.timezone.utc))
    new = read_landed(spark, landed_path).select("source_table").distinct().join(done, "source_table", "left_anti")
    new.select("source_table", stamp.alias("landed_at")).write.mode("append").parquet(ledger_path)
    own = read_ledger(spark, ledger_path).where(F.col("landed_at") == stamp).select("source_table")
    return read_landed(spark, landed_path).join(own, "source_table", "left_semi").select(*LANDED.names)
