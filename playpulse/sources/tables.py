"""Named input tables and the daily-shard filter."""

from __future__ import annotations

import atexit
import contextlib
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.schema import RAW_EVENT

DAILY_SHARD_PATTERN = r"^events_[0-9]{8}$"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The nested export, read with the declared schema (no inference pass)."""
    return spark.read.schema(RAW_EVENT).parquet(path)


def is_daily_shard(source_table: str | Column = "source_table") -> Column:
    """``events_`` plus 8 digits; intraday and other export tables are not daily shards."""
    c = F.col(source_table) if isinstance(source_table, str) else source_table
    return F.coalesce(F.regexp_like(c, F.lit(DAILY_SHARD_PATTERN)), F.lit(False))


def shard_date(source_table: str | Column = "source_table") -> Column:
    """The date a daily shard's name carries; NULL unless it is a valid ``yyyyMMdd`` date."""
    c = F.col(source_table) if isinstance(source_table, str) else source_table
    # A cast takes a small part of the time that parsing by a pattern does.
    parsed = F.concat_ws("-", F.substring(c, 8, 4), F.substring(c, 12, 2), F.substring(c, 14, 2)).try_cast("date")
    return F.when(is_daily_shard(c), parsed)


def daily_events(raw: DataFrame) -> DataFrame:
    """Rows of the daily shards only; repeated rows are kept."""
    return raw.where(is_daily_shard())


class Tables:
    """The tables of one export folder (``<base_dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw_events(self) -> DataFrame:
        return read_raw_events(self.spark, table_path(self.base_dir, "raw_events"))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name for a job's written tables, in storage that driver and executors share.

    It lies under the session's checkpoint folder (``spark.checkpoint.dir``), or under the
    warehouse folder where no checkpoint folder is set.
    """
    base = (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def temporary_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder as of ``work_dir`` whose tables serve this run only; it is deleted when the program ends."""
    path = work_dir(spark, purpose)
    atexit.register(_remove_at_end, spark._jvm, spark._jsc.hadoopConfiguration(), path)
    return path


def _remove_at_end(jvm, configuration, path: str) -> None:
    with contextlib.suppress(Py4JError, OSError):  # the JVM may have ended before
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(configuration).delete(hpath, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written to a temporary table and read from there: it is computed once, and a lost executor costs no more."""
    path = temporary_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = [
    "Tables",
    "daily_events",
    "is_daily_shard",
    "path_exists",
    "read_raw_events",
    "read_table",
    "remove_path",
    "shard_date",
    "stored",
    "table_path",
    "temporary_dir",
    "work_dir",
]
