"""A per-date activity table kept current as export files arrive.

Distinct counts cannot be merged from per-batch totals, so each micro-batch is reduced
to *contributions*: one row per (date, user, session, platform) with its event counts,
written under the date and the batch id (a replayed batch overwrites its own folders, so a
restart never double counts). The dates the batch touched are then recomputed from their
contributions and written with dynamic partition overwrite, so a late row updates its
own earlier date. Contributions are far smaller than events (one row per session and
day), and a batch lists and reads the folders of its own dates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.params import ParamRegistry
from playpulse.functions.time import utc_date, weekday_name
from playpulse.operators.daily import DAILY_COLUMNS
from playpulse.sources.tables import daily_events, path_exists
from playpulse.streaming.ingest import export_stream

COUNTED = (
    ("new_users", "first_open"),
    ("uninstall_count", "app_remove"),
    ("ads_watched", "ad_rewarded"),
    ("questions_started", "question_started"),
    ("questions_completed", "question_completed"),
)


def contributions(events: DataFrame, registry: ParamRegistry) -> DataFrame:
    ev = daily_events(events).select(
        utc_date("event_timestamp").alias("event_date"),
        "user_pseudo_id",
        registry.column("ga_session_id").alias("ga_session_id"),
        "platform",
        "event_name",
    )
    return ev.groupBy("event_date", "user_pseudo_id", "ga_session_id", "platform").agg(
        *[F.count_if(F.col("event_name") == F.lit(code)).alias(name) for name, code in COUNTED]
    )


def daily_from_contributions(contrib: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    user = F.col("user_pseudo_id")
    agg = contrib.groupBy("event_date").agg(
        F.count_distinct(user).alias("unique_users"),
        F.sum("new_users").alias("new_users"),
        F.count_distinct(F.when(F.col("platform") == F.lit("ANDROID"), user)).alias("android_users"),
        F.count_distinct(F.when(F.col("platform") == F.lit("IOS"), user)).alias("ios_users"),
        F.sum("uninstall_count").alias("uninstall_count"),
        F.count_distinct(user, F.col("ga_session_id")).alias("unique_sessions"),
        *[F.sum(name).alias(name) for name in ("ads_watched", "questions_started", "questions_completed")],
    )
    return agg.select(
        "event_date",
        weekday_name(F.col("event_date"), config).alias("weekday"),
        *[F.col(c).cast("bigint").alias(c) for c in DAILY_COLUMNS[2:]],
    )


class DailyActivityUpdater:
    """``foreachBatch`` handler that maintains the contributions and the daily table."""

    def __init__(self, registry: ParamRegistry, state_path: str, table_path: str, config: GameConfig = DEFAULT):
        self.registry = registry
        self.state_path = state_path
        self.table_path = table_path
        self.config = config

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        date = utc_date("event_timestamp")
        # One row for each date of the batch; reads only the time column.
        dates = [r.date for r in daily_events(batch).select(date.alias("date")).distinct().collect() if r.date]
        if not dates:
            return
        contrib = contributions(batch, self.registry).where(F.col("event_date").isNotNull())
        replace_partitions(contrib.withColumn("batch_id", F.lit(batch_id)), self.state_path, "event_date", "batch_id")
        affected = (
            batch.sparkSession.read.schema(contrib.schema)
            .option("basePath", self.state_path)
            .parquet(*[f"{self.state_path}/event_date={date}" for date in sorted(dates)])
        )
        replace_partitions(daily_from_contributions(affected, self.config), self.table_path, "event_date")


def replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write rows into ``path``, replacing only the partitions that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "event_date date, weekday string, " + ", ".join(f"{c} bigint" for c in DAILY_COLUMNS[2:])
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path).select(*DAILY_COLUMNS)


def streaming_daily_activity(
    spark: SparkSession,
    source_dir: str,
    registry: ParamRegistry,
    work_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    config: GameConfig = DEFAULT,
) -> DataFrame:
    """Process the files present (run until caught up), then return the daily table."""
    updater = DailyActivityUpdater(registry, f"{work_path}/contributions", f"{work_path}/daily", config)
    query = (
        export_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(updater)
        .option("checkpointLocation", f"{work_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily_table(spark, f"{work_path}/daily")
