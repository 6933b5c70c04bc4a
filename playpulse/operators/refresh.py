"""Tables that are kept between runs and brought up to date with new shards.

Such a folder holds the landed shards, their ledger, one folder per state of the table
and a log. A log entry names a shard and the state that first holds it; it is written after
the state itself, so a run that stopped midway leaves no trace and the next run repeats it.

A session's measures are minima, maxima and a count. New rows are therefore aggregated alone
and merged into the kept measures; shards of earlier runs are not read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.order import SESSION_KEYS
from playpulse.functions.params import ParamRegistry
from playpulse.functions.rounding import rnd
from playpulse.operators.base import event_frame, session_rows
from playpulse.sources.shards import incremental_shard_ingest, read_landed, read_ledger
from playpulse.sources.tables import path_exists

LOG = "number int, state string, source_table string"
EARLIEST, LATEST = ("start_us", "first_us"), ("end_us", "last_us")
STATE = "user_pseudo_id string, ga_session_id bigint, events bigint, start_us bigint, first_us bigint, end_us bigint, last_us bigint"


def session_parts(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """Per session: its rows, its first start, last ending event, and first and last event."""
    ts, name = F.col("event_timestamp"), F.col("event_name")
    return session_rows(ev).groupBy(*SESSION_KEYS).agg(
        F.count("*").alias("events"),
        F.min(F.when(name == F.lit(config.session_start_event), ts)).alias("start_us"),
        F.min(ts).alias("first_us"),
        F.max(F.when(~name.isin(*config.duration_excluded_events), ts)).alias("end_us"),
        F.max(ts).alias("last_us"),
    )


def refresh_table(
    raw: DataFrame, folder: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> tuple[DataFrame, bool]:
    """Land the shards that ``folder`` lacks and bring its kept table up to date with them.

    ``merge(table, rows)`` gives the new table from the kept one and the rows of new shards.
    Returns the table and whether there were new shards. One run at a time.
    """
    spark = raw.sparkSession
    incremental_shard_ingest(raw, f"{folder}/events", f"{folder}/ledger")
    log = spark.read.schema(LOG).parquet(f"{folder}/log") if path_exists(spark, f"{folder}/log") else spark.createDataFrame([], LOG)
    last = log.orderBy(F.desc("number")).first()
    old = spark.read.schema(schema).parquet(last.state) if last else spark.createDataFrame([], schema)
    pending = read_ledger(spark, f"{folder}/ledger").select("source_table").distinct().join(log, "source_table", "left_anti")
    if pending.isEmpty():
        return old, False
    state = f"{folder}/state-{uuid.uuid4().hex}"
    merge(old, read_landed(spark, f"{folder}/events").join(pending, "source_table", "left_semi")).write.parquet(state)
    number = last.number + 1 if last else 1
    entries = pending.select(F.lit(number).alias("number"), F.lit(state).alias("state"), "source_table")
    entries.coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return spark.read.parquet(state), True


def refresh_sessions(raw: DataFrame, registry: ParamRegistry, folder: str, config: GameConfig = DEFAULT) -> DataFrame:
    """Land the shards that ``folder`` lacks and merge their rows into its session table.

    Returns the table with ``refresh_status``: ``new`` for sessions whose rows all came with this
    run, ``unchanged`` for those without new rows, else ``updated``. One run at a time.
    """

    def merge(old: DataFrame, rows: DataFrame) -> DataFrame:
        new = session_parts(event_frame(rows, registry, keys=["ga_session_id"]), config)
        pairs = old.alias("o").join(new.alias("n"), list(SESSION_KEYS), "full_outer")
        status = F.when(F.col("o.events").isNull(), "new").when(F.col("n.events").isNull(), "unchanged").otherwise("updated")
        return pairs.select(
            *SESSION_KEYS,
            (F.coalesce("o.events", F.lit(0)) + F.coalesce("n.events", F.lit(0))).alias("events"),
            *[F.least(f"o.{c}", f"n.{c}").alias(c) for c in EARLIEST],
            *[F.greatest(f"o.{c}", f"n.{c}").alias(c) for c in LATEST],
            status.alias("refresh_status"),
        )

    table, changed = refresh_table(raw, folder, STATE, merge)
    return _shown(table if changed else table.withColumn("refresh_status", F.lit("unchanged")))


def _shown(state: DataFrame) -> DataFrame:
    return state.select(
        *SESSION_KEYS,
        "events",
        rnd((F.col("end_us") - F.col("start_us")) / F.lit(1e6), 3).alias("session_duration_seconds"),
        F.timestamp_micros("first_us").alias("session_start_time"),
        F.timestamp_micros("last_us").alias("session_end_time"),
        "refresh_status",
    )
