"""Landing laws: idempotent re-landing, batches, the ledger and streaming restarts."""

import os
import shutil

from pyspark.sql import functions as F

from playpulse.functions.params import ParamRegistry
from playpulse.sources import shards
from playpulse.sources.tables import read_raw_events, shard_date
from playpulse.streaming import daily as live
from playpulse.streaming import ingest
from reference import data_dir


def raw(spark):
    return read_raw_events(spark, os.path.join(data_dir("sf0.001"), "raw_events.parquet"))


def table_rows(df):
    return sorted(df.drop("event_params", "user_properties", "item_params", "items").collect(), key=repr)


def test_land_twice_and_in_batches_gives_same_table(spark, scratch):
    events = raw(spark)
    once = table_rows(shards.land_daily_shards(events, f"{scratch}/once"))
    shards.land_daily_shards(events, f"{scratch}/once")
    names = sorted(r.source_table for r in shards.landable_rows(events).select("source_table").distinct().collect())
    half = set(names[: len(names) // 2])
    shards.land_daily_shards(events.where(~F.col("source_table").isin(*half)), f"{scratch}/batches")
    shards.land_daily_shards(events.where(F.col("source_table").isin(*half)), f"{scratch}/batches")
    batches = shards.read_landed(spark, f"{scratch}/batches")
    again = shards.read_landed(spark, f"{scratch}/once")
    assert table_rows(again) == table_rows(batches) == once
    assert dict(again.dtypes)["shard_date"] == "date"
    mismatched = again.where(F.date_format("shard_date", "yyyyMMdd") != F.substring("source_table", 8, 8)).count()
    assert mismatched == 0


def test_landing_keeps_nested_values(spark, scratch):
    events = raw(spark)
    landed = shards.land_daily_shards(events, f"{scratch}/nested").drop("shard_date")
    daily = events.where(F.regexp_like("source_table", F.lit(r"^events_[0-9]{8}$")))
    assert landed.exceptAll(daily).count() == 0 and daily.exceptAll(landed).count() == 0


def test_start_date_skips_earlier_shards(spark, scratch):
    landed = shards.land_daily_shards(raw(spark), f"{scratch}/since", "2026-03-20")
    assert landed.where(F.col("shard_date") < F.lit("2026-03-20").cast("date")).count() == 0
    assert landed.count() > 0


def test_incremental_ingest_second_run_lands_nothing(spark, scratch):
    events = raw(spark)
    ledger = spark.read.parquet(os.path.join(data_dir("sf0.001"), "shard_ledger.parquet"))
    first = shards.incremental_shard_ingest(events, f"{scratch}/ev", f"{scratch}/ledger", ledger)
    landed = {r.source_table for r in first.select("source_table").distinct().collect()}
    known = {r.source_table for r in ledger.collect()}
    assert landed and not (landed & known)
    assert shards.incremental_shard_ingest(events, f"{scratch}/ev", f"{scratch}/ledger", ledger).count() == 0
    after = {r.source_table for r in shards.read_ledger(spark, f"{scratch}/ledger").collect()}
    assert landed <= after


def test_incremental_ingest_in_two_halves_equals_one_run(spark, scratch):
    events = raw(spark)
    ledger = spark.read.parquet(os.path.join(data_dir("sf0.001"), "shard_ledger.parquet"))
    one = shards.incremental_shard_ingest(events, f"{scratch}/one", f"{scratch}/l1", ledger)
    cut = "events_20260325"
    shards.incremental_shard_ingest(events.where(F.col("source_table") < cut), f"{scratch}/two", f"{scratch}/l2", ledger)
    shards.incremental_shard_ingest(events, f"{scratch}/two", f"{scratch}/l2", ledger)
    two = shards.read_landed(spark, f"{scratch}/two")
    assert table_rows(one) == table_rows(two)


def test_shards_with_impossible_dates_keep_their_rows(spark, scratch):
    some = raw(spark).limit(20)
    first, second = (some.withColumn("source_table", F.lit(f"events_2026139{n}")) for n in (1, 2))
    shards.incremental_shard_ingest(first, f"{scratch}/ev", f"{scratch}/ledger")
    shards.incremental_shard_ingest(first.unionByName(second), f"{scratch}/ev", f"{scratch}/ledger")
    counts = {r.source_table: r["count"] for r in shards.read_landed(spark, f"{scratch}/ev").groupBy("source_table").count().collect()}
    assert counts == {"events_20261391": 20, "events_20261392": 20}


def test_streaming_restart_adds_nothing_and_late_files_are_picked_up(spark, scratch):
    events = raw(spark)
    src = f"{scratch}/src"
    early = events.where(F.col("source_table") < "events_20260320")
    late = events.where(F.col("source_table") >= "events_20260320")
    early.write.parquet(f"{src}/part1")
    for f in os.listdir(f"{src}/part1"):
        if f.endswith(".parquet"):
            shutil.copy(f"{src}/part1/{f}", f"{src}/a-{f}")
    first = ingest.streaming_shard_ingest(spark, src, f"{scratch}/landed", f"{scratch}/ck", file_glob="a-*.parquet").count()
    again = ingest.streaming_shard_ingest(spark, src, f"{scratch}/landed", f"{scratch}/ck", file_glob="a-*.parquet").count()
    assert first == again
    late.write.parquet(f"{src}/part2")
    for f in os.listdir(f"{src}/part2"):
        if f.endswith(".parquet"):
            shutil.copy(f"{src}/part2/{f}", f"{src}/a-late-{f}")
    final = ingest.streaming_shard_ingest(spark, src, f"{scratch}/landed", f"{scratch}/ck", file_glob="a-*.parquet")
    expected = shards.landable_rows(events).count()
    assert final.count() == expected


def test_live_daily_table_survives_restarts_and_late_files(spark, scratch):
    from playpulse.functions.params import ParamRegistry
    from playpulse.operators.base import event_frame
    from playpulse.operators.daily import daily_activity
    from playpulse.streaming import daily as live

    base = data_dir("sf0.001")
    events = raw(spark)
    registry = ParamRegistry.from_table(spark.read.parquet(os.path.join(base, "param_registry.parquet")))
    src = f"{scratch}/src"
    early = events.where(F.col("source_table") < "events_20260320")
    late = events.where(F.col("source_table") >= "events_20260320")
    early.write.parquet(f"{src}/p1")
    for f in os.listdir(f"{src}/p1"):
        if f.endswith(".parquet"):
            shutil.copy(f"{src}/p1/{f}", f"{src}/a-{f}")
    work = f"{scratch}/live"
    first = sorted(live.streaming_daily_activity(spark, src, registry, work, file_glob="a-*.parquet").collect())
    again = sorted(live.streaming_daily_activity(spark, src, registry, work, file_glob="a-*.parquet").collect())
    assert first == again
    late.write.parquet(f"{src}/p2")
    for f in os.listdir(f"{src}/p2"):
        if f.endswith(".parquet"):
            shutil.copy(f"{src}/p2/{f}", f"{src}/a-late-{f}")
    final = live.streaming_daily_activity(spark, src, registry, work, file_glob="a-*.parquet")
    expected = daily_activity(event_frame(events, registry))
    assert final.exceptAll(expected.select(*final.columns)).count() == 0
    assert expected.select(*final.columns).exceptAll(final).count() == 0


def test_shard_dates_are_read_without_a_pattern(spark):
    """Parsing and formatting each row's date by a pattern took a third of the time of landing."""
    names = ["events_20260316", "events_20240229", "events_20230229", "events_20261301", "events_intraday_20260316", "events_2026031", None]
    df = spark.createDataFrame([(n, name) for n, name in enumerate(names)], "n int, source_table string").withColumn("d", shard_date())
    assert [str(r.d) for r in df.orderBy("n").collect()] == ["2026-03-16", "2024-02-29", *["None"] * 5]
    assert "yyyyMMdd" not in df._jdf.queryExecution().optimizedPlan().toString()
