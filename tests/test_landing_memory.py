"""Landing jobs write each event to its shard as it comes, without sorting whole events in memory."""

from builders import REGISTRY, event_row
from playpulse.functions.params import ParamRegistry
from playpulse.operators import activity, refresh
from playpulse.schema import RAW_EVENT
from playpulse.sources import shards
from playpulse.streaming import ingest


def made_up_events(spark, n_shards=3):
    # Made-up events, a few for each shard, in no order.
    names = [f"events_202511{day:02d}" for day in range(1, n_shards + 1)]
    rows = [event_row(n, f"u{n % 5}", 1, "2025-11-20 10:00:00", "screen_view", source_table=names[n % n_shards]) for n in range(20 * n_shards)]
    return spark.createDataFrame(rows, RAW_EVENT).coalesce(2)


def landing_memory(spark, n_events: int, job) -> list[int]:
    """Bytes that Spark's operators took in the tasks of each stage of ``job`` that wrote all events."""
    sc = spark.sparkContext._jsc.sc()

    def stages() -> dict:
        sc.listenerBus().waitUntilEmpty()
        none = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        found = sc.statusStore().stageList(None, False, False, none, spark._jvm.java.util.ArrayList())
        return {(s := found.apply(n)).stageId(): s for n in range(found.size())}

    before = stages()
    job()
    return [s.peakExecutionMemory() for k, s in stages().items() if k not in before and s.outputRecords() == n_events]


def test_stream_lands_without_a_sort(spark, scratch):
    made_up_events(spark).write.parquet(f"{scratch}/in")
    used = landing_memory(spark, 60, lambda: ingest.streaming_shard_ingest(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint"))
    assert used == [0]
    assert shards.read_landed(spark, f"{scratch}/out").count() == 60
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_shards_land_without_a_sort(spark, scratch):
    events = made_up_events(spark)
    assert landing_memory(spark, 60, lambda: shards.land_daily_shards(events, f"{scratch}/out")) == [0]


def test_more_shards_than_open_files_land_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(shards, "OPEN_SHARDS", 2)
    events = made_up_events(spark, 9)
    landed = shards.land_daily_shards(events, f"{scratch}/out").drop("shard_date")
    assert landed.exceptAll(events).count() == 0 and events.exceptAll(landed).count() == 0


def test_kept_masks_land_their_shards_without_a_sort(spark, scratch):
    events = made_up_events(spark)
    assert landing_memory(spark, 60, lambda: activity.refresh_masks(events, f"{scratch}/kept")) == [0]


def test_kept_sessions_land_their_shards_without_a_sort(spark, scratch):
    events, registry = made_up_events(spark), ParamRegistry({(scope, key): kind for scope, key, kind in REGISTRY})
    assert landing_memory(spark, 60, lambda: refresh.refresh_sessions(events, registry, f"{scratch}/kept")) == [0]
