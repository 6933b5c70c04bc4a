"""The bucketed ordered scan against plain per-key windows (the brute-force version)."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playpulse.functions.order import ORDER_COLUMNS, order_by
from playpulse.operators.ordered import ordered_scan, with_buckets


def made_up_rows(n_keys=4, per_key=120, seed=7):
    # Made-up events: a few keys with many rows spread over many small buckets, NULL-heavy values.
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        ts = 1_000_000_000
        for i in range(per_key):
            ts += rnd.choice([1, 5, 40, 400, 4000]) * 1_000_000
            value = rnd.choice([None, None, None, f"v{i}"])
            rows.append((f"u{k}", k % 2, ts, i, 1, f"e{rnd.randint(0, 3)}", value, rnd.choice([None, i])))
    return rows


@pytest.mark.parametrize(("store", "bucket_rows"), [(False, 10**6), (True, 10**6), (True, 7)])
def test_bucketed_scan_equals_plain_windows(spark, store, bucket_rows):
    df = spark.createDataFrame(
        made_up_rows(),
        "user_pseudo_id string, ga_session_id long, event_timestamp long, event_bundle_sequence_id long, "
        "batch_event_index long, event_name string, fill_me string, carried long",
    )
    keys = ["user_pseudo_id", "ga_session_id"]
    got = ordered_scan(
        df,
        keys,
        fill=["fill_me"],
        prev={"prev_carried": F.col("carried"), "prev_name": F.col("event_name")},
        next_timestamp="next_ts",
        key_totals={"first": ("min", F.col("event_timestamp")), "last_v": ("max", F.col("carried"))},
        bucket_micros=60_000_000 if bucket_rows > 7 else 10**15,
        bucket_rows=bucket_rows,
        store=store,
    )
    w = Window.partitionBy(*keys).orderBy(*order_by())
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    expected = df.select(
        *[c for c in df.columns if c != "fill_me"],
        F.last("fill_me", ignorenulls=True).over(upto).alias("fill_me"),
        F.lag("carried").over(w).alias("prev_carried"),
        F.lag("event_name").over(w).alias("prev_name"),
        F.lead("event_timestamp").over(w).alias("next_ts"),
        F.min("event_timestamp").over(whole).alias("first"),
        F.max("carried").over(whole).alias("last_v"),
    )
    got = got.select(*expected.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert df.select(F.floor(F.col("event_timestamp") / 60_000_000)).distinct().count() > 50


def test_a_key_with_one_time_is_cut_into_even_parts(spark):
    # Made-up rows: one session with all its rows at the same time, and a small one.
    rows = [("a", 1, 5_000_000, i, 1, "e") for i in range(3000)] + [("b", 2, 5_000_000, 1, 1, "e")]
    df = spark.createDataFrame(
        rows, "user_pseudo_id string, ga_session_id long, event_timestamp long, event_bundle_sequence_id long, batch_event_index long, event_name string"
    )
    parts = with_buckets(df, ["user_pseudo_id", "ga_session_id"], ORDER_COLUMNS, most_rows=500).groupBy("user_pseudo_id", "__bucket")
    sizes = sorted((r.user_pseudo_id, r["__bucket"].part, r["count"]) for r in parts.count().collect())
    assert [s[1] for s in sizes] == [*range(len(sizes) - 1), 0] and len(sizes) >= 7
    assert sum(s[2] for s in sizes) == 3001 and max(s[2] for s in sizes) <= 501
