"""Parameters that nobody declared, and single marts. All events are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from builders import event_row, write_tables
from playpulse.plans import event_queries, jobs


def rows_of(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def day(date, user, n=1, session=1):
    shard = f"events_{date.replace('-', '')}"
    at = f"{date} 10:0"
    return [
        event_row(n, user, session, at + "0:00", "session_start", source_table=shard),
        event_row(n + 1, user, session, at + "1:00", "question_started", {"character_name": "t", "current_tier": 1, "current_qi": 3}, source_table=shard),
        event_row(n + 2, user, session, at + "2:00", "ad_rewarded", {"ad_network": "x"}, source_table=shard),
        event_row(n + 3, user, session, at + "3:00", "ad_load_failed", {"ad_error_code": "3"}, source_table=shard),
    ]


def test_flattening_keeps_keys_apart_that_differ_in_case_or_hold_odd_signs(spark, scratch):
    params = {"Gold": "a", "gold": 2.0, "tick`ed": "b", "dot.ted": 5}
    base = write_tables(spark, f"{scratch}/odd-keys", [event_row(1, "u", 1, "2025-11-20 10:00:00", "screen_view", params)])
    row = event_queries.flatten_events(spark, base).first().asDict()
    assert row["event_params__gold"] == 2.0 and row["event_params__Gold__2"] == "a"
    assert row["event_params__tick`ed"] == "b" and row["event_params__dot.ted"] == 5


def test_complete_event_table_has_every_key(spark, scratch):
    rows = [
        event_row(1, "u", 1, "2025-11-20 10:00:00", "screen_view", {"screen.id": 4, "Screen__Id": "x", "speed": 1.5}),
        event_row(2, "u", 1, "2025-11-20 10:01:00", "screen_view", {"screen.id": 4, "speed": 2}),
        event_row(3, None, None, "2025-11-20 10:02:00", "menu_opened", {"speed": 2.0, "menu_name": "m"}),
    ]
    base, out = write_tables(spark, f"{scratch}/keys", rows), f"{scratch}/table"
    found = {(r.param_key, r.event_name): (r.filled_rows, r.distinct_values) for r in jobs.complete_event_table(spark, base, out).collect()}
    assert found == {
        ("screen.id", "Screen Viewed"): (2, 1),
        ("Screen__Id", "Screen Viewed"): (1, 1),
        ("speed", "Screen Viewed"): (2, 2),
        ("speed", "Menu Opened"): (1, 1),
    }
    table = spark.read.parquet(out)
    types = dict(table.dtypes)
    assert types["event_params__speed"] == "double" and {"event_params__Screen__Id", "event_params__screen__id__2"} <= set(types)
    plain = jobs.event_table_export(spark, base, f"{scratch}/plain")
    assert rows_of(table.select(*plain.columns)) == rows_of(plain)


def test_a_single_mart_equals_the_one_built_with_all(spark, scratch):
    rows = day("2025-11-19", "a") + day("2025-11-20", "a", 10, 2) + day("2025-11-20", "b") + day("2025-11-21", "b", 10, 2)
    base, every = write_tables(spark, f"{scratch}/days", rows), f"{scratch}/every"
    jobs.marts_since(spark, base, "2025-11-20", out_dir=every)
    for name in jobs.CONTROL_COLUMNS:
        out = f"{scratch}/single-{name}"
        one = jobs.mart_since(spark, base, name, "2025-11-20", out_dir=out)
        assert rows_of(one) == rows_of(spark.read.parquet(f"{every}/{name}"))
    ads = jobs.mart_since(spark, base, "ads", "2025-11-20")
    assert ads.count() == 6 and ads.where(F.col("character_name") == "T").count() == 6
    assert jobs.mart_since(spark, base, "ads", "2026-01-01").count() == 0
    with pytest.raises(ValueError, match="unknown mart"):
        jobs.mart_since(spark, base, "adds", "2025-11-20")
