"""Exports, the kept session table, registry completion and question drop-off on hand-made events.

Players, texts and values are made up for the tests; some texts are odd on purpose.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import event_row, write_tables
from playpulse.functions.params import param
from playpulse.operators.flatten import complete_param_registry
from playpulse.operators.refresh import refresh_sessions
from playpulse.plans import event_queries as ev
from playpulse.plans import jobs
from playpulse.plans import report_queries as rq
from playpulse.plans.context import Inputs
from playpulse.schema import RAW_EVENT
from playpulse.sources import files, shards

T1 = {"character_name": "t", "current_tier": 1}
DAY1, DAY2 = "events_20251120", "events_20251121"
ROWS = [
    event_row(1, "u1", 100, "2025-11-20 20:00:00", "session_start"),
    event_row(2, "u1", 100, "2025-11-20 20:00:10", "question_started", {**T1, "current_qi": 12}),
    event_row(3, "u1", 100, "2025-11-20 20:00:20", "question_completed"),
    event_row(4, "u1", 100, "2025-11-20 20:00:30", "menu_opened", {"menu_name": "scroll_menu"}),
    event_row(5, "u1", 100, "2025-11-20 20:00:40", "ad_load_failed", {"ad_network": 'a "quoted", name \\'}),
    event_row(6, "u1", 100, "2025-11-20 20:00:50", "question_started", {**T1, "current_qi": 11}),
    # u2 starts the first question and stops; a later session repeats the attempt.
    event_row(7, "u2", 100, "2025-11-20 20:00:00", "question_started", {**T1, "current_qi": 12, "odd": " two\r\nlines\r "}),
    event_row(8, "u2", 200, "2025-11-21 20:00:00", "question_started", {**T1, "current_qi": 12}, source_table=DAY2),
    # The late end of u1's session arrives with the next day's shard.
    event_row(9, "u1", 100, "2025-11-20 20:02:00", "screen_view", source_table=DAY2),
    event_row(10, "u3", None, "2025-11-21 08:00:00", "ad_rewarded", source_table=DAY2),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("exports")), ROWS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_question_dropoff(spark, base):
    # u1 completed question 1 and stopped at 2; u2 tried question 1 twice and stopped there.
    assert rows_of(rq.question_dropoff(spark, base)) == [("T", 1, 2, 1, 1), ("T", 2, 1, 0, 1)]


def test_technical_event_shows_the_labels_of_the_event_before(spark, base):
    (row,) = ev.technical_events(spark, base).collect()
    assert (row.prev_event_name, row.prev_event_menu) == ("Menu Opened", "Scroll Menu")


def test_ads_mart_adds_the_question_and_time(spark, base):
    ads = ev.ads_mart(spark, base)
    added = ["character_name", "current_tier", "current_question_index", "question_address", "ts_weekday", "ts_daytime_named"]
    assert rows_of(ads.drop(*added)) == rows_of(ev.ad_events(spark, base))
    found = {r.user_pseudo_id: r[-6:-1] for r in ads.collect()}
    assert found["u1"] == ("T", 1, 1, "T - T: 1 - Q: 1", "Perşembe")
    assert found["u3"] == (None, None, None, None, "Cuma")


def test_registry_gains_each_unknown_key_once(spark, base, scratch):
    def entry(key, s=None, i=None, f=None, d=None):
        return (key, (s, i, f, d))

    bag = [
        entry("whole", s="2.0"), entry("whole", i=5), entry("big", s="99999999999999999999"), entry("half", d=1.5), entry("half", i=1),
        entry("endless", d=float("inf")), entry("padded", s=" 5"), entry("empty", s=""), entry("unset"), entry("gold", d=1.0), entry(None, i=1),
        entry("line", s="5\n"),
    ]
    row = list(ROWS[0])
    row[3] = bag
    raw = spark.createDataFrame([tuple(row)], RAW_EVENT)
    registry = Inputs(spark, base).tables.param_registry
    done = complete_param_registry(raw, registry)
    new = {r.param_key: r.value_type for r in done.where("is_new").collect()}
    assert new == {
        "whole": "bigint", "big": "double", "half": "double", "endless": "double",
        "padded": "string", "empty": "string", "unset": "string", "line": "string",
    }
    assert done.where("not is_new").count() == registry.count()
    assert complete_param_registry(raw, done).where("is_new").count() == 0


def test_csv_files_restore_every_text(spark, scratch):
    texts = ['a "b", c', "\\", 'ends with \\"', " spaces ", "two\nlines", "two\r\nlines", "\r", "\t", "İş 🎲", "#", "", None, '"', "a,b"]
    df = spark.createDataFrame([(n, t, dt.datetime(2025, 1, 2, 3, 4, 5, n)) for n, t in enumerate(texts)], "n int, t string, at timestamp")
    files.write_csv(df, f"{scratch}/csv")
    back = {r.n: (r.t, r.at.microsecond) for r in files.read_csv(spark, f"{scratch}/csv", df.schema).collect()}
    assert back == {n: (t or None, n) for n, t in enumerate(texts)}


def test_event_table_export_has_every_event(spark, base):
    table = jobs.event_table_export(spark, base)
    assert len(table.columns) == 49
    assert table.count() == len(ROWS)
    (failed,) = table.where("event_name = 'Ad Load Failed'").collect()
    assert failed.event_params__ad_network == 'a "quoted", name \\'
    assert failed.session_duration_seconds == 120.0


def test_session_table_continues_from_its_last_run(spark, base, scratch):
    raw, registry = shards.landable_rows(Inputs(spark, base).raw), Inputs(spark, base).registry
    at_once = refresh_sessions(raw, registry, f"{scratch}/once")
    first = refresh_sessions(raw.where(F.col("source_table") == DAY1), registry, f"{scratch}/kept")
    assert {r[:5] for r in first.select("user_pseudo_id", "ga_session_id", "events", "session_duration_seconds", "refresh_status").collect()} == {
        ("u1", 100, 6, 50.0, "new"), ("u2", 100, 1, None, "new"),
    }
    second = refresh_sessions(raw, registry, f"{scratch}/kept")
    assert {r[:2]: r[2] for r in second.select("user_pseudo_id", "ga_session_id", "refresh_status").collect()} == {
        ("u1", 100): "updated", ("u2", 100): "unchanged", ("u2", 200): "new",
    }
    third = refresh_sessions(raw, registry, f"{scratch}/kept")
    measures = [rows_of(t.drop("refresh_status")) for t in (at_once, second, third)]
    assert measures[0] == measures[1] == measures[2]


def test_a_stopped_refresh_is_repeated(spark, base, scratch):
    raw, registry = shards.landable_rows(Inputs(spark, base).raw), Inputs(spark, base).registry
    # The first run ended after landing, before the session table was written.
    shards.incremental_shard_ingest(raw, f"{scratch}/kept/events", f"{scratch}/kept/ledger")
    after = refresh_sessions(raw, registry, f"{scratch}/kept").drop("refresh_status")
    assert rows_of(after) == rows_of(refresh_sessions(raw, registry, f"{scratch}/once").drop("refresh_status"))


def test_marts_since_read_only_later_shards(spark, base, scratch):
    totals = {r.mart: (r.row_count, r.control_total) for r in jobs.marts_since(spark, base, "2025-11-21").collect()}
    # u1's row of the day before is left out though its shard is read.
    assert totals["users"] == (2, 0.0) and totals["ads"][0] == 1 and totals["daily"] == (1, 2.0) and totals["technical"] == (0, 0.0)
    shards.write_shards(shards.landable_rows(Inputs(spark, base).raw), f"{scratch}/landed")
    since = Inputs(spark, base, landed=f"{scratch}/landed", since="2025-11-21").raw
    plan = since._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard_date" in plan
    assert since.count() == 2


def test_item_heatmaps_fill_the_grid(spark, base):
    cells = jobs.item_heatmaps(spark, base).collect()
    assert len(cells) == 4 * 1 * 2  # items, characters, questions
    assert {(c.column_position, c.column_name) for c in cells} == {(1, "T1-Q1"), (2, "T1-Q2")}
    # One of the three sessions that started question 1 opened the scroll, once.
    assert {(c.item, c.column_name, round(c.mean_ratio, 3)) for c in cells if c.mean_ratio} == {("scroll", "T1-Q1", 0.333)}


def test_json_text_holds_one_value(spark):
    # Broken and trailing text on purpose.
    country = {'{"country":"X"}': "X", '{"country":"X"} junk': None, '{"country":"X"},{"country":"Y"}': None, "": None, "{'country':'X'}": None}
    df = spark.createDataFrame([(t,) for t in country], "t string")
    decoded = df.select("t", files.decode_json_column(F.col("t"), RAW_EVENT["geo"].dataType).alias("v")).collect()
    assert {r.t: r.v.country for r in decoded} == country
    bag = spark.createDataFrame([('[{"key":"a","value":{"int_value":"5"}},{"key":"b","value":{"int_value":6}}]',)], "t string")
    (row,) = bag.select(files.decode_json_column(F.col("t"), RAW_EVENT["event_params"].dataType).alias("v")).collect()
    assert [e.value.int_value for e in row.v] == [5, 6]


def test_doubles_become_text_without_an_exponent(spark):
    values = {12345678.0: "12345678.0", 627.5: "627.5", 1.5e-7: "0.00000015", 1e7: "10000000.0"}
    df = spark.createDataFrame([(v, [("k", (None, None, None, v))]) for v in values], "v double, event_params array<struct<key string, value struct<string_value string, int_value bigint, float_value double, double_value double>>>")
    assert {r.v: r.t for r in df.select("v", param("k").alias("t")).collect()} == values


def test_further_struct_fields_become_columns(spark, scratch):
    raw = spark.createDataFrame(ROWS[:1], RAW_EVENT).withColumn("geo", F.col("geo").withField("metro", F.lit("M")))
    raw.write.parquet(f"{scratch}/raw_events.parquet")
    assert ev.flatten_structs(spark, scratch).first().geo__metro == "M"
