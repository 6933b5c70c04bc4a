"""What jobs store and shuffle of the events: each row once, and only the columns that a later step needs."""

import pytest
from builders import event_row, write_tables
from playpulse.operators import enrich, ordered
from playpulse.plans import event_queries as ev
from playpulse.plans import jobs
from playpulse.plans import mart_queries as mq
from playpulse.plans import report_queries as rq
from reference import data_dir


class Written(Exception):
    """Ends a job at the first table that it writes; holds its columns."""


def first_written(monkeypatch, module, writer: str, job, spark) -> list[str]:
    def stop(df, _):
        raise Written(df.columns)

    monkeypatch.setattr(module, writer, stop)
    with pytest.raises(Written) as found:
        job(spark, data_dir("sf0.001"))
    return found.value.args[0]


def test_enriched_events_are_shuffled_once(spark):
    """Finding inferred sessions shuffled the wide rows again when the sessions were too many to broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = ev.enrich_events(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The sessions are joined to the summary of the buckets; the last join, nearest to the root, is that of the rows.
    joins = [line for line in text.split("\n") if "SortMergeJoin" in line]
    assert len(joins) == 2 and "__bucket" in joins[0] and "__bucket" not in joins[1]


def test_inferred_sessions_of_the_enriched_events(spark, scratch):
    # Made-up events: a session, rows without one before and after a long gap, and a row without a user.
    times = [("u", 7, "10:00:00"), ("u", None, "10:10:00"), ("u", None, "10:35:00"), ("u", None, "12:00:00"), (None, None, "12:00:01"), ("v", None, "10:36:00")]
    rows = [event_row(n, user, session, f"2025-11-20 {at}", "screen_view") for n, (user, session, at) in enumerate(times)]
    found = ev.enrich_events(spark, write_tables(spark, f"{scratch}/in", rows)).orderBy("event_bundle_sequence_id").collect()
    ten = 1763632800  # 2025-11-20 10:00 UTC
    assert [r.inferred_session_id for r in found] == [7, ten + 600, ten + 600, ten + 7200, None, ten + 2160]
    assert [r.is_inferred for r in found] == [False, True, True, True, None, True]
    assert [r.session_start_time is None for r in found] == [False, True, True, True, True, True]


@pytest.mark.parametrize(
    ("job", "not_needed"),
    [
        (jobs.subject_views, {"event_time", "local_datetime", "event_label", "traffic_source__name", "user_id", "ad_placement"}),
        (jobs.event_table_export, {"event_time", "local_datetime", "event_label", "traffic_source__name", "user_id", "ad_placement"}),
        (jobs.complete_event_table, {"event_time", "local_datetime", "event_label", "traffic_source__name", "user_id"}),
        (jobs.bi_projection, {"event_time", "local_datetime", "event_label", "user_id", "privacy_info__ads_storage"}),
    ],
)
def test_ordered_rows_hold_only_what_is_needed(spark, monkeypatch, job, not_needed):
    """Columns that follow from a row alone, or that the job doesn't show, were stored and shuffled with it."""
    columns = first_written(monkeypatch, ordered, "stored", job, spark)
    assert "ga_session_id" in columns and not not_needed.intersection(columns)


@pytest.mark.parametrize("job", [jobs.build_marts, jobs.report_pages, jobs.marts_since, jobs.csv_mart_export])
def test_event_table_of_the_marts_holds_only_what_they_take(spark, monkeypatch, job):
    """Every parameter and field of the events was typed and written, though a third of them is in no mart or report."""
    columns = first_written(monkeypatch, jobs, "kept", job, spark)
    assert "ga_session_id" in columns
    assert not {"traffic_source", "privacy_info", "user_id", "engagement_time_msec", "firebase_event_origin"}.intersection(columns)


def test_event_table_of_the_marts_holds_the_fields_that_they_take(spark, monkeypatch, scratch):
    """The device, place and app of each event were written with all their fields."""
    found = {}
    monkeypatch.setattr(jobs, "kept", lambda df, path: found.update({path: df.schema}))
    jobs.materialise_events(jobs.Inputs(spark, data_dir("sf0.001")), scratch)
    assert found[scratch]["geo"].dataType.names == ["country"]
    assert "mobile_brand_name" not in found[scratch]["device"].dataType.names


def test_technical_events_of_a_written_table_are_not_written_again(spark, monkeypatch):
    def written_again(*_):
        raise AssertionError("the events were copied")

    inputs = jobs.Inputs(spark, data_dir("sf0.001"))
    expected = enrich.technical_events(inputs.events, inputs.vocab).count()
    monkeypatch.setattr(enrich, "stored", written_again)
    assert jobs.mart(inputs, "technical", inputs.events, written=True).count() == expected > 0


def test_kpi_summary_adds_events_up_before_it_repeats_rows(spark):
    """Each event was repeated for the totals of all events, of its user and of its session."""
    text = rq.kpi_summary(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in text.split("Expand", 1)[1]


def test_question_counts_order_only_events_that_matter(spark, monkeypatch, scratch):
    """All events of a session were ordered, though most neither tell the player's progress nor are counted."""
    # Made-up events: a question that begins with a menu, its start and an ad, and events that don't matter.
    names = ["session_start", "screen_view", "menu_opened", "question_started", "screen_view", "ad_rewarded", "user_engagement"]
    told = {"character_name": "t", "current_tier": 1, "current_qi": 2}
    rows = [event_row(n, "u", 7, f"2025-11-20 10:00:0{n}", name, told if n == 2 else None) for n, name in enumerate(names)]
    ordered_events, stored = [], ordered.stored

    def seen(df, purpose):
        ordered_events.extend(r.event_name for r in df.select("event_name").collect())
        return stored(df, purpose)

    monkeypatch.setattr(ordered, "stored", seen)
    (row,) = mq.question_counts(spark, write_tables(spark, f"{scratch}/in", rows)).collect()
    assert (row.character_name, row.question_started, row.ads_watched, row.answered_correct) == ("T", 1, 1, 0)
    assert sorted(ordered_events) == ["ad_rewarded", "menu_opened", "question_started"]
