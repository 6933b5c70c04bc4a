"""Plan shapes that keep the jobs scalable: no Python UDFs, pushed filters, pruned scans, few exchanges."""

import os

from builders import event_row, write_tables
from playpulse.functions.params import typed_columns_from_bags
from playpulse.operators import enrich
from playpulse.plans import event_queries as ev
from playpulse.plans import mart_queries as mq
from playpulse.plans import report_queries as rq
from playpulse.plans.context import Inputs
from reference import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark):
    base = data_dir("sf0.001")
    for fn in (mq.sessions_mart, mq.users_mart, mq.question_ratios, rq.kpi_summary, ev.technical_events):
        text = plan(fn(spark, base))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filter_since_reaches_the_scan(spark):
    text = plan(ev.filter_since(spark, data_dir("sf0.001")))
    assert "PushedFilters" in text and "event_timestamp" in text.split("PushedFilters")[1].split("]")[0]


def test_scan_reads_only_needed_columns(spark):
    text = plan(mq.session_duration(spark, data_dir("sf0.001")))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "device" not in schema and "geo" not in schema and "user_properties" not in schema


def test_session_marts_shuffle_rows_once(spark):
    """Rows are shuffled once, to (user, session, bucket); the other exchanges carry
    per-bucket or per-session partial aggregates, and no window runs per user."""
    text = plan(mq.sessions_mart(spark, data_dir("sf0.001")))
    exchanges = [line for line in text.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) <= 5
    assert sum("__bucket" in e for e in exchanges) == 2
    assert not any(e.split("hashpartitioning(")[1].startswith("user_pseudo_id#") and "," not in e.split("hashpartitioning(")[1].split(")")[0].rsplit(",", 1)[0] for e in exchanges)


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.001")
    from playpulse.operators import sessions

    i = Inputs(spark, base)
    one = sessions.sessions_mart(i.events.coalesce(1), i.vocab, i.config)
    many = sessions.sessions_mart(i.events.repartition(13), i.vocab, i.config)
    cols = [c for c in one.columns if c != "character_list"]
    assert one.select(*cols).exceptAll(many.select(*cols)).count() == 0
    assert os.path.isdir(base)


def test_kpi_summary_reads_its_input_once(spark):
    text = plan(rq.kpi_summary(spark, data_dir("sf0.001")))
    assert text.count("FileScan parquet") == 1
    assert "Expand" in text


def test_user_profile_takes_each_event_once(spark):
    """Distinct counts beside other measures would repeat every event, and sort the repeats."""
    assert "Expand" not in plan(mq.user_profile(spark, data_dir("sf0.001")))


def test_parameters_are_found_without_sorting_each_row(spark):
    """The event table looks up dozens of parameters in each row; each row's bag was sorted for that."""
    bag = Inputs(spark, data_dir("sf0.001")).raw.select("event_params")
    text = plan(typed_columns_from_bags(bag, [("event_params", "gold", "double", "gold")]))
    assert "array_position" in text
    assert "sort_array" not in text and "map_from_entries" not in text


def test_ads_mart_orders_only_ads_and_progress(spark, scratch, monkeypatch):
    """Events that are no ads and tell no progress were shuffled and sorted with the others."""
    # Made-up events of one session.
    names = [("question_started", {"character_name": "t", "current_tier": 1, "current_qi": 3}), ("ad_rewarded", {}), *[("screen_view", {})] * 5]
    rows = [event_row(n, "u", 1, f"2025-11-20 10:00:0{n}", name, params) for n, (name, params) in enumerate(names)]
    i, ordered, fill = Inputs(spark, write_tables(spark, f"{scratch}/in", rows)), [], enrich.with_filled_progress
    monkeypatch.setattr(enrich, "with_filled_progress", lambda df: ordered.append(df) or fill(df))
    ads = enrich.ads_mart(i.events, i.vocab, i.config).collect()
    assert [(a.event_name, a.character_name, a.current_tier) for a in ads] == [("Ad Rewarded", "T", 1)]
    assert ordered[0].count() == 2
