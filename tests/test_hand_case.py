"""A small hand-worked export: three players, four sessions, eighteen events.

The players, sessions and values are made up for the test. Expected values were worked
out by hand from the definitions each query documents.
"""

import datetime as dt

import pytest

from builders import event_row, write_tables
from playpulse.plans import event_queries as ev
from playpulse.plans import mart_queries as mq
from playpulse.plans import report_queries as rq

U1, U2, U3 = +10800, -18000, None

ROWS = [
    event_row(1, "u1", 100, "2025-11-20 20:00:00", "session_start", offset=U1),
    event_row(2, "u1", 100, "2025-11-20 20:00:01", "start_currencies", {"gold": 500.0}, offset=U1),
    event_row(3, "u1", 100, "2025-11-20 20:00:10", "question_started",
              {"character_name": "t", "current_tier": 1, "current_qi": 12}, offset=U1),
    event_row(4, "u1", 100, "2025-11-20 20:00:20", "menu_opened", {"menu_name": "scroll_menu"}, offset=U1),
    event_row(5, "u1", 100, "2025-11-20 20:00:25", "ad_load_failed", {"ad_error_code": 627}, offset=U1),
    event_row(6, "u1", 100, "2025-11-20 20:00:30", "ad_rewarded", {"ad_network": "admob"}, offset=U1),
    event_row(7, "u1", 100, "2025-11-20 20:00:40", "question_completed", {"answered_wrong": 2}, offset=U1),
    event_row(8, "u1", 100, "2025-11-20 20:00:50", "question_started",
              {"character_name": "mi", "current_tier": 2, "current_qi": 10}, offset=U1),
    event_row(9, "u1", 100, "2025-11-20 20:01:00", "spend_virtual_currency",
              {"currency_name": "gold", "spent_amount": 2100.0, "spent_to": "erjohndoll", "where_its_spent": "shop"}, offset=U1),
    event_row(10, "u1", 100, "2025-11-20 20:01:10", "question_completed", {"answered_wrong": 0}, offset=U1),
    event_row(11, "u1", 100, "2025-11-20 20:11:40", "earn_virtual_currency",
              {"currency_name": "gold", "earned_amount": 1700.0}, offset=U1),
    event_row(12, "u1", 100, "2025-11-20 21:23:20", "app_remove", offset=U1),
    event_row(13, "u1", 200, "2025-11-21 09:00:00", "session_start", offset=U1, source_table="events_20251121"),
    event_row(14, "u1", 200, "2025-11-21 09:00:15", "screen_view", offset=U1, source_table="events_20251121"),
    event_row(15, "u2", 100, "2025-11-20 20:00:00", "session_start", offset=U2, platform="IOS"),
    event_row(16, "u2", 100, "2025-11-20 20:00:30", "spend_virtual_currency",
              {"currency_name": "gold", "spent_amount": 50.0, "spent_to": "cauldron_item", "where_its_spent": "board"},
              offset=U2, platform="IOS"),
    event_row(17, "u3", None, "2025-11-20 08:00:00", "first_open", offset=U3),
    event_row(18, "u3", 300, "2025-11-27 10:00:00", "question_started",
              {"character_name": "mi", "current_tier": 5, "current_qi": 1}, offset=U3, source_table="events_20251127"),
    # Odd rows: an intraday copy of a daily row (ignored), a row without a user, and a NULL device.
    event_row(19, "u1", 100, "2025-11-20 20:00:00", "session_start", offset=U1, source_table="events_intraday_20251120"),
    event_row(20, None, None, "2025-11-20 12:00:00", "screen_view", device=False),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")), ROWS)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_session_durations(spark, base):
    d = by_key(mq.session_duration(spark, base), "user_pseudo_id", "ga_session_id")
    assert d[("u1", 100)]["session_duration_seconds"] == 700.0
    span = d[("u1", 100)]["session_end_time"] - d[("u1", 100)]["session_start_time"]
    assert span == dt.timedelta(seconds=5000)
    assert d[("u1", 200)]["session_duration_seconds"] == 15.0
    assert d[("u2", 100)]["session_duration_seconds"] == 30.0
    assert d[("u3", 300)]["session_duration_seconds"] is None


def test_dayparts_follow_local_hour(spark, base):
    rows = {r["event_bundle_sequence_id"]: r for r in ev.local_time_features(spark, base).collect()}
    assert rows[1]["ts_daytime_named"] == "Gece"
    assert rows[15]["ts_daytime_named"] == "Öğleden Sonra"
    assert rows[17]["ts_daytime_named"] == "Sabah"
    assert rows[20]["local_hour"] == 12


def test_question_positions(spark, base):
    rows = {r["event_bundle_sequence_id"]: r for r in ev.question_position(spark, base).collect()}
    for n in (3, 4, 5, 6, 7):
        assert (rows[n]["question_index"], rows[n]["cumulative_question_index"], rows[n]["question_address"]) == (1, 1, "T - T: 1 - Q: 1")
    for n in (8, 9, 10, 11, 12):
        assert (rows[n]["question_index"], rows[n]["cumulative_question_index"], rows[n]["question_address"]) == (3, 19, "Mi - T: 2 - Q: 3")
    assert rows[18]["question_index"] is None
    invalid = ev.invalid_progress(spark, base).collect()
    assert [r["event_bundle_sequence_id"] for r in invalid] == [18]


def test_spend_rules(spark, base):
    rows = {r["event_bundle_sequence_id"]: r for r in ev.spend_category(spark, base).collect()}
    assert (rows[9]["spend_category"], rows[9]["doll_name"]) == ("Doll", "erjohn")
    assert (rows[16]["spend_category"], rows[16]["board_item"]) == ("Board Item", "cauldron_item")


def test_sessions_mart(spark, base):
    m = by_key(mq.sessions_mart(spark, base), "user_pseudo_id", "ga_session_id")
    assert set(m) == {("u1", 100), ("u2", 100)}
    s = m[("u1", 100)]
    assert s["character_list"] == ["T", "Mi"]
    assert s["average_tier"] == 1.5
    assert s["average_wrong_answers"] == 1.0
    assert s["Ads_Watched_Count"] == 1
    assert s["last_event_name"] == "Question Completed"
    assert (s["gold_starting"], s["gold_gained"], s["gold_spent"], s["gold_delta"], s["is_depted_for_doll"]) == (500.0, 1700.0, 2100.0, -400.0, 0)
    assert m[("u2", 100)]["Cauldron_Used"] == 0


def test_user_playtime(spark, base):
    p = by_key(mq.user_playtime(spark, base), "user_pseudo_id")
    assert p[("u1",)]["total_playtime_minutes"] == 11.92
    assert p[("u2",)]["total_playtime_minutes"] == 0.5
    assert p[("u3",)]["total_playtime_minutes"] == 0.0


def test_question_ratios(spark, base):
    q = by_key(mq.question_ratios(spark, base), "character_name")
    assert set(q) == {("T",), ("Mi",)}
    t = q[("T",)]
    assert (t["wrong_answer_ratio"], t["ads_watch_ratio"], t["scroll_use_ratio"]) == (2.0, 1.0, 1.0)
    mi = q[("Mi",)]
    assert (mi["wrong_answer_ratio"], mi["ads_watch_ratio"], mi["scroll_use_ratio"]) == (0.0, 0.0, 0.0)


def test_technical_previous_event(spark, base):
    rows = ev.technical_events(spark, base).collect()
    assert len(rows) == 1
    assert (rows[0]["prev_event_name"], rows[0]["prev_event_menu"], rows[0]["ad_error_code"]) == ("Menu Opened", "Scroll Menu", "627")


def test_daily_activity(spark, base):
    d = by_key(mq.daily_activity(spark, base), "event_date")[(dt.date(2025, 11, 20),)]
    assert (d["unique_users"], d["new_users"], d["unique_sessions"], d["uninstall_count"]) == (3, 1, 2, 1)
    assert (d["ads_watched"], d["questions_started"], d["questions_completed"]) == (1, 2, 2)
    assert (d["android_users"], d["ios_users"]) == (2, 1)


def test_most_active_and_kpis(spark, base):
    top = [(r["rank"], r["user_pseudo_id"], r["total_session_seconds"]) for r in rq.most_active_users(spark, base).collect()]
    assert top == [(1, "u1", 715.0), (2, "u2", 30.0)]
    ret = by_key(rq.retention(spark, base), "n_days")
    assert (ret[(1,)]["retention_pct"], ret[(7,)]["retention_pct"], ret[(30,)]["retention_pct"]) == (33.33, 33.33, 0.0)
    k = rq.kpi_summary(spark, base).collect()[0]
    assert (k["total_days"], k["users_per_day"], k["total_sessions"], k["average_session_duration_minutes"]) == (7, 1.0, 2, 6.08)


def test_inferred_sessions_split_on_gaps(spark, tmp_path_factory):
    # Made-up rows of one user without exported session ids: gaps of 30 min (no split) and 31 min (split).
    rows = [
        event_row(1, "u9", None, "2025-11-20 10:00:00", "screen_view"),
        event_row(2, "u9", None, "2025-11-20 10:30:00", "screen_view"),
        event_row(3, "u9", None, "2025-11-20 11:01:00", "screen_view"),
        event_row(4, "u9", None, "2025-11-20 23:59:00", "screen_view"),
        event_row(5, "u9", None, "2025-11-21 00:20:00", "screen_view", source_table="events_20251121"),
        event_row(6, "u9", 555, "2025-11-21 00:21:00", "screen_view", source_table="events_20251121"),
    ]
    base = write_tables(spark, str(tmp_path_factory.mktemp("gaps")), rows)
    got = {r["event_bundle_sequence_id"]: (r["inferred_session_id"], r["is_inferred"]) for r in ev.inferred_sessions(spark, base).collect()}
    first = 1763632800  # 2025-11-20 10:00:00 UTC in epoch seconds
    assert got[1] == got[2] == (first, True)
    assert got[3] == (first + 3660, True)
    assert got[4] == got[5] == (1763683140, True)
    assert got[6] == (555, False)
