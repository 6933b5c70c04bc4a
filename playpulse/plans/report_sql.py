"""Reference SQL (DuckDB) of the KPI and report-dataset queries."""

from __future__ import annotations

from playpulse.plans.event_sql import ORDERED_TECHNICAL_EVENTS, TECHNICAL_EVENTS_SQL
from playpulse.plans.mart_sql import DAILY_ACTIVITY_BODY, QUESTION_RATIOS_SQL, SESSION_ROWS, USER_EVENTS
from playpulse.plans.sql_parts import EVENTS, ORDER_DESC, SESSIONS, USER_NOISE, p_text, ratio, rnd

RETENTION_BODY = """
ud AS (SELECT DISTINCT user_pseudo_id, d FROM ev WHERE user_pseudo_id IS NOT NULL),
fd AS (SELECT user_pseudo_id, min(d) AS d0 FROM ud GROUP BY user_pseudo_id),
off AS (SELECT ud.user_pseudo_id, ud.d - fd.d0 AS k FROM ud JOIN fd USING (user_pseudo_id)),
n AS (SELECT unnest([1, 7, 30]) AS n_days),
ret AS (
  SELECT CAST(n_days AS INTEGER) AS n_days, (SELECT count(*) FROM fd) AS total_users,
    (SELECT count(*) FROM off WHERE off.k = n.n_days) AS retained_users
  FROM n
)
"""

RETENTION_SQL = f"""
WITH ev AS ({EVENTS}), {RETENTION_BODY}
SELECT n_days, total_users, retained_users, {ratio('100 * retained_users', 'total_users', 2)} AS retention_pct FROM ret
"""

TOTALS = f"""
tot AS (
  SELECT min(d) AS d0, max(d) AS d1, count(DISTINCT user_pseudo_id) AS users, count(DISTINCT d) AS dates,
    count(*) FILTER (WHERE event_name = 'ad_rewarded') AS ads,
    count(*) FILTER (WHERE event_name = 'app_exception') AS exceptions,
    count(*) FILTER (WHERE event_name = 'ad_load_failed') AS load_failures,
    count(DISTINCT user_pseudo_id) FILTER (WHERE {p_text('tutorial_video')} = 'tutorial_video') AS tutorial_users
  FROM ev
),
s AS ({SESSIONS}),
st AS (
  SELECT count(*) FILTER (WHERE dur > 15000000) AS long_sessions,
    count(DISTINCT CAST(make_timestamp(first_us) AS DATE)) AS session_dates,
    avg(dur / 6e7) FILTER (WHERE dur > 15000000) AS mean_minutes
  FROM s
)
"""

KPI_VOLUME_SQL = f"""
WITH ev AS ({EVENTS}), {TOTALS}
SELECT strftime(d0, '%d.%m.%Y') AS from_date, strftime(d1, '%d.%m.%Y') AS to_date,
  CAST(coalesce(d1 - d0, 0) AS INTEGER) AS total_days, users AS total_users,
  {ratio('users', 'dates', 2)} AS users_per_day
FROM tot
"""

KPI_SESSIONS_SQL = f"""
WITH ev AS ({EVENTS}), {TOTALS}
SELECT long_sessions AS total_sessions, {ratio('long_sessions', 'session_dates', 2)} AS sessions_per_day,
  {ratio('long_sessions', 'users', 2)} AS sessions_per_user,
  coalesce({rnd('mean_minutes', 2)}, 0.0) AS average_session_duration_minutes
FROM tot, st
"""

KPI_ADS_SQL = f"""
WITH ev AS ({EVENTS}), {TOTALS}
SELECT ads AS total_ads_viewed, {ratio('ads', 'users', 2)} AS ads_per_user,
  {ratio('ads', 'users * dates', 2)} AS ads_per_user_per_day, {ratio('ads', 'long_sessions', 2)} AS ads_per_session
FROM tot, st
"""

KPI_STABILITY_SQL = f"""
WITH ev AS ({EVENTS}), {TOTALS}
SELECT exceptions AS app_exceptions, {ratio('exceptions', 'long_sessions', 2)} AS app_exceptions_per_session,
  {ratio('load_failures', 'long_sessions', 2)} AS ad_load_failures_per_session
FROM tot, st
"""

KPI_TUTORIAL_SQL = f"""
WITH ev AS ({EVENTS}), {TOTALS}
SELECT {ratio('100 * tutorial_users', 'users', 2)} AS tutorial_completion_pct FROM tot
"""

KPI_SUMMARY_SQL = f"""
WITH ev AS ({EVENTS}), {TOTALS}, {RETENTION_BODY},
r AS (
  SELECT max(total_users) AS ru,
    max(retained_users) FILTER (WHERE n_days = 1) AS r1,
    max(retained_users) FILTER (WHERE n_days = 7) AS r7,
    max(retained_users) FILTER (WHERE n_days = 30) AS r30
  FROM ret
)
SELECT strftime(d0, '%d.%m.%Y') AS from_date, strftime(d1, '%d.%m.%Y') AS to_date,
  CAST(coalesce(d1 - d0, 0) AS INTEGER) AS total_days, users AS total_users,
  {ratio('users', 'dates', 2)} AS users_per_day,
  long_sessions AS total_sessions, {ratio('long_sessions', 'session_dates', 2)} AS sessions_per_day,
  {ratio('long_sessions', 'users', 2)} AS sessions_per_user,
  coalesce({rnd('mean_minutes', 2)}, 0.0) AS average_session_duration_minutes,
  ads AS total_ads_viewed, {ratio('ads', 'users', 2)} AS ads_per_user,
  {ratio('ads', 'users * dates', 2)} AS ads_per_user_per_day, {ratio('ads', 'long_sessions', 2)} AS ads_per_session,
  {ratio('100 * r1', 'ru', 2)} AS retention_1d_pct, {ratio('100 * r7', 'ru', 2)} AS retention_7d_pct,
  {ratio('100 * r30', 'ru', 2)} AS retention_30d_pct,
  exceptions AS app_exceptions, {ratio('exceptions', 'long_sessions', 2)} AS app_exceptions_per_session,
  {ratio('load_failures', 'long_sessions', 2)} AS ad_load_failures_per_session,
  {ratio('100 * tutorial_users', 'users', 2)} AS tutorial_completion_pct
FROM tot, st, r
"""


def _matrix(measure: str) -> str:
    return (
        f"WITH qr AS ({QUESTION_RATIOS_SQL}) "
        "SELECT character_name, current_tier, current_question_index, "
        f"sum(CAST(round_even({measure} * 1000, 0) AS BIGINT)) / count({measure}) / 1000.0 AS {measure} "
        "FROM qr GROUP BY ALL"
    )


WRONG_ANSWER_MATRIX_SQL = _matrix("wrong_answer_ratio")
ADS_MATRIX_SQL = _matrix("ads_watch_ratio")

ITEM_MATRIX_SQL = f"""
WITH qr AS ({QUESTION_RATIOS_SQL}),
l AS (
  SELECT 'alicin' AS item, character_name, current_tier, current_question_index, alicin_use_ratio AS r FROM qr
  UNION ALL SELECT 'coffee', character_name, current_tier, current_question_index, coffee_use_ratio FROM qr
  UNION ALL SELECT 'cauldron', character_name, current_tier, current_question_index, cauldron_use_ratio FROM qr
  UNION ALL SELECT 'scroll', character_name, current_tier, current_question_index, scroll_use_ratio FROM qr
)
SELECT item, character_name, current_tier, current_question_index,
  sum(CAST(round_even(r * 1000, 0) AS BIGINT)) / count(r) / 1000.0 AS mean_ratio
FROM l GROUP BY ALL
"""

DAILY_SERIES_SQL = f"""
WITH ev AS ({EVENTS}), da AS ({DAILY_ACTIVITY_BODY})
SELECT event_date, 'users' AS series, unique_users AS value FROM da
UNION ALL SELECT event_date, 'sessions', unique_sessions FROM da
UNION ALL SELECT event_date, 'ads', ads_watched FROM da
UNION ALL SELECT event_date, 'new_users', new_users FROM da
"""

SESSION_DURATION_HISTOGRAM_SQL = f"""
WITH ev AS ({EVENTS}), s AS ({SESSIONS})
SELECT CAST(floor(dur / 6e7 / 1.0) * 1.0 AS DOUBLE) AS bin_start, count(*) AS sessions
FROM s WHERE dur > 15000000 GROUP BY 1
"""

CHURN_LAST_EVENTS_SQL = f"""
WITH {USER_EVENTS},
le AS (
  SELECT user_pseudo_id,
    first(d ORDER BY {ORDER_DESC}) FILTER (WHERE event_name NOT IN ({USER_NOISE})) AS last_d,
    first(ev_label ORDER BY {ORDER_DESC}) FILTER (WHERE event_name NOT IN ({USER_NOISE})) AS last_event_name
  FROM u GROUP BY user_pseudo_id
)
SELECT last_event_name, count(*) AS users FROM le
WHERE last_event_name IS NOT NULL AND DATE '2026-04-13' - last_d > 7 GROUP BY last_event_name
"""

SESSION_EXIT_EVENTS_SQL = f"""
WITH {SESSION_ROWS}
SELECT last_event_name, count(*) AS sessions FROM ls GROUP BY last_event_name
"""

MOST_ACTIVE_USERS_SQL = f"""
WITH ev AS ({EVENTS}), s AS ({SESSIONS}),
pu AS (
  SELECT user_pseudo_id, {rnd('sum(dur) / 1e6', 2)} AS total_session_seconds
  FROM s WHERE dur > 10000000 GROUP BY user_pseudo_id
)
SELECT CAST(row_number() OVER (ORDER BY total_session_seconds DESC, user_pseudo_id) AS INTEGER) AS rank,
  user_pseudo_id, total_session_seconds
FROM pu ORDER BY rank LIMIT 100
"""

NEWEST_USERS_SQL = f"""
WITH ev AS ({EVENTS}),
f AS (SELECT user_pseudo_id, min(d) AS first_event_date FROM ev WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id)
SELECT CAST(row_number() OVER (ORDER BY first_event_date DESC, user_pseudo_id) AS INTEGER) AS rank,
  user_pseudo_id, first_event_date
FROM f ORDER BY rank LIMIT 100
"""

LATEST_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "o1", "o2", "o3", "o4", "user_pseudo_id", "ga_session_id", "app_info__version", "device__mobile_marketing_name",
        "device__operating_system_version", "prev_event_name", "prev_event_menu", "ad_network", "ad_instance", "ad_id",
        "ad_error_code", "event_server_delay_seconds",
    )
)
LATEST_TECHNICAL_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {LATEST_ORDER}) AS INTEGER) AS rank, * EXCLUDE (o1, o2, o3, o4)
FROM ({ORDERED_TECHNICAL_EVENTS}) ORDER BY rank LIMIT 100
"""

CONFORM_TECHNICAL_EXPORT_SQL = f"""
WITH t AS ({TECHNICAL_EVENTS_SQL})
SELECT *, CAST(NULL AS VARCHAR) AS legacy_build_tag FROM t
"""
