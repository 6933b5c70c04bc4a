"""Reference SQL (DuckDB) of the session, user, question and daily queries."""

from __future__ import annotations

from playpulse.plans.event_sql import CONSUMABLE, FILLED, QINDEX, SPEND_RULES
from playpulse.plans.sql_parts import (
    EVENTS,
    ORDER,
    ORDER_DESC,
    SESSION_NOISE,
    SESSIONS,
    USER_NOISE,
    known_label,
    label,
    p_bigint,
    p_double,
    p_text,
    rnd,
    ts,
)

LONG = "dur > 15000000"

# Session rows with filled progress, labels, amounts and spend rules.
SESSION_ROWS = f"""
ev AS ({EVENTS}),
f AS ({FILLED}),
sp AS (
  SELECT *,
    {label('ff_character_name', 'character_name')} AS ff_label,
    {label(f"({p_text('mini_game_ri')})", 'mini_game_ri')} AS wheel,
    {label(f"({p_text('currency_name')})", 'currency_name')} AS currency,
    {known_label(f"({p_text('spent_to')})", 'spent_to')} AS spent_label,
    {p_text('spent_to')} AS s, {p_text('where_its_spent')} AS w,
    {p_bigint('answered_wrong')} AS aw,
    {p_double('gold')} AS gold, {p_double('earned_amount')} AS earned, {p_double('spent_amount')} AS spent,
    {label('event_name', 'event_name')} AS ev_label
  FROM f WHERE insess
),
r AS ({SPEND_RULES}),
rc AS (
  SELECT *, CASE WHEN spend_category = 'Consumable Item' AND event_name = 'spend_virtual_currency'
                 THEN regexp_extract(s, '{CONSUMABLE}', 1) END AS consumable,
    event_name = 'spend_virtual_currency' AND coalesce(w NOT IN ('board', 'board_item'), true) AS energy_spend
  FROM r
),
s AS ({SESSIONS}),
lastev AS (
  SELECT user_pseudo_id, sid, ev_label AS last_event_name, {ts()} AS last_event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, sid ORDER BY
      CASE WHEN event_name IN ({SESSION_NOISE}) THEN 0 ELSE 1 END DESC, {ORDER_DESC}) AS rn
    FROM sp) WHERE rn = 1
),
m AS (
  SELECT user_pseudo_id, sid,
    count_if(event_name = 'question_started') AS nqs,
    count(DISTINCT ff_label) FILTER (WHERE event_name = 'question_started') AS nchar,
    list(ff_label ORDER BY {ORDER}) FILTER (WHERE event_name = 'question_started' AND ff_label IS NOT NULL) AS chars,
    avg(ff_current_tier) FILTER (WHERE event_name = 'question_started') AS avg_tier,
    avg(coalesce(aw, 0)) FILTER (WHERE event_name = 'question_completed') AS avg_wrong,
    count_if(coalesce(wheel = 'Daily Spin', false)) AS imp, count_if(coalesce(wheel = 'spin_skipped', false)) AS skips,
    count_if(event_name = 'ad_rewarded') AS ads,
    coalesce(sum(gold) FILTER (WHERE event_name = 'start_currencies'), 0) AS gold_starting,
    coalesce(sum(earned) FILTER (WHERE event_name = 'earn_virtual_currency' AND currency = 'Gold'), 0) AS gold_gained,
    coalesce(sum(spent) FILTER (WHERE event_name = 'spend_virtual_currency' AND currency = 'Gold'), 0) AS gold_spent,
    coalesce(sum(earned) FILTER (WHERE event_name = 'earn_virtual_currency' AND currency = 'Energy'), 0) AS energy_gained,
    coalesce(sum(spent) FILTER (WHERE event_name = 'spend_virtual_currency' AND currency = 'Energy'), 0) AS energy_spent,
    count_if(coalesce(consumable = 'potion', false)) AS potions,
    count_if(coalesce(consumable IN ('incense', 'ıncense'), false)) AS incenses,
    count_if(coalesce(consumable = 'amulet', false)) AS amulets,
    count_if(coalesce(energy_spend AND spent_label = 'AliCin', false)) AS alicin,
    count_if(coalesce(energy_spend AND spent_label = 'Cauldron', false)) AS cauldron,
    count_if(coalesce(energy_spend AND spent_label = 'Coffee', false)) AS coffee
  FROM rc GROUP BY user_pseudo_id, sid
),
ls AS (SELECT * FROM s JOIN m USING (user_pseudo_id, sid) JOIN lastev USING (user_pseudo_id, sid) WHERE {LONG})
"""

SESSION_DURATION_SQL = f"""
WITH ev AS ({EVENTS}), s AS ({SESSIONS})
SELECT user_pseudo_id, sid AS ga_session_id,
  {rnd('dur / 1e6', 3)} AS session_duration_seconds,
  {rnd('dur / 6e7', 2)} AS session_duration_minutes,
  {rnd('dur / 3.6e9', 3)} AS session_duration_hours,
  {ts('first_us')} AS session_start_time, {ts('last_us')} AS session_end_time
FROM s
"""

SESSION_BASE_SQL = f"""
WITH ev AS ({EVENTS}), s AS ({SESSIONS})
SELECT user_pseudo_id, sid AS ga_session_id, {rnd('dur / 1e6', 2)} AS session_duration_seconds,
  dur >= 600000000 AS passed_10_min, {ts('first_us')} AS session_start_time
FROM s WHERE {LONG}
"""


def _session_sql(select: str) -> str:
    return f"WITH {SESSION_ROWS} SELECT user_pseudo_id, sid AS ga_session_id, {select} FROM ls"


SESSION_QUESTIONS_SQL = _session_sql(
    "CASE WHEN nqs > 0 THEN nchar END AS customer_character_count, "
    "CASE WHEN nqs > 0 THEN coalesce(chars, []) END AS character_list, "
    "coalesce(avg_tier, 0.0) AS average_tier, "
    "CASE WHEN nqs > 0 THEN nchar // 3 END AS bought_new_customer"
)
SESSION_WRONG_ANSWERS_SQL = _session_sql("coalesce(avg_wrong, 0.0) AS average_wrong_answers")
SESSION_WHEEL_SQL = _session_sql("imp AS Wheel_Impression, skips AS Wheel_Skips, imp - skips AS Wheel_Spins")
SESSION_ADS_SQL = _session_sql("ads AS Ads_Watched_Count")
GOLD_LEDGER_SQL = _session_sql(
    "gold_starting, gold_gained, gold_spent, gold_gained - gold_spent AS gold_delta, "
    "CASE WHEN gold_spent > gold_starting + gold_gained AND gold_spent >= 2000 THEN 1 ELSE 0 END AS is_depted_for_doll"
)
ENERGY_LEDGER_SQL = _session_sql("energy_gained, energy_spent, energy_gained - energy_spent AS energy_delta")
SESSION_CONSUMABLES_SQL = _session_sql("potions AS Potions_Bought, incenses AS Incenses_Bought, amulets AS Amulets_Bought")
SESSION_ENERGY_ITEMS_SQL = _session_sql("alicin AS AliCin_Used, cauldron AS Cauldron_Used, coffee AS Coffee_Used")
SESSION_LAST_EVENT_SQL = _session_sql("last_event_name, last_event_time")
SESSION_OVERVIEW_SQL = _session_sql(
    f"{rnd('dur / 1e6', 2)} AS session_duration_seconds, {ts('first_us')} AS session_start_time, "
    "last_event_name, last_event_time"
)

USER_EVENTS = f"""
ev AS ({EVENTS}),
u AS (
  SELECT *, {label(f"({p_text('character_name')})", 'character_name')} AS char_label,
    {label(f"({p_text('mini_game_ri')})", 'mini_game_ri')} AS wheel,
    {label('event_name', 'event_name')} AS ev_label
  FROM ev WHERE user_pseudo_id IS NOT NULL
)
"""


def _first(expr: str) -> str:
    return f"first({expr} ORDER BY {ORDER}) FILTER (WHERE {expr} IS NOT NULL)"


def _last(expr: str) -> str:
    return f"first({expr} ORDER BY {ORDER_DESC}) FILTER (WHERE {expr} IS NOT NULL)"


USER_PROFILE_SQL = f"""
WITH {USER_EVENTS}
SELECT user_pseudo_id, min(d) AS first_event_date, count(DISTINCT sid) AS total_sessions,
  count(DISTINCT char_label) AS total_characters_opened,
  {_first('geo.country')} AS country, {_first('app_info.install_source')} AS install_source,
  {_first('device.operating_system')} AS operating_system,
  {_first('device.operating_system_version')} AS operating_system_version,
  {_first('device.is_limited_ad_tracking')} AS is_limited_ad_tracking,
  {_first('device.language')} AS device_language,
  {_last('app_info.version')} AS version, {_first('app_info.version')} AS start_version
FROM u GROUP BY user_pseudo_id
"""

PLAYTIME = f"""
s AS ({SESSIONS}),
pt AS (SELECT user_pseudo_id, sum(dur) AS playtime FROM s GROUP BY user_pseudo_id)
"""

USER_PLAYTIME_SQL = f"""
WITH {USER_EVENTS}, {PLAYTIME}
SELECT user_pseudo_id, {rnd('coalesce(playtime, 0) / 6e7', 2)} AS total_playtime_minutes,
  CASE WHEN coalesce(playtime, 0) >= 600000000 THEN 1 ELSE 0 END AS passed_10_min
FROM (SELECT DISTINCT user_pseudo_id FROM u) LEFT JOIN pt USING (user_pseudo_id)
"""

USER_EVENT_COUNTS_SQL = f"""
WITH {USER_EVENTS}
SELECT user_pseudo_id,
  count_if(event_name = 'ad_rewarded') AS total_ads_watched,
  count_if(event_name = 'question_completed') AS total_questions_answered,
  count_if(event_name = 'game_ended') AS game_ended,
  count_if(event_name = 'app_remove') AS app_removed,
  CAST(coalesce(bool_or({p_text('tutorial_video')} = 'tutorial_video'), false) AS INTEGER) AS tutorial_completed,
  count_if(event_name = 'session_start') > 1 AS second_session,
  count_if(coalesce(wheel = 'Daily Spin', false)) AS Wheel_Impression,
  count_if(coalesce(wheel = 'spin_skipped', false)) AS Wheel_Skips,
  count_if(coalesce(wheel = 'Daily Spin', false)) - count_if(coalesce(wheel = 'spin_skipped', false)) AS Wheel_Spins
FROM u GROUP BY user_pseudo_id
"""

USER_LAST_EVENT_SQL = f"""
WITH {USER_EVENTS}
SELECT user_pseudo_id,
  first(d ORDER BY {ORDER_DESC}) FILTER (WHERE event_name NOT IN ({USER_NOISE})) AS last_event_date,
  first(ev_label ORDER BY {ORDER_DESC}) FILTER (WHERE event_name NOT IN ({USER_NOISE})) AS last_event_name
FROM u GROUP BY user_pseudo_id
"""

FLAGS = ("pp_accepted", "video_start", "video_finished", "entered", "shown", "opened", "return", "closed", "drag")

USER_CONVERSION_FLAGS_SQL = (
    f"WITH {USER_EVENTS} SELECT user_pseudo_id, "
    + ", ".join(
        f"CAST(coalesce(bool_or(lower({p_text(k)}) IN ('true', '1', 'yes', 'y')), false) AS INTEGER) AS \"{k}\""
        for k in FLAGS
    )
    + " FROM u GROUP BY user_pseudo_id"
)

USER_VIDEO_FLAGS_SQL = f"""
WITH {USER_EVENTS}
SELECT user_pseudo_id,
  count_if(event_name = 'video_watched' AND {p_text('tutorial_video')} = 'tutorial_video') AS tutorial_views,
  CASE WHEN count_if(event_name = 'video_watched' AND {p_text('tutorial_video')} = 'tutorial_video') >= 1 THEN 1 ELSE 0 END AS tutorial_completed,
  CAST(coalesce(bool_or({p_text('wecolme_video')} = 'wecolme_video'), false) AS INTEGER) AS wecolme_video_played
FROM u GROUP BY user_pseudo_id
"""

USER_MILESTONES_SQL = f"""
WITH {USER_EVENTS}, {PLAYTIME},
a AS (
  SELECT user_pseudo_id, count_if(event_name = 'question_completed') AS qc,
    count(DISTINCT char_label) AS nchar, count(DISTINCT sid) AS nsess, min(d) AS d0, max(d) AS d1
  FROM u GROUP BY user_pseudo_id
)
SELECT user_pseudo_id,
  CAST(qc >= 1 AS INTEGER) AS answered_first_question, CAST(qc >= 2 AS INTEGER) AS answered_second_question,
  CAST(qc >= 3 AS INTEGER) AS answered_third_question, CAST(qc >= 10 AS INTEGER) AS answered_ten_questions,
  CAST(nchar >= 2 AS INTEGER) AS saw_mi, CAST(nsess >= 2 AS INTEGER) AS second_session_started,
  CAST(d1 > d0 AS INTEGER) AS second_day_active,
  CAST(coalesce(playtime, 0) >= 600000000 AS INTEGER) AS passed_10_min
FROM a LEFT JOIN pt USING (user_pseudo_id)
"""

USER_LIFECYCLE_SQL = f"""
WITH {USER_EVENTS},
a AS (
  SELECT user_pseudo_id, min(event_timestamp) AS f_us, max(event_timestamp) AS l_us, min(d) AS d0, max(d) AS d1,
    count(DISTINCT sid) AS total_sessions, count(*) AS total_events, count(DISTINCT d) AS active_days
  FROM u GROUP BY user_pseudo_id
)
SELECT user_pseudo_id, {ts('f_us')} AS first_seen, {ts('l_us')} AS last_seen, total_sessions, total_events,
  CAST(d1 - d0 AS INTEGER) AS lifetime_days, CAST(DATE '2026-04-13' - d1 AS INTEGER) AS days_since_last_seen,
  DATE '2026-04-13' - d1 >= 14 AS is_churned, d1 - d0 >= 0 AS is_retained_1d, d1 - d0 >= 7 AS is_retained_7d,
  d1 - d0 >= 30 AS is_retained_30d, active_days, active_days >= 2 AS is_active_1d, active_days >= 7 AS is_active_7d,
  active_days >= 30 AS is_active_30d,
  l_us >= epoch_us(TIMESTAMP '2026-04-13 00:00:00') - 86400000000 AS is_active_yesterday,
  CASE WHEN DATE '2026-04-13' - d1 >= 14 THEN 'Bırakmış' WHEN DATE '2026-04-13' - d0 < 7 THEN 'Yeni'
       WHEN DATE '2026-04-13' - d1 < 7 THEN 'Aktif' ELSE 'dormant' END AS user_status
FROM a
"""

QUESTION_GROUPS = f"""
WITH {SESSION_ROWS},
qk AS (
  SELECT *, {QINDEX} AS qidx, {known_label(f"({p_text('menu_name')})", 'menu_name')} AS menu FROM rc
),
g AS (
  SELECT user_pseudo_id, sid AS ga_session_id, ff_label AS character_name, ff_current_tier AS current_tier,
    CAST(qidx AS BIGINT) AS current_question_index,
    count_if(event_name = 'question_started') AS question_started,
    count_if(coalesce(consumable = 'potion', false)) AS potions_bought,
    count_if(coalesce(consumable IN ('incense', 'ıncense'), false)) AS incense_bought,
    count_if(coalesce(consumable = 'amulet', false)) AS amulet_bought,
    count_if(coalesce(energy_spend AND spent_label = 'AliCin', false)) AS alicin_used,
    count_if(coalesce(energy_spend AND spent_label = 'Coffee', false)) AS coffee_used,
    count_if(coalesce(energy_spend AND spent_label = 'Cauldron', false)) AS cauldron_used,
    count_if(coalesce(event_name = 'menu_opened' AND menu = 'Scroll Menu', false)) AS scroll_opened,
    count_if(event_name = 'question_completed') AS answered_correct,
    CAST(coalesce(sum(coalesce(aw, 0)) FILTER (WHERE event_name = 'question_completed'), 0) AS BIGINT) AS answered_wrong,
    count_if(event_name = 'ad_rewarded') AS ads_watched
  FROM qk WHERE ff_label IS NOT NULL AND ff_current_tier IS NOT NULL AND qidx IS NOT NULL
  GROUP BY ALL
)
"""

QUESTION_COUNTS_SQL = QUESTION_GROUPS + "SELECT * FROM g"


def _per_start(col: str) -> str:
    return f"CASE WHEN question_started = 0 THEN 0.0 ELSE {rnd(f'{col} / question_started', 3)} END"


QUESTION_RATIOS_SQL = (
    QUESTION_GROUPS
    + "SELECT user_pseudo_id, ga_session_id, character_name, current_tier, current_question_index, question_started, "
    + f"{_per_start('answered_wrong')} AS wrong_answer_ratio, {_per_start('ads_watched')} AS ads_watch_ratio, "
    + f"{_per_start('alicin_used')} AS alicin_use_ratio, {_per_start('coffee_used')} AS coffee_use_ratio, "
    + f"{_per_start('cauldron_used')} AS cauldron_use_ratio, {_per_start('scroll_opened')} AS scroll_use_ratio FROM g"
)

WEEKDAYS = "['Pazartesi', 'Salı', 'Çarşamba', 'Perşembe', 'Cuma', 'Cumartesi', 'Pazar']"

DAILY_ACTIVITY_BODY = f"""
SELECT d AS event_date, {WEEKDAYS}[isodow(d)] AS weekday,
  count(DISTINCT user_pseudo_id) AS unique_users,
  count_if(event_name = 'first_open') AS new_users,
  count(DISTINCT user_pseudo_id) FILTER (WHERE platform = 'ANDROID') AS android_users,
  count(DISTINCT user_pseudo_id) FILTER (WHERE platform = 'IOS') AS ios_users,
  count_if(event_name = 'app_remove') AS uninstall_count,
  count(DISTINCT [user_pseudo_id, CAST(sid AS VARCHAR)]) FILTER (WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL) AS unique_sessions,
  count_if(event_name = 'ad_rewarded') AS ads_watched,
  count_if(event_name = 'question_started') AS questions_started,
  count_if(event_name = 'question_completed') AS questions_completed
FROM ev GROUP BY d
"""

DAILY_ACTIVITY_SQL = f"WITH ev AS ({EVENTS}) {DAILY_ACTIVITY_BODY}"

DAILY_AD_BREAKDOWN_SQL = f"""
WITH ev AS ({EVENTS}),
l AS (
  SELECT d, 'nwk' AS breakdown, {p_text('ad_network')} AS value FROM ev
  UNION ALL SELECT d, 'unt', {p_text('ad_unit_id')} FROM ev
  UNION ALL SELECT d, 'ins', {p_text('ad_instance')} FROM ev
)
SELECT d AS event_date, breakdown, value, count(*) AS events FROM l WHERE value IS NOT NULL GROUP BY ALL
"""

CUMULATIVE_USERS_SQL = f"""
WITH ev AS ({EVENTS}),
ud AS (SELECT DISTINCT user_pseudo_id, d FROM ev WHERE user_pseudo_id IS NOT NULL),
f AS (SELECT user_pseudo_id, min(d) AS d FROM ud GROUP BY user_pseudo_id),
daily AS (SELECT d, count(*) AS unique_users FROM ud GROUP BY d),
firsts AS (SELECT d, count(*) AS new_first_dates FROM f GROUP BY d)
SELECT d AS event_date, unique_users,
  CAST(sum(unique_users) OVER (ORDER BY d) AS BIGINT) AS cumulative_user_days,
  coalesce(new_first_dates, 0) AS new_first_dates,
  CAST(sum(coalesce(new_first_dates, 0)) OVER (ORDER BY d) AS BIGINT) AS cumulative_users
FROM daily LEFT JOIN firsts USING (d)
"""

QUESTIONS_MART_SQL = (
    QUESTION_GROUPS
    + "SELECT character_name || ' - T: ' || CAST(current_tier AS VARCHAR) || ' - Q: ' "
    + "|| CAST(current_question_index AS VARCHAR) AS question_address, "
    + "user_pseudo_id, ga_session_id, character_name, current_tier, current_question_index, question_started, "
    + "potions_bought, incense_bought, amulet_bought, alicin_used, coffee_used, cauldron_used, scroll_opened, "
    + "answered_correct, answered_wrong, ads_watched, "
    + f"{_per_start('answered_wrong')} AS wrong_answer_ratio, {_per_start('ads_watched')} AS ads_watch_ratio, "
    + f"{_per_start('alicin_used')} AS alicin_use_ratio, {_per_start('coffee_used')} AS coffee_use_ratio, "
    + f"{_per_start('cauldron_used')} AS cauldron_use_ratio, {_per_start('scroll_opened')} AS scroll_use_ratio FROM g"
)
