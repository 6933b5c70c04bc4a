"""Reference SQL (DuckDB) of the per-event queries, over tables registered under their names."""

from __future__ import annotations

from playpulse.plans.sql_parts import (
    DAILY,
    EVENT_KEYS,
    EVENTS,
    ORDER,
    label,
    p_bigint,
    p_double,
    p_text,
    rnd,
    ts,
    utc_date,
)

# Registered event parameters by type, as the parameter registry declares them.
BIGINT_PARAMS = (
    "ga_session_id", "ga_session_number", "current_tier", "current_qi", "answered_wrong",
    "engagement_time_msec", "previous_first_open_count",
)
DOUBLE_PARAMS = ("spent_amount", "earned_amount", "gold", "time_spent")
STRING_PARAMS = (
    "character_name", "currency_name", "spent_to", "where_its_spent", "where_its_earned", "how_its_earned",
    "menu_name", "mini_game_ri", "mini_game_name", "ad_shown_where", "ad_id", "ad_unit_id", "ad_network",
    "ad_placement", "ad_reward_type", "ad_instance", "ad_error_code", "pp_accepted", "video_start",
    "video_finished", "entered", "shown", "opened", "return", "closed", "drag", "tutorial_video",
    "wecolme_video", "fatal", "firebase_error", "firebase_event_origin", "session_engaged",
)

EXTRACT_PARAMS_SQL = (
    f"SELECT {EVENT_KEYS}, "
    + ", ".join(
        [f'{p_bigint(k)} AS "event_params__{k}"' for k in BIGINT_PARAMS]
        + [f'{p_double(k)} AS "event_params__{k}"' for k in DOUBLE_PARAMS]
        + [f'{p_text(k)} AS "event_params__{k}"' for k in STRING_PARAMS]
    )
    + f" FROM raw_events WHERE {DAILY}"
)

STRUCT_FIELDS = {
    "device": (
        "category", "operating_system", "operating_system_version", "language", "is_limited_ad_tracking",
        "mobile_brand_name", "mobile_model_name", "mobile_marketing_name", "time_zone_offset_seconds",
    ),
    "geo": ("country", "continent", "city", "region"),
    "app_info": ("version", "install_source", "id"),
    "privacy_info": ("ads_storage", "analytics_storage", "uses_transient_token"),
    "traffic_source": ("name", "medium", "source"),
}


def _fields(struct: str) -> list[str]:
    return [f'{struct}."{f}" AS "{struct}__{f}"' for f in STRUCT_FIELDS[struct]]


FLATTEN_STRUCTS_SQL = (
    f"SELECT {EVENT_KEYS}, "
    + ", ".join(_fields("device") + _fields("geo") + _fields("app_info") + _fields("privacy_info") + _fields("traffic_source"))
    + f" FROM raw_events WHERE {DAILY}"
)

# Scalars and struct fields of a raw row, in schema order (the arrays are left out).
RAW_DISPLAY = ", ".join(
    [
        "event_date", "event_timestamp", "event_name", "event_previous_timestamp", "event_value_in_usd",
        "event_bundle_sequence_id", "event_server_timestamp_offset", "user_id", "user_pseudo_id",
    ]
    + _fields("privacy_info")
    + ["user_first_touch_timestamp"]
    + _fields("device")
    + _fields("geo")
    + _fields("app_info")
    + _fields("traffic_source")
    + ["stream_id", "platform", "is_active_user", "batch_event_index", "batch_page_id", "batch_ordering_id", "source_table"]
)

FILTER_SINCE_SQL = (
    f"SELECT {RAW_DISPLAY} FROM raw_events WHERE {DAILY} "
    "AND event_timestamp >= epoch_us(TIMESTAMP '2026-03-16 00:00:00')"
)

RECODED = ("currency_name", "spent_to", "mini_game_ri", "menu_name", "where_its_spent", "character_name")

RECODE_VALUES_SQL = (
    "SELECT event_timestamp, user_pseudo_id, event_bundle_sequence_id, batch_event_index, "
    f"{label('event_name', 'event_name')} AS event_name, "
    + ", ".join(f"{label(f'({p_text(k)})', k)} AS {k}" for k in RECODED)
    + f" FROM raw_events WHERE {DAILY}"
)

EVENT_TIME_COLUMNS_SQL = f"""
SELECT {EVENT_KEYS},
  {ts()} AS event_datetime,
  {utc_date()} AS event_date,
  strftime({ts()}, '%H:%M:%S.%f') AS event_time,
  {ts('event_previous_timestamp')} AS previous_datetime,
  {ts('user_first_touch_timestamp')} AS first_touch_datetime,
  (event_timestamp - event_previous_timestamp) / 1e6 AS time_delta_seconds,
  make_timestamp(CAST({p_double('first_open_time', 'user_properties')} * 1000 AS BIGINT)) AS first_open_datetime,
  device.time_zone_offset_seconds / 3600.0 AS time_zone_hours,
  {p_double('engagement_time_msec')} / 1000.0 AS engagement_seconds,
  event_server_timestamp_offset / 1e6 AS server_delay_seconds
FROM raw_events WHERE {DAILY}
"""

_LOCAL_US = "(event_timestamp + coalesce(device.time_zone_offset_seconds, 0) * 1000000)"
_HOUR = f"CAST(floor((({_LOCAL_US} % 86400000000) + 86400000000) % 86400000000 / 3600000000) AS INTEGER)"
WEEKDAYS = "['Pazartesi', 'Salı', 'Çarşamba', 'Perşembe', 'Cuma', 'Cumartesi', 'Pazar']"

LOCAL_TIME_FEATURES_SQL = f"""
SELECT {EVENT_KEYS},
  {WEEKDAYS}[isodow({utc_date()})] AS ts_weekday,
  CASE WHEN isodow({utc_date()}) >= 6 THEN 'Hafta Sonu' ELSE 'Hafta İçi' END AS ts_weekend,
  make_timestamp({_LOCAL_US}) AS local_datetime,
  {_HOUR} AS local_hour,
  CASE WHEN {_HOUR} BETWEEN 6 AND 10 THEN 'Sabah' WHEN {_HOUR} BETWEEN 11 AND 13 THEN 'Öğle'
       WHEN {_HOUR} BETWEEN 14 AND 16 THEN 'Öğleden Sonra' WHEN {_HOUR} BETWEEN 17 AND 22 THEN 'Akşam'
       ELSE 'Gece' END AS ts_daytime_named
FROM raw_events WHERE {DAILY}
"""

# Progress carried forward within a session; rows outside sessions keep their own values.
FILLED = f"""
SELECT *,
  CASE WHEN insess THEN last_value(character_name IGNORE NULLS) OVER w ELSE character_name END AS ff_character_name,
  CASE WHEN insess THEN last_value(current_tier IGNORE NULLS) OVER w ELSE current_tier END AS ff_current_tier,
  CASE WHEN insess THEN last_value(current_qi IGNORE NULLS) OVER w ELSE current_qi END AS ff_current_qi
FROM (
  SELECT *, user_pseudo_id IS NOT NULL AND sid IS NOT NULL AS insess,
    {p_text('character_name')} AS character_name,
    {p_bigint('current_tier')} AS current_tier,
    {p_bigint('current_qi')} AS current_qi
  FROM ev
)
WINDOW w AS (PARTITION BY user_pseudo_id, sid
             ORDER BY {ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FORWARD_FILL_PROGRESS_SQL = f"""
WITH ev AS ({EVENTS}), f AS ({FILLED})
SELECT {EVENT_KEYS}, sid AS ga_session_id, ff_character_name AS character_name,
  ff_current_tier AS current_tier, ff_current_qi AS current_qi
FROM f
"""

QINDEX = """(CASE
  WHEN ff_current_tier = 1 AND ff_character_name = 't' THEN 13 - ff_current_qi
  WHEN ff_current_tier = 1 THEN 17 - ff_current_qi
  WHEN ff_current_tier IN (2, 3) THEN 13 - ff_current_qi
  WHEN ff_current_tier = 4 THEN 11 - ff_current_qi END)"""
QOFFSET = """(CASE
  WHEN ff_character_name = 't' THEN [0, 12, 24, 36][ff_current_tier]
  ELSE [0, 16, 28, 40][ff_current_tier] END)"""

QUESTION_POSITION_SQL = f"""
WITH ev AS ({EVENTS}), f AS ({FILLED}), q AS (SELECT *, {QINDEX} AS qidx FROM f)
SELECT {EVENT_KEYS},
  CAST(qidx AS BIGINT) AS question_index,
  CAST(qidx + {QOFFSET} AS BIGINT) AS cumulative_question_index,
  {label('ff_character_name', 'character_name')} || ' - T: ' || CAST(ff_current_tier AS VARCHAR)
    || ' - Q: ' || CAST(qidx AS VARCHAR) AS question_address
FROM q
"""

_TOK = "string_split(ri, '_')"

MINI_GAME_CODE_FIELDS_SQL = f"""
WITH g AS (SELECT {EVENT_KEYS}, {p_text('mini_game_ri')} AS ri FROM raw_events WHERE {DAILY})
SELECT {EVENT_KEYS}, ri AS mini_game_ri,
  CASE WHEN starts_with(ri, 'maze_hand') THEN nullif(regexp_extract({_TOK}[3], '^(Woman|Man)Hand(.+)$', 1), '') END AS maze_gender,
  CASE WHEN starts_with(ri, 'maze_hand') THEN nullif(regexp_extract({_TOK}[3], '^(Woman|Man)Hand(.+)$', 2), '') END AS maze_hand,
  CASE WHEN starts_with(ri, 'maze_hand') THEN {_TOK}[6] END AS maze_level,
  CASE WHEN starts_with(ri, 'buff') THEN {_TOK}[2] END AS buff_type,
  CASE WHEN starts_with(ri, 'buff') THEN coalesce(lower({_TOK}[4]) = 'true', false) END AS buff_gift,
  CASE WHEN starts_with(ri, 'buff') THEN coalesce(lower({_TOK}[6]) = 'true', false) END AS buff_gold,
  CASE WHEN starts_with(ri, 'earned_buff') THEN nullif(regexp_extract({_TOK}[3], '^[\\p{{L}}\\p{{N}}]+', 0), '') END AS earned_buff_type
FROM g WHERE ri IS NOT NULL
"""

PERMANENT = "(dreamcatcher|catcollar|library1|library2|bugspray|schedule|crystal|horseshoe)"
CONSUMABLE = "(potion|ıncense|amulet|incense)"

# Spend rule columns over a frame with text columns s (spent to) and w (where spent).
SPEND_RULES = f"""
SELECT *,
  CASE WHEN contains(s, 'doll') THEN 'Doll'
       WHEN nullif(regexp_extract(s, '{PERMANENT}', 1), '') IS NOT NULL THEN 'Permanent Item'
       WHEN nullif(regexp_extract(s, '{CONSUMABLE}', 1), '') IS NOT NULL THEN 'Consumable Item'
       WHEN coalesce(s <> 'Crystal Ball', true) AND coalesce(w IN ('board', 'board_item'), false) THEN 'Board Item'
       WHEN s = 'key' THEN 'Key' END AS spend_category
FROM sp
"""

SPEND_CATEGORY_SQL = f"""
WITH sp AS (
  SELECT {EVENT_KEYS}, {p_text('spent_to')} AS s, {p_text('where_its_spent')} AS w
  FROM raw_events WHERE {DAILY} AND event_name = 'spend_virtual_currency'
), r AS ({SPEND_RULES})
SELECT {EVENT_KEYS}, s AS spent_to, spend_category,
  CASE WHEN spend_category = 'Doll' THEN trim(split_part(s, 'doll', 1)) END AS doll_name,
  CASE WHEN spend_category = 'Permanent Item' THEN regexp_extract(s, '{PERMANENT}', 1) END AS shop_permanent_item,
  CASE WHEN spend_category = 'Consumable Item' THEN regexp_extract(s, '{CONSUMABLE}', 1) END AS shop_consumable_item,
  CASE WHEN spend_category = 'Board Item' THEN s END AS board_item
FROM r
"""

EVENT_DWELL_SQL = f"""
WITH ev AS ({EVENTS})
SELECT {EVENT_KEYS}, sid AS ga_session_id,
  coalesce({rnd(f'(lead(event_timestamp) OVER (PARTITION BY user_pseudo_id, sid ORDER BY {ORDER}) - event_timestamp) / 1e6', 3)}, 0.0) AS dwell_seconds
FROM ev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
"""

INFERRED_SESSIONS_SQL = f"""
WITH ev AS ({EVENTS}),
lack AS (
  SELECT *, lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY {ORDER}) AS prev_ts
  FROM ev WHERE user_pseudo_id IS NOT NULL AND sid IS NULL
),
st AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR event_timestamp - prev_ts > 30 * 60000000 THEN event_timestamp END AS start_ts FROM lack
),
grp AS (
  SELECT *, last_value(start_ts IGNORE NULLS) OVER (PARTITION BY user_pseudo_id ORDER BY {ORDER}
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_ts FROM st
)
SELECT {EVENT_KEYS}, sid AS inferred_session_id, false AS is_inferred FROM ev
WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
UNION ALL
SELECT {EVENT_KEYS}, CAST(floor(first_ts / 1000000) AS BIGINT), true FROM grp
"""

INVALID_PROGRESS_SQL = f"""
WITH p AS (
  SELECT {EVENT_KEYS}, {p_text('character_name')} AS character_name,
    {p_bigint('current_tier')} AS current_tier, {p_bigint('current_qi')} AS current_qi
  FROM raw_events WHERE {DAILY}
)
SELECT * FROM p
WHERE character_name IS NOT NULL AND current_tier IS NOT NULL AND current_qi IS NOT NULL
  AND NOT (current_tier BETWEEN 1 AND 4)
"""

TECHNICAL_ORDER = ", ".join(
    [ORDER]
    + [
        f"{c} NULLS FIRST"
        for c in (
            "app_info.version",
            "device.mobile_marketing_name",
            "device.operating_system_version",
            *[p_text(k) for k in ("menu_name", "ad_network", "ad_instance", "ad_id", "ad_error_code")],
            "event_server_timestamp_offset",
        )
    ]
)

# With the event order as o1 to o4.
ORDERED_TECHNICAL_EVENTS = f"""
WITH ev AS ({EVENTS}),
w AS (
  SELECT *,
    CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN
      lag({label('event_name', 'event_name')}) OVER s END AS prev_event_name,
    CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN
      lag({label(p_text('menu_name'), 'menu_name')}) OVER s END AS prev_event_menu
  FROM ev WINDOW s AS (PARTITION BY user_pseudo_id, sid ORDER BY {TECHNICAL_ORDER})
)
SELECT {ts()} AS event_datetime, {label('event_name', 'event_name')} AS event_name, user_pseudo_id,
  sid AS ga_session_id, app_info.version AS app_info__version,
  device.mobile_marketing_name AS device__mobile_marketing_name,
  device.operating_system_version AS device__operating_system_version,
  prev_event_name, prev_event_menu,
  {p_text('ad_network')} AS ad_network, {p_text('ad_instance')} AS ad_instance,
  {p_text('ad_id')} AS ad_id, {p_text('ad_error_code')} AS ad_error_code,
  event_server_timestamp_offset / 1e6 AS event_server_delay_seconds,
  event_timestamp AS o1, event_bundle_sequence_id AS o2, batch_event_index AS o3, w.event_name AS o4
FROM w WHERE w.event_name IN ('app_exception', 'ad_load_failed')
"""

TECHNICAL_EVENTS_SQL = f"SELECT * EXCLUDE (o1, o2, o3, o4) FROM ({ORDERED_TECHNICAL_EVENTS})"

AD_EVENTS_SQL = f"""
WITH ev AS ({EVENTS})
SELECT {ts()} AS event_datetime, {label('event_name', 'event_name')} AS event_name, user_pseudo_id,
  sid AS ga_session_id, {p_text('ad_id')} AS ad_id, {p_text('ad_unit_id')} AS ad_unit_id,
  {p_text('ad_error_code')} AS ad_error_code,
  coalesce({p_text('ad_network')}, 'Unknown/Missing') AS ad_network,
  coalesce({p_text('ad_placement')}, 'Unknown/Missing') AS ad_placement,
  coalesce({p_text('ad_reward_type')}, 'Unknown/Missing') AS ad_reward_type,
  coalesce({p_text('ad_instance')}, 'Unknown/Missing') AS ad_instance,
  app_info.version AS app_info__version, geo.country AS geo__country,
  device.operating_system AS device__operating_system,
  event_server_timestamp_offset / 1e6 AS event_server_delay_seconds
FROM ev
WHERE event_name IN ('ad_loaded', 'ad_displayed', 'ad_rewarded', 'ad_closed', 'ad_clicked', 'ad_load_failed')
"""


def _bag_stats(bag: str, scope: str) -> str:
    return f"""
  SELECT '{scope}' AS scope, e.key AS param_key, rid,
    e.value.string_value IS NOT NULL AS s, e.value.int_value IS NOT NULL AS i,
    e.value.float_value IS NOT NULL AS f, e.value.double_value IS NOT NULL AS d
  FROM (SELECT rid, unnest({bag}) AS e FROM r)"""


DISCOVER_PARAMS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM raw_events WHERE {DAILY}),
entries AS ({_bag_stats('event_params', 'event')} UNION ALL {_bag_stats('user_properties', 'user')}
            UNION ALL {_bag_stats('item_params', 'item')})
SELECT scope, param_key, count(*) AS entries, count(DISTINCT rid) AS rows_with_key,
  count_if(s) AS string_values, count_if(i) AS int_values, count_if(f) AS float_values, count_if(d) AS double_values,
  EXISTS (SELECT 1 FROM param_registry pr WHERE pr.param_scope = entries.scope AND pr.param_key = entries.param_key) AS registered
FROM entries GROUP BY scope, param_key
"""
