"""DuckDB expression snippets for the reference SQL of the queries.

The reference SQL states what each query returns, written independently of the Spark
plans, over the same tables registered as views under their names. These helpers only
spell out the shared definitions once: the daily-shard filter, ``p(k)`` (last entry keyed
``k``, first non-NULL slot, converted to the registered type), labels, the event order,
session durations and ``R_d``.
"""

from __future__ import annotations

DAILY = "regexp_full_match(source_table, 'events_[0-9]{8}')"
# The event order; a NULL sorts before any value.
ORDER = (
    "event_timestamp NULLS FIRST, event_bundle_sequence_id NULLS FIRST, "
    "batch_event_index NULLS FIRST, event_name NULLS FIRST"
)
ORDER_DESC = (
    "event_timestamp DESC NULLS LAST, event_bundle_sequence_id DESC NULLS LAST, "
    "batch_event_index DESC NULLS LAST, event_name DESC NULLS LAST"
)


def entry(key: str, bag: str = "event_params") -> str:
    return f"list_filter({bag}, lambda e: e.key = '{key}')[-1].value"


def p_text(key: str, bag: str = "event_params") -> str:
    v = entry(key, bag)
    return (
        f"coalesce({v}.string_value, CAST({v}.int_value AS VARCHAR), "
        f"CAST({v}.float_value AS VARCHAR), CAST({v}.double_value AS VARCHAR))"
    )


def _whole(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) AND abs({x}) < 9.2e18 AND {x} = floor({x}) THEN CAST({x} AS BIGINT) END)"


def p_bigint(key: str, bag: str = "event_params") -> str:
    v = entry(key, bag)
    s = f"{v}.string_value"
    return (
        f"(CASE WHEN {s} IS NOT NULL THEN coalesce(TRY_CAST({s} AS BIGINT), {_whole(f'TRY_CAST({s} AS DOUBLE)')}) "
        f"WHEN {v}.int_value IS NOT NULL THEN {v}.int_value "
        f"WHEN {v}.float_value IS NOT NULL THEN {_whole(f'{v}.float_value')} "
        f"ELSE {_whole(f'{v}.double_value')} END)"
    )


def p_double(key: str, bag: str = "event_params") -> str:
    v = entry(key, bag)
    s = f"{v}.string_value"
    return (
        f"(CASE WHEN {s} IS NOT NULL THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN {v}.int_value IS NOT NULL THEN CAST({v}.int_value AS DOUBLE) "
        f"WHEN {v}.float_value IS NOT NULL THEN {v}.float_value ELSE {v}.double_value END)"
    )


def known_label(expr: str, map_name: str) -> str:
    return f"(SELECT any_value(lm.label) FROM label_maps lm WHERE lm.map_name = '{map_name}' AND lm.code = {expr})"


def label(expr: str, map_name: str) -> str:
    return f"coalesce({known_label(expr, map_name)}, {expr})"


def rnd(x: str, d: int) -> str:
    scale = 10**d
    return f"(round_even(CAST({x} AS DOUBLE) * {scale}, 0) / {scale})"


def ratio(a: str, b: str, d: int) -> str:
    return f"(CASE WHEN coalesce(({b}), 0) = 0 THEN 0.0 ELSE {rnd(f'CAST(({a}) AS DOUBLE) / ({b})', d)} END)"


def utc_date(us: str = "event_timestamp") -> str:
    return f"CAST(make_timestamp({us}) AS DATE)"


def ts(us: str = "event_timestamp") -> str:
    return f"make_timestamp({us})"


# Daily-shard rows with the columns most queries need.
EVENTS = f"""
SELECT *,
  {p_bigint('ga_session_id')} AS sid,
  {utc_date()} AS d
FROM raw_events WHERE {DAILY}
"""

# Per-session duration parts over rows with both keys.
SESSIONS = f"""
SELECT user_pseudo_id, sid,
  max(CASE WHEN event_name NOT IN ('app_remove', 'app_update', 'app_clear_data') THEN event_timestamp END)
    - min(CASE WHEN event_name = 'session_start' THEN event_timestamp END) AS dur,
  min(event_timestamp) AS first_us,
  max(event_timestamp) AS last_us
FROM ev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
GROUP BY user_pseudo_id, sid
"""

EVENT_KEYS = "event_timestamp, user_pseudo_id, event_name, event_bundle_sequence_id, batch_event_index"

SESSION_NOISE = (
    "'user_engagement', 'screen_view', 'earn_virtual_currency', 'firebase_campaign', "
    "'app_remove', 'app_clear_data', 'app_update', 'start_currencies'"
)
USER_NOISE = (
    "'user_engagement', 'screen_view', 'firebase_campaign', 'app_remove', 'app_clear_data', "
    "'app_update', 'start_currencies'"
)
