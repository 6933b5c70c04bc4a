"""Reference SQL (DuckDB) of the landing, streaming and round-trip jobs and of the whole marts."""

from __future__ import annotations

from playpulse.plans.event_sql import RAW_DISPLAY
from playpulse.plans.mart_sql import (
    DAILY_ACTIVITY_SQL,
    SESSION_ROWS,
    USER_CONVERSION_FLAGS_SQL,
    USER_EVENT_COUNTS_SQL,
    USER_LAST_EVENT_SQL,
    USER_MILESTONES_SQL,
    USER_PLAYTIME_SQL,
    USER_PROFILE_SQL,
    USER_VIDEO_FLAGS_SQL,
)
from playpulse.plans.sql_parts import DAILY, rnd, ts

_SHARD_DATE = "TRY_CAST(strptime(substr(source_table, 8, 8), '%Y%m%d') AS DATE)"
_VALID_SHARD = f"{DAILY} AND strftime({_SHARD_DATE}, '%Y%m%d') = substr(source_table, 8, 8)"

LAND_DAILY_SHARDS_SQL = f"SELECT {RAW_DISPLAY}, {_SHARD_DATE} AS shard_date FROM raw_events WHERE {_VALID_SHARD}"

STREAMING_SHARD_INGEST_SQL = LAND_DAILY_SHARDS_SQL

INCREMENTAL_SHARD_INGEST_SQL = (
    f"SELECT {RAW_DISPLAY}, {_SHARD_DATE} AS shard_date FROM raw_events WHERE {DAILY} "
    "AND source_table NOT IN (SELECT source_table FROM shard_ledger WHERE source_table IS NOT NULL)"
)

JSONL_ROUNDTRIP_SQL = f"SELECT {RAW_DISPLAY} FROM raw_events WHERE {DAILY}"
PARQUET_ROUNDTRIP_SQL = JSONL_ROUNDTRIP_SQL

STREAMING_DAILY_ACTIVITY_SQL = DAILY_ACTIVITY_SQL

SESSIONS_MART_SQL = f"""
WITH {SESSION_ROWS}
SELECT sid AS ga_session_id, user_pseudo_id, {rnd('dur / 1e6', 2)} AS session_duration_seconds,
  dur >= 600000000 AS passed_10_min, {ts('first_us')} AS session_start_time,
  CASE WHEN nqs > 0 THEN nchar END AS customer_character_count,
  CASE WHEN nqs > 0 THEN coalesce(chars, []) END AS character_list,
  coalesce(avg_tier, 0.0) AS average_tier, coalesce(avg_wrong, 0.0) AS average_wrong_answers,
  imp AS Wheel_Impression, skips AS Wheel_Skips, imp - skips AS Wheel_Spins, ads AS Ads_Watched_Count,
  gold_starting, gold_gained, gold_spent, gold_gained - gold_spent AS gold_delta,
  CASE WHEN gold_spent > gold_starting + gold_gained AND gold_spent >= 2000 THEN 1 ELSE 0 END AS is_depted_for_doll,
  potions AS Potions_Bought, incenses AS Incenses_Bought, amulets AS Amulets_Bought,
  alicin AS AliCin_Used, cauldron AS Cauldron_Used, coffee AS Coffee_Used,
  last_event_name, last_event_time, CASE WHEN nqs > 0 THEN nchar // 3 ELSE 0 END AS bought_new_customer
FROM ls
"""

USERS_MART_SQL = f"""
WITH p AS ({USER_PROFILE_SQL}), t AS ({USER_PLAYTIME_SQL}), c AS ({USER_EVENT_COUNTS_SQL}), l AS ({USER_LAST_EVENT_SQL})
SELECT user_pseudo_id, first_event_date, total_sessions, total_characters_opened, total_playtime_minutes, country,
  install_source, operating_system, operating_system_version, is_limited_ad_tracking, device_language, version,
  total_ads_watched, total_questions_answered, game_ended, tutorial_completed, second_session, last_event_date,
  last_event_name, Wheel_Impression, Wheel_Skips, Wheel_Spins, passed_10_min
FROM p JOIN t USING (user_pseudo_id) JOIN c USING (user_pseudo_id) JOIN l USING (user_pseudo_id)
"""

USERS_META_SQL = f"""
WITH f AS ({USER_CONVERSION_FLAGS_SQL}), m AS ({USER_MILESTONES_SQL}), v AS ({USER_VIDEO_FLAGS_SQL}),
  p AS ({USER_PROFILE_SQL})
SELECT user_pseudo_id, pp_accepted, video_start, video_finished, entered, shown, opened, "return", closed, drag,
  answered_first_question, answered_second_question, answered_third_question, saw_mi, passed_10_min,
  answered_ten_questions, second_session_started, second_day_active, tutorial_completed, wecolme_video_played,
  start_version
FROM f JOIN m USING (user_pseudo_id) JOIN v USING (user_pseudo_id) JOIN p USING (user_pseudo_id)
"""


def _json_struct(col: str, fields: dict) -> str:
    """A JSON-text struct column decoded: NULL text is NULL, bad text a struct of NULLs."""
    structure = "{" + ", ".join(f'"{k}": "{t}"' for k, t in fields.items()) + "}"
    nulls = "{" + ", ".join(f"'{k}': CAST(NULL AS {t})" for k, t in fields.items()) + "}"
    parsed = f"json_transform({col}, '{structure}')"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN json_valid({col}) AND {parsed} IS NOT NULL THEN {parsed} ELSE {nulls} END"
    )


_TEXT = "VARCHAR"
JSON_STRUCTS = {
    "privacy_info": {"ads_storage": _TEXT, "analytics_storage": _TEXT, "uses_transient_token": _TEXT},
    "device": {
        "category": _TEXT, "operating_system": _TEXT, "operating_system_version": _TEXT, "language": _TEXT,
        "is_limited_ad_tracking": _TEXT, "mobile_brand_name": _TEXT, "mobile_model_name": _TEXT,
        "mobile_marketing_name": _TEXT, "time_zone_offset_seconds": "BIGINT",
    },
    "geo": {"country": _TEXT, "continent": _TEXT, "city": _TEXT, "region": _TEXT},
    "app_info": {"version": _TEXT, "install_source": _TEXT, "id": _TEXT},
    "traffic_source": {"name": _TEXT, "medium": _TEXT, "source": _TEXT},
}


def _decoded_fields(struct: str) -> list[str]:
    return [f'd_{struct}."{f}" AS "{struct}__{f}"' for f in JSON_STRUCTS[struct]]


DECODE_JSON_EXPORT_SQL = (
    "WITH d AS (SELECT *, "
    + ", ".join(f"{_json_struct(s, JSON_STRUCTS[s])} AS d_{s}" for s in JSON_STRUCTS)
    + " FROM json_events) SELECT "
    + ", ".join(
        [
            "event_date", "event_timestamp", "event_name", "event_previous_timestamp", "event_value_in_usd",
            "event_bundle_sequence_id", "event_server_timestamp_offset", "user_id", "user_pseudo_id",
        ]
        + _decoded_fields("privacy_info")
        + ["user_first_touch_timestamp"]
        + _decoded_fields("device")
        + _decoded_fields("geo")
        + _decoded_fields("app_info")
        + _decoded_fields("traffic_source")
        + ["stream_id", "platform", "is_active_user", "batch_event_index", "batch_page_id", "batch_ordering_id", "source_table"]
    )
    + " FROM d"
)
