"""Building small export tables by hand for tests."""

from __future__ import annotations

import datetime as dt
import os

from playpulse.schema import RAW_EVENT

REGISTRY = [
    ("event", "ga_session_id", "bigint"),
    ("event", "ga_session_number", "bigint"),
    ("event", "current_tier", "bigint"),
    ("event", "current_qi", "bigint"),
    ("event", "answered_wrong", "bigint"),
    ("event", "engagement_time_msec", "bigint"),
    ("event", "gold", "double"),
    ("event", "spent_amount", "double"),
    ("event", "earned_amount", "double"),
    ("event", "character_name", "string"),
    ("event", "currency_name", "string"),
    ("event", "spent_to", "string"),
    ("event", "where_its_spent", "string"),
    ("event", "menu_name", "string"),
    ("event", "mini_game_ri", "string"),
    ("event", "ad_network", "string"),
    ("event", "ad_error_code", "string"),
    ("event", "tutorial_video", "string"),
    ("user", "first_open_time", "bigint"),
]

LABELS = [
    ("event_name", "session_start", "Session Started"),
    ("event_name", "start_currencies", "Starting Currencies"),
    ("event_name", "question_started", "Question Started"),
    ("event_name", "question_completed", "Question Completed"),
    ("event_name", "menu_opened", "Menu Opened"),
    ("event_name", "ad_load_failed", "Ad Load Failed"),
    ("event_name", "ad_rewarded", "Ad Rewarded"),
    ("event_name", "spend_virtual_currency", "Spent Virtual Currency"),
    ("event_name", "earn_virtual_currency", "Earned Virtual Currency"),
    ("event_name", "app_remove", "App Removed"),
    ("event_name", "screen_view", "Screen Viewed"),
    ("event_name", "first_open", "First Open"),
    ("character_name", "t", "T"),
    ("character_name", "mi", "Mi"),
    ("character_name", "erjohn", "ER John"),
    ("currency_name", "gold", "Gold"),
    ("currency_name", "energy", "Energy"),
    ("spent_to", "cauldron_item", "Cauldron"),
    ("spent_to", "aliginn_item", "AliCin"),
    ("spent_to", "coffee_item", "Coffee"),
    ("menu_name", "scroll_menu", "Scroll Menu"),
    ("mini_game_ri", "daily_spin", "Daily Spin"),
]


def micros(text: str) -> int:
    t = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def bag(params: dict) -> list:
    out = []
    for k, v in params.items():
        if isinstance(v, bool) or v is None:
            slot = (None if v is None else str(v).lower(), None, None, None)
        elif isinstance(v, int):
            slot = (None, v, None, None)
        elif isinstance(v, float):
            slot = (None, None, None, v)
        else:
            slot = (v, None, None, None)
        out.append((k, slot))
    return out


def event_row(n: int, user, session, when: str, name: str, params=None, offset=None, platform="ANDROID",
              source_table="events_20251120", device=True):
    params = dict(params or {})
    if session is not None:
        params = {"ga_session_id": session, **params}
    ts = micros(when)
    dev = ("mobile", platform.title(), "14", "en-us", "No", "brand", "model", "marketing", offset) if device else None
    return (
        when[:10].replace("-", ""), ts, name, bag(params), ts - 1_000_000, None, n, 0, None, user,
        ("Yes", "Yes", "No"), bag({"first_open_time": 1763600000000}), ts, dev,
        ("Türkiye", "Asia", "İstanbul", "Istanbul"), ("1.0.0", "store", "app"), ("(direct)", "(none)", "(direct)"),
        "stream", platform, [], [], True, 1, 1, 1, source_table,
    )


def write_tables(spark, folder: str, rows: list) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, RAW_EVENT).write.parquet(f"{folder}/raw_events.parquet")
    spark.createDataFrame(REGISTRY, "param_scope string, param_key string, value_type string").write.parquet(
        f"{folder}/param_registry.parquet"
    )
    spark.createDataFrame(LABELS, "map_name string, code string, label string").write.parquet(f"{folder}/label_maps.parquet")
    return folder
