"""The enriched table as analysts see it, and one view for each subject they ask about.

Analysts read labels, local times and readable positions, so columns that only feed those
are left out, and a label takes the name of the code that it explains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Login ids, and paging and epoch columns of the export; times and delays stand in columns of their own.
EXPORT_ONLY = {
    "batch_ordering_id",
    "batch_page_id",
    "event_previous_timestamp",
    "event_server_timestamp_offset",
    "event_timestamp",
    "source_table",
    "stream_id",
    "user_id",
    "user_first_touch_timestamp",
}
#: Consent flags are for the privacy team alone.
PRIVATE_PREFIX = "privacy_info__"
LABEL = "_label"


def is_shown(column: str) -> bool:
    """Whether analysts see this enriched column, if only by its label."""
    return column not in EXPORT_ONLY and not column.startswith(PRIVATE_PREFIX)


def display_names(columns: list[str]) -> dict[str, str]:
    """Display name -> enriched column, in the order of the enriched table."""
    labels = {}
    for c in columns:
        if c.endswith(LABEL):
            code = c.removesuffix(LABEL)
            labels[code if code in columns else f"{code}_name"] = c
    shown = {}
    for c in columns:
        if not is_shown(c) or c in labels.values() and c not in labels:
            continue
        shown[c.replace("__", "_")] = labels.get(c, c)
    return shown | {name: c for name, c in labels.items() if name not in columns}


def bi_projection(enriched: DataFrame) -> DataFrame:
    """Every enriched column an analyst can use, with labels in place of codes."""
    return enriched.select(*[F.col(c).alias(name) for name, c in display_names(enriched.columns).items()])


EVENT = ("user_pseudo_id", "inferred_session_id", "event_datetime", "event_name", "app_info_version")
QUESTION = ("character_name", "current_tier", "question_index", "cumulative_question_index", "question_address")
MONEY = ("currency_name", "earned_amount", "where_its_earned", "how_its_earned", "spent_amount", "where_its_spent", "spent_to")

#: For each subject: which rows it is about, and what to show besides the event itself.
SUBJECTS = {
    "sessions": ("inferred_session_id is not null", ("session_start_time", "session_end_time", "session_duration_seconds", "geo_country")),
    "players": ("user_pseudo_id is not null", ("geo_country",)),
    "character": ("character_name is not null", QUESTION[:2]),
    "questions": ("question_index is not null", (*QUESTION, "answered_wrong")),
    "mini_games": ("mini_game_name is not null", ("mini_game_name", "mini_game_ri", "time_spent")),
    "crystal_and_energy": ("currency_name = 'Energy' or where_its_spent = 'Crystal'", (*MONEY, *QUESTION)),
    "shop_and_gold": (
        "currency_name = 'Gold'",
        (*MONEY, "doll_name", "shop_permanent_item", "shop_consumable_item", "board_item", *QUESTION),
    ),
    "ads": ("ad_unit_id is not null", ("ad_network", "ad_unit_id", "ad_shown_where", *QUESTION)),
    "technical": ("true", ("platform", "device_category", "device_operating_system", "device_operating_system_version", "fatal")),
}


#: The columns that the views take, in their rules or to show them.
IN_VIEWS = {c for _, more in SUBJECTS.values() for c in (*EVENT, *more)}


def is_in_a_view(column: str) -> bool:
    """Whether a subject view takes this column, given by its name in the enriched or the BI table."""
    return column.replace("__", "_") in IN_VIEWS


def subject_views(bi: DataFrame, lifecycle: DataFrame) -> dict[str, DataFrame]:
    """The view of each subject; that of the players adds each user's lifecycle to their events.

    The lifecycle table has one row per user and is joined on the user key; a heavy user's
    rows are split by adaptive skew-join handling rather than sent to one task. Parameters
    that the export never held are null.
    """
    bi = bi.withColumns({c: F.lit(None).cast("string") for c in sorted(IN_VIEWS.difference(bi.columns))})
    views = {name: bi.where(rows).select(*EVENT, *more) for name, (rows, more) in SUBJECTS.items()}
    added = lifecycle.drop(*[c for c in views["players"].columns if c != "user_pseudo_id"])
    views["players"] = views["players"].join(added, "user_pseudo_id", "left")
    return views
