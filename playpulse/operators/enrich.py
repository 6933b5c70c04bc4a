"""Per-event enrichment: time columns, sessions, game progress, decoded codes and labels.

Each function returns one row per daily-shard event (repeats kept) with the event's key
columns and the derived columns. Window functions run over the session key plus a salt
that spreads rows without a session over many partitions, and every session window
shares one partitioning and ordering, so the enriched table costs one exchange.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.codes import (
    cumulative_question_index,
    mini_game_fields,
    question_address,
    question_index,
    spend_fields,
)
from playpulse.functions.order import ORDER_COLUMNS, SESSION_KEYS
from playpulse.functions.params import ParamRegistry, param, quoted
from playpulse.functions.rounding import rnd
from playpulse.functions.time import daypart, time_of_day, utc_date, utc_timestamp, weekday_name, weekend_label
from playpulse.functions.vocab import Vocabulary
from playpulse.operators.base import SESSION_PARTITION, event_frame, in_session, session_salt
from playpulse.operators.ordered import ordered_scan
from playpulse.schema import ARRAY_COLUMNS, EVENT_KEY_COLUMNS, STRUCT_COLUMNS
from playpulse.sources.tables import daily_events, stored

US_PER_DAY = 86_400_000_000


def _keys() -> list[Column]:
    return [F.col(c) for c in EVENT_KEY_COLUMNS]


def event_time_columns(raw: DataFrame, registry: ParamRegistry) -> DataFrame:
    """UTC timestamps, date, time of day and unit conversions of each event's epoch fields."""
    ev = daily_events(raw)
    first_open_ms = param("first_open_time", "double", "user_properties")
    engagement = param("engagement_time_msec", "double")
    ts = F.col("event_timestamp")
    return ev.select(
        *_keys(),
        utc_timestamp(ts).alias("event_datetime"),
        utc_date(ts).alias("event_date"),
        time_of_day(ts).alias("event_time"),
        utc_timestamp("event_previous_timestamp").alias("previous_datetime"),
        utc_timestamp("user_first_touch_timestamp").alias("first_touch_datetime"),
        ((ts - F.col("event_previous_timestamp")) / F.lit(1e6)).alias("time_delta_seconds"),
        F.timestamp_micros((first_open_ms * F.lit(1000.0)).try_cast("bigint")).alias("first_open_datetime"),
        (F.col("device.time_zone_offset_seconds") / F.lit(3600.0)).alias("time_zone_hours"),
        (engagement / F.lit(1000.0)).alias("engagement_seconds"),
        (F.col("event_server_timestamp_offset") / F.lit(1e6)).alias("server_delay_seconds"),
    )


def local_time_columns(config: GameConfig = DEFAULT, offset: str = "device.time_zone_offset_seconds") -> list[Column]:
    """UTC weekday and weekend; local time, hour and daypart from the device offset."""
    offset = F.coalesce(F.col(offset), F.lit(0))
    local_us = F.col("event_timestamp") + offset * F.lit(1_000_000)
    day = utc_date("event_timestamp")
    hour = F.floor(F.pmod(local_us, F.lit(US_PER_DAY)) / F.lit(3_600_000_000)).cast("int")
    return [
        weekday_name(day, config).alias("ts_weekday"),
        weekend_label(day, config).alias("ts_weekend"),
        utc_timestamp(local_us).alias("local_datetime"),
        hour.alias("local_hour"),
        daypart(hour, config).alias("ts_daytime_named"),
    ]


def local_time_features(raw: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    ev = daily_events(raw)
    return ev.select(*_keys(), *local_time_columns(config))


def _progress_typed(registry: ParamRegistry) -> list[Column]:
    return [
        registry.column("ga_session_id").alias("ga_session_id"),
        registry.column("character_name").alias("character_name"),
        registry.column("current_tier").alias("current_tier"),
        registry.column("current_qi").alias("current_qi"),
    ]


def _salted(df: DataFrame) -> DataFrame:
    return df.withColumn("session_salt", session_salt())


def tells_progress() -> Column:
    """True for events with a character, tier or question counter of their own."""
    return F.col("character_name").isNotNull() | F.col("current_tier").isNotNull() | F.col("current_qi").isNotNull()


def with_filled_progress(df: DataFrame, store: bool = False) -> DataFrame:
    """Carry character, tier and counter forward within each session (rows outside
    sessions keep their own values); needs ``ga_session_id`` and the progress columns.
    ``store`` is that of ``ordered_scan``."""
    progress = ("character_name", "current_tier", "current_qi")
    s = _salted(df).select("*", *[F.col(c).alias("__own_" + c) for c in progress])
    filled = ordered_scan(s, SESSION_PARTITION, fill=progress, store=store)
    keep = [c for c in df.columns if c not in progress]
    return filled.select(
        *keep, *[F.when(in_session(), F.col(c)).otherwise(F.col("__own_" + c)).alias(c) for c in progress]
    )


def forward_fill_progress(raw: DataFrame, registry: ParamRegistry) -> DataFrame:
    ev = daily_events(raw).select(*_keys(), "event_previous_timestamp", *_progress_typed(registry))
    out = with_filled_progress(ev, store=True)
    return out.select(*EVENT_KEY_COLUMNS, "ga_session_id", "character_name", "current_tier", "current_qi")


def question_columns(vocab: Vocabulary, config: GameConfig = DEFAULT) -> list[Column]:
    """Question index, cumulative index and address from (filled) progress columns."""
    char, tier, qi = F.col("character_name"), F.col("current_tier"), F.col("current_qi")
    idx = question_index(char, tier, qi, config)
    label = vocab.label(char, "character_name")
    return [
        idx.alias("question_index"),
        cumulative_question_index(char, tier, idx, config).alias("cumulative_question_index"),
        question_address(label, tier, idx).alias("question_address"),
    ]


def question_position(raw: DataFrame, registry: ParamRegistry, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    ev = daily_events(raw).select(*_keys(), "event_previous_timestamp", *_progress_typed(registry))
    filled = with_filled_progress(ev, store=True)
    return filled.select(*EVENT_KEY_COLUMNS, *question_columns(vocab, config))


def mini_game_code_fields(raw: DataFrame) -> DataFrame:
    """Maze, buff and earned-buff fields of rows carrying a mini-game code."""
    ev = daily_events(raw).select(*_keys(), param("mini_game_ri").alias("mini_game_ri")).where(F.col("mini_game_ri").isNotNull())
    fields = mini_game_fields(F.col("mini_game_ri"))
    return ev.select(*EVENT_KEY_COLUMNS, "mini_game_ri", *[v.alias(k) for k, v in fields.items()])


def spend_category(raw: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """Spend rows classified by the ordered first-match rules."""
    ev = (
        daily_events(raw)
        .where(F.col("event_name") == F.lit("spend_virtual_currency"))
        .select(*_keys(), param("spent_to").alias("spent_to"), param("where_its_spent").alias("where_its_spent"))
    )
    fields = spend_fields(F.col("spent_to"), F.col("where_its_spent"), config)
    return ev.select(*EVENT_KEY_COLUMNS, "spent_to", *[v.alias(k) for k, v in fields.items()])


def event_dwell(raw: DataFrame, registry: ParamRegistry) -> DataFrame:
    """Seconds from each session event to the session's next event; 0 for the last one."""
    ev = (
        daily_events(raw)
        .select(*_keys(), registry.column("ga_session_id").alias("ga_session_id"))
        .where(in_session())
    )
    nxt = ordered_scan(ev, ("user_pseudo_id", "ga_session_id"), next_timestamp="__next_ts", store=True)
    dwell = F.coalesce(rnd((F.col("__next_ts") - F.col("event_timestamp")) / F.lit(1e6), 3), F.lit(0.0))
    return nxt.select(*EVENT_KEY_COLUMNS, "ga_session_id", dwell.alias("dwell_seconds"))


def with_inferred_sessions(df: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Add ``inferred_session_id`` and ``is_inferred`` to a frame with ``user_pseudo_id``,
    ``ga_session_id`` and the order columns.

    The exported id is kept when present. A user's rows that lack one are split into
    sessions wherever the gap to the previous such row exceeds ``gap_minutes``; the id is
    the epoch second of the session's first row. Rows without a user get NULL.

    Sessions are merged intervals: all rows of a time slot as long as the gap belong
    together, so only the first and last time of each slot are needed, and partial aggregation finds
    them before any shuffle. The rows themselves enter no window.
    """
    known = F.col("user_pseudo_id").isNotNull()
    lacks = F.col("ga_session_id").isNull() & known
    sessions = gap_sessions(df, gap_minutes).toDF("__user", "__of", "__inferred")

    # Rows that look for no session get a slot that doesn't exist, another for each, so that they don't meet in one task.
    nowhere = F.lit(-(1 << 60)) + F.pmod(F.xxhash64(*[F.col(c) for c in ORDER_COLUMNS]), F.lit(1 << 20))
    rows = df.withColumn("__slot", F.when(lacks, gap_slot(gap_minutes)).otherwise(nowhere))
    joined = rows.join(sessions, (F.col("user_pseudo_id") == F.col("__user")) & (F.col("__slot") == F.col("__of")), "left")
    return joined.select(*[quoted(c) for c in df.columns], *inferred_columns("__inferred"))


def gap_slot(gap_minutes: float) -> Column:
    """The time slot of an event; slots are as long as the gap that ends a session."""
    return F.floor(F.col("event_timestamp") / F.lit(max(1, int(round(gap_minutes * 60_000_000)))))


def gap_sessions(df: DataFrame, gap_minutes: float) -> DataFrame:
    """The inferred session of each ``user_pseudo_id`` and ``slot`` that has rows without an exported id."""
    slots = df.where(F.col("ga_session_id").isNull() & F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", gap_slot(gap_minutes).alias("slot"))
    slots = slots.agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))
    in_order = Window.partitionBy("user_pseudo_id").orderBy("slot")  # a row for each slot in which the user was active
    before = F.lag("last").over(in_order)
    gap_us = max(1, int(round(gap_minutes * 60_000_000)))
    begins = slots.withColumn("start", F.when(before.isNull() | (F.col("first") - before > gap_us), F.col("first")))
    started = F.last("start", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return begins.select("user_pseudo_id", "slot", F.floor(started / F.lit(1_000_000)).cast("bigint").alias("inferred"))


def inferred_columns(inferred: str) -> list[Column]:
    """A known user's session, the exported id or else the ``inferred`` one, and which of them it is."""
    known = F.col("user_pseudo_id").isNotNull()
    return [
        F.when(known, F.coalesce("ga_session_id", inferred)).alias("inferred_session_id"),
        F.when(known, F.col("ga_session_id").isNull()).alias("is_inferred"),
    ]


def inferred_sessions(raw: DataFrame, registry: ParamRegistry, gap_minutes: float = 30.0) -> DataFrame:
    """Every event of a known user with its session: the exported id, else a gap-based one."""
    ev = (
        daily_events(raw)
        .where(F.col("user_pseudo_id").isNotNull())
        .select(*_keys(), registry.column("ga_session_id").alias("ga_session_id"))
    )
    return with_inferred_sessions(ev, gap_minutes).select(*EVENT_KEY_COLUMNS, "inferred_session_id", "is_inferred")


def invalid_progress(raw: DataFrame, registry: ParamRegistry) -> DataFrame:
    """Rows whose own character, tier and counter are present but whose tier is not 1-4."""
    ev = daily_events(raw).select(
        *_keys(),
        registry.column("character_name").alias("character_name"),
        registry.column("current_tier").alias("current_tier"),
        registry.column("current_qi").alias("current_qi"),
    )
    present = F.col("character_name").isNotNull() & F.col("current_tier").isNotNull() & F.col("current_qi").isNotNull()
    return ev.where(present & ~F.col("current_tier").between(1, 4))


RECODED = (
    ("event_name", "event_name"),
    ("currency_name", "currency_name"),
    ("spent_to", "spent_to"),
    ("mini_game_ri", "mini_game_ri"),
    ("menu_name", "menu_name"),
    ("where_its_spent", "where_its_spent"),
    ("character_name", "character_name"),
)


def recode_values(raw: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Display labels for the event name and six coded parameters."""
    ev = daily_events(raw).select(
        "event_timestamp",
        "user_pseudo_id",
        "event_bundle_sequence_id",
        "batch_event_index",
        "event_name",
        *[param(k).alias(k) for k, _ in RECODED[1:]],
    )
    return vocab.recode(ev, dict(RECODED))


def text_column(ev: DataFrame, key: str) -> Column:
    """A parameter as text: the frame's typed column when it is text, else read from the bag."""
    if key in ev.columns and dict(ev.dtypes)[key] == "string":
        return F.col(key)
    return param(key)


#: Orders a session's rows; the build, device and ad columns tell apart rows of the same event place.
TECHNICAL_ORDER = (
    *ORDER_COLUMNS,
    "app_info__version",
    "device__mobile_marketing_name",
    "device__operating_system_version",
    "menu_name",
    "ad_network",
    "ad_instance",
    "ad_id",
    "ad_error_code",
    "event_server_timestamp_offset",
)


def technical_events(
    ev: DataFrame, vocab: Vocabulary, keep_order: bool = False, config: GameConfig = DEFAULT, written: bool = False
) -> DataFrame:
    """App exceptions and ad load failures, with the event just before each in its session.

    ``ev`` is the typed event frame. The event just before can be of any kind, so it is looked
    up among all rows of the sessions that hold a technical event; other sessions are left out
    before the rows are ordered. ``keep_order`` adds the event order as ``__<column>``. The columns
    needed are written to a table first, unless ``ev`` is read from a ``written`` one itself.
    """
    base = ev.select(
        *ORDER_COLUMNS,
        "user_pseudo_id",
        "event_server_timestamp_offset",
        "event_label",
        F.col("app_info.version").alias("app_info__version"),
        F.col("device.mobile_marketing_name").alias("device__mobile_marketing_name"),
        F.col("device.operating_system_version").alias("device__operating_system_version"),
        "ga_session_id",
        *[text_column(ev, k).alias(k) for k in ("menu_name", "ad_network", "ad_instance", "ad_id", "ad_error_code")],
    )
    technical = F.col("event_name").isin(*config.technical_events)
    base = base if written else stored(base, "technical-columns")  # read three times below
    inside = base.where(in_session())
    concerned = inside.where(technical).select(*SESSION_KEYS).distinct()
    before = {"prev_event_name": F.col("event_label"), "prev_event_menu": vocab.label(F.col("menu_name"), "menu_name")}
    ordered = ordered_scan(inside.join(concerned, list(SESSION_KEYS), "left_semi"), SESSION_KEYS, prev=before, order=TECHNICAL_ORDER)
    alone = base.where(technical & ~in_session())
    found = ordered.where(technical).unionByName(alone, allowMissingColumns=True)
    return found.select(
        utc_timestamp("event_timestamp").alias("event_datetime"),
        F.col("event_label").alias("event_name"),
        "user_pseudo_id",
        "ga_session_id",
        "app_info__version",
        "device__mobile_marketing_name",
        "device__operating_system_version",
        "prev_event_name",
        "prev_event_menu",
        "ad_network",
        "ad_instance",
        "ad_id",
        "ad_error_code",
        (F.col("event_server_timestamp_offset") / F.lit(1e6)).alias("event_server_delay_seconds"),
        *[F.col(c).alias("__" + c) for c in ORDER_COLUMNS if keep_order],
    )


def ad_events(ev: DataFrame, config: GameConfig = DEFAULT, context=()) -> DataFrame:
    """Ad loads, displays, rewards, closes, clicks and load failures with their attributes,
    followed by the ``context`` columns."""
    ads = ev.where(F.col("event_name").isin(*config.ad_events))
    missing = F.lit(config.missing_ad_attribute)
    return ads.select(
        utc_timestamp("event_timestamp").alias("event_datetime"),
        F.col("event_label").alias("event_name"),
        "user_pseudo_id",
        "ga_session_id",
        text_column(ev, "ad_id").alias("ad_id"),
        text_column(ev, "ad_unit_id").alias("ad_unit_id"),
        text_column(ev, "ad_error_code").alias("ad_error_code"),
        *[F.coalesce(text_column(ev, k), missing).alias(k) for k in ("ad_network", "ad_placement", "ad_reward_type", "ad_instance")],
        F.col("app_info.version").alias("app_info__version"),
        F.col("geo.country").alias("geo__country"),
        F.col("device.operating_system").alias("device__operating_system"),
        (F.col("event_server_timestamp_offset") / F.lit(1e6)).alias("event_server_delay_seconds"),
        *context,
    )


def ads_mart(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    """The ad events with the question each happened at, its weekday (UTC) and daypart (local).

    Only events that tell a player's progress can fill it in, so all others but the ads are left out
    before the rows are ordered.
    """
    index, _, address = question_columns(vocab, config)
    weekday, _, _, _, part = local_time_columns(config)
    character = vocab.label(F.col("character_name"), "character_name").alias("character_name")
    context = (character, F.col("current_tier"), index.alias("current_question_index"), address, weekday, part)
    needed = ev.where(F.col("event_name").isin(*config.ad_events) | tells_progress())
    return ad_events(with_filled_progress(needed), config, context)


#: What the steps of the enriched table read, besides the parameters and fields that are only shown.
READ_BY_STEPS = {
    *ORDER_COLUMNS,
    *("user_pseudo_id", "event_previous_timestamp", "event_server_timestamp_offset", "user_first_touch_timestamp"),
    *("ga_session_id", "character_name", "current_tier", "current_qi", "menu_name", "mini_game_ri", "spent_to"),
    *("where_its_spent", "currency_name", "answered_wrong", "engagement_time_msec", "device__time_zone_offset_seconds"),
}


def enrich_events(
    raw: DataFrame, registry: ParamRegistry, vocab: Vocabulary, config: GameConfig = DEFAULT, shown: Callable[[str], bool] | None = None
) -> DataFrame:
    """The wide enriched table: :func:`enriched_rows` with an inferred session for every known user's event."""
    rows = enriched_rows(raw, registry, vocab, config, shown, infer=True)
    return rows.select(*[quoted(c) for c in rows.columns if c != "__inferred"], *inferred_columns("__inferred"))


def enriched_rows(
    raw: DataFrame,
    registry: ParamRegistry,
    vocab: Vocabulary,
    config: GameConfig = DEFAULT,
    shown: Callable[[str], bool] | None = None,
    infer: bool = False,
) -> DataFrame:
    """One row per daily-shard event with typed parameters, struct fields, time columns, session
    measures per row, filled progress, question position, decoded mini-game and spend fields
    and display labels.

    Codes are decoded before labels are applied (the rules match raw codes); labelled
    columns carry the ``_label`` suffix so the raw codes stay available.

    The rows are ordered once. What follows from a row alone is added after that, so that it is neither
    stored nor shuffled; parameters and fields that no step reads are left out unless ``shown`` is true of
    their name. ``infer`` adds the gap-based session of rows without an exported one as ``__inferred``.
    """
    from playpulse.operators.flatten import struct_field_columns

    ev = event_frame(raw, registry, vocab, wide=True)
    plain = [c for c in ev.columns if c not in (*ARRAY_COLUMNS, *STRUCT_COLUMNS, "utc_date", "event_label")]
    ev = ev.select(
        *plain,
        *struct_field_columns(ev),
        registry.column("ga_session_number", "user").alias("user_ga_session_number"),
        F.timestamp_millis(registry.column("first_open_time", "user")).alias("user_first_open_datetime"),
    )
    carried = [c for c in ev.columns if shown is None or c in READ_BY_STEPS or shown(c)]
    progress = ("character_name", "current_tier", "current_qi")
    ts = F.col("event_timestamp")
    name = F.col("event_name")
    # Rows without a session are grouped as gap-based sessions are found: by user and time slot.
    gap = config.inferred_session_gap_minutes
    apart = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNull()
    own = ev.select(
        *carried,
        F.coalesce("ga_session_id", gap_slot(gap)).alias("__session"),
        F.when(apart, F.lit(1)).otherwise(session_salt()).alias("__salt"),
        *[F.col(c).alias("own_" + c) for c in progress],
    )

    def inferred(rows: DataFrame) -> DataFrame:
        return gap_sessions(rows, gap).select("user_pseudo_id", F.col("slot").alias("__session"), F.lit(1).cast("bigint").alias("__salt"), F.col("inferred").alias("__inferred"))

    scanned = ordered_scan(
        own,
        ("user_pseudo_id", "__session", "__salt"),
        fill=progress,
        prev={"__prev_name": name, "__prev_menu": F.col("menu_name")},
        next_timestamp="__next_ts",
        key_totals={
            "__end": ("max", F.when(~name.isin(*config.duration_excluded_events), ts)),
            "__start": ("min", F.when(name == F.lit(config.session_start_event), ts)),
            "__first": ("min", ts),
            "__last": ("max", ts),
        },
        of_keys=inferred if infer else None,
        store=True,
    )
    dur = F.col("__end") - F.col("__start")
    inside = in_session()
    windowed = scanned.select(
        *[c for c in carried if c in plain and c not in progress],
        utc_date("event_timestamp").alias("utc_date"),
        vocab.label(name, "event_name").alias("event_label"),
        *[c for c in carried if c not in plain and not c.startswith("user_")],
        utc_timestamp("event_timestamp").alias("event_datetime"),
        time_of_day("event_timestamp").alias("event_time"),
        utc_date("event_previous_timestamp").alias("event_previous_date"),
        time_of_day("event_previous_timestamp").alias("event_previous_time"),
        utc_date("user_first_touch_timestamp").alias("event_first_touch_date"),
        time_of_day("user_first_touch_timestamp").alias("event_first_touch_time"),
        (F.col("device__time_zone_offset_seconds") / F.lit(3600.0)).alias("time_zone_hours"),
        *[c for c in carried if c not in plain and c.startswith("user_")],
        *local_time_columns(config, "device__time_zone_offset_seconds"),
        ((ts - F.col("event_previous_timestamp")) / F.lit(1e6)).alias("time_delta_seconds"),
        (F.col("event_server_timestamp_offset") / F.lit(1e6)).alias("event_server_delay_seconds"),
        (F.col("engagement_time_msec") / F.lit(1000.0)).alias("engagement_seconds"),
        *["own_" + c for c in progress],
        *[F.when(inside, F.col(c)).otherwise(F.col("own_" + c)).alias(c) for c in progress],
        F.when(inside, rnd(dur / F.lit(1e6), 3)).alias("session_duration_seconds"),
        F.when(inside, rnd(dur / F.lit(6e7), 2)).alias("session_duration_minutes"),
        F.when(inside, rnd(dur / F.lit(3.6e9), 3)).alias("session_duration_hours"),
        F.when(inside, utc_timestamp(F.col("__first"))).alias("session_start_time"),
        F.when(inside, utc_timestamp(F.col("__last"))).alias("session_end_time"),
        F.when(inside, F.coalesce(rnd((F.col("__next_ts") - ts) / F.lit(1e6), 3), F.lit(0.0))).alias("event_dwell_seconds"),
        F.when(inside, vocab.label(F.col("__prev_name"), "event_name")).alias("prev_event_name"),
        F.when(inside, F.col("__prev_menu")).alias("prev_event_menu"),
        *["__inferred" for _ in range(infer)],
    )
    mg = mini_game_fields(F.col("mini_game_ri"))
    sp = spend_fields(F.col("spent_to"), F.col("where_its_spent"), config)
    decoded = windowed.select(
        "*",
        *question_columns(vocab, config)[:2],
        *[v.alias(k) for k, v in mg.items()],
        *[v.alias(k) for k, v in sp.items()],
    )
    return decoded.select(
        "*",
        vocab.label(F.col("character_name"), "character_name").alias("character_label"),
        question_columns(vocab, config)[2],
        *[vocab.label(F.col(c), m).alias(c + "_label") for c, m in RECODED[1:] if c != "character_name"],
        vocab.label(F.col("shop_consumable_item"), "shop_consumable_item").alias("shop_consumable_item_label"),
        F.when(
            F.col("event_name") == F.lit("question_completed"), F.coalesce(F.col("answered_wrong"), F.lit(0))
        ).otherwise(F.col("answered_wrong")).alias("answered_wrong_filled"),
    )


#: Column of the exported event table -> column of the enriched rows.
EVENT_TABLE = {
    "event_timestamp": "event_timestamp",
    "event_name": "event_label",
    "user_pseudo_id": "user_pseudo_id",
    "event_params__ga_session_id": "ga_session_id",
    "event_datetime": "event_datetime",
    "event_date": "utc_date",
    "event_time": "event_time",
    "ts_weekday": "ts_weekday",
    "ts_daytime_named": "ts_daytime_named",
    "ts_is_weekend": "ts_weekend",
    "app_info__version": "app_info__version",
    "geo__country": "geo__country",
    "device__operating_system": "device__operating_system",
    "session_duration_seconds": "session_duration_seconds",
    "session_duration_minutes": "session_duration_minutes",
    "session_start_time": "session_start_time",
    "session_end_time": "session_end_time",
    "event_params__character_name": "character_label",
    "event_params__current_tier": "current_tier",
    "event_params__current_question_index": "question_index",
    "cumulative_question_index": "cumulative_question_index",
    "event_params__answered_wrong": "answered_wrong_filled",
    "question_address": "question_address",
    "event_params__menu_name": "menu_name_label",
    "event_params__spent_to": "spent_on",
    "shop_consumable_item": "bought_item",
    "event_params__currency_name": "currency_name_label",
    "event_params__earned_amount": "earned_amount",
    "event_params__spent_amount": "spent_amount",
    "event_params__gold": "gold",
    "event_params__mini_game_ri": "mini_game_ri_label",
    "event_params__ad_network": "ad_network",
    "event_params__ad_unit_id": "ad_unit_id",
    "event_params__ad_instance": "ad_instance",
    "event_params__ad_id": "ad_id",
    "event_params__ad_error_code": "ad_error_code",
    "event_server_delay_seconds": "event_server_delay_seconds",
    "device__mobile_marketing_name": "device__mobile_marketing_name",
    "device__operating_system_version": "device__operating_system_version",
    "event_params__pp_accepted": "pp_accepted",
    "event_params__video_start": "video_start",
    "event_params__video_finished": "video_finished",
    "event_params__entered": "entered",
    "event_params__shown": "shown",
    "event_params__opened": "opened",
    "event_params__return": "return",
    "event_params__closed": "closed",
    "event_params__drag": "drag",
    "event_params__tutorial_video": "tutorial_video",
}


def event_table(enriched: DataFrame, more: dict[str, str] | None = None) -> DataFrame:
    """The enriched rows as the table that other tools read, and ``more`` of their columns by name; a spend shows its category."""
    spend = F.col("event_name") == F.lit("spend_virtual_currency")
    shown = enriched.select(
        "*",
        F.coalesce(F.when(spend, F.col("spend_category")), F.col("spent_to_label")).alias("spent_on"),
        F.when(spend, F.col("shop_consumable_item_label")).alias("bought_item"),
    )
    return shown.select(*[F.col(c).alias(name) for name, c in (EVENT_TABLE | (more or {})).items()])
