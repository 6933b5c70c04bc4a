"""User grain: profile, playtime, event counts, last event, flags, milestones and lifecycle.

User measures are aggregates with map-side partial aggregation, so a very heavy user
(a test device, say) is combined inside each map task before the shuffle and never lands
in one task as raw rows. Measures that need distinct sessions or session durations are
aggregated by user and session first and by user then, in one scan of the events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.codes import is_true_text
from playpulse.functions.order import order_struct
from playpulse.functions.rounding import rnd
from playpulse.functions.vocab import Vocabulary
from playpulse.operators.base import duration_aggregates

USER = "user_pseudo_id"


def user_rows(ev: DataFrame) -> DataFrame:
    return ev.where(F.col(USER).isNotNull())


#: Profile columns that show the first known value of a field, and those that show the last.
FIRST_KNOWN = {
    "country": "geo.country",
    "install_source": "app_info.install_source",
    "operating_system": "device.operating_system",
    "operating_system_version": "device.operating_system_version",
    "is_limited_ad_tracking": "device.is_limited_ad_tracking",
    "device_language": "device.language",
    "start_version": "app_info.version",
}
LAST_KNOWN = {"version": "app_info.version"}


def _placed(value: Column, known: Column) -> Column:
    """The value behind its place in the event order, where ``known``; the least one is the first."""
    return F.when(known, F.struct(order_struct().alias("at"), value.alias("value")))


def _n(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


PROFILE_COLUMNS = (
    "first_event_date",
    "total_sessions",
    "total_characters_opened",
    "country",
    "install_source",
    "operating_system",
    "operating_system_version",
    "is_limited_ad_tracking",
    "device_language",
    "version",
    "start_version",
)


def user_profile(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    """The profile columns of :func:`user_measures`. Distinct counts beside them would have every event sorted three times over."""
    return user_measures(ev, vocab, config).select(USER, *PROFILE_COLUMNS)


def _playtime_us() -> Column:
    """From a table of sessions: the sum of their durations. Rows outside a session have none."""
    return F.coalesce(F.sum(F.when(F.col("ga_session_id").isNotNull(), F.col("duration_us"))), F.lit(0)).alias("playtime_us")


def user_playtime(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """Total minutes over all the user's sessions (each once), and the ten-minute flag."""
    by_session = user_rows(ev).groupBy(USER, "ga_session_id").agg(*duration_aggregates(config))
    total = F.col("playtime_us")
    return by_session.groupBy(USER).agg(_playtime_us()).select(
        USER,
        rnd(total / F.lit(6e7), 2).alias("total_playtime_minutes"),
        F.when(total >= F.lit(int(config.ten_minutes_seconds * 1e6)), 1).otherwise(0).alias("passed_10_min"),
    )


def wheel_aggregates(vocab: Vocabulary, config: GameConfig = DEFAULT) -> list[Column]:
    v = vocab.label(F.col("mini_game_ri"), "mini_game_ri")
    return [
        _n(v == F.lit(config.wheel_impression_value)).alias("Wheel_Impression"),
        _n(v == F.lit(config.wheel_skip_value)).alias("Wheel_Skips"),
    ]


def count_aggregates(vocab: Vocabulary, config: GameConfig = DEFAULT) -> list[Column]:
    name = F.col("event_name")
    return [
        _n(name == F.lit("ad_rewarded")).alias("total_ads_watched"),
        _n(name == F.lit("question_completed")).alias("total_questions_answered"),
        _n(name == F.lit("game_ended")).alias("game_ended"),
        _n(name == F.lit("app_remove")).alias("app_removed"),
        F.max(F.coalesce(F.col("tutorial_video") == F.lit(config.tutorial_video_value), F.lit(False)))
        .cast("int")
        .alias("tutorial_completed"),
        (_n(name == F.lit(config.session_start_event)) > 1).alias("second_session"),
        *wheel_aggregates(vocab, config),
    ]


EVENT_COUNT_COLUMNS = (
    "total_ads_watched",
    "total_questions_answered",
    "game_ended",
    "app_removed",
    "tutorial_completed",
    "second_session",
    "Wheel_Impression",
    "Wheel_Skips",
    "Wheel_Spins",
)


def _with_spins(df: DataFrame) -> DataFrame:
    return df.withColumn("Wheel_Spins", F.col("Wheel_Impression") - F.col("Wheel_Skips"))


def user_event_counts(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    agg = user_rows(ev).groupBy(USER).agg(*count_aggregates(vocab, config))
    return _with_spins(agg).select(USER, *EVENT_COUNT_COLUMNS)


def last_event_aggregate(config: GameConfig = DEFAULT) -> Column:
    """Date and label of the last event that isn't noise, behind its place in the event order."""
    meaningful = F.coalesce(~F.col("event_name").isin(*config.user_noise_events), F.lit(True))
    return F.max(_placed(F.struct(F.col("utc_date").alias("d"), F.col("event_label").alias("name")), meaningful)).alias("last_event")


def _last_event_columns() -> list[Column]:
    last = F.col("last_event.value")
    return [last["d"].alias("last_event_date"), last["name"].alias("last_event_name")]


def user_last_event(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    return user_rows(ev).groupBy(USER).agg(last_event_aggregate(config)).select(USER, *_last_event_columns())


def conversion_aggregates(config: GameConfig = DEFAULT) -> list[Column]:
    return [F.max(is_true_text(F.col("flag_" + f), config)).cast("int").alias(f) for f in config.onboarding_flags]


def with_flag_texts(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """Onboarding flags as raw text (the registry may type them otherwise)."""
    from playpulse.operators.enrich import text_column

    return ev.select("*", *[text_column(ev, f).alias("flag_" + f) for f in config.onboarding_flags])


def user_conversion_flags(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    agg = user_rows(with_flag_texts(ev, config)).groupBy(USER).agg(*conversion_aggregates(config))
    return agg.select(USER, *config.onboarding_flags)


def video_aggregates(config: GameConfig = DEFAULT) -> list[Column]:
    views = _n((F.col("event_name") == F.lit("video_watched")) & (F.col("tutorial_video") == F.lit(config.tutorial_video_value)))
    return [
        views.alias("tutorial_views"),
        F.max(F.coalesce(F.col("wecolme_video") == F.lit(config.welcome_video_value), F.lit(False)))
        .cast("int")
        .alias("wecolme_video_played"),
    ]


def user_video_flags(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    agg = user_rows(ev).groupBy(USER).agg(*video_aggregates(config))
    return agg.select(
        USER,
        "tutorial_views",
        (F.col("tutorial_views") >= 1).cast("int").alias("tutorial_completed"),
        "wecolme_video_played",
    )


MILESTONE_COLUMNS = (
    "answered_first_question",
    "answered_second_question",
    "answered_third_question",
    "answered_ten_questions",
    "saw_mi",
    "second_session_started",
    "second_day_active",
    "passed_10_min",
)


def milestone_columns(config: GameConfig = DEFAULT) -> list[Column]:
    def flag(cond):
        return F.coalesce(cond, F.lit(False)).cast("int")

    answers = F.col("total_questions_answered")
    return [
        flag(answers >= 1).alias("answered_first_question"),
        flag(answers >= 2).alias("answered_second_question"),
        flag(answers >= 3).alias("answered_third_question"),
        flag(answers >= 10).alias("answered_ten_questions"),
        flag(F.col("total_characters_opened") >= 2).alias("saw_mi"),
        flag(F.col("total_sessions") >= 2).alias("second_session_started"),
        flag(F.col("last_date") > F.col("first_event_date")).alias("second_day_active"),
        flag(F.col("playtime_us") >= F.lit(int(config.ten_minutes_seconds * 1e6))).alias("passed_10_min"),
    ]


def user_milestones(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    return user_measures(ev, vocab, config).select(USER, *MILESTONE_COLUMNS)


USERS_MART_COLUMNS = (
    "user_pseudo_id",
    "first_event_date",
    "total_sessions",
    "total_characters_opened",
    "total_playtime_minutes",
    "country",
    "install_source",
    "operating_system",
    "operating_system_version",
    "is_limited_ad_tracking",
    "device_language",
    "version",
    "total_ads_watched",
    "total_questions_answered",
    "game_ended",
    "tutorial_completed",
    "second_session",
    "last_event_date",
    "last_event_name",
    "Wheel_Impression",
    "Wheel_Skips",
    "Wheel_Spins",
    "passed_10_min",
)

USERS_META_COLUMNS = (
    "user_pseudo_id",
    "pp_accepted",
    "video_start",
    "video_finished",
    "entered",
    "shown",
    "opened",
    "return",
    "closed",
    "drag",
    "answered_first_question",
    "answered_second_question",
    "answered_third_question",
    "saw_mi",
    "passed_10_min",
    "answered_ten_questions",
    "second_session_started",
    "second_day_active",
    "tutorial_completed",
    "wecolme_video_played",
    "start_version",
)


def session_level_measures(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    """What each session adds to its user's measures; a user's rows outside sessions count as one more."""
    label = vocab.label(F.col("character_name"), "character_name")
    return user_rows(with_flag_texts(ev, config)).groupBy(USER, "ga_session_id").agg(
        F.min("utc_date").alias("first_event_date"),
        F.max("utc_date").alias("last_date"),
        F.sort_array(F.collect_set(label)).alias("characters"),
        *[F.min(_placed(F.col(c), F.col(c).isNotNull())).alias(name) for name, c in FIRST_KNOWN.items()],
        *[F.max(_placed(F.col(c), F.col(c).isNotNull())).alias(name) for name, c in LAST_KNOWN.items()],
        *count_aggregates(vocab, config),
        _n(F.col("event_name") == F.lit(config.session_start_event)).alias("session_starts"),
        last_event_aggregate(config),
        *conversion_aggregates(config),
        *video_aggregates(config),
        *duration_aggregates(config),
    )


#: Measures of sessions that add up to the user's, and those of which the largest is the user's.
ADDED = (
    "total_ads_watched",
    "total_questions_answered",
    "game_ended",
    "app_removed",
    "Wheel_Impression",
    "Wheel_Skips",
    "tutorial_views",
)
LARGEST = ("last_date", "tutorial_completed", "wecolme_video_played", "last_event")


def user_measures(ev: DataFrame, vocab: Vocabulary, config: GameConfig = DEFAULT) -> DataFrame:
    """Every user measure from one scan: the events are aggregated by user and session, the sessions by user.

    Distinct sessions are then plain counts. Distinct characters come from the different casts of
    a user's sessions, whose number depends on the game's characters and not on the events.
    """
    agg = session_level_measures(ev, vocab, config).groupBy(USER).agg(
        F.min("first_event_date").alias("first_event_date"),
        F.count("ga_session_id").alias("total_sessions"),
        F.size(F.array_distinct(F.flatten(F.collect_set("characters")))).cast("bigint").alias("total_characters_opened"),
        *[F.min(name)["value"].alias(name) for name in FIRST_KNOWN],
        *[F.max(name)["value"].alias(name) for name in LAST_KNOWN],
        *[F.sum(name).alias(name) for name in ADDED],
        *[F.max(name).alias(name) for name in (*LARGEST, *config.onboarding_flags)],
        (F.sum("session_starts") > 1).alias("second_session"),
        _playtime_us(),
    )
    return _with_spins(agg).select(
        "*",
        rnd(F.col("playtime_us") / F.lit(6e7), 2).alias("total_playtime_minutes"),
        *_last_event_columns(),
        *milestone_columns(config),
        (F.col("tutorial_views") >= 1).cast("int").alias("video_tutorial_completed"),
    )


def users_mart(measures: DataFrame) -> DataFrame:
    """The user table: profile, playtime, event counts, last event and wheel activity."""
    return measures.select(*USERS_MART_COLUMNS)


def users_meta(measures: DataFrame) -> DataFrame:
    """Conversion flags, milestones, video flags and start version per user."""
    m = measures.drop("tutorial_completed").withColumnRenamed("video_tutorial_completed", "tutorial_completed")
    return m.select(*USERS_META_COLUMNS)


#: What a list of new users shows of each.
NEW_USER_COLUMNS = (
    *[c for c in PROFILE_COLUMNS if c != "start_version"],
    "total_playtime_minutes",
    "passed_10_min",
    *[c for c in EVENT_COUNT_COLUMNS if c != "app_removed"],
    "last_event_date",
    "last_event_name",
)


def with_measures(newest: DataFrame, measures: DataFrame) -> DataFrame:
    """The ranked newest users with their profile, playtime, event counts and last event."""
    return newest.select("rank", USER).join(measures, USER).select("rank", USER, *NEW_USER_COLUMNS)


def user_lifecycle(ev: DataFrame, as_of: dt.date | str = "2026-04-13", config: GameConfig = DEFAULT) -> DataFrame:
    """First and last seen, activity, churn, retention and status of each user as of a date."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    as_of_lit = F.lit(as_of)
    as_of_us = int(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    by_session = user_rows(ev).groupBy(USER, "ga_session_id").agg(
        F.min("event_timestamp").alias("first_us"),
        F.max("event_timestamp").alias("last_us"),
        F.count("*").alias("events"),
        F.sort_array(F.collect_set("utc_date")).alias("dates"),
    )
    # The different date sets of a user's sessions are few: most sessions lie within one date.
    agg = by_session.groupBy(USER).agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.count("ga_session_id").alias("total_sessions"),
        F.sum("events").alias("total_events"),
        F.array_distinct(F.flatten(F.collect_set("dates"))).alias("dates"),
    )
    agg = agg.select(
        "*", F.array_min("dates").alias("first_date"), F.array_max("dates").alias("last_date"), F.size("dates").cast("bigint").alias("active_days")
    )
    lifetime = F.datediff("last_date", "first_date")
    idle = F.datediff(as_of_lit, F.col("last_date"))
    labels = config.status_labels
    status = (
        F.when(idle >= config.churn_idle_days, F.lit(labels["churned"]))
        .when(F.datediff(as_of_lit, F.col("first_date")) < config.new_user_days, F.lit(labels["new"]))
        .when(idle < config.active_idle_days, F.lit(labels["active"]))
        .otherwise(F.lit(labels["dormant"]))
    )
    return agg.select(
        USER,
        F.timestamp_micros("first_us").alias("first_seen"),
        F.timestamp_micros("last_us").alias("last_seen"),
        "total_sessions",
        "total_events",
        lifetime.alias("lifetime_days"),
        idle.alias("days_since_last_seen"),
        (idle >= config.churn_idle_days).alias("is_churned"),
        (lifetime >= 0).alias("is_retained_1d"),
        (lifetime >= 7).alias("is_retained_7d"),
        (lifetime >= 30).alias("is_retained_30d"),
        "active_days",
        (F.col("active_days") >= 2).alias("is_active_1d"),
        (F.col("active_days") >= 7).alias("is_active_7d"),
        (F.col("active_days") >= 30).alias("is_active_30d"),
        (F.col("last_us") >= F.lit(as_of_us - 86_400_000_000)).alias("is_active_yesterday"),
        status.alias("user_status"),
    )

