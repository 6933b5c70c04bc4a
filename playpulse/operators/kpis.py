"""Headline KPIs: volume, sessions, ads, retention, stability and tutorial completion.

Event-grain KPIs are one global aggregate (map-side partial aggregation, one final row).
KPIs that need sessions or users as well come from the summary, which computes the
global, per-session and per-user grains in one grouping-sets aggregate, so every KPI
query reads its input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.rounding import rnd, safe_ratio
from playpulse.functions.time import utc_date
from playpulse.operators import activity


def event_totals(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    name = F.col("event_name")
    return ev.agg(
        F.min("utc_date").alias("first_date"),
        F.max("utc_date").alias("last_date"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("utc_date").alias("dates"),
        F.count_if(name == F.lit("ad_rewarded")).alias("ads"),
        F.count_if(name == F.lit("app_exception")).alias("exceptions"),
        F.count_if(name == F.lit("ad_load_failed")).alias("load_failures"),
        F.count_distinct(
            F.when(F.col("tutorial_video") == F.lit(config.tutorial_video_value), F.col("user_pseudo_id"))
        ).alias("tutorial_users"),
    )


def kpi_volume(ev: DataFrame) -> DataFrame:
    t = event_totals(ev)
    return t.select(
        F.date_format("first_date", "dd.MM.yyyy").alias("from_date"),
        F.date_format("last_date", "dd.MM.yyyy").alias("to_date"),
        F.coalesce(F.datediff("last_date", "first_date"), F.lit(0)).alias("total_days"),
        F.col("users").alias("total_users"),
        safe_ratio(F.col("users"), F.col("dates"), 2).alias("users_per_day"),
    )


def _session_columns(t: DataFrame):
    total = F.col("long_sessions")
    return [
        total.alias("total_sessions"),
        safe_ratio(total, F.col("session_dates"), 2).alias("sessions_per_day"),
        safe_ratio(total, F.col("users"), 2).alias("sessions_per_user"),
        F.coalesce(rnd(F.col("mean_minutes"), 2), F.lit(0.0)).alias("average_session_duration_minutes"),
    ]


def kpi_sessions(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """Long sessions, per day, per user and mean minutes (one scan, through the summary)."""
    return kpi_summary(ev, config).select(
        "total_sessions", "sessions_per_day", "sessions_per_user", "average_session_duration_minutes"
    )


def _ad_columns():
    ads = F.col("ads")
    return [
        ads.alias("total_ads_viewed"),
        safe_ratio(ads, F.col("users"), 2).alias("ads_per_user"),
        safe_ratio(ads, F.col("users") * F.col("dates"), 2).alias("ads_per_user_per_day"),
        safe_ratio(ads, F.col("long_sessions"), 2).alias("ads_per_session"),
    ]


def kpi_ads(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """Rewarded ads and their ratios per user, user-day and long session (one scan)."""
    return kpi_summary(ev, config).select("total_ads_viewed", "ads_per_user", "ads_per_user_per_day", "ads_per_session")


def _stability_columns():
    return [
        F.col("exceptions").alias("app_exceptions"),
        safe_ratio(F.col("exceptions"), F.col("long_sessions"), 2).alias("app_exceptions_per_session"),
        safe_ratio(F.col("load_failures"), F.col("long_sessions"), 2).alias("ad_load_failures_per_session"),
    ]


def kpi_stability(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """App exceptions and failures per long session (one scan)."""
    return kpi_summary(ev, config).select("app_exceptions", "app_exceptions_per_session", "ad_load_failures_per_session")


def _tutorial_column():
    return safe_ratio(F.lit(100) * F.col("tutorial_users"), F.col("users"), 2).alias("tutorial_completion_pct")


def kpi_tutorial(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    return event_totals(ev, config).select(_tutorial_column())


def retention(ev: DataFrame, days=DEFAULT.retention_days) -> DataFrame:
    """Share of all users active exactly N days after their first day, one row per N."""
    return activity.retention(activity.day_masks(ev), days)


KPI_SUMMARY_COLUMNS = (
    "from_date",
    "to_date",
    "total_days",
    "total_users",
    "users_per_day",
    "total_sessions",
    "sessions_per_day",
    "sessions_per_user",
    "average_session_duration_minutes",
    "total_ads_viewed",
    "ads_per_user",
    "ads_per_user_per_day",
    "ads_per_session",
    "retention_1d_pct",
    "retention_7d_pct",
    "retention_30d_pct",
    "app_exceptions",
    "app_exceptions_per_session",
    "ad_load_failures_per_session",
    "tutorial_completion_pct",
)


def kpi_summary(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """All twenty headline KPIs as one row, from a single scan.

    The events are first added up by session and date, which leaves few rows. One grouping-sets
    aggregate of these produces three grains at once — the global row, one row per (user, session)
    and one row per user — and a final global aggregate over those rows
    derives every KPI. Distinct users are counted as per-user rows, so the plan has no
    distinct aggregates; the only sets it keeps are sets of calendar dates.
    """
    name = F.col("event_name")
    ts = F.col("event_timestamp")
    user, sid = F.col("user_pseudo_id"), F.col("ga_session_id")
    tutorial = F.coalesce(F.col("tutorial_video") == F.lit(config.tutorial_video_value), F.lit(False))
    by_date = ev.groupBy(user, sid, "utc_date").agg(
        F.count_if(name == F.lit("ad_rewarded")).alias("ads"),
        F.count_if(name == F.lit("app_exception")).alias("exceptions"),
        F.count_if(name == F.lit("ad_load_failed")).alias("load_failures"),
        F.max(tutorial).alias("tutorial"),
        F.max(F.when(~name.isin(*config.duration_excluded_events), ts)).alias("end_us"),
        F.min(F.when(name == F.lit(config.session_start_event), ts)).alias("start_us"),
        F.min(ts).alias("first_us"),
    )
    grains = by_date.groupingSets([[], [user, sid], [user]], user, sid).agg(
        F.grouping_id().alias("gid"),
        F.min("utc_date").alias("first_date"),
        F.max("utc_date").alias("last_date"),
        F.collect_set("utc_date").alias("dates"),
        *[F.sum(c).alias(c) for c in ("ads", "exceptions", "load_failures")],
        F.max("tutorial").alias("tutorial"),
        (F.max("end_us") - F.min("start_us")).alias("duration_us"),
        F.min("first_us").alias("first_us"),
    )
    # grouping_id bits: user_pseudo_id is the high bit, ga_session_id the low bit.
    is_global = F.col("gid") == F.lit(3)
    is_session = (F.col("gid") == F.lit(0)) & user.isNotNull() & sid.isNotNull()
    is_user = (F.col("gid") == F.lit(1)) & user.isNotNull()
    long = is_session & (F.col("duration_us") > F.lit(int(config.long_session_seconds * 1_000_000)))
    days = config.retention_days
    totals = grains.agg(
        F.max(F.when(is_global, F.col("first_date"))).alias("first_date"),
        F.max(F.when(is_global, F.col("last_date"))).alias("last_date"),
        F.count_if(is_user).alias("users"),
        F.coalesce(F.max(F.when(is_global, F.size("dates"))), F.lit(0)).alias("dates"),
        F.coalesce(F.max(F.when(is_global, F.col("ads"))), F.lit(0)).alias("ads"),
        F.coalesce(F.max(F.when(is_global, F.col("exceptions"))), F.lit(0)).alias("exceptions"),
        F.coalesce(F.max(F.when(is_global, F.col("load_failures"))), F.lit(0)).alias("load_failures"),
        F.count_if(is_user & F.col("tutorial")).alias("tutorial_users"),
        F.count_if(long).alias("long_sessions"),
        F.size(F.collect_set(F.when(is_session, utc_date("first_us")))).alias("session_dates"),
        F.avg(F.when(long, F.col("duration_us") / F.lit(6e7))).alias("mean_minutes"),
        F.count_if(is_user).alias("retention_users"),
        *[
            F.count_if(is_user & F.array_contains("dates", F.date_add("first_date", d))).alias(f"r_{d}")
            for d in days
        ],
    )
    t = totals
    return t.select(
        F.date_format("first_date", "dd.MM.yyyy").alias("from_date"),
        F.date_format("last_date", "dd.MM.yyyy").alias("to_date"),
        F.coalesce(F.datediff("last_date", "first_date"), F.lit(0)).alias("total_days"),
        F.col("users").alias("total_users"),
        safe_ratio(F.col("users"), F.col("dates"), 2).alias("users_per_day"),
        *_session_columns(t),
        *_ad_columns(),
        *[
            safe_ratio(F.lit(100) * F.col(f"r_{d}"), F.col("retention_users"), 2).alias(f"retention_{d}d_pct")
            for d in days
        ],
        *_stability_columns(),
        _tutorial_column(),
    )
