"""Daily grain: activity per UTC date, ad breakdowns and cumulative users.

The date is a low-cardinality key, so every daily aggregate relies on map-side partial
aggregation; distinct users and sessions go through Spark's two-phase distinct
aggregation, which spreads the rows over (date, user) before counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.time import weekday_name

DAILY_COLUMNS = (
    "event_date",
    "weekday",
    "unique_users",
    "new_users",
    "android_users",
    "ios_users",
    "uninstall_count",
    "unique_sessions",
    "ads_watched",
    "questions_started",
    "questions_completed",
)
BREAKDOWNS = (("nwk", "ad_network"), ("unt", "ad_unit_id"), ("ins", "ad_instance"))


def daily_aggregates() -> list[Column]:
    user = F.col("user_pseudo_id")
    name = F.col("event_name")
    platform = F.col("platform")
    return [
        F.count_distinct(user).alias("unique_users"),
        F.count_if(name == F.lit("first_open")).alias("new_users"),
        F.count_distinct(F.when(platform == F.lit("ANDROID"), user)).alias("android_users"),
        F.count_distinct(F.when(platform == F.lit("IOS"), user)).alias("ios_users"),
        F.count_if(name == F.lit("app_remove")).alias("uninstall_count"),
        F.count_distinct(user, F.col("ga_session_id")).alias("unique_sessions"),
        F.count_if(name == F.lit("ad_rewarded")).alias("ads_watched"),
        F.count_if(name == F.lit("question_started")).alias("questions_started"),
        F.count_if(name == F.lit("question_completed")).alias("questions_completed"),
    ]


def daily_activity(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    agg = ev.groupBy(F.col("utc_date").alias("event_date")).agg(*daily_aggregates())
    return agg.select("event_date", weekday_name(F.col("event_date"), config).alias("weekday"), *DAILY_COLUMNS[2:])


def daily_ad_breakdown(ev: DataFrame) -> DataFrame:
    """Events per (date, breakdown, value) for ad network, unit and instance, as text."""
    from playpulse.operators.enrich import text_column

    pairs = F.array(
        *[F.struct(F.lit(b).alias("breakdown"), text_column(ev, k).alias("value")) for b, k in BREAKDOWNS]
    )
    long = ev.select(F.col("utc_date").alias("event_date"), F.inline(pairs)).where(F.col("value").isNotNull())
    return long.groupBy("event_date", "breakdown", "value").agg(F.count("*").alias("events"))


def pivot_column_names(values: list[tuple[str, str]]) -> list[tuple[str, str, str]]:
    """Column names ``<breakdown>_<value>``; names equal except for case get a numeric suffix
    so the table stays writable by case-insensitive engines."""
    seen: dict[str, int] = {}
    out = []
    for b, v in values:
        name = f"{b}_{v}"
        k = name.lower()
        seen[k] = seen.get(k, 0) + 1
        out.append((b, v, name if seen[k] == 1 else f"{name}__{seen[k]}"))
    return out


def daily_mart(ev: DataFrame, config: GameConfig = DEFAULT) -> DataFrame:
    """daily_activity plus one zero-filled column per ad network, unit and instance value.

    The breakdown is aggregated first (one row per date and value), so listing its values
    reads a table of at most dates x values rows. They are the names of the table's columns.
    """
    breakdown = daily_ad_breakdown(ev)
    values = [
        (r.breakdown, r.value)
        for r in breakdown.select("breakdown", "value").distinct().orderBy("breakdown", "value").collect()
    ]
    names = pivot_column_names(values)
    wide = breakdown.groupBy("event_date").agg(
        *[
            F.coalesce(F.sum(F.when((F.col("breakdown") == b) & (F.col("value") == v), F.col("events"))), F.lit(0)).alias(name)
            for b, v, name in names
        ]
    ) if names else breakdown.select("event_date").distinct()
    activity = daily_activity(ev, config)
    joined = activity.join(wide, "event_date", "left")
    return joined.select(*DAILY_COLUMNS, *[F.coalesce(F.col(f"`{name}`"), F.lit(0)).alias(name) for _, _, name in names])


def cumulative_users(ev: DataFrame) -> DataFrame:
    """Daily users, their running sum, users first seen each day and distinct users so far.

    The running sums are windows over the one-row-per-date result, not over events.
    """
    users = ev.where(F.col("user_pseudo_id").isNotNull())
    per_user_day = users.select("user_pseudo_id", F.col("utc_date").alias("d")).distinct()
    daily = per_user_day.groupBy("d").agg(F.count("*").alias("unique_users"))
    firsts = per_user_day.groupBy("user_pseudo_id").agg(F.min("d").alias("d")).groupBy("d").agg(F.count("*").alias("new_first_dates"))
    joined = daily.join(firsts, "d", "left").fillna(0, ["new_first_dates"])
    w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        F.col("d").alias("event_date"),
        "unique_users",
        F.sum("unique_users").over(w).alias("cumulative_user_days"),
        F.col("new_first_dates").cast("bigint").alias("new_first_dates"),
        F.sum("new_first_dates").over(w).cast("bigint").alias("cumulative_users"),
    )


def approx_daily_unique_users(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and sessions per date (relative SD ``rsd``)."""
    session = F.when(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull(),
        F.concat_ws("\u0001", F.col("user_pseudo_id"), F.col("ga_session_id").cast("string")),
    )
    agg = ev.groupBy(F.col("utc_date").alias("event_date")).agg(
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("approx_unique_users"),
        F.approx_count_distinct(session, rsd).cast("double").alias("approx_unique_sessions"),
    )
    return agg
