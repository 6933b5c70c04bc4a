"""Report datasets: the tables behind each chart and top list.

Matrices are long form (one row per character, tier and question); a chart pivots them.
Means of ratios are taken over integer thousandths so every engine sums them exactly.
Top lists use ``orderBy(...).limit(n)``, which Spark plans as a per-partition top-k
followed by a merge of at most ``n`` rows per partition, never a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.order import ORDER_COLUMNS
from playpulse.functions.rounding import rnd
from playpulse.functions.time import time_of_day, utc_date
from playpulse.operators.base import duration_aggregates, session_rows

MATRIX_KEYS = ("character_name", "current_tier", "current_question_index")
ITEM_RATIOS = (
    ("alicin", "alicin_use_ratio"),
    ("coffee", "coffee_use_ratio"),
    ("cauldron", "cauldron_use_ratio"),
    ("scroll", "scroll_use_ratio"),
)


def _mean_thousandths(col: str):
    return (F.sum(F.rint(F.col(col) * F.lit(1000.0)).cast("bigint")) / F.count(col) / F.lit(1000.0))


def ratio_matrix(question_ratios: DataFrame, measure: str) -> DataFrame:
    """Plain mean of a per-session ratio per (character, tier, question)."""
    return question_ratios.groupBy(*MATRIX_KEYS).agg(_mean_thousandths(measure).alias(measure))


def item_matrix(question_ratios: DataFrame) -> DataFrame:
    items = F.array(*[F.struct(F.lit(item).alias("item"), F.col(col).alias("ratio")) for item, col in ITEM_RATIOS])
    long = question_ratios.select(*MATRIX_KEYS, F.inline(items))
    agg = long.groupBy("item", *MATRIX_KEYS).agg(_mean_thousandths("ratio").alias("mean_ratio"))
    return agg.select("item", *MATRIX_KEYS, "mean_ratio")


def heatmap_columns(long: DataFrame) -> list[tuple[int, int]]:
    """The (tier, question) pairs present, read from the aggregated long form ."""
    rows = (
        long.select("current_tier", "current_question_index")
        .distinct()
        .orderBy("current_tier", "current_question_index")
        .collect()
    )
    return [(r.current_tier, r.current_question_index) for r in rows]


def wide_matrix(long: DataFrame, measure: str, columns: list[tuple[int, int]]) -> DataFrame:
    """Characters as rows and (tier, question) pairs as zero-filled columns, for display."""
    exprs = [
        F.coalesce(
            F.max(F.when((F.col("current_tier") == t) & (F.col("current_question_index") == q), F.col(measure))),
            F.lit(0.0),
        ).alias(f"T{t}-Q{q}")
        for t, q in sorted(columns)
    ]
    return long.groupBy("character_name").agg(*exprs).orderBy(F.lower("character_name"), "character_name")


def heatmap_cells(wide: DataFrame) -> DataFrame:
    """The cells of a heatmap with the places of their row and column, from 1."""
    fields = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("mean_ratio")) for c in wide.columns[1:]]
    place = F.row_number().over(Window.orderBy(F.lower("character_name"), "character_name"))  # one row per character
    placed = wide.select(place.alias("row_position"), "character_name", F.array(*fields).cast("array<struct<column_name:string,mean_ratio:double>>").alias("cells"))
    found = placed.select("row_position", "character_name", F.posexplode("cells").alias("place", "cell"))
    return found.select("row_position", "character_name", (F.col("place") + 1).alias("column_position"), "cell.*")


def cells(table: DataFrame, keys: list[str]) -> DataFrame:
    """A report table as one row per cell; rows are numbered by ``keys``, numbers kept apart from text.

    Report tables are aggregates with a row per day, event name or question at most.
    """
    out = []
    for name, dtype in table.dtypes:
        value, number = F.col(name), F.lit(None)
        if dtype == "timestamp":
            value = F.concat(utc_date(F.unix_micros(value)).cast("string"), F.lit(" "), time_of_day(F.unix_micros(value)))
        elif dtype in ("int", "bigint", "double"):
            value, number = F.lit(None), value
        out.append(F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("text"), number.cast("double").alias("number")))
    numbered = table.select(F.row_number().over(Window.orderBy(*keys)).alias("row_number"), F.array(*out).alias("cells"))
    return numbered.select("row_number", F.inline("cells"))


SERIES = (("users", "unique_users"), ("sessions", "unique_sessions"), ("ads", "ads_watched"), ("new_users", "new_users"))


def daily_series(daily: DataFrame) -> DataFrame:
    """Four daily series in long form, from the one-row-per-date activity table."""
    rows = F.array(*[F.struct(F.lit(s).alias("series"), F.col(c).cast("bigint").alias("value")) for s, c in SERIES])
    return daily.select("event_date", F.inline(rows))


def session_duration_histogram(ev: DataFrame, bin_minutes: float = 1.0, config: GameConfig = DEFAULT) -> DataFrame:
    per_session = session_rows(ev).groupBy("user_pseudo_id", "ga_session_id").agg(*duration_aggregates(config))
    long = per_session.where(F.col("duration_us") > F.lit(int(config.long_session_seconds * 1_000_000)))
    minutes = F.col("duration_us") / F.lit(6e7)
    bin_start = (F.floor(minutes / F.lit(float(bin_minutes))) * F.lit(float(bin_minutes))).cast("double")
    return long.groupBy(bin_start.alias("bin_start")).agg(F.count("*").alias("sessions"))


def churn_last_events(user_last: DataFrame, as_of: dt.date | str = "2026-04-13", threshold: int = 7) -> DataFrame:
    """Users idle more than ``threshold`` days before ``as_of``, counted by their last event."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    idle = user_last.where(
        F.col("last_event_name").isNotNull() & (F.datediff(F.lit(as_of), F.col("last_event_date")) > F.lit(threshold))
    )
    return idle.groupBy("last_event_name").agg(F.count("*").alias("users"))


def session_exit_events(long_sessions: DataFrame) -> DataFrame:
    return long_sessions.groupBy("last_event_name").agg(F.count("*").alias("sessions"))


def ranked_top(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank (a top-k, then a window over <= n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def most_active_users(ev: DataFrame, top_n: int = 100, config: GameConfig = DEFAULT) -> DataFrame:
    per_session = session_rows(ev).groupBy("user_pseudo_id", "ga_session_id").agg(*duration_aggregates(config))
    active = per_session.where(F.col("duration_us") > F.lit(int(config.active_session_seconds * 1_000_000)))
    per_user = active.groupBy("user_pseudo_id").agg(rnd(F.sum("duration_us") / F.lit(1e6), 2).alias("total_session_seconds"))
    return ranked_top(per_user, [F.col("total_session_seconds").desc(), F.col("user_pseudo_id").asc()], top_n)


def newest_users(ev: DataFrame, top_n: int = 100) -> DataFrame:
    firsts = ev.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(F.min("utc_date").alias("first_event_date"))
    return ranked_top(firsts, [F.col("first_event_date").desc(), F.col("user_pseudo_id").asc()], top_n)


def latest_technical_events(technical_with_order: DataFrame, top_n: int = 100) -> DataFrame:
    """The most recent technical events; ``technical_with_order`` carries ``__<order column>``.

    Events of the same place in the order follow their own columns, from the user on.
    """
    cols = [c for c in technical_with_order.columns if not c.startswith("__")]
    order = [F.col(c).desc_nulls_last() for c in (*["__" + c for c in ORDER_COLUMNS], *cols[cols.index("user_pseudo_id"):])]
    top = technical_with_order.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)
