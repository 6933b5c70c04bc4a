"""The days on which each user was active, as bit masks that can be kept and merged.

A mask holds 63 days, the bits of a number without its sign: bit ``n`` of ``days`` in block ``b``
stands for day ``63 * b + n`` after 1970-01-01. Masks of the same user and block merge by OR, in any order and any number of times.
Retention and active days of a new day therefore need the kept masks and the new day's events,
not the events of the past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.config import DEFAULT
from playpulse.functions.rounding import safe_ratio
from playpulse.functions.time import utc_date
from playpulse.operators.refresh import refresh_table

USER = "user_pseudo_id"
BLOCK_DAYS = 63
MASKS = "user_pseudo_id string, block bigint, days bigint"


def day_masks(events: DataFrame) -> DataFrame:
    """``(user_pseudo_id, block, days)`` of the events' users. Rows without a user or a time are left out."""
    day = F.unix_date(utc_date("event_timestamp")).cast("bigint")
    known = events.where(F.col(USER).isNotNull() & F.col("event_timestamp").isNotNull())
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(day, F.lit(BLOCK_DAYS)).cast("int"))
    return known.groupBy(USER, F.floor(day / BLOCK_DAYS).alias("block")).agg(F.bit_or(bit).alias("days"))


def merge_masks(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.unionByName(other).groupBy(USER, "block").agg(F.bit_or("days").alias("days"))


def _first_day(block: Column, days: Column) -> Column:
    lowest = days.bitwiseAND(-days)
    return block * BLOCK_DAYS + F.bit_count(lowest - 1)


def user_activity(masks: DataFrame, after: tuple[int, ...] = DEFAULT.retention_days) -> DataFrame:
    """Per user: first active date, number of active days and, for each N of ``after``, whether ``day_N`` days later they were active.

    A user has one mask for every 63 days of the calendar, whatever the number of their events.
    """
    per_user = masks.groupBy(USER).agg(
        F.min(_first_day(F.col("block"), F.col("days"))).alias("first"),
        F.sum(F.bit_count("days")).alias("active_days"),
        F.map_from_entries(F.collect_list(F.struct("block", "days"))).alias("masks"),
    )

    def active(n: int) -> Column:
        day = F.col("first") + n
        mask = F.coalesce(F.try_element_at("masks", F.floor(day / BLOCK_DAYS)), F.lit(0).cast("bigint"))
        return F.getbit(mask, F.pmod(day, F.lit(BLOCK_DAYS)).cast("int")) == 1

    first = F.date_from_unix_date(F.col("first").cast("int")).alias("first_date")
    return per_user.select(USER, first, "active_days", *[active(n).alias(f"day_{n}") for n in after])


def retention(masks: DataFrame, after: tuple[int, ...] = DEFAULT.retention_days) -> DataFrame:
    """Share of all users active exactly N days after their first day, one row per N."""
    users = user_activity(masks, after)
    totals = users.agg(F.count("*").alias("total_users"), *[F.count_if(f"day_{n}").alias(f"day_{n}") for n in after])
    rows = F.array(*[F.struct(F.lit(n).alias("n_days"), F.col(f"day_{n}").alias("retained_users")) for n in after])
    share = safe_ratio(F.lit(100) * F.col("retained_users"), F.col("total_users"), 2)
    return totals.select("total_users", F.inline(rows)).select("n_days", "total_users", "retained_users", share.alias("retention_pct"))


def refresh_masks(raw: DataFrame, folder: str) -> DataFrame:
    """Land the shards that ``folder`` lacks, merge their days into its masks and return these. One run at a time."""
    return refresh_table(raw, folder, MASKS, lambda kept, rows: merge_masks(kept, day_masks(rows)))[0]
