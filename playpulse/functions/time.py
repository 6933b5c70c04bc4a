"""Time expressions: epoch conversions, UTC weekday and local dayparts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig


def utc_timestamp(micros: str | Column) -> Column:
    c = F.col(micros) if isinstance(micros, str) else micros
    return F.timestamp_micros(c)


def utc_date(micros: str | Column) -> Column:
    """UTC calendar date of an epoch-µs value (the session time zone does not matter)."""
    c = F.col(micros) if isinstance(micros, str) else micros
    return F.date_from_unix_date(F.floor(c / F.lit(86_400_000_000)).cast("int"))


def time_of_day(micros: str | Column) -> Column:
    """UTC time of day as ``HH:mm:ss.SSSSSS`` text."""
    c = F.col(micros) if isinstance(micros, str) else micros
    us_of_day = F.pmod(c, F.lit(86_400_000_000))
    secs = F.floor(us_of_day / F.lit(1_000_000))
    return F.format_string(
        "%02d:%02d:%02d.%06d",
        (secs / 3600).cast("int"),
        (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
        F.pmod(us_of_day, F.lit(1_000_000)).cast("int"),
    )


def weekday_index(date: Column) -> Column:
    """0 for Monday .. 6 for Sunday."""
    return F.weekday(date)


def weekday_name(date: Column, config: GameConfig = DEFAULT) -> Column:
    names = F.array(*[F.lit(n) for n in config.weekday_names])
    return F.element_at(names, weekday_index(date) + 1)


def weekend_label(date: Column, config: GameConfig = DEFAULT) -> Column:
    return F.when(date.isNull(), F.lit(None)).when(
        weekday_index(date) >= 5, F.lit(config.weekend_label)
    ).otherwise(F.lit(config.weekday_label))


def daypart(hour: Column, config: GameConfig = DEFAULT) -> Column:
    """Daypart label of a local hour; hours outside the listed ranges are night."""
    expr = None
    for lo, hi, label in config.dayparts:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(hour.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit(config.night_label)))
