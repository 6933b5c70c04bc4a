"""The typed event frame every mart starts from.

``event_frame`` keeps the daily-shard rows and adds, as plain columns, every registered
event parameter (typed), the UTC date, the display label of the event and a partition
salt for rows outside a session. It is a lazy projection: Catalyst prunes whatever a
query does not use, so building the wide frame costs nothing for narrow queries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.config import DEFAULT, GameConfig
from playpulse.functions.order import ORDER_COLUMNS, order_by
from playpulse.functions.params import ParamRegistry, param, typed_columns_from_bags
from playpulse.functions.time import utc_date
from playpulse.functions.vocab import Vocabulary
from playpulse.operators.flatten import PARAM_ORDER
from playpulse.sources.tables import daily_events

# Rows without a session key are spread over this many window partitions per user.
OUTSIDE_SESSION_SPREAD = 1 << 20


def event_frame(
    raw: DataFrame, registry: ParamRegistry, vocab: Vocabulary | None = None, wide: bool = False, keys: Iterable[str] | None = None
) -> DataFrame:
    """Daily-shard rows with typed parameters, ``utc_date`` and (given a vocabulary) ``event_label``.

    With ``wide`` the parameters are read through one key->value map per row, which is
    cheaper when a job keeps every parameter (materialising the event table); otherwise
    each parameter is its own lookup, which Catalyst drops when a query does not use it.
    Building and analysing all of them takes seconds, so queries that know their ``keys`` name them.
    """
    ev = daily_events(raw)
    # Known parameters are there even if the registry lacks them, as text.
    if keys is None:
        keys = dict.fromkeys([*registry.keys("event"), *PARAM_ORDER])
    taken = set(ev.columns)
    keys = [k for k in keys if k not in taken]
    extra = [utc_date("event_timestamp").alias("utc_date")]
    if vocab is not None:
        extra.append(vocab.label(F.col("event_name"), "event_name").alias("event_label"))
    if wide:
        typed = typed_columns_from_bags(ev, [("event_params", k, registry.type_of(k), k) for k in keys])
        return typed.select("*", *extra)
    params = [registry.column(k).alias(k) for k in keys]
    return ev.select(*[F.col(c) for c in ev.columns], *params, *extra)


def session_salt() -> Column:
    """0 for rows in a session; otherwise a per-row spread, so that rows without a session
    key never pile up in one window partition."""
    inside = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    spread = F.pmod(
        F.xxhash64(*[F.col(c) for c in ORDER_COLUMNS], F.col("event_previous_timestamp")),
        F.lit(OUTSIDE_SESSION_SPREAD),
    ) + F.lit(1)
    return F.when(inside, F.lit(0)).otherwise(spread)


def with_session_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("session_salt", session_salt())


SESSION_PARTITION = ("user_pseudo_id", "ga_session_id", "session_salt")


def session_window(unbounded_to_current: bool = False):
    w = Window.partitionBy(*SESSION_PARTITION).orderBy(*order_by())
    if unbounded_to_current:
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return w


def in_session() -> Column:
    return F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()


def session_rows(df: DataFrame) -> DataFrame:
    return df.where(in_session())


def duration_aggregates(config: GameConfig = DEFAULT) -> list[Column]:
    """Per-session duration parts: ``duration_us`` is the latest event other than the
    uninstall/update/clear events minus the earliest session start (NULL without one)."""
    ts = F.col("event_timestamp")
    end = F.max(F.when(~F.col("event_name").isin(*config.duration_excluded_events), ts))
    start = F.min(F.when(F.col("event_name") == F.lit(config.session_start_event), ts))
    return [
        (end - start).alias("duration_us"),
        F.min(ts).alias("first_us"),
        F.max(ts).alias("last_us"),
    ]


def label_param(vocab: Vocabulary, column: str, map_name: str | None = None) -> Column:
    """A parameter's display label, else its value."""
    return vocab.label(F.col(column), map_name or column)


def text_param(key: str) -> Column:
    return param(key, "string")
