"""The total order of events and the session key.

Ties on the event time are broken by the upload bundle, the position in the bundle and
the event code, so that "first", "last", "previous" and "next" are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_COLUMNS = ("event_timestamp", "event_bundle_sequence_id", "batch_event_index", "event_name")
SESSION_KEYS = ("user_pseudo_id", "ga_session_id")


def order_struct(prefix: str = "") -> Column:
    """The event order as one comparable struct (for ``min_by`` / ``max_by``)."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ORDER_COLUMNS])


def order_by(columns=ORDER_COLUMNS) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def in_session() -> Column:
    return F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
