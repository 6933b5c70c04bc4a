"""Ordered scans within a key that stay parallel when one key is huge.

Forward fill, previous-row and next-row lookups need the rows of a key (a session, say)
in event order. A window partitioned by the key alone sends all of a key's rows to one
task, so one very large key stalls the job. Here rows are ordered within (key, time
bucket) partitions instead, and the little that crosses a bucket boundary — the last
non-NULL values of each bucket, its last row, its first timestamp, and totals over the
key — is taken from a per-bucket summary with one row per (key, bucket), so the result
is exact. The summary is an aggregate with map-side partial aggregation, so the only full shuffle
is the one that orders the rows; the summary, its window and the join back are small.

A bucket that still holds very many rows, of a load test for instance, is cut at places of
its own event order, so that its parts are of about the same size even if all its rows have one time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.order import ORDER_COLUMNS, order_by
from playpulse.functions.params import quoted
from playpulse.sources.tables import stored

BUCKET_MICROS = 3_600_000_000
#: A bucket of more rows is cut into parts of about so many.
BUCKET_ROWS = 1_000_000
#: Rows of such a bucket that are looked at to find the cuts.
CUT_SAMPLE = 10_000


def with_buckets(df: DataFrame, keys: list[str], order, micros: int = BUCKET_MICROS, most_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``__bucket``, the time slot of each row and its part of that; buckets follow the event order within a key."""
    slot, place = F.floor(F.col("event_timestamp") / F.lit(micros)), F.struct(*order)
    sizes = df.groupBy(*keys, slot.alias("__slot")).agg(F.count("*").alias("__rows"))
    large = sizes.where(F.col("__rows") > most_rows).collect()  # fewer than one for every ``most_rows`` rows
    if not large:
        return df.withColumn("__bucket", F.struct(slot.alias("slot"), F.lit(0).alias("part")))
    large = F.broadcast(df.sparkSession.createDataFrame(large, sizes.schema).toDF(*[f"__of{n}" for n in range(len(keys) + 1)], "__rows"))
    same = reduce(and_, [c.eqNullSafe(F.col(f"__of{n}")) for n, c in enumerate([*map(F.col, keys), slot])])
    rows = df.join(large, same, "left")
    looked_at = F.pmod(F.xxhash64(*order), F.greatest(F.floor(F.col("__rows") / CUT_SAMPLE), F.lit(1))) == 0
    of = [f"__of{n}" for n in range(len(keys) + 1)]
    seen = rows.where(F.col("__rows").isNotNull() & looked_at).groupBy(*of, "__rows").agg(F.sort_array(F.collect_set(place)).alias("seen"))
    every = F.greatest(F.ceil(F.size("seen") * F.lit(most_rows) / F.col("__rows")), F.lit(1))
    cuts = seen.withColumn("every", every).select(*[F.col(c).alias(f"__cut{c}") for c in of], F.filter("seen", lambda _, i: (i + 1) % F.col("every") == 0).alias("cuts"))
    rows = rows.join(F.broadcast(cuts), reduce(and_, [F.col(c).eqNullSafe(F.col(f"__cut{c}")) for c in of]), "left")
    part = F.coalesce(F.size(F.filter("cuts", lambda cut: cut <= place)), F.lit(0))
    return rows.select(*[quoted(c) for c in df.columns], F.struct(slot.alias("slot"), part.alias("part")).alias("__bucket"))


def ordered_scan(
    df: DataFrame,
    keys,
    fill=(),
    prev=(),
    next_timestamp: str | None = None,
    key_totals: dict | None = None,
    bucket_micros: int = BUCKET_MICROS,
    bucket_rows: int = BUCKET_ROWS,
    order=ORDER_COLUMNS,
    of_keys: Callable[[DataFrame], DataFrame] | None = None,
    store: bool = False,
) -> DataFrame:
    """Add ordered-scan columns to ``df`` (which must hold the order columns).

    With ``store`` the rows are written to a table of their own first, so ``df`` is computed once and every
    step reads only the columns that it needs. Buckets of more than ``bucket_rows`` rows are then cut into
    parts; that takes a count of the rows, which a lazy frame isn't computed for.

    * ``fill``: column names; ``<c>`` is replaced by its last non-NULL value so far in the key.
    * ``prev``: ``{output: expression}`` — the expression's value on the previous row of the key.
    * ``next_timestamp``: output name for the next row's ``event_timestamp`` in the key.
    * ``key_totals``: ``{output: (kind, expression)}`` with kind ``min`` or ``max`` over the key.
    * ``order``: the columns that order a key's rows, the event time first.
    * ``of_keys``: makes a table of the rows with the keys, each once, and further columns, which every row of the key
      gets. They come with the summary of its bucket, so the rows aren't shuffled for them.
    """
    place = F.struct(*[F.col(c) for c in order])
    keys = list(keys)
    prev = dict(prev) if prev else {}
    key_totals = dict(key_totals or {})
    wk = keys + ["__bucket"]
    rows_w = Window.partitionBy(*wk).orderBy(*order_by(order))
    upto_w = rows_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucket_w = Window.partitionBy(*wk)
    ts = F.col("event_timestamp")

    if store:
        base = with_buckets(stored(df, "ordered-rows"), keys, order, bucket_micros, bucket_rows)
    else:
        base = df.withColumn("__bucket", F.floor(ts / F.lit(bucket_micros)))
    prev_struct = F.struct(*[expr.alias(name) for name, expr in prev.items()]) if prev else None
    cols = [F.col(f"`{c}`") for c in base.columns]
    summary_aggs = []
    for c in fill:
        cols.append(F.last(F.col(c), ignorenulls=True).over(upto_w).alias(f"__in_{c}"))
        summary_aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), place)).alias(f"__bl_{c}"))
    if prev:
        cols.append(F.lag(prev_struct).over(rows_w).alias("__prev_in"))
        cols.append((F.row_number().over(rows_w) == 1).alias("__first_in_bucket"))
        summary_aggs.append(F.max_by(prev_struct, place).alias("__bucket_last_row"))
    if next_timestamp:
        cols.append(F.lead(ts).over(rows_w).alias("__next_in"))
        summary_aggs.append(F.min(ts).alias("__bucket_first_ts"))
    for name, (kind, expr) in key_totals.items():
        summary_aggs.append((F.min(expr) if kind == "min" else F.max(expr)).alias(f"__bt_{name}"))
    windowed = base.select(*cols)
    # The per-bucket summary is a plain aggregate: partial aggregation on the map side
    # makes its shuffle one row per (key, bucket) and task, however large a key is.
    summary = base.groupBy(*wk).agg(*summary_aggs)

    by_bucket = Window.partitionBy(*keys).orderBy("__bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    carried = [F.col(k) for k in wk]
    for c in fill:
        carried.append(F.last(F.col(f"__bl_{c}"), ignorenulls=True).over(before).alias(f"__cb_{c}"))
    if prev:
        carried.append(F.lag("__bucket_last_row").over(by_bucket).alias("__prev_bucket_row"))
    if next_timestamp:
        carried.append(F.lead("__bucket_first_ts").over(by_bucket).alias("__next_bucket_ts"))
    for name, (kind, _) in key_totals.items():
        agg = F.min(f"__bt_{name}") if kind == "min" else F.max(f"__bt_{name}")
        carried.append(agg.over(whole).alias(f"__kt_{name}"))
    by_place, added = summary.select(*carried), []
    if of_keys is not None:
        more = of_keys(base)
        added = [c for c in more.columns if c not in keys]
        by_place = by_place.join(more, keys, "left")
    stitched = windowed.join(by_place, wk, "left")

    out = [F.col(f"`{c}`") for c in df.columns if c not in fill]
    out += [F.coalesce(F.col(f"__in_{c}"), F.col(f"__cb_{c}")).alias(c) for c in fill]
    for name in prev:
        out.append(
            F.when(F.col("__first_in_bucket"), F.col(f"__prev_bucket_row.{name}")).otherwise(F.col(f"__prev_in.{name}")).alias(name)
        )
    if next_timestamp:
        out.append(F.coalesce(F.col("__next_in"), F.col("__next_bucket_ts")).alias(next_timestamp))
    out += [F.col(f"__kt_{name}").alias(name) for name in key_totals]
    out += [F.col(c) for c in added]
    return stitched.select(*out)
