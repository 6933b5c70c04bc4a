"""Mixing sources to target weights, by weighted sampling without replacement.

A source whose target exceeds its size repeats whole epochs first. What is left of the target
is filled with documents in the order of Efraimidis-Spirakis keys, which favour high quality.
All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.tables import WORD, WorkTables, columns_of, unit_hash

#: Sampling keys are grouped in this many ranges for each source; only one range is ever sorted.
RANGES = 4096
#: A source's words come this near to its target, as a share of it, if its documents allow it.
GAP = 0.002


def source_targets(sizes: DataFrame, weights: list[float], share: float = 1.0, most_epochs: float = 3.0) -> DataFrame:
    """``(source, source_size, target)`` for every source of ``sizes(source, size)``.

    Sources in the order of their names, null last, weigh ``weights``, repeating. They share
    ``share`` of all sizes by weight, but none gets more than ``most_epochs`` times its size;
    the excess goes to the others by weight until none is above. Sources are few enough for
    one task: one row each.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    # Sources reach their limit in the order of limit / weight.
    order = Window.orderBy("level_needed", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), number % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("level_needed", F.col("most") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("open", F.col("level_needed") > F.col("level"))
        .withColumn("first_open", F.min(F.when(F.col("open"), F.struct("level_needed", "level"))).over(everything))
        .withColumn("target", F.when(F.col("open"), F.col("weight") * F.col("first_open.level")).otherwise(F.col("most")))
        .select("source", "source_size", "target")
    )


def clean_share(text: Column) -> Column:
    """The default quality: the share of characters that aren't markup or decoration, at least 0.05."""
    return F.greatest(1 - F.try_divide(F.regexp_count(text, F.lit(r"[#*$%&|<>!]")), F.length(text)), F.lit(0.05))


class SourceMix:
    """How often a mix takes each row of ``docs(doc_id, text, source)``.

    A document's key is ``-ln(u) / quality`` with ``u`` drawn from a hash of its id, so reruns
    agree. In each source the documents with the smallest keys are taken until the next one
    doesn't fit into the target; what is then open is filled by the remaining ones of the nearest size.

    Only sums over ranges of keys are needed to find the range in which a source's budget
    ends. Rows are sorted in that range alone, whatever the size of the source.

    Null texts have size 0. A row without an id takes part in whole epochs only; rows that
    share an id are taken together. A null source is a source of its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        docs: DataFrame,
        weights: list[float],
        quality: Callable[[Column], Column] = clean_share,
        seed: int = 0,
        most_epochs: float = 3.0,
    ):
        self.quality, self.seed = quality, seed
        work = WorkTables(spark, "source-mix")
        text = F.coalesce("text", F.lit(""))
        sized = docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), self._key().alias("key"))
        self.sized = sized = work.save(sized, "sized")
        targets = work.save(source_targets(sized, weights, most_epochs=most_epochs), "targets")

        epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        targets = targets.withColumn("epochs", epochs)
        targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        # The last range that begins within the budget is the one in which it ends.
        so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = sized.groupBy("source", self._range().alias("range")).agg(F.sum("size").alias("size"))
        ranges = ranges.withColumn("before", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
        ends = ranges.join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
        ends = ends.where(F.col("before") <= F.col("rest")).groupBy("source")
        ends = ends.agg(F.max(F.struct("range", "before")).alias("end")).select(F.col("source").alias("s"), "end.*")
        self.limits = work.save(
            targets.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").withColumnRenamed("range", "end_range"),
            "limits",
        )

        rows = self._limited(sized)
        in_order = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
        last = rows.where(self._range() == F.col("end_range")).withColumn("filled", F.col("before") + F.sum("size").over(in_order))
        last = work.save(last.where(F.col("filled") <= F.col("rest")).select("doc_id", "source", "filled"), "last-range")
        filled = last.groupBy(F.col("source").alias("s")).agg(F.max("filled").alias("filled"))
        gaps = self.limits.join(filled, F.col("source").eqNullSafe(F.col("s")), "left")
        gaps = gaps.select(F.col("source").alias("s"), "target", (F.col("rest") - F.coalesce("filled", "before")).alias("gap"))
        gaps = work.save(gaps, "gaps")
        left = rows.where(self._range() >= F.col("end_range")).select("doc_id", "source", "size", "key")
        left = left.where("doc_id is not null and size > 0").join(last.select("doc_id"), "doc_id", "left_anti")
        taken = last.select("doc_id")
        # One more document of each source, as near to its gap as can be, until the gap is small or none brings it closer.
        for step in count():
            near = left.join(gaps.where(F.col("gap") > F.col("target") * GAP), F.col("source").eqNullSafe(F.col("s")))
            nearest = F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "key", "doc_id", "size")).alias("nearest")
            more = near.where(F.col("size") < 2 * F.col("gap")).groupBy("source").agg(nearest).select("source", "nearest.doc_id", "nearest.size")
            more = work.save(more, f"more-{step}")
            if more.isEmpty():
                break
            taken = taken.unionByName(more.select("doc_id"))
            left = left.join(F.broadcast(more.select("doc_id")), "doc_id", "left_anti")
            gaps = gaps.join(more.select("source", "size"), F.col("source").eqNullSafe(F.col("s")), "left")
            gaps = work.save(gaps.select("s", "target", (F.col("gap") - F.coalesce("size", F.lit(0))).alias("gap")), f"gaps-{step}")
        taken = taken.where(F.col("doc_id").isNotNull()).distinct()
        self.taken = work.save(taken.withColumn("also", F.lit(1)), "taken")

    def _key(self) -> Column:
        quality = F.coalesce(self.quality(F.col("text")), F.lit(1.0))
        return -F.log(unit_hash(F.col("doc_id"), seed=self.seed)) / quality

    def _range(self) -> Column:
        return F.floor((1 - F.exp(-F.col("key"))) * RANGES)

    def _limited(self, rows: DataFrame) -> DataFrame:
        limits = self.limits.withColumnRenamed("source", "_limit_of")
        return rows.join(limits, F.col("source").eqNullSafe(F.col("_limit_of"))).drop("_limit_of")

    def _copies(self, rows: DataFrame) -> DataFrame:
        rows = self._limited(rows).join(self.taken, "doc_id", "left")
        copies = F.col("epochs") + F.when(self._range() < F.col("end_range"), 1).otherwise(F.coalesce("also", F.lit(0)))
        return rows.withColumn("copies", copies.cast("long"))

    def report(self) -> DataFrame:
        """``(doc_id, source, size, source_size, target, copies, taken)`` for every row; ``taken`` counts words."""
        rows = self._copies(self.sized).withColumn("taken", F.col("copies") * F.col("size"))
        return rows.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")

    def apply(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs``, each as often as the mix takes it; columns as given."""
        rows = docs.select(F.struct(*columns_of(docs)).alias("row"), "doc_id", "source", self._key().alias("key"))
        rows = self._copies(rows).where(F.col("copies") > 0)
        rows = rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        return rows.select("row.*")
