"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

If two 64-bit fingerprints differ in at most ``d`` bits and the bits are dealt to ``m``
parts with limits ``t`` whose sum of ``t + 1`` is ``d + 1``, the pair keeps the limit of at
least one part. Looking up each part within its own limit therefore finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.components import connected_components
from playpulse.llm.tables import WorkTables, columns_of, unit_hash, without

BITS = 64
#: Most members of a lookup bucket that are compared in one task; larger buckets are split.
BLOCK = 4096


def simhash(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The fingerprint of a whole text, as a signed 64-bit number.

    A bit is 1 if more than half of the hashes of the text's word shingles have it, repeats
    included. Fewer words than a shingle count as one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()  # on bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    spans = zip((ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """The SimHash fingerprint of a text column, as a long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def deal_bits(sample: np.ndarray, parts: int) -> list[int]:
    """Masks of ``parts`` equal groups of bits, correlated bits together.

    Bits that follow each other then spoil one part of a lookup instead of all of them.
    """
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits - bits.mean(axis=0) if len(sample) else np.zeros((1, BITS))
    cov = np.abs(centred.T @ centred)
    scale = np.sqrt(np.outer(np.diag(cov), np.diag(cov)))
    near = np.divide(cov, scale, out=np.zeros_like(cov), where=scale > 0)
    left, masks = list(range(BITS)), []
    for p in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS * (p + 1)) // parts - (BITS * p) // parts:
            group.append(left.pop(int(np.argmax(near[np.ix_(group, left)].sum(axis=0)))))
        masks.append(sum(1 << b for b in group))
    return masks


def allot_limits(sample: np.ndarray, total: int, masks: list[int], max_bits: int) -> list[int]:
    """The bit limit of each part (-1: not looked up) that costs least, by dynamic programming.

    The cost of a limit is the number of lookup keys it needs plus the candidates it brings:
    the share of sampled pairs within the limit, or of random pairs if that is more, carried on
    to ``total`` fingerprints.
    """
    pairs = sample[:, None] ^ sample[None, :]
    pairs = pairs[np.triu_indices(len(sample), 1)]

    def cost(mask: int, limit: int) -> float:
        if limit < 0:
            return 0.0
        width = mask.bit_count()
        within = float((np.bitwise_count(pairs & np.uint64(mask)) <= limit).mean()) if len(pairs) else 0.0
        chance = sum(comb(width, k) for k in range(limit + 1)) / 2**width
        return total * sum(comb(width, k) for k in range((limit + 1) // 2 + 1)) + total**2 / 2 * max(within, chance)

    best = {0: (0.0, [])}  # by the sum of limit + 1 so far
    for mask in masks:
        best = {
            spent: min(
                (best[spent - step][0] + cost(mask, step - 1), [*best[spent - step][1], step - 1])
                for step in range(min(spent, mask.bit_count() + 1) + 1)
                if spent - step in best
            )
            for spent in range(max_bits + 2)
        }
    return best[max_bits + 1][1]


def linking_pairs(
    spark: SparkSession, prints: DataFrame, max_bits: int = 4, parts: int = 2, sample_size: int = 1500
) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints that connect all distinct values of ``prints(fp)`` within ``max_bits`` bits.

    Two fingerprints are connected by these pairs exactly if a chain of fingerprints, each
    within ``max_bits`` bits of the next, joins them. Both sides of a lookup carry the keys
    within half the part's limit, so two values within the limit share a key. Buckets of more
    than ``BLOCK`` members are compared block by block in separate tasks. The bounded sample of
    fingerprints decides only which lookups are cheap, never what they find.
    """
    work = WorkTables(spark, "fingerprint-lookups")
    total = prints.count()
    picked = prints.where(unit_hash(F.col("fp")) * F.lit(total) < sample_size).collect()
    sample = np.sort(np.array([r.fp for r in picked], np.int64)).view(np.uint64)
    masks = deal_bits(sample, parts)
    limits = allot_limits(sample, total, masks, max_bits)
    lookups = [(n, m, _flips(m, t)) for n, (m, t) in enumerate(zip(masks, limits, strict=True)) if t >= 0]

    rows = _union(
        prints.select("fp", F.lit(n).alias("part"), _part("fp", m).alias("value"), _exploded(flips))
        .select("fp", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("key"))
        for n, m, flips in lookups
    )
    # A bucket with more than BLOCK members has a key next to a part value that many share.
    frequent = _union(
        prints.groupBy(_part("fp", m).alias("value")).count().where(F.col("count") * len(flips) > BLOCK)
        .select(F.lit(n).alias("part"), "value", _exploded(flips))
        .select("part", F.col("value").bitwiseXOR(F.col("flip")).alias("key"))
        for n, m, flips in lookups
    )
    frequent = work.save(frequent.distinct(), "frequent")
    sizes = rows.join(frequent, ["part", "key"], "left_semi").groupBy("part", "key").count()
    large = sizes.where(F.col("count") > BLOCK).select("part", "key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    large = work.save(large, "large")

    blocks = F.coalesce("blocks", F.lit(1))
    own, other = F.pmod(F.xxhash64("fp"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    bucket = ["part", "key", "low", "high"]
    dealt = (
        rows.join(large, ["part", "key"], "left")
        .select("fp", "part", "key", own.alias("own"), other.alias("other"))
        .select("fp", "part", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .repartition(*bucket)
        .sortWithinPartitions(*bucket)
        .select(*bucket, "fp")
    )
    return dealt.mapInArrow(lambda batches: _connect(batches, max_bits), "a long, b long").distinct()


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _part(fp: str, mask: int) -> Column:
    return F.col(fp).bitwiseAND(F.lit(_signed(mask)))


def _flips(mask: int, limit: int) -> list[int]:
    """What to flip in a part to get every value within half its limit."""
    own = [1 << b for b in range(BITS) if mask >> b & 1]
    return [sum(bits) for k in range((limit + 1) // 2 + 1) for bits in combinations(own, k)]


def _exploded(flips: list[int]) -> Column:
    return F.explode(F.array(*[F.lit(_signed(x)).cast("long") for x in flips])).alias("flip")


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _connect(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each bucket; a bucket may go on in the next batch."""
    held = np.empty((0, 5), np.int64)
    for batch in batches:
        rows = np.column_stack([np.asarray(c).astype(np.int64) for c in batch.columns])
        rows = np.concatenate([held, rows])
        starts = np.flatnonzero(np.r_[True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)])
        held = rows[starts[-1] :]
        yield _pairs(rows[: starts[-1], 4], starts, max_bits)
    yield _pairs(held[:, 4], np.array([0, len(held)]), max_bits)


def _pairs(prints: np.ndarray, bounds: np.ndarray, max_bits: int, small: int = 16) -> pa.RecordBatch:
    found = []
    sizes = np.diff(bounds)
    end = np.repeat(bounds[1:], sizes)
    at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= small), sizes))
    for step in range(1, small):
        at = at[at + step < end[at]]
        near = at[_apart(prints[at], prints[at + step]) <= max_bits]
        found.append(np.column_stack([prints[near], prints[near + step]]))
    for k in np.flatnonzero(sizes > small):
        found.append(_stars(prints[bounds[k] : bounds[k + 1]], max_bits))
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of bits that differ; numpy counts those of the absolute value, hence unsigned."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _stars(prints: np.ndarray, max_bits: int, chunk: int = 256) -> np.ndarray:
    """Each fingerprint of a large bucket with the first one that it is connected to."""
    pairs, left = [], prints
    while len(left):
        root, edge, left = left[0], left[:1], left[1:]
        while len(edge) and len(left):
            now, edge = edge[:chunk], edge[chunk:]
            near = (_apart(left[:, None], now[None, :]) <= max_bits).any(axis=1)
            pairs.append(np.column_stack([left[near], np.full(near.sum(), root)]))
            edge, left = np.concatenate([edge, left[near]]), left[~near]
    return np.concatenate([np.empty((0, 2), np.int64), *pairs])


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs(doc_id, text)``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included.
    Null and empty texts have fingerprint 0 and are linked like any other. Copies share a
    fingerprint, and only distinct fingerprints are searched. No documents give no rows.
    """
    work = WorkTables(spark, "near-duplicates")
    prints = work.save(docs.select("doc_id", fingerprint("text", shingle_words).alias("fp")), "prints")
    distinct = work.save(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = linking_pairs(spark, distinct.select("fp"), max_bits)
    linked = connected_components(spark, links).withColumnRenamed("node", "fp").join(distinct, "fp")
    linked = work.save(linked, "linked")
    smallest = work.save(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest")
    linked = linked.join(smallest, "component").select("fp", "component_id")
    labels = distinct.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(work.save(labels, "labels"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with the smallest id of their group; columns as given.

    A row repeated under one id counts once. Rows without an id can't be told apart and stay.
    """
    groups = near_duplicate_groups(spark, docs, shingle_words, max_bits)
    groups = WorkTables(spark, "near-duplicate-groups").save(groups, "groups")
    kept = without(docs, groups.where(F.col("doc_id") != F.col("component_id")))
    repeated = groups.groupBy("doc_id").count().where((F.col("count") > 1) & F.col("doc_id").isNotNull())
    once = kept.join(repeated.select("doc_id"), "doc_id", "left_semi").select(*columns_of(docs))
    return without(kept, repeated).unionByName(once.dropDuplicates(["doc_id", "text"]))
