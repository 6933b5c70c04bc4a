"""Benchmark decontamination: find test items that training documents contain.

The test items form a small BM25 index. Every passage of every document is a query against
it, and items that score above a threshold are then aligned with the document, word by word and
in order, so that a copy with a few changed words is found too.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.tables import without

_TERM = re.compile(r"[^\W_]+")
#: The last sentence or line of an item is its answer, what stands before is its question.
_ANSWER = re.compile(r"(?<=[.?!:])\s+|\n")
HITS = "array<struct<item:int,score:double,question_overlap:double,answer_overlap:double>>"

STEP = 32  # words from one passage to the next; a passage is two steps long
PIECE = 40  # longer items are indexed in pieces of at most so many words
BLOCK = 8  # pieces with a common upper bound
CELLS = 250_000  # bounds that are worked out at a time, one for each passage and block
PART = 5  # words that a question or an answer has at least when it is aligned


def terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


def overlap_share(part: np.ndarray, words: np.ndarray) -> float:
    """How much of ``part`` some stretch of ``words`` holds in order: 1 less the share of words changed, left out or put in.

    Both are word numbers. The stretch may begin and end anywhere.
    """
    place = np.arange(len(words) + 1, dtype=np.int32)
    edits = np.zeros_like(place)  # of the best stretch that ends at each place
    for word in part:
        new = edits + 1
        np.minimum(new[1:], edits[:-1] + (words != word), out=new[1:])
        edits = np.minimum.accumulate(new - place) + place
    return float(len(part) - edits.min()) / len(part)


class ItemIndex:
    """BM25 weights of the pieces of test items, with the largest weight of each term per block.

    A piece's weights are divided by their sum, so a passage that holds every word of the
    piece scores 1, whatever the piece's length.
    """

    def __init__(self, texts: list[str], k1: float = 1.2, b: float = 0.75):
        parts = []
        pieces, self.item = [], []
        for n, text in enumerate(texts):
            words = terms(text)
            # Both parts get words of the other until they are long enough to bear a changed word.
            size = min(PART, len(words))
            answer = max(size, len(terms(_ANSWER.split(text.rstrip())[-1])))
            question = max(size, len(words) - answer)
            parts.append((words[:question], words[len(words) - answer :]))
            count = -(-len(words) // PIECE)
            for k in range(count):
                pieces.append(Counter(words[k * len(words) // count : (k + 1) * len(words) // count]))
                self.item.append(n)
        holders = Counter(w for piece in pieces for w in piece)
        mean = sum(p.total() for p in pieces) / max(1, len(pieces))
        postings = defaultdict(dict)
        for n, piece in enumerate(pieces):
            norm = k1 * (1 - b + b * piece.total() / mean)
            weight = {
                w: log(1 + (len(pieces) - holders[w] + 0.5) / (holders[w] + 0.5)) * f * (k1 + 1) / (f + norm)
                for w, f in piece.items()
            }
            for w, x in weight.items():
                postings[w][n] = x / sum(weight.values())
        # Number 0 stands for words that no item has.
        self.number = {w: n for n, w in enumerate(sorted(postings), 1)}
        self.parts = [tuple(map(self.numbers, both)) for both in parts]
        self.postings: list[dict[int, list]] = [{} for _ in range(len(postings) + 1)]  # by block
        for w, number in self.number.items():
            for n, x in postings[w].items():
                self.postings[number].setdefault(n // BLOCK, []).append((n, x))
        self.blocks = -(-len(pieces) // BLOCK)
        self.first = np.cumsum([0, *map(len, self.postings)])
        self.block = np.array([block for held in self.postings for block in held], np.int64)
        self.top = np.array([max(x for _, x in own) for held in self.postings for own in held.values()])

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))

    def search(self, words: np.ndarray, threshold: float) -> dict[int, float]:
        """The items that score ``threshold`` or more in some passage, with their best score.

        A long document is searched in stretches, each of which begins with the last half passage
        of the one before, so that the memory needed doesn't depend on the document's length.
        """
        found: dict[int, float] = {}
        stretch = max(1, CELLS // self.blocks) * STEP
        for start in range(0, len(words), stretch):
            for n, score in self._search(words[start : start + stretch + STEP], threshold).items():
                found[n] = max(found.get(n, 0.0), score)
        return found

    def _search(self, words: np.ndarray, threshold: float) -> dict[int, float]:
        """The same for one stretch.

        The largest weights of a block bound the score of its pieces. They are added up for
        all its passages at once, and only pieces of blocks whose bound reaches the threshold
        are scored.
        """
        steps = max(1, -(-len(words) // STEP) - 1)
        # A word counts once in each step; a passage is two steps.
        own = np.unique(np.arange(len(words)) // STEP * len(self.postings) + words)
        step, known = np.divmod(own, len(self.postings))
        size = self.first[known + 1] - self.first[known]
        where = np.repeat(self.first[known] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cells = np.repeat(step, size) * self.blocks + self.block[where]
        bound = np.bincount(cells, self.top[where], minlength=(steps + 1) * self.blocks).reshape(-1, self.blocks)
        start = np.searchsorted(step, np.arange(steps + 2))
        found: dict[int, float] = {}
        for s, block in np.argwhere(bound[:steps] + bound[1 : steps + 1] >= threshold).tolist():
            scores: dict[int, float] = defaultdict(float)
            for w in set(known[start[s] : start[min(s + 2, steps + 1)]].tolist()):
                for n, x in self.postings[w].get(block, ()):
                    scores[n] += x
            for n, score in scores.items():
                if score >= threshold:
                    found[self.item[n]] = max(found.get(self.item[n], 0.0), score)
        return found

    def leaks(self, text: str | None, threshold: float, overlap: float) -> list[tuple]:
        words = self.numbers(terms(text or ""))
        if not len(words) or not self.blocks:
            return []
        hits = []
        for n, score in sorted(self.search(words, threshold).items()):
            shares = [overlap_share(part, words) for part in self.parts[n]]
            if min(shares) >= overlap:
                hits.append((n, score, *shares))
        return hits


def find_leaks(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.6,
    overlap: float = 0.8,
    shard_chars: int = 8_000_000,
) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for the test items that ``docs`` hold.

    An item has leaked if a passage of the document scores ``threshold`` or more for it and
    the document holds at least the share ``overlap`` of both its question and its answer, each
    in order. A word that is changed, left out or put in counts against it, so one in five may
    be. Parts shorter than five words are taken together with the words next to them; a question
    whose one-word answer is missing is therefore found as well. There is one row per document
    and item, none for clean documents.

    The items are indexed in shards of about ``shard_chars`` characters, picked by a hash, so
    that the index sent to the executors is bounded; each shard is one pass over the documents.
    Items and documents without words never match. Copies of an item are reported each.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", F.col("text").alias("_item"))
    chars = items.agg(F.sum(F.length("_item"))).first()[0] or 0
    shards = chars // shard_chars + 1
    found = None
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("_item"), F.lit(shards)) == shard).collect()
        own.sort(key=lambda r: (r[1], str(r[0])))
        index = spark.sparkContext.broadcast(ItemIndex([r[1] for r in own]))
        ids = F.array(*[F.lit(r[0]) for r in own]).cast(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>")
        hits = docs.select("doc_id", F.explode(_search(index, threshold, overlap)(F.col("text"))).alias("hit"))
        hits = hits.select(
            "doc_id", F.get(ids, F.col("hit.item")).alias("item_id"), "hit.score", "hit.question_overlap", "hit.answer_overlap"
        )
        found = hits if found is None else found.unionByName(hits)
    return found


def _search(index, threshold: float, overlap: float):
    @F.pandas_udf(HITS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([index.value.leaks(t, threshold, overlap) for t in batch], dtype=object)

    return search


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no leaked test item; columns as given. Rows without an id stay."""
    return without(docs, find_leaks(spark, docs, benchmark))
