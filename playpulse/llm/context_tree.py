"""Language-model scores by context-tree weighting.

The model predicts a text byte by byte, and each byte as eight binary decisions. Every decision has a
Krichevsky-Trofimov estimate after the last 0, 1, ... up to ``depth`` bytes, and context-tree weighting mixes
the estimates of all these lengths by how well each has predicted the training texts.

After training, the probability of a byte depends on it and the ``depth`` bytes before it alone. So the
model is a table with one row for each such sequence in the corpus. It grows with the corpus and is
never in one place: texts are read in blocks, and each block gets the rows that its own texts need.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, pi

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_64_intdigest

from playpulse.llm.tables import WorkTables

#: Bytes of context. Six bytes, context and next, make a key below 2**48; keys of words are negative.
DEPTH = 5
#: Closes a text; it counts as its last word.
END = b"\n"
#: Bytes of text that are handled at once, and that share their rows of the model.
PIECE_BYTES, BLOCK_BYTES = 1 << 20, 1 << 26
#: Subtrees of contexts that share so many last bytes are worked out in one task; what lies above is one small table.
SHARED = 2
SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double, n_bytes long"

_LOG_HALF = log(0.5)


def words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased; white space is the space and the ASCII control white space."""
    return (text or "").encode().lower().split()


def word_key(word: bytes) -> int:
    return -1 - (xxh3_64_intdigest(word) >> 1)


def stream_of(texts: list[list[bytes]]) -> bytes:
    """The words of texts with a space between them and ``END`` after each text; a text begins after ``DEPTH`` spaces."""
    return b"".join(b"%b%b%b" % (b" " * DEPTH, b" ".join(t), END) for t in texts)


def byte_keys(stream: bytes) -> Iterator[np.ndarray]:
    """The key of every byte of a stream but the first ``DEPTH``, some at a time.

    A key holds the last byte before it, then the one before that and so on, and the byte itself at the end.
    """
    codes = np.frombuffer(stream, np.uint8)
    # Eight bytes from each place on, read as one number whose last byte is the highest.
    windows = np.ndarray(len(stream), "<u8", stream + bytes(8), strides=(1,))
    for start in range(0, len(stream) - DEPTH, PIECE_BYTES):
        stop = min(start + PIECE_BYTES, len(stream) - DEPTH)
        keys = windows[start:stop] << 8
        keys &= (1 << 8 * (DEPTH + 1)) - 1
        keys |= codes[start + DEPTH : stop + DEPTH]
        yield keys.view(np.int64)


def is_lead(keys: np.ndarray) -> np.ndarray:
    """Which keys belong to the spaces that a text begins after. No text has a space there itself."""
    before = keys >> 8 * DEPTH
    return (keys & 255 == ord(" ")) & ((before == ord(" ")) | (before == END[0]))


def sums_by_text(stream: bytes, values: Iterator[np.ndarray], texts: int) -> np.ndarray:
    """The values of a stream's bytes, which come as those of ``byte_keys`` do, summed for each text."""
    ends = np.flatnonzero(np.frombuffer(stream, np.uint8)[DEPTH:] == END[0])
    sums, done = np.zeros(texts), 0
    for own in values:
        first, last = np.searchsorted(ends, (done, done + len(own) - 1))
        starts = np.append(0, ends[first:last] + 1 - done)
        sums[first : last + 1] += np.add.reduceat(own, starts)
        done += len(own)
    return sums


def log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series, eight steps further on, where it is exact to twelve digits."""
    far = x + 8
    steps = np.prod([x + k for k in range(8)], axis=0)
    return (far - 0.5) * np.log(far) - far + log(2 * pi) / 2 + 1 / (12 * far) - 1 / (360 * far**3) - np.log(steps)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - log(pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """For nodes with these counts: the weighted log probability, and the share of the node's own estimate in it.

    ``longer`` is the sum of the weighted log probabilities of the contexts one byte longer; None for the longest.
    """
    own = log_estimate(zeros, ones)
    if longer is None:
        return own, np.ones(len(own))
    both = np.logaddexp(_LOG_HALF + own, _LOG_HALF + longer)
    return both, np.exp(_LOG_HALF + own - both)


class Subtrees:
    """All contexts of ``SHARED`` to ``DEPTH`` bytes for the sorted ``keys``, which came up ``counts`` times."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels, self.shorter = [(keys, counts)], []
        for _ in range(DEPTH - SHARED):
            keys, counts = self.levels[-1]
            found, place = np.unique(keys >> 16 << 8 | keys & 255, return_inverse=True)
            self.levels.append((found, np.bincount(place, counts)))
            self.shorter.append(place)

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray, pd.DataFrame]]:
        """For each of a byte's eight bits: the bit and its probability in the longest of these contexts mixed with all
        shorter ones, for every key; and the nodes of the shortest contexts."""
        for bit in range(8):
            nodes, longer, path = None, None, []
            for level, (keys, counts) in enumerate(self.levels):
                parts = keys >> (8 - bit)
                new = np.append(True, parts[1:] != parts[:-1])
                first, node = np.flatnonzero(new), np.cumsum(new) - 1
                ones = np.add.reduceat(counts * (keys >> (7 - bit) & 1), first)
                zeros = np.add.reduceat(counts, first) - ones
                if level:
                    longer = np.bincount(node[self.shorter[level - 1][nodes]], weighted, len(first))
                weighted, share = weigh(zeros, ones, longer)
                path.append((node, (ones + 0.5) / (zeros + ones + 1), share))
                nodes = first
            one, place = None, np.arange(len(self.levels[0][0]))
            places = [place := place if not level else self.shorter[level - 1][place] for level in range(len(path))]
            for (node, own, share), place in zip(path, places, strict=True):
                at = node[place]
                one = own[at] if one is None else share[at] * own[at] + (1 - share[at]) * one
            keys = self.levels[-1][0][nodes]
            last = (keys >> 8 * SHARED & 255) << 8 | 1 << bit | (keys & 255) >> (8 - bit)
            yield self.levels[0][0] >> (7 - bit) & 1, one, pd.DataFrame({"node": last, "zeros": zeros, "ones": ones, "weighted": weighted})


class Top:
    """The nodes of the last byte and of no context: at most 257 * 255, whatever the corpus."""

    def __init__(self, nodes: pd.DataFrame):
        counts, node = np.zeros((3, 256, 256)), nodes["node"].to_numpy(np.int64)
        counts[:, node >> 8, node & 255] = nodes[["zeros", "ones", "weighted"]].to_numpy(float).T
        zeros, ones, longer = counts
        weighted, share = weigh(zeros.ravel(), ones.ravel(), longer.ravel())
        self.levels = [((ones.ravel() + 0.5) / (zeros + ones + 1).ravel(), share)]
        zeros, ones = zeros.sum(0), ones.sum(0)
        self.levels.append(((ones + 0.5) / (zeros + ones + 1), weigh(zeros, ones, weighted.reshape(256, 256).sum(0))[1]))

    def mix(self, keys: np.ndarray, bit: int, one: np.ndarray) -> np.ndarray:
        prefix = 1 << bit | (keys & 255) >> (8 - bit)
        for at, (own, share) in zip(((keys >> 8 * DEPTH) << 8 | prefix, prefix), self.levels, strict=True):
            one = share[at] * own[at] + (1 - share[at]) * one
        return one


def _subtrees(batches: Iterator[pa.RecordBatch], least: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of whole subtrees, from batches in the order of the keys."""
    kept: list[tuple] = []

    def joined() -> tuple:
        return tuple(np.concatenate(c) for c in zip(*kept, strict=True))

    for batch in batches:
        if batch.num_rows:
            kept.append((batch["key"].to_numpy(), batch["n"].to_numpy().astype(float)))
        if sum(len(k) for k, _ in kept) >= least:
            keys, counts = joined()
            trees = keys >> 8 * (DEPTH - SHARED + 1)
            cut = int(np.searchsorted(trees, trees[-1]))
            if cut:
                yield keys[:cut], counts[:cut]
            kept = [(keys[cut:], counts[cut:])]
    if kept:
        yield joined()


def byte_probabilities(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """``(key, value)``: the decimal logarithm of each byte's probability after its context, from ``counts(key, n)``."""
    tree = F.shiftright("key", 8 * (DEPTH - SHARED + 1))
    ordered = counts.repartition(tree).sortWithinPartitions("key")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _subtrees(batches):
            nodes = pd.concat([nodes for _, _, nodes in Subtrees(keys, n).bits()])
            yield pa.RecordBatch.from_pandas(nodes.groupby("node", as_index=False).sum(), preserve_index=False)

    nodes = ordered.mapInArrow(summed, "node long, zeros double, ones double, weighted double")
    top = spark.sparkContext.broadcast(Top(nodes.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).toPandas()))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _subtrees(batches):
            total = np.zeros(len(keys))
            for k, (bit, one, _) in enumerate(Subtrees(keys, n).bits()):
                one = top.value.mix(keys, k, one)
                total += np.log10(np.where(bit == 1, one, 1 - one))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total)], ["key", "value"])

    return ordered.mapInArrow(predicted, "key long, value double")


class _Block:
    """Texts of one task and how often their words and bytes came up in those to learn from."""

    def __init__(self, block: int):
        self.block, self.size, self.words, self.others, self.bytes = block, 0, Counter(), set(), []

    def add(self, texts: list[list[bytes]], learn: bool) -> bytes:
        for own in texts:
            (self.words if learn else self.others).update(own)
        self.words[END] += len(texts) * learn
        stream = stream_of(texts)
        for keys in byte_keys(stream):
            place, found = pd.factorize(keys)
            self.bytes.append(pa.table({"key": found, "n": np.bincount(place, minlength=len(found)) * int(learn)}))
        self.size += len(stream)
        return stream

    def counts(self) -> pa.Table:
        if not self.bytes:
            return pa.table({"key": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        found = pa.concat_tables(self.bytes).group_by("key", use_threads=False).aggregate([("n", "sum")]).rename_columns(["key", "n"])
        found = found.filter(~is_lead(found["key"].to_numpy()))
        self.words.update(dict.fromkeys(self.others, 0))
        own = pa.table({"key": pa.array([word_key(w) for w in self.words], pa.int64()), "n": pa.array(list(self.words.values()), pa.int64())})
        return pa.concat_tables([found.select(["key", "n"]), own]).sort_by("key")


def read_blocks(docs: DataFrame, kind: str) -> DataFrame:
    """The texts of ``docs(id, learn, text)`` in blocks, and the keys that each block needs with their counts in it.

    A row has either some texts, packed in ``stream``, and their ``ids``, or a ``key`` and the number ``n``.
    """
    ids_type = pa.list_(to_arrow_type(docs.schema["id"].dataType))
    schema = pa.schema([("block", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("ids", ids_type), ("stream", pa.binary())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        block, coder = _Block(number), zstandard.ZstdCompressor(level=3)
        waiting: dict[bool, list] = {True: [], False: []}
        sizes = {True: 0, False: 0}

        def piece(learn: bool) -> pa.RecordBatch:
            ids, texts = zip(*waiting[learn], strict=True)
            waiting[learn], sizes[learn] = [], 0
            stream = coder.compress(block.add(list(texts), learn))
            row = [[block.block], [None], [None], [list(ids)], [stream]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, schema.types, strict=True)], schema=schema)

        def keys() -> Iterator[pa.RecordBatch]:
            found = block.counts()
            n = len(found)
            columns = [pa.array(np.full(n, block.block)), found["key"], found["n"], pa.nulls(n, schema.types[3]), pa.nulls(n, pa.binary())]
            yield from pa.table(columns, schema=schema).to_batches(max_chunksize=100_000)

        for batch in batches:
            for own, learn, text in zip(*(batch[c].to_pylist() for c in ("id", "learn", "text")), strict=True):
                waiting[learn].append((own, words(text)))
                sizes[learn] += len(text or "") + DEPTH
                if sizes[learn] >= PIECE_BYTES:
                    yield piece(learn)
                if block.size >= BLOCK_BYTES:
                    yield from (piece(k) for k in (True, False) if waiting[k])
                    yield from keys()
                    block = _Block(block.block + 1)
        yield from (piece(k) for k in (True, False) if waiting[k])
        yield from keys()

    return docs.mapInArrow(packed, f"block long, key long, n long, ids array<{kind}>, stream binary")


def score_texts(spark: SparkSession, docs: DataFrame, learn: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores for every row of ``docs``, learnt from those for which ``learn`` is true.

    ``score`` is the decimal logarithm of the probability that the context-tree model gives the text, its words
    in lower case with one space between them and an end; ``n_bytes`` is the length of that, so
    ``-score / n_bytes / log10(2)`` is the code length in bits per byte. ``base_score`` is the same by the words'
    own frequencies, ``n_tokens`` counts words and the end, ``n_known`` those among them that were learnt, and
    ``train_tokens`` all that were learnt.

    A null text is empty: it has only an end. Repeated rows and ids are scored, and learnt from, one by one, and a null
    ``learn`` is false. Long texts are read whole, some megabytes at a time. If nothing is learnt, every bit has
    probability one half. No rows give none.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    work = WorkTables(spark, "context-tree")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    blocks = work.save(read_blocks(rows, kind), "blocks")
    needed = blocks.where("key is not null").select("block", "key", "n")
    counts = work.save(needed.groupBy("key").agg(F.sum("n").alias("n")), "counts")
    of_words, of_bytes = counts.where("key < 0"), counts.where("key >= 0")
    tokens, distinct = of_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = byte_probabilities(spark, of_bytes).unionByName(of_words.select("key", F.col("n").cast("double").alias("value")))
    answers = needed.select(F.col("block").alias("asks"), "key").join(values.hint("shuffle_hash"), "key")

    def scored(packed: pa.Table, answers: pa.Table) -> pa.Table:
        model = pd.Series(answers["value"].to_numpy(), index=pd.Index(answers["key"].to_numpy()))
        values, index, by_word = model.to_numpy(), model.index, {}
        by_byte = np.append(values, 0.0)
        everything = tokens + 0.5 * (distinct + 1)
        unknown = float(np.log10(0.5 / everything))
        coder, out = zstandard.ZstdDecompressor(), []
        for ids, stream in zip(packed["ids"], packed["stream"], strict=True):
            stream = coder.decompress(stream.as_py())
            # What a text begins after isn't in the model; it adds nothing.
            score = sums_by_text(stream, (by_byte[index.get_indexer(keys)] for keys in byte_keys(stream)), len(ids))
            new = list({*stream.split(), END}.difference(by_word))
            found = values[index.get_indexer([word_key(w) for w in new])]
            by_word.update(zip(new, np.log10((found + 0.5) / everything).tolist(), strict=True))
            rows = []
            for own in stream.split(END)[:-1]:
                shares = [*map(by_word.__getitem__, own.split()), by_word[END]]
                rows.append((len(shares), len(shares) - shares.count(unknown), tokens, sum(shares), len(own) - DEPTH + 1))
            names = ["n_tokens", "n_known", "train_tokens", "base_score", "n_bytes"]
            found = dict(zip(names, map(pa.array, zip(*rows, strict=True)), strict=True))
            out.append(pa.table({id_col: ids.values, "score": score, **found}).select([id_col, *names[:4], "score", "n_bytes"]))
        return pa.concat_tables(out)

    texts = blocks.where("stream is not null").select("block", "ids", "stream")
    return texts.groupBy("block").cogroup(answers.groupBy("asks")).applyInArrow(scored, f"`{id_col}` {kind}, {SCORES}")
