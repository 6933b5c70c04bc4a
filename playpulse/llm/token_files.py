"""Token-id files: every document's ids, compressed on its own with a shared dictionary.

A folder of token files holds three tables:

- ``dictionary``: the dictionary, its SHA-256 hash and the bytes of an id.
- ``blocks``: some documents after another. ``frames`` holds their compressed ids end to end;
  ``doc_ids``, ``n_tokens`` and ``frame_ends`` are the index of one entry per document, so one
  short document can be read without its neighbours. ``dictionary_hash`` names the dictionary.
- ``shards``: how many ids stand before each shard. A shard is what one task wrote.

Documents stand in the order of their ids, across blocks and shards.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playpulse.llm.tables import unit_hash

BLOCK_BYTES = 4_000_000
BLOCKS = (
    "shard int, first_token long, dictionary_hash string, "
    "doc_ids array<long>, n_tokens array<int>, frame_ends array<long>, frames binary"
)
LEVEL = 3


class _Whole(Exception):
    """A word can't be encoded without its neighbours."""


class WordIds(dict):
    """The ids of words that follow a space, as little-endian numbers, worked out when first asked for.

    A byte-level tokenizer encodes letters, with the space before them, apart from a full stop
    or comma behind them and from a line break between words. What has other characters goes
    through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, code: str, most: int):
        super().__init__()
        self.tokenizer, self.code, self.most, self.older = tokenizer, code, most, {}
        self.marks = {c: self.encode(c) for c in ".,\n"}
        # How byte-level vocabularies write each byte: printable ones as they are, others from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.bytes = {b: b for b in shown} | {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in shown)}
        self.space = chr(self.bytes[32])

    def encode(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def letters(self, word: str, lead: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.bytes)
        return array(self.code, [t.id for t in self.tokenizer.model.tokenize(lead and self.space + word or word)]).tobytes()

    def work_out(self, word: str, lead: str = " ") -> bytes:
        if word.isalpha():
            return self.letters(word, lead)
        if word[-1] in ".," and word[:-1].isalpha():
            stem = self[word[:-1]] if lead else self.letters(word[:-1], lead)
            return stem + self.marks[word[-1]]
        before, _, after = word.partition("\n")
        if before and after and not before[-1].isspace() and not after[0].isspace():
            return self.work_out(before, lead) + self.marks["\n"] + self.work_out(after, "")
        return self.encode(lead + word)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Whole
        found = self.older.get(word) or self.work_out(word)
        if len(self) >= self.most:  # words of the last round that are used again come back
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found


class Encoder:
    """Encodes whole texts with a tokenizer, without added special tokens, each frequent word once.

    Byte-level tokenizers split a text before every space that a word follows, and encode
    what lies between on its own. Texts with other white space behind a space, or with a
    special token, and all texts for other tokenizers, are encoded whole.
    """

    def __init__(self, model: str, code: str, most: int = 100_000):
        # Spark's tasks fill the cores; threads of the tokenizer's own would compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        parts = json.loads(model)
        split = parts.get("pre_tokenizer") or {}
        plain = split.get("use_regex", True) and not split.get("add_prefix_space") and not parts.get("normalizer")
        self.by_word = split.get("type") == "ByteLevel" and parts["model"]["type"] == "BPE" and plain
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.words = WordIds(Tokenizer.from_str(model), code, most)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian numbers."""
        if self.by_word and not any(s in text for s in self.special):
            first, *words = text.split(" ")
            try:
                return self.words.encode(first) + b"".join(map(self.words.__getitem__, words))
            except _Whole:
                pass
        return self.words.encode(text)


def train_dictionary(
    docs: DataFrame, model: str, code: str, samples: int = 1000, sample_chars: int = 4000, size: int = 65_536
) -> bytes:
    """A dictionary trained on the ids of about ``samples`` pieces of text, picked by a hash of the id.

    Too few documents to train on give a dictionary of their ids themselves.
    """
    total = docs.count()
    place = 1 + F.floor(unit_hash(F.col("doc_id"), seed=1) * F.greatest(F.length("text") - sample_chars, F.lit(1)))
    picked = docs.where(unit_hash(F.col("doc_id")) * F.lit(total) < samples)
    picked = picked.select(F.substring(F.col("text"), place, F.lit(sample_chars)).alias("piece")).where("piece <> ''")
    pieces = list(map(Encoder(model, code).encode, sorted(r.piece for r in picked.collect())))
    try:
        return zstandard.train_dictionary(size, pieces, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:size]


def write_token_files(
    spark: SparkSession, docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, cached_words: int = 100_000
) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` and write the token files to ``path``.

    ``end_id`` follows each document. Null texts are empty. Rows that share an id stand in
    the order of their texts, rows without an id come first. No documents give empty tables.

    Each task remembers the ids of up to twice ``cached_words`` words; 100,000 more take about
    50 MB and save a tenth of the time.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    code = "H" if Tokenizer.from_str(model).get_vocab_size() <= 1 << 16 else "I"
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, model, code)
    digest = sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary), array(code).itemsize)], "hash string, data binary, id_bytes int").write.parquet(
        f"{path}/dictionary"
    )
    shared = spark.sparkContext.broadcast((model, dictionary))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, dictionary = shared.value
        encoder = Encoder(model, code, cached_words)
        coder = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary), write_checksum=True)
        end, width = array(code, [end_id]).tobytes(), array(code).itemsize
        shard, done = TaskContext.get().partitionId(), 0
        ids, counts, ends, frames = [], [], [], bytearray()

        def block() -> pa.RecordBatch:
            row = [shard, done - sum(counts), digest, ids, counts, ends, bytes(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _ARROW.types, strict=True)], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data = encoder.encode(text.as_py())
                frames += coder.compress(data + end)
                ids.append(doc_id.as_py())
                counts.append(len(data) // width + 1)
                ends.append(len(frames))
                done += counts[-1]
                if len(frames) >= BLOCK_BYTES:
                    yield block()
                    ids, counts, ends, frames = [], [], [], bytearray()
        if ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, BLOCKS).write.parquet(f"{path}/blocks")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    totals = blocks.select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task that wrote
    starts = totals.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    starts.write.parquet(f"{path}/shards")


_ARROW = pa.schema(
    [
        ("shard", pa.int32()),
        ("first_token", pa.int64()),
        ("dictionary_hash", pa.string()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int32())),
        ("frame_ends", pa.list_(pa.int64())),
        ("frames", pa.binary()),
    ]
)


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` for every document in the token files.

    ``start`` is the number of ids of all documents before it; ``ids_crc32`` is the checksum
    of its ids, each as four little-endian bytes. A block written with another dictionary
    than the folder's is an error.
    """
    own = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast((own["hash"], bytes(own["data"]), own["id_bytes"]))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, dictionary, width = shared.value
        coder = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError(f"a block of {path} needs dictionary {row['dictionary_hash']}")
                counts = np.array(row["n_tokens"], np.int64)
                frames, begins = memoryview(row["frames"]), [0, *row["frame_ends"]]
                sums = [
                    crc32(np.frombuffer(coder.decompress(frames[a:b]), f"<u{width}").astype("<u4"))
                    for a, b in zip(begins, row["frame_ends"], strict=False)
                ]
                starts = row["start"] + row["first_token"] + np.cumsum(counts) - counts
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    starts = spark.read.schema("shard int, start long").parquet(f"{path}/shards")
    return blocks.join(starts, "shard").mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long")
