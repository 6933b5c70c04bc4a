"""Fill-in-the-middle: cut texts at line boundaries and move the middle to the end.

A text's boundaries are held by a learned index: a few straight segments that predict the place of
each boundary from its number, within an error bound, and the small differences that correct the
prediction exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MOVED = "n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass
class BoundaryIndex:
    """Rising offsets by rank, as line segments with bounded error and the residuals that make them exact."""

    first_ranks: np.ndarray
    first_offsets: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, error: int = 127) -> BoundaryIndex:
        """Each segment starts at an offset and is as long as doubling steps find it within ``error`` of all its offsets."""
        starts, slopes, residuals = [], [], []
        start = 0
        while start < len(offsets):
            length, fitted = 1, (0.0, np.zeros(1, np.int64))
            step = 64
            while step:
                own = offsets[start : start + length + step] - offsets[start]
                ranks = np.arange(len(own))
                with np.errstate(divide="ignore", invalid="ignore"):
                    # The slopes that keep every offset within the bound.
                    low, high = ((own[1:] - error) / ranks[1:]).max(initial=0), ((own[1:] + error) / ranks[1:]).min(initial=np.inf)
                slope = (low + high) / 2
                if len(own) > length and low <= high:
                    rest = own - np.rint(ranks * slope).astype(np.int64)
                    length, fitted, step = len(own), (slope, rest), step * 2
                else:
                    step = 0 if start + length == len(offsets) else step // 2
            starts.append(start)
            slopes.append(fitted[0])
            residuals.append(fitted[1])
            start += length
        ranks = np.array(starts, np.int64)
        return cls(ranks, offsets[ranks], np.array(slopes), np.concatenate(residuals).astype(np.int16))

    def offset(self, rank: int) -> int:
        """The exact offset of a boundary: its segment's prediction, corrected."""
        k = np.searchsorted(self.first_ranks, rank, side="right") - 1
        predicted = np.rint((rank - self.first_ranks[k]) * self.slopes[k])
        return int(self.first_offsets[k] + int(predicted) + self.residuals[rank])


def line_boundaries(text: str) -> np.ndarray:
    """Where lines begin, and the end of the text; in characters."""
    wide = np.uint8 if text.isascii() else np.uint32
    codes = np.frombuffer(text.encode("ascii" if text.isascii() else "utf-32-le"), wide)
    ends = np.flatnonzero(codes == ord("\n")) + 1
    last = [] if len(ends) and ends[-1] == len(codes) or not len(codes) else [len(codes)]
    return np.concatenate([[0], ends, last]).astype(np.int64)


def move_middle(text: str, draws: list[int], rate: int, suffix_first: int) -> tuple:
    """The row of ``fill_in_middle`` for one text and its four random numbers."""
    boundaries = BoundaryIndex.fit(line_boundaries(text))
    n = len(boundaries.residuals) - 1
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = (boundaries.offset(rank) for rank in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(text: Column | str, doc_id: Column | str, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> Column:
    """The struct ``(n, form, prefix_chars, middle_chars, output)`` of a text column, for training on infilling.

    ``n`` is the number of lines. Two boundaries between lines, drawn by a hash of the seed and the
    document's id, cut the text into prefix, middle and suffix, any of which may be empty. ``rate``
    percent of the texts are rearranged; of these, ``suffix_first`` percent as suffix, prefix, middle
    (``spm``), the others as prefix, suffix, middle (``psm``). The rest stays as it is (``plain``), and so
    do empty texts and those that hold one of the marks ``<P>``, ``<S>`` and ``<M>`` themselves.

    A null text is empty. Whole texts are cut, whatever their length. Rows with the same id and text are
    cut alike; a null id counts as an empty one.
    """

    @F.pandas_udf(MOVED)
    def moved(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, texts in batches:
            rows = []
            for own, t in zip(ids, texts, strict=True):
                digest = sha256(f"{seed}:{own or ''}".encode()).hexdigest()
                draws = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
                rows.append(move_middle(t or "", draws, rate, suffix_first))
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    own = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return moved(own.cast("string"), text)


def restore_text(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    restored = {name: F.concat(*[F.get(parts, k) for k in places]) for name, places in order.items()}
    return F.when(form == "psm", restored["psm"]).when(form == "spm", restored["spm"]).otherwise(output)
