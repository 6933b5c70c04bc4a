"""Language identification by compression.

Each language has a dictionary of sample text. A document is compressed once with every
dictionary, and the language whose dictionary makes it smallest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.tables import unit_hash

#: Label of texts that have no letter to judge by.
UNDETERMINED = "und"
#: The relative difference in size that halves a language's weight.
HALVING = 0.01
#: Bytes of its own language that each text follows.
LEAD = 1500
PREDICTION = "lang_pred string, score double, rejected boolean"


def fit_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    id_col: str = "doc_id",
    samples: int = 400,
    sample_chars: int = 300,
) -> dict[str, bytes]:
    """Sample text of each language, at most about ``samples`` pieces of ``sample_chars`` characters.

    The pieces come from documents picked by a hash of their id, at places picked by the same
    hash, so the model is the same on every run. Rows without a text or language teach nothing.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}  # the model holds every language anyway
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, samples / n)])[F.col(lang)]
    place = 1 + F.floor(unit_hash(F.col(id_col), seed=1) * F.greatest(F.length(text) - sample_chars, F.lit(1)))
    piece = F.lower(F.substring(F.col(text), place, F.lit(sample_chars)))
    picked = rows.where(unit_hash(F.col(id_col)) < share).select(lang, F.col(id_col).alias("_id"), piece.alias("_piece"))
    pieces: dict[str, set[str]] = {}
    for row in sorted(picked.collect(), key=lambda r: (r[0], r[1] is None, r[1])):
        pieces.setdefault(row[0], set()).add(row[2])
    return {k: "\n".join(sorted(v)).encode() for k, v in sorted(pieces.items())}


def predict_language(
    dictionaries: dict[str, bytes], text: Column | str, block_bytes: int = 2000, level: int = 9, min_margin: float = 0.01
) -> Column:
    """The struct ``(lang_pred, score, rejected)`` of a text column.

    The whole text is compressed in blocks of ``block_bytes``, so that a long document can't
    replace the dictionary by its own beginning. The first block follows a lead of the language's
    own text, which short texts need for their savings to show; only what it adds counts.
    ``score`` is the share of the chosen language when a language's weight halves with every
    ``HALVING`` that its size is above the best. A text is rejected when the runner-up's size
    is less than ``min_margin`` above the best.

    Null texts and texts without a letter, and every text if nothing was learned, give
    ``und``, score 0, rejected. Of equal sizes the first language by name wins (and is rejected).
    """
    names = sorted(dictionaries)

    @F.pandas_udf(PREDICTION)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = [_coder(dictionaries[name], level) for name in names]
        for batch in batches:
            yield pd.DataFrame(
                [_judged(t, names, coders, block_bytes, min_margin) for t in batch],
                columns=["lang_pred", "score", "rejected"],
            )

    return judge(text)


def _coder(sample: bytes, level: int) -> tuple:
    """A compressor with the language's dictionary, the lead, and the lead's size."""
    lead, rest = sample[:LEAD], sample[LEAD:] or sample
    own = zstandard.ZstdCompressionDict(rest, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    own.precompute_compress(level=level)
    coder = zstandard.ZstdCompressor(dict_data=own, write_content_size=False, write_dict_id=False)
    return coder, lead, len(coder.compress(lead))


def _judged(text: str | None, names: list, coders: list, block_bytes: int, min_margin: float) -> tuple:
    if not text or not names or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    data = text.lower().encode()
    blocks = [data[i : i + block_bytes] for i in range(block_bytes, len(data), block_bytes)]
    first = data[:block_bytes]
    sizes = [max(len(coder.compress(lead + first)) - size, 1) + sum(len(coder.compress(b)) for b in blocks) for coder, lead, size in coders]
    sizes = np.array(sizes, float)
    best = int(sizes.argmin())
    others = np.delete(sizes, best)
    margin = others.min() / sizes[best] - 1 if len(others) else 1.0
    weights = np.exp2((1 - sizes / sizes[best]) / HALVING)
    return names[best], float(1 / weights.sum()), bool(margin < min_margin)
