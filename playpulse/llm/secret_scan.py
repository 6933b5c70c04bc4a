"""Secret scans: known key formats, and strings too random to be text.

A battery of tests asks of every long run of letters and digits how likely ordinary text is
to look as random. Runs for which that is very unlikely are reported, with the rate of false
discoveries held in each document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import erf, exp, lgamma, log, sqrt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Every hex match lies in such a run, which is all that the battery looks at.
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: The parts of a run between the signs that also join ordinary words, or folders of a path.
_PARTS = [re.compile(r"[A-Za-z0-9+/]{20,}"), re.compile(r"[A-Za-z0-9]{20,}")]

#: Encodings, narrowest first: pattern of the run, characters in the alphabet.
ENCODINGS = [
    (re.compile(r"[0-9]+"), 10),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
    (re.compile(r"[A-Z2-7]+"), 32),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 36),
    (re.compile(r"[A-Za-z0-9]+"), 62),
    (re.compile(r"[A-Za-z0-9+/]+|[A-Za-z0-9_-]+"), 64),
    (re.compile(r"[A-Za-z0-9+/_-]+"), 66),
]
#: The chance that two characters of ordinary text are equal.
TEXT_COINCIDENCE = 0.065
#: How often ordinary text changes between small letters, capitals, digits and signs; and if it has letters of one case only.
TEXT_CHANGES, ONE_CASE_CHANGES = 0.1, 0.05


def _below(z: float) -> float:
    return (1 + erf(z / sqrt(2))) / 2


def at_least(k: int, n: int, p: float) -> float:
    """The chance of ``k`` or more successes in ``n`` draws of chance ``p``."""
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log(1 - p))
    total = 0.0
    while k <= n and (k <= n * p or term > 1e-16 * total):
        total += term
        term *= (n - k) / (k + 1) * p / (1 - p)
        k += 1
    return min(total, 1.0)


def randomness(run: str) -> float:
    """The chance that ordinary text of this length looks as random; 1 if it isn't random either.

    - Uniformity: chi-squared of the characters over the alphabet of the inferred encoding.
      Text favours some characters, and the more so the longer it is.
    - Runs: the number of changes between character classes. Text seldom changes.
    - Serial correlation: characters that follow from the one before are no random draw.

    The first two are combined by Fisher's method. Plain numbers are never secrets here.
    """
    n, size = len(run), next(size for pattern, size in ENCODINGS if pattern.fullmatch(run))
    if size == 10:
        return 1.0
    chi = sum(k * k for k in Counter(run).values()) * size / n - n
    spread = sqrt(2 * (size - 1))
    codes = [ord(c) for c in run]
    mean = sum(codes) / n
    around = [c - mean for c in codes]
    serial = sum(a * b for a, b in zip(around, around[1:], strict=False)) / max(sum(a * a for a in around), 1e-9)
    if chi > size - 1 + 4 * spread or abs(serial) * sqrt(n) > 3.5:
        return 1.0
    excess = (n - 1) * (size * TEXT_COINCIDENCE - 1)
    uniform = _below((chi - (size - 1) - excess) / sqrt(spread**2 + 4 * excess))
    kinds = [c.isdigit() + 2 * c.isupper() + 4 * c.islower() for c in run]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    both = max(uniform * at_least(changes, n - 1, ONE_CASE_CHANGES if run in (run.upper(), run.lower()) else TEXT_CHANGES), 1e-300)
    return both * (1 - log(both))


def token_chance(run: str) -> float:
    """The smallest chance of the run and its parts, times their number: a key may follow a name, as in ``my-service-<key>``."""
    tested = {run, *(part for pattern in _PARTS for part in pattern.findall(run))}
    return min(1.0, len(tested) * min(map(randomness, tested)))


def discoveries(chances: list[float], lengths: list[int], rate: float) -> list[bool]:
    """Which chances count as discoveries, by the Benjamini-Hochberg rule weighted by length.

    At most the share ``rate`` of the discoveries is expected to be false. A longer run holds
    more evidence, so it gets a larger part of the allowance.
    """
    mean = sum(lengths) / max(1, len(lengths))
    weighted = [p * mean / n for p, n in zip(chances, lengths, strict=True)]
    limit = 0.0
    for rank, p in enumerate(sorted(weighted), 1):
        if p <= rate * rank / len(weighted):
            limit = p
    return [p <= limit and limit > 0 for p in weighted]


def scan(text: str | None, rate: float = 2e-3) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the secrets of a text, in characters, ordered by start and kind."""
    text = text or ""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS) or not lower.isascii() and len(lower) != len(text):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    runs = list(_RUN.finditer(text))
    if runs:
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
        keep = discoveries([token_chance(m[0]) for m in runs], [len(m[0]) for m in runs], rate)
        known = list(found)
        for m, good in zip(runs, keep, strict=True):
            if good and not any(a <= m.start() and m.end() <= b for _, a, b in known):
                found.append(("random", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(text: Column | str, rate: float = 2e-3) -> Column:
    """The secrets of a text column: an array of ``(kind, start, end)``.

    ``assign`` is a value given to a password, token or key, ``access`` an access key id,
    ``hex`` a long hexadecimal string; ``random`` spans come from the battery of tests, are
    whole tokens and lie in none of these. Null and empty texts have none.
    """

    @F.pandas_udf(SPANS)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([scan(t, rate) for t in batch], dtype=object)

    return scanned(text)
