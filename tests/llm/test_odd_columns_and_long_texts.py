"""Filters keep extra columns of any name, and long documents are searched like short ones.

The documents are made up for the tests.
"""

import numpy as np

from playpulse.llm import decontamination
from playpulse.llm.decontamination import ItemIndex, drop_leaks, terms
from playpulse.llm.near_duplicates import drop_near_duplicates
from playpulse.llm.source_mix import SourceMix

ITEM = "Which river flows through the old town of the northern capital? The silver river Onda."


def test_stretches_find_what_one_search_finds(monkeypatch):
    items = [ITEM, *[f"What is the number of word{n} plus thing{n} in box{n}? It is exactly value{n}." for n in range(30)]]
    index = ItemIndex(items)
    rng = np.random.default_rng(5)
    vocabulary = terms(" ".join(items))
    words = [vocabulary[k] for k in rng.integers(0, len(vocabulary), 3000)]
    for place in (0, 25, 500, 1017, 2985):  # some across the ends of stretches
        words[place:place] = terms(ITEM if place == 500 else items[place % 30 + 1])
    numbers = index.numbers(words)
    whole = index.search(numbers, 0.6)
    assert 0 in whole and len(whole) >= 4
    for cells in (1, 5 * index.blocks, 33 * index.blocks):
        monkeypatch.setattr(decontamination, "CELLS", cells)
        found = index.search(numbers, 0.6)
        assert found.keys() == whole.keys()
        assert all(abs(found[n] - whole[n]) < 1e-9 for n in whole)


def test_filters_keep_columns_of_any_name(spark):
    rows = [(n, f"document {n} tells of {n * 7} ships and their long way home over sea {n}", "s", n, -n, "x") for n in range(6)]
    docs = spark.createDataFrame([*rows, (6, ITEM, "s", 6, -6, "x")], "doc_id long, text string, source string, `a.b` long, `_language` long, `c``d` string")
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    kept = drop_leaks(spark, docs, benchmark)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows
    once = drop_near_duplicates(spark, docs.unionByName(docs))
    assert once.columns == docs.columns and {r["a.b"] for r in once.collect()} <= set(range(7))
    mixed = SourceMix(spark, docs, [1.0]).apply(docs)
    assert mixed.columns == docs.columns and {(r.doc_id, r["a.b"]) for r in mixed.collect()} == {(n, n) for n in range(7)}
