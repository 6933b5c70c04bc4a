import re

import numpy as np
import xxhash

from playpulse.llm import near_duplicates as nd
from playpulse.llm.components import connected_components


def slow_simhash(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_plain_definition():
    for text in (None, "", " \n", "one", "A b\tC d", "É È é a b c É È é a", "x y z w " * 50, "a b c d e"):
        assert nd.simhash(text) % 2**64 == slow_simhash(text)


def slow_groups(prints, limit):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= limit and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 8)  # so that buckets are split
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 12).tolist()
    prints = sorted({s ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6))) for s in seeds for _ in range(25)})
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = nd.linking_pairs(spark, spark.createDataFrame([(p,) for p in signed], "fp long"))
    found = {r.node: r.component for r in connected_components(spark, links).collect()}
    roots = slow_groups(prints, 4)
    same = {}
    for p, r in zip(signed, roots, strict=True):
        same.setdefault(r, set()).add(found.get(p, p))
    assert all(len(v) == 1 for v in same.values())
    assert len({next(iter(v)) for v in same.values()}) == len(same)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "a"), (4, long, "b"), (5, long.replace("word7 ", "other "), "c")]
    rows += [(6, "something else entirely here today", None), (6, "something else entirely here today", None), (None, long, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = nd.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 6]
    assert nd.drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_components_of_paths_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (200, 201), (201, 200), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0
