"""Language-model scores, infilling and whitening, each against a plain definition. All rows are made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playpulse.llm import context_tree, whitening
from playpulse.llm.fill_in_middle import BoundaryIndex, fill_in_middle, line_boundaries, restore_text


def estimate(zeros, ones):
    out, seen = 1.0, [0, 0]
    for bit, n in enumerate((zeros, ones)):
        for _ in range(n):
            out *= (seen[bit] + 0.5) / (sum(seen) + 1)
            seen[bit] += 1
    return out


def plain_score(train, text):
    """Context-tree weighting as it is defined: one tree of contexts for each bit place in a byte, walked without any table."""
    depth, counts, longer = context_tree.DEPTH, {}, {}

    def steps(text):
        data = context_tree.stream_of([context_tree.words(text)])
        for i in range(depth, len(data)):
            for bit in range(8):
                yield data[i - depth : i], (bit, data[i] >> (8 - bit)), data[i] >> (7 - bit) & 1

    for t in train:
        for context, place, value in steps(t):
            for d in range(depth + 1):
                node = (context[depth - d :], place)
                counts.setdefault(node, [0, 0])[value] += 1
                if d:
                    longer.setdefault((node[0][1:], place), set()).add(node)

    def weighted(node):
        own = estimate(*counts.get(node, (0, 0)))
        if len(node[0]) == depth:
            return own
        return own / 2 + math.prod(map(weighted, longer.get(node, ()))) / 2

    def one(context, place, d):
        node = (context[depth - d :], place)
        zeros, ones = counts.get(node, (0, 0))
        own = (ones + 0.5) / (zeros + ones + 1)
        if d == depth:
            return own
        share = estimate(zeros, ones) / 2 / weighted(node)
        return share * own + (1 - share) * one(context, place, d + 1)

    total = 0.0
    for context, place, value in steps(text):
        p = one(context, place, 0)
        total += math.log10(p if value else 1 - p)
    return total


def test_scores_equal_plain_context_trees(spark):
    texts = ["the cat  sat\non the mat", "The hat", "é the \x0bcat", None, "", "zz", "the cat"]
    rows = [(i, t, i < 4, 7) for i, t in enumerate(texts)] + [(1, "The hat", True, 8), (None, "no id", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score int")
    train = [t for _, t, learn, _ in rows if learn]
    words = Counter(w for t in train for w in [*context_tree.words(t), b"\n"])
    found = sorted(context_tree.score_texts(spark, docs, F.col("learn")).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    texts_by_id = sorted(((i, t) for i, t, *_ in rows), key=lambda r: (r[0] is None, r[0]))
    assert [r.doc_id for r in found] == [i for i, _ in texts_by_id]
    for r, (_, text) in zip(found, texts_by_id, strict=True):
        own = [*context_tree.words(text), b"\n"]
        total = sum(words.values())
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in words for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(plain_score(train, text))
        assert r.n_bytes == len(b" ".join(own[:-1])) + 1


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 300])))) for i in range(300)] + [(900, "long text " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learn = F.col("doc_id") % 5 != 1

    def scores(docs):
        return {r.doc_id: r.score for r in context_tree.score_texts(spark, docs, learn).collect()}

    whole = scores(docs.coalesce(1))
    monkeypatch.setattr(context_tree, "PIECE_BYTES", 5_000)
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 20_000)
    assert scores(docs.repartition(5)) == pytest.approx(whole)
    unseen = [rng.choice(vocabulary) for _ in range(200)]
    test = spark.createDataFrame([(1, " ".join(unseen)), (6, " ".join("".join(rng.choices("abcdeé", k=6)) for _ in range(200)))], docs.schema)
    likely = {r.doc_id: r.score / r.n_bytes for r in context_tree.score_texts(spark, docs.where(learn).union(test), learn).collect() if r.doc_id in (1, 6)}
    assert likely[1] > likely[6]  # words of the corpus are likelier than random letters


def test_scores_without_training_or_rows(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in context_tree.score_texts(spark, docs, F.lit(False)).collect()}
    assert found == pytest.approx({1: 24 * math.log10(0.5), 2: 8 * math.log10(0.5)})
    assert context_tree.score_texts(spark, docs.limit(0), F.lit(True)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["\n", "ab", "é", "x" * 400, "中\n", "\n\n", "\r"]), max_size=60).map("".join))
def test_every_boundary_is_exact(text):
    expected = [0]
    for unit in re.findall(r"[^\n]*\n|[^\n]+", text):
        expected.append(expected[-1] + len(unit))
    index = BoundaryIndex.fit(line_boundaries(text))
    assert [index.offset(rank) for rank in range(len(expected))] == expected
    assert np.abs(index.residuals.astype(int)).max() <= 128


def test_moved_middles(spark):
    texts = [None, "", "one line", "a\nb\nc", "x\n" * 50_000, "has <S> inside\nit", "é\n中\n\n", "a\nb\nc"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id\nat all")], "doc_id long, text string")
    moved = docs.select("doc_id", "text", fill_in_middle("text", "doc_id").alias("m")).select("doc_id", "text", "m.*")
    rows = moved.withColumn("back", restore_text("output", "form")).collect()
    assert len(rows) == 9
    for r in rows:
        text = r.text or ""
        assert r.back == text and (r.form == "plain") == (not text or "<S>" in text)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is r.middle_chars is None
            continue
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        a, b = sorted(int(digest[k : k + 8], 16) % (len(units) + 1) for k in (0, 8))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        assert (r.n, r.prefix_chars, r.middle_chars) == (len(units), len(prefix), len(middle))
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if r.form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert docs.limit(0).select(fill_in_middle("text", "doc_id")).count() == 0
    assert {r.form for r in docs.select(fill_in_middle("text", "doc_id", rate=0).alias("m")).select("m.form").collect()} == {"plain"}


def test_rank_one_updates_keep_the_decomposition():
    rng = np.random.default_rng(3)
    rows = np.rint(rng.normal(size=(200, 12)) * np.linspace(1, 60, 12)).astype(np.int64) + whitening.OFFSET
    rows[:60, 4] = whitening.OFFSET  # a direction that is still empty
    rows[20:50] = rows[0]
    halves = [whitening.Spectrum.empty(12), whitening.Spectrum.empty(12)]
    for i, row in enumerate(rows):
        halves[i % 2].add(row)
    halves[0].merge(halves[1])
    centred = rows - rows.mean(0)
    found, scatter = halves[0], centred.T @ centred
    assert (found.sums == rows.sum(0)).all() and found.n == 200
    assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, atol=1e-8 * scatter.max())
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(12), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [3, 1, 1, 0.5, 0, 2]).tolist()  # nothing varies along the fifth entry
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(500 + i, vectors[0], 1) for i in range(50)]
    odd = [(900, None, 0), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (902, [math.nan] * 6, 0), (903, [math.inf] * 6, 0), (904, [], 0), (905, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(spark, table, components=4).toPandas()
    assert len(found) == 4 * len(rows) and found.vec_id.max() < 900
    fit = np.unique(np.floor(64 * np.array(vectors)).astype(int) + 1_000_000, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    for k, own in found.sort_values("vec_id").groupby("component"):
        x = np.array([np.floor(64 * np.array(v)).astype(int) + 1_000_000 for _, v, _ in rows])
        expected = (x - sums / n) @ axes[:, -k] / math.sqrt(values[-k])
        sign = np.sign(expected[0] * own.whitened.iloc[0])
        assert np.allclose(own.whitened, sign * expected, atol=1e-8)
        assert (own.deviation == ((n * x - sums) ** 2).sum(1)).all()
        assert np.allclose(own.explained, values[-k] / values.sum())
    assert whitening.whiten(spark, table.limit(0)).count() == 0
    assert whitening.whiten(spark, table.where("vec_id >= 500 and vec_id < 900")).count() == 0  # one distinct vector
