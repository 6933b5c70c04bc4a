"""Mixing, quality, chats, addresses and token files. All texts are made up for the tests."""

import os
import re
from array import array
from collections import Counter
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playpulse.llm import chat_format, source_mix, text_quality, token_files, url_filter
from playpulse.llm.queries import formatted_conversations, tokenizer_path


def targets(sizes, weights):
    """Share the total by weight, capped at three times the size, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in sizes if x not in full) for s in sizes if s not in full}
        above = {s for s, t in share.items() if t > 3 * sizes[s]}
        if not above:
            return share | {s: 3.0 * sizes[s] for s in full}
        full |= above


def test_mix_meets_its_targets(spark):
    rows = [(i, "word " * (1 + i * 7 % 90), f"s{i % 5}" if i % 5 else None) for i in range(2000)]
    rows += [(3000, "a few words", "small"), (3001, None, "s1"), (3002, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.SourceMix(spark, docs, [5, 2, 1])
    report = mix.report().collect()
    assert len(report) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in report:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size
    expected = targets(sizes, [5, 2, 1])
    for r in report:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - t) <= max(5, 0.005 * t) for s, t in expected.items())
    copies = Counter(r.doc_id for r in mix.apply(docs).collect())
    assert copies == Counter({r.doc_id: r.copies for r in report if r.copies})
    assert sorted(source_mix.SourceMix(spark, docs.repartition(7), [5, 2, 1]).report().collect(), key=str) == sorted(report, key=str)
    assert source_mix.SourceMix(spark, docs.limit(0), [1]).report().count() == 0


def test_a_small_source_with_long_documents_meets_its_target(spark):
    # Few documents of very different sizes, so that the first one that doesn't fit leaves a wide gap.
    rows = [(i, "w " * (3000 if i % 6 == 0 else 40 + 17 * i), f"s{i % 3}") for i in range(90)]
    mix = source_mix.SourceMix(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2, 1])
    taken, targets = Counter(), {}
    for r in mix.report().collect():
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in targets.items())


def test_quality_counts_equal_plain_definition(spark):
    run = "one two three four five six seven eight"
    texts = [None, "", " \n ", "a", f"{run} x {run}", f"{run} {run} {run}", "same\nsame\n\n other \nsame", "The #1 *the* the $ | the", "é ü\x0bß x " * 30]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in text_quality.judge_quality(spark, docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(i, i + 8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert text_quality.judge_quality(spark, docs.limit(0)).count() == 0


def test_unlike_texts_are_dropped(spark):
    clean = [(i, " ".join(f"{'the of and to in'.split()[k % 5]} thing{chr(97 + (i * k) % 26)}" for k in range(150)), "en") for i in range(1, 60)]
    odd = [(100, " ".join(f"#{k}%%%" for k in range(300)), None), (101, " ".join(f"#{k}%%" for k in range(30)), None)]
    rows = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in text_quality.judge_quality(spark, rows, max_repeated_percent=100).collect()}
    assert kept == {i: True for i, *_ in clean} | {100: False, 101: True}


def test_every_language_has_its_own_usual_text(spark):
    common = {"it": "di che la il un per non una sono con".split(), "ru": "и в не на что он как это по но".split(), "ar": "في من على إلى أن ما هذا لا مع كل".split()}

    def text(lang, i):
        return " ".join(common[lang][k * k % 10] if k % 3 == 0 else f"{common[lang][k % 7]}{common[lang][(i + k) % 10]}{common[lang][i * k % 9]}" for k in range(300))

    rows = [(n * 100 + i, text(lang, i), lang) for n, lang in enumerate(common) for i in range(1, 41)]
    rows += [(900, text("ar", 3), "fa"), (901, text("it", 3), None)]  # without a usual text
    rows += [(902, " ".join(f"thing{chr(97 + k % 26)}{chr(97 + k % 23)}" for k in range(300)), "it")]  # no common word at all
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in text_quality.judge_quality(spark, docs, max_repeated_percent=100).collect()}
    assert [i for i, r in found.items() if not r.kept] == [902]
    assert [i for i, r in found.items() if r.word_distance is None] == [900, 901]


def pieces(*options):
    return st.lists(st.sampled_from(options), max_size=20).map("".join)


CONTROL = pieces("<", "[", "\\", "|", "/s>", "INST]", "<|end|>", "<|message|>", "</SYS>", "a", "\n", "é")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", None, "<|end|>"]), CONTROL), min_size=40, max_size=40))
def test_chats_read_back(spark, messages):
    rows = [(i // 4, i % 4, role, text or None) for i, (role, text) in enumerate(messages)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat_format.read_conversations(chat_format.render_conversations(table)).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.trained == "".join(t for role, t in own if role == "assistant")
        assert r.formatted.count("<|end|>") == len(own)


def test_events_fold_into_final_messages(spark):
    log = [(1, 1, 0, "message", "user", "hi"), (1, 2, 1, "delta", "assistant", "Hel"), (1, 3, 1, "delta", None, "lo")]
    log += [(1, 4, 1, "regenerate", None, None), (1, 5, 1, "delta", None, "Hey"), (1, 6, 0, "edit", None, "hi!")]
    log += [(1, 7, 2, "message", "user", "x"), (1, 8, 2, "delete", None, None), (2, None, 0, None, None, "odd")]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, event string, role string, text string")
    folded = sorted(map(tuple, chat_format.fold_events(events).collect()))
    assert folded == [(1, 0, "user", "hi!"), (1, 1, "assistant", "Hey"), (2, 0, None, "odd")]


def test_formatting_folds_event_logs_and_keeps_repeated_rows(spark):
    log = [(1, 1, 0, "message", "user", "hi"), (1, 2, 1, "delta", "assistant", "Hel"), (1, 3, 1, "delta", None, "lo")]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, event string, role string, text string")
    final = [(1, 0, "user", "hi"), (1, 1, "assistant", "Hello")]
    messages = spark.createDataFrame(final, "conv_id long, turn long, role string, text string")
    assert formatted_conversations(events).collect() == formatted_conversations(messages).collect()
    assert formatted_conversations(messages.union(messages)).first().n_turns == 4


def test_aliases_share_a_verdict(spark):
    rules = [("com", "/", "allow"), ("net", "/fr/", "block"), ("bad.com", "/", "block")]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    pages = [
        (1, "http://a.org/x", '<link rel="canonical" href="https://b.net/fr/y">', "block"),
        (2, "http://A.org/z#q", '<meta http-equiv="refresh" content="0; url=/x">', "block"),
        (3, "https://c.org/", "<link href=//a.org/z rel=canonical>", "block"),
        (4, None, None, "allow"),
        (5, "nothing", "", "allow"),
        (6, "http://d.net/fr/?a", "<link rel=canonical href='http://e.com/k'>", "block"),
        (7, "http://f.org/1", "<link rel=canonical href='http://d.net/fr/?a'>", "allow"),
        (8, "http://x.BAD.com", None, "allow"),
        (9, "http://x.BAD.com/", None, "block"),
        (9, "http://x.BAD.com/", None, "block"),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    found = url_filter.judge_urls(spark, table, rules)
    assert sorted((r.page_id, r.verdict) for r in found.collect()) == [(p[0], p[3]) for p in pages]
    assert url_filter.judge_urls(spark, table.limit(0), rules).count() == 0
    moved = spark.createDataFrame([("http://g.org/", "http://bad.com/")], "from_url string, to_url string")
    page = spark.createDataFrame([(1, "https://g.org/", None)], table.schema)
    assert url_filter.judge_urls(spark, page, rules, moved).first().verdict == "block"


def test_relative_targets_are_resolved(spark):
    pages = [
        ("http://a.org/x/y?q", "<link rel=canonical href='page.html'>", "http://a.org/x/page.html"),
        ("http://a.org/x/y", "<link rel=canonical href='../z?a=1&amp;b=2'>", "http://a.org/z?a=1&b=2"),
        ("http://a.org/x/y?q", '<meta http-equiv=refresh content="0; url=?id=1">', "http://a.org/x/y?id=1"),
        ("http://a.org/x", "<base href=/k/><link rel=canonical href=l?to=http://b.org/>", "http://a.org/k/l?to=http://b.org/"),
        ("http://a.org/x", "<link rel=canonical href='mailto:me'>", None),
    ]
    table = spark.createDataFrame([p[:2] for p in pages], "url string, html string")
    found = url_filter.page_links(table).collect()
    assert sorted(map(tuple, found)) == sorted((url, to) for url, _, to in pages if to)


@pytest.fixture(scope="module")
def encoder():
    with open(tokenizer_path(), encoding="utf-8") as f:
        return token_files.Encoder(f.read(), "H", most=50)


@settings(max_examples=1500, deadline=None)
@given(text=pieces(*"ab c,.\n\t'sé1  !ß中", "<|endoftext|>", " ", " "))
def test_cached_words_give_the_same_ids(encoder, text):
    plain = encoder.words.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == array("H", plain).tobytes()


def test_token_files_read_back(spark, scratch):
    rows = [(5, "Five words stand right here."), (2, None), (9, ""), (5, "Another text of five"), (7, "long " * 50_000), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("x", "start")
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_path()), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), crc32(array("I", ids).tobytes())))
        start += len(ids)
    token_files.write_token_files(spark, docs, os.path.join(scratch, "some"), tokenizer_path())
    found = token_files.read_token_files(spark, os.path.join(scratch, "some")).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected
    token_files.write_token_files(spark, docs.limit(0), os.path.join(scratch, "none"), tokenizer_path())
    assert token_files.read_token_files(spark, os.path.join(scratch, "none")).count() == 0
