import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import compression_score as ppm
from tests.llm.brute import LOWER


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


ROWS = [
    (1, "The cat, the hat.\nthe CAT", True),
    (2, "the  cat\tsat", True),
    (3, "A dog; the É\x85é", False),
    (4, None, True),
    (5, "", False),
    (6, "thee " + "long" * 9000, False),
    (7, "the cat, the hat.", None),
    (7, "the cat, the hat.", True),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, train boolean")


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_baseline_matches_brute_force(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(ppm, "BLOCK_BYTES", block_bytes)
    count = Counter(t for _, text, train in ROWS if train for t in tokens(text))
    n = sum(count.values())
    want = []
    for doc, text, _ in ROWS:
        own = tokens(text)
        base = sum(math.log10((count[t] + 1) / (n + len(count) + 1)) for t in own)
        want.append((doc, len(own), sum(count[t] > 0 for t in own), n, round(base, 6)))
    found = ppm.score(docs, F.col("train")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == sorted(want)
    assert all(r.score < 0 for r in found)


def plain_chance(counts, context, symbol):
    """The chance of a byte by escaping from context to context, with exclusion."""
    gone, chance = set(), 1.0
    for k in range(len(context), -1, -1):
        seen = {s: n for s, n in counts.get(context[len(context) - k :], {}).items() if s not in gone}
        if not counts.get(context[len(context) - k :]):
            continue
        whole = sum(seen.values()) + len(seen)
        if symbol in seen:
            return chance * seen[symbol] / whole
        chance *= len(seen) / whole if whole else 1
        gone |= seen.keys()
    return chance / (256 - len(gone))


def trie_of(docs, least):
    blocked = docs.selectExpr("doc_id % 2 AS block", "text", "coalesce(train, false) AS learned")
    return ppm.Trie(ppm.fit(ppm.count(blocked, 3)[1], least).toArrow())


def test_trie_matches_a_plain_reading_and_sums_to_one(docs):
    trie = trie_of(docs, 1)
    counts, pad = {}, b" " * ppm.ORDER
    for text in (text for _, text, train in ROWS if train):
        data = pad + b"".join(t.encode() + b" " for t in tokens(text)[:-1]) + b"\n"
        for i in range(ppm.ORDER, len(data)):
            for k in range(ppm.ORDER + 1):
                counts.setdefault(data[i - k : i], Counter())[data[i]] += 1
    for context in (pad, b"   th", b" the ", b"zzzzz", b"zzzca", b"  cat", b"e cat", b"t, th"):
        code = int.from_bytes(context, "big") << 8
        found = 10 ** trie.log10(code + np.arange(256))
        assert np.isclose(found.sum(), 1)
        assert np.allclose(found, [plain_chance(counts, context, s) for s in range(256)])


def test_pruned_trie_still_sums_to_one(docs):
    trie = trie_of(docs, 2)
    for context in (b"     ", b"   th"):
        code = int.from_bytes(context, "big") << 8
        assert np.isclose((10 ** trie.log10(code + np.arange(256))).sum(), 1)


def test_no_rows(docs):
    assert ppm.score(docs.limit(0), F.col("train")).count() == 0
    assert ppm.score(docs, F.lit(False)).count() == len(ROWS)


def test_documents_adapt(monkeypatch):
    monkeypatch.setattr(ppm, "FIRST", 2)
    monkeypatch.setattr(ppm, "DISCOUNT", 0.5)
    chance = np.array([0.2, 0.05, 0.01])
    token = np.array([0, 1, 0, 2, 1])
    rows, doc = np.array([0, 4, 4, 5]), np.array([0, 0, 0, 0, 2])
    first = 0.2 * (2.5 * 0.05 / 3) * ((0.5 + 3 * 0.2) / 4) * (3 * 0.01 / 5) * (3.5 * 0.1 / 6)
    assert np.allclose(10 ** ppm._adaptive(rows, doc, token, chance[token], 0.1), [first, 0.1, 0.05 * (2.5 * 0.1 / 3)])


def test_word_order_and_rare_words_count(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(60)]
    fluent = " ".join(names)
    docs = [(i, fluent, True) for i in range(3)]
    docs += [(10, fluent, False), (11, " ".join(rng.sample(names, len(names))), False)]
    found = {r.doc_id: r.score for r in ppm.score(spark.createDataFrame(docs, "doc_id long, text string, train boolean"), F.col("train")).collect()}
    assert found[10] > found[11] + 20


def test_nodes_seen_twice_are_kept_in_any_corpus(spark):
    common = spark.range(2000).selectExpr("id AS doc_id", "repeat('the cat sat on the mat ', 100) AS text", "true AS train")
    rare = spark.createDataFrame([(-1, "quixotry", True), (-2, "quixotry", True)], "doc_id long, text string, train boolean")
    assert 10 ** trie_of(common.union(rare), ppm.LEAST).log10(np.array([int.from_bytes(b"uixotr", "big")]))[0] > 0.5


def test_held_out_texts_score_above_the_baseline(spark):
    found = ppm.score_report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).where("held_out")
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
