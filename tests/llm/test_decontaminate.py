import hashlib
import random

import numpy as np

from quotelake.llm import decontaminate
from tests.llm.brute import words


def expected(docs, items, size=10):
    cut = []
    for item, text in items:
        w = words(text)
        cut += [(item, w[i : i + size]) for i in range(max(1, len(w) - size + 1)) if w]
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, window in cut:
            for i in range(len(w) - len(window) + 1):
                if w[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield doc, len(w), len(hit), len(found), digest, bool(hit)


def frames(spark, docs, items):
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


def check(spark, docs, items):
    found = decontaminate.contamination(*frames(spark, docs, items)).drop("items").collect()
    assert sorted(map(tuple, found)) == sorted(expected(docs, items))


def test_random_texts_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "É", "c1", "the", "The", "x"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 9, 10, 11, 14]))) for i in range(12)]
    docs = []
    for i in range(60):
        planted = [rng.choice(items)[1] for _ in range(rng.randrange(3))]
        docs.append((i, " ".join([text(rng.randrange(40)), *planted, text(rng.randrange(5))])))
    check(spark, docs, items)


def test_odd_rows(spark):
    long_item = " ".join(f"w{i}" for i in range(15))
    docs = [(1, None), (2, ""), (3, "!!"), (4, long_item), (5, long_item.upper()), (6, "x " * 50_000 + long_item), (7, "w3 w4")]
    items = [(1, long_item), (1, long_item), (2, None), (3, "..."), (10, "w3 w4")]
    check(spark, docs, items)


def test_no_rows(spark):
    check(spark, [], [(1, "a b")])
    check(spark, [(1, "a b")], [])


def test_a_match_never_crosses_documents(spark):
    check(spark, [(1, "a b"), (2, "c d"), (3, "a b c")], [(1, "a b c d"), (2, "b c")])


def test_proximity(spark):
    docs, items = frames(spark, [(1, "one two big three"), (2, "one two three"), (3, "one two very very big three")], [(1, "one two three")])
    found = decontaminate.find_phrases(decontaminate.build_index(docs), decontaminate.word_windows(items), slop=1)
    assert {r.doc_id for r in found.collect()} == {1, 2}


def test_many_passes_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PHRASES_PER_PASS", 3)
    text = " ".join(f"w{i % 17}" for i in range(40))
    check(spark, [(1, text), (2, text[30:90])], [(1, text), (2, text[:70])])


def test_a_segment_meets_only_phrases_it_may_hold(spark):
    # All windows share common words; each also has one of its own.
    _, items = frames(spark, [], [(i, f"the one and only w{i} of the many") for i in range(500)])
    windows = decontaminate.word_windows(items).toArrow()
    phrases = decontaminate._Phrases(windows["terms"], windows["item_id"].combine_chunks().dictionary_encode())
    held = sorted({t for row in windows["terms"].to_pylist()[:3] for t in row})
    assert len(phrases.possible(np.array(held))) == 3
