import random

from quotelake.llm import set_join
from tests.llm.brute import jaccard, shingle_set
from tests.test_components import brute as components


def run(spark, docs, **options):
    rows = set_join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"), **options)
    return {r.doc_id: (r.class_id, r.n_links) for r in rows.collect()}


def expected(docs):
    sets = {d[0]: shingle_set(d[1]) for d in docs}
    pairs = [(a, b) for a in sets for b in sets if a < b and jaccard(sets[a], sets[b]) >= 0.8]
    root = components(pairs)
    return {d: (root.get(d, d), sum(d in p for p in pairs)) for d in sets}


def edited(rng, words, n):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def corpus(seed, groups, copies):
    rng = random.Random(seed)
    docs, passage = [], [f"p{i}" for i in range(12)]
    for _ in range(groups):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 90, 200]))] + passage
        docs += [edited(rng, base, rng.randrange(1 + len(base) // 40)) for _ in range(copies)]
    rng.shuffle(docs)
    return [(i, text, None) for i, text in enumerate(docs)]


def test_finds_nearly_all_links(spark):
    docs = corpus(1, 25, 8)
    found, want = run(spark, docs), expected(docs)
    assert all(found[d][1] <= want[d][1] for d in want)
    assert sum(x[1] for x in found.values()) >= 0.97 * sum(x[1] for x in want.values())
    assert sum(found[d][0] == want[d][0] for d in want) >= 0.97 * len(want)


def test_large_buckets_are_split_and_compared_in_blocks(spark):
    docs = corpus(2, 2, 70)
    found, want = run(spark, docs, bucket_tokens=2500), expected(docs)
    assert all(found[d][1] <= want[d][1] for d in want)
    assert sum(x[1] for x in found.values()) >= 0.97 * sum(x[1] for x in want.values())


def test_links_survive_the_longest_paths(spark):
    rng, docs = random.Random(5), []
    for i in range(0, 800, 2):
        words = [f"w{rng.randrange(10**6)}" for _ in range(84)]
        docs += [(i, " ".join(words), None), (i + 1, " ".join(words + [f"new{i}x{k}" for k in range(20)]), None)]
    found = run(spark, docs, bucket_tokens=300)  # less than two sets, so that every bucket is large
    assert sum(n for _, n in found.values()) >= 0.97 * len(docs)


def test_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    docs = [(1, None, "a"), (2, "", "a"), (3, "?!", None), (4, "one two", "a"), (5, "One, two!", "b"), (6, "one two three", "a")]
    docs += [(7, long_text, "a"), (8, long_text + " end", "a"), (9, "a b c d e", "a"), (10, "a b c d e", "a"), (11, "a b c d e", "a")]
    want = {1: (1, 0), 2: (2, 0), 3: (3, 0), 4: (4, 1), 5: (4, 1), 6: (6, 0), 7: (7, 1), 8: (7, 1), 9: (9, 2), 10: (9, 2), 11: (9, 2)}
    assert run(spark, docs) == want


def test_no_rows_and_null_ids(spark):
    assert run(spark, []) == {}
    assert run(spark, [(None, "a b c d e f", "a"), (3, "a b c d e f", "a")]) == {None: (None, 0), 3: (3, 0)}
