import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<double>, label string, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 35), (70, 129, 101), (0, 40, 3), (200, 200, 200)])
def test_products_are_exact(shape):
    rows, inner, columns = shape
    rng = np.random.default_rng(sum(shape))
    for most in (200, 1 << 31, 1 << 62):  # the last wraps around, as the plain product does
        a, b = rng.integers(-most, most, (rows, inner)), rng.integers(-most, most, (inner, columns))
        assert (hard.multiply(a, b) == a @ b).all()


def brute(rows, anchors, positives=5, negatives=3):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}

    def score(a, b):
        return sum(x * y for x, y in zip(whole[a][1], whole[b][1]))

    out = set()
    for a in anchors & whole.keys():
        order = sorted((-score(a, b), b) for b in whole if b != a)
        for best, p in [x for x in order if whole[x[1]][0] == whole[a][0]][:positives]:
            fits = [x for x in order if whole[x[1]][0] != whole[a][0] and -50 * best <= -100 * x[0] <= -95 * best]
            out |= {(a, p, k + 1, n, -best, -s) for k, (s, n) in enumerate(fits[:negatives])}
    return out


def test_equals_plain_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK_ROWS", 40)
    rnd = random.Random(5)
    # Coarse values make many ties; label "a" holds two thirds of the rows.
    rows = [(i, [rnd.randrange(-2, 5) / 4 for _ in range(6)], rnd.choice("aaaabc")) for i in range(400)]
    rows += [(i + 400, v, label) for i, v, label in rows[:60]]
    odd = [(900, None, "a"), (901, [0.5, None], "a"), (902, [math.nan], "b"), (903, [math.inf, 1.0], "b"),
           (904, [1.0] * 6, None), (None, [1.0] * 6, "a"), (905, [1e300], "a")]
    vectors = spark.createDataFrame([(*r, "kept out") for r in rows + odd + rows[:20]], SCHEMA)
    found = hard.hard_negatives(vectors, F.col("vec_id") % 9 == 0).collect()
    assert len(found) == len(set(found)) > 200
    assert {tuple(r) for r in found} == brute(rows, {i for i in range(1000) if i % 9 == 0})


def test_short_vectors_end_in_zeros_and_no_rows_give_none(spark):
    rows = [(0, [1.0, 0.0, 0.0], "a"), (1, [1.0], "a"), (2, [0.75, 0.5], "b"), (3, [], "b")]
    vectors = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    found = hard.hard_negatives(vectors, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard.hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard.hard_negatives(vectors, F.col("vec_id") == 9).count() == 0
