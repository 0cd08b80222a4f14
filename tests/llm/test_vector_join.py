import math

import numpy as np
import pytest

from quotelake.llm import vector_join
from tests.test_components import brute as components


def expected(rows):
    unit = {}
    for key, v, label in rows:
        if v is not None and label is not None and None not in v and np.isfinite(v).all() and any(v):
            unit[key] = (np.array(v, float) / np.linalg.norm(np.array(v, float)), label)
    pairs = [(a, b) for a in unit for b in unit if a < b and unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.98]
    root = components(pairs)
    return {r[0]: (sum(r[0] in p for p in pairs), root.get(r[0], r[0])) for r in rows}


def run(spark, rows):
    found = vector_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    return {r.vec_id: (r.n_links, r.component_id) for r in found}


@pytest.mark.parametrize("block_rows", [7, 2000])
def test_every_link_is_found(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_join, "LIST_ROWS", 20)
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_join, "PROBE_DEVIATIONS", 20**0.5)
    rng = np.random.default_rng(7)
    rows, centre = [], rng.normal(size=(12, 20))
    for key in range(400):
        near = centre[rng.integers(12)] + rng.normal(size=20) * rng.choice([0, 0.05, 0.12, 0.15, 1])
        rows.append((key, np.float32(near * rng.choice([1, 3])).tolist(), int(rng.integers(2))))
    assert run(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, None], 1), (4, [1.0, math.nan], 1), (5, [math.inf, 1.0], 1)]
    rows += [(6, [1.0, 2.0], None), (7, [1.0, 2.0], 1), (8, [2.0, 4.0], 1), (9, [1.0, 2.0], 2), (10, [1.0, 2.0], 1), (11, [], 1)]
    assert run(spark, rows) == expected([r for r in rows if r[0] != 11]) | {11: (0, 11)}


def test_no_rows(spark):
    assert run(spark, []) == {}
    assert run(spark, [(1, None, None)]) == {1: (0, 1)}


@pytest.mark.parametrize("dimensions, decay", [(64, 0), (768, 0.7), (1024, 0.7), (1024, 1.2)])
def test_recall_in_many_dimensions(spark, monkeypatch, dimensions, decay):
    monkeypatch.setattr(vector_join, "LIST_ROWS", 20)
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    # With decay, a few directions hold most of the differences, as in embeddings of real texts.
    draw = lambda: unit(rng.normal(size=(300, dimensions)) * np.arange(1, dimensions + 1) ** -decay)
    base = draw()
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.float32(np.concatenate([base, *(unit(base + 0.13 * draw()) for _ in range(3))])))]
    want = sum(x[0] for x in expected(rows).values())
    assert want > 1000
    assert want * 0.99 <= sum(x[0] for x in run(spark, rows).values()) <= want


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, float(i % 3), 2.0], 1) for i in range(9)] + [(i, [1.0, float(i % 2)], 1) for i in range(20, 26)] + [(30, [1.0], 1), (31, [3.0], 1)]
    pairs = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and len(a[1]) == len(b[1]) and (len(a[1]) == 1 or a[1] == b[1])]
    root = components(pairs)
    assert run(spark, rows) == {r[0]: (sum(r[0] in p for p in pairs), root[r[0]]) for r in rows}
