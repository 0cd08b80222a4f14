import os
from collections import Counter

from quotelake.llm import shards
from quotelake.llm.shards import write_shards

SCHEMA = "doc_id long, text string, slot string, bucket string, `row` int"


def docs_of(spark, n):
    # A third of the rows have no id; half of the texts are copies.
    rows = [(None if i % 3 == 0 else i, None if i % 50 == 0 else f"text {i // 2 * 2} " * 9, "old", f"b{i}", i) for i in range(n)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_every_row_is_written_once_into_even_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_BYTES", 4000)
    rows, docs = docs_of(spark, 997)
    found = write_shards(docs, str(tmp_path / "a"), shards=10).collect()
    assert sorted(r.row for r in found) == list(range(997))
    assert all((r.doc_id, r.text, r.bucket) == (rows[r.row][0], rows[r.row][1], rows[r.row][3]) for r in found)
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    assert len([f for f in os.listdir(tmp_path / "a") if f.startswith("shard=")]) == 10


def test_same_seed_same_order_and_neighbours_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_BYTES", 20_000)
    _, docs = docs_of(spark, 1000)

    def order(name, seed, partitions):
        written = write_shards(docs.repartition(partitions), str(tmp_path / name), shards=4, seed=seed)
        return written.orderBy("shard", "slot").collect()

    def named(rows):
        return [(r.doc_id, r.text) for r in rows]

    first = order("a", 1, 3)
    assert named(first) == named(order("b", 1, 7)) != named(order("c", 2, 3))
    one = [r.row for r in first]
    # In a random order of 1,000 rows, about one row stands beside its successor.
    assert sum(b - a == 1 for a, b in zip(one, one[1:])) < 10
    assert 350 < sum(one[:500]) / 500 < 650


def test_few_or_no_rows(spark, tmp_path):
    _, docs = docs_of(spark, 3)
    assert {r.slot for r in write_shards(docs, str(tmp_path / "a")).collect()} == {0}
    assert write_shards(docs.limit(0), str(tmp_path / "b")).count() == 0
