import hashlib
import math
import random
import re
import zlib
from collections import Counter

from quotelake.llm import importance
from quotelake.llm.importance import draw, frequent_features, resample

SCHEMA = "doc_id long, text string, score string, rank string"


def brute(docs, target, percent=25, seed=7):
    """The same by plain loops: {doc_id: (features, weight, score, rank)}."""

    def buckets(text):
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    found = {i: buckets(text) for i, text in docs}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for _, text in target for b in buckets(text)[1])
    size = s.total() + 10000, t.total() + 10000
    out, order = {}, []
    for i, (words, made) in found.items():
        gain = [math.floor(1000 * math.log((t[b] + 1) * size[0] / ((s[b] + 1) * size[1]))) for b in made]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = len(made), weight, score, None
        if words >= 20:
            order.append((-score, i))
    for rank, (_, i) in enumerate(sorted(order)[: len(order) * percent // 100], 1):
        out[i] = *out[i][:3], rank
    return out


def texts(n):
    rnd = random.Random(n)
    # "the" and "The same" are frequent; most other words occur once or twice.
    vocabulary = ["the"] * 40 + ["The same"] * 10 + ["".join(rnd.choices("abéß1Z", k=rnd.randrange(1, 9))) for _ in range(500)]
    docs = [(i, rnd.choice(" ,\n").join(rnd.choices(vocabulary, k=rnd.randrange(60)))) for i in range(n)]
    odd = ["", None, " .- ", "x" * 5000 + " long " + "é" * 70, "one", docs[5][1], docs[5][1]]
    return docs + [(n + i, text) for i, text in enumerate(odd)]


def test_equals_plain_loops(spark):
    docs, target = texts(300), texts(20)
    found = draw(spark.createDataFrame([(*d, "", "") for d in docs], SCHEMA), spark.createDataFrame(target, "item_id long, text string"))
    rows = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found.collect()}
    assert rows == brute(docs, target)


def test_any_head_gives_the_same_result(spark, monkeypatch):
    docs, target = spark.createDataFrame(texts(300), "doc_id long, text string"), spark.createDataFrame(texts(20), "doc_id long, text string")
    head = frequent_features(docs)
    assert len(head.words) and len(head.pairs)
    full = set(draw(docs, target).collect())
    monkeypatch.setattr(importance, "HEAD_FEATURES", 0)
    assert set(draw(docs, target).collect()) == full


def test_drawn_documents_resemble_the_target(spark):
    ours, others = " ".join(["cats purr softly"] * 10), " ".join(["rockets burn fuel"] * 10)
    docs = spark.createDataFrame([(i, ours if i % 4 == 0 else others, "s", "r") for i in range(400)], SCHEMA)
    drawn = resample(docs, spark.createDataFrame([(0, ours)], "item_id long, text string"))
    assert drawn.columns == docs.columns and drawn.count() == 100
    assert drawn.where("text LIKE 'cats%'").count() > 70  # 25 by chance


def test_empty_tables_and_rows_without_an_id(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(None, "a b " * 20, "", "")] * 8, SCHEMA)
    assert draw(none, none).count() == 0
    assert {(r.score, r.rank, r.n_words) for r in draw(some, none).collect()} == {(None, None, 40)}
