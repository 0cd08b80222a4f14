import random

import numpy as np

from quotelake.llm import packing


def plain_best_fit(lengths, size):
    free = []
    for need in sorted(lengths, reverse=True):
        fits = [f for f in free if f >= need]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else size) - need)
    return sorted(free)


def test_best_fit_decreasing_matches_a_plain_search():
    rng = random.Random(4)
    for size in (1, 7, 8, 64, 100):
        lengths = [rng.randint(1, size) for _ in range(300)]
        rows = packing.best_fit(np.array(lengths), size)
        assert sorted(p for row in rows for p in row) == list(range(300))
        assert sorted(size - sum(lengths[p] for p in row) for row in rows) == plain_best_fit(lengths, size)


def unpacked(rows):
    parts = {}
    for r in rows:
        ids, places = (np.frombuffer(r[c], "<u2").tolist() for c in ("input_ids", "position_ids"))
        assert len(ids) == len(places) == r.n_tokens == r.cu_seqlens[-1]
        for doc, part, a, b in zip(r.doc_ids, r.parts, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            assert places[a:b] == list(range(b - a))
            parts[doc, part] = ids[a:b]
    texts = {}
    for key in sorted(parts, key=lambda k: (str(k[0]), k[1])):
        texts.setdefault(key[0], []).extend(parts[key])
    encode = packing.encoder(packing.default_ranks())
    assert all(ids.pop() == encode.n_vocab for ids in texts.values())
    return {doc: encode.decode(ids) for doc, ids in texts.items()}


def test_round_trip_with_odd_rows(spark):
    rng = random.Random(1)
    texts = ["", None, " ", "é" * 9000, "<|endoftext|>", "a\x00b\r\n", "同じ 😀"]
    texts += [" ".join(rng.choice(["the", "Cat", "12", "ñandú"]) for _ in range(rng.randrange(1, 400))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, n_tokens string")
    rows = packing.pack(docs, size=128).collect()
    assert unpacked(rows) == {i: t for i, t in enumerate(texts) if t} | {None: "no id"}
    assert max(r.n_tokens for r in rows) == 128
    matrix = packing.id_matrix(rows, "input_ids", 128)
    assert matrix.shape == (len(rows), 128)
    assert packing.pack(docs.limit(0)).count() == 0
