import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from quotelake.llm import language
from quotelake.sources.tables import read_table


def every_cut(word, pieces):
    if not word:
        return 1.0
    return sum(pieces[word[:i]] * every_cut(word[i:], pieces) for i in range(1, len(word) + 1) if word[:i] in pieces)


def test_forward_pass_sums_all_segmentations():
    pieces = sorted({*(bytes([i]) for i in range(256)), *(x.encode() for x in ("ab", "bc", "abc", "▁a", "▁", "é", "ca"))})
    rng = np.random.default_rng(1)
    chance = {"x": rng.random(len(pieces)), "y": rng.random(len(pieces))}
    model = language.Model(pieces, chance)
    texts = ["".join(w) for n in (1, 3, 4) for w in itertools.product("abcé", repeat=n)]
    data, offsets = language.text_bytes(language.pa.array(texts))
    found = model.score(data, offsets[:-1], offsets[1:])
    for row, text in enumerate(texts):
        for column, lang in enumerate("xy"):
            want = every_cut(("▁" + text).encode(), dict(zip(pieces, chance[lang], strict=True)))
            assert np.isclose(np.exp(found[row, column]), want)


def test_held_out_accuracy(spark):
    found = language.language_report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog " * 5, "en", None), (2, "le chat et le chien " * 5, "fr", 1), (3, None, "en", 1), (4, "x", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language.fit(docs)
    asked = [(1, "the dog"), (2, "LE CHIEN!"), (3, None), (4, ""), (5, "12 3.4 !"), (6, "le " + "chat" * 50_000), (None, "the the the")]
    found = language.identify(spark.createDataFrame(asked, "doc_id long, text string"), model, "doc_id").collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und", 6: "fr", None: "en"}
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.identify(docs, language.fit(docs), "doc_id").collect()] == ["und"]
    assert language.identify(docs.limit(0), language.fit(docs), "doc_id").count() == 0
