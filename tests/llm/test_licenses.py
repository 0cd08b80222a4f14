import random

from quotelake.llm import licenses


def run(spark, docs, **options):
    rows = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string, licenses string"), **options).collect()
    return {r.doc_id: r for r in rows}


def test_every_template_is_found_anywhere(spark):
    rng = random.Random(2)
    noise = lambda n: " ".join(f"é{rng.randrange(500)}" for _ in range(n))
    docs, where = [], {}
    for i in range(300):
        name, text = licenses.TEMPLATES[i % len(licenses.TEMPLATES)]
        before = noise(rng.randrange(60)) + "\n"
        docs.append((i, before + text + " " + noise(rng.randrange(60)), None))
        where[i] = name, len(before), text
    found = run(spark, docs)
    for i, (name, start, text) in where.items():
        assert name in found[i].licenses
        place = next(p for p in found[i].places if p.license == name)
        assert place.start == start
        assert docs[i][1][place.start : place.end] == text.rstrip(".")


def test_edited_notices_match_and_other_texts_do_not(spark):
    notice = licenses.TEMPLATES[8][1]
    edited = notice.replace("sublicense", "relicense")
    half = notice[: len(notice) // 2]
    docs = [(1, edited, None), (2, half, None), (3, "all rights are reserved under the license of the version", None)]
    docs += [(4, "All rights reserved. Text. ALL RIGHTS RESERVED!", None)]
    found = run(spark, docs)
    assert [found[i].licenses for i in (1, 2, 3)] == [["MIT"], [], []]
    assert len(found[4].places) == 2


def test_versions_and_relatives_are_told_apart(spark):
    notice = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        "GPL-2.0": notice.format("program", "General Public License", 2),
        "GPL-3.0": notice.format("program", "General Public License", 3),
        "LGPL-2.1": notice.format("library", "Lesser General Public License", 2.1),
        "AGPL-3.0": notice.format("program", "Affero General Public License", 3),
        "BSD-2-Clause": next(t for n, t in licenses.TEMPLATES if n == "BSD-2-Clause"),
        "BSD-3-Clause": next(t for n, t in licenses.TEMPLATES if n == "BSD-3-Clause"),
        "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    }
    found = run(spark, [(i, text, None) for i, text in enumerate(texts.values())])
    assert [found[i].licenses for i in range(len(texts))] == [[name] for name in texts]


def test_odd_rows(spark):
    docs = [(1, None, "x"), (2, "", None), (3, "word", None), (None, "all rights reserved", None), (5, "x " * 90_000 + "All rights reserved", None)]
    found = run(spark, docs)
    assert {k: r.licenses for k, r in found.items()} == {1: [], 2: [], 3: [], None: ["all-rights-reserved"], 5: ["all-rights-reserved"]}
    assert run(spark, []) == {}
    assert run(spark, docs, templates=[("none", "")])[5].licenses == []
