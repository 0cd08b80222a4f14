import random
import re

from quotelake.llm import personal_data as pd

# All addresses and numbers here are made up for the test.
PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain(text):
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = [
                True,
                kind == 1 and max(map(int, m[0].split("."))) <= 255,
                12 <= len(digits) <= 19 and pd.luhn(digits),
                9 <= len(digits) <= 15,
            ]
            if fits[kind]:
                yield m.start(), kind, m.end()


def test_patterns_match_plain_search():
    rng = random.Random(6)
    parts = ["@", ".", "1", "25", "256", "0", "+", "-", " ", "(", ")", "a", "Bc", "é", "%", "4111 1111 1111 1111", "+1 (555) 010-9999", "a.b@c.example", "\n", "00012"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert pd.patterns(text) == sorted(plain(text)), text


def test_numbers_written_in_part_elsewhere_are_found(spark):
    rng = random.Random(3)
    docs, planted = [], {}
    for i in range(400):
        number = f"555-{rng.randrange(10**4):04}"
        words = ["word"] * 30
        words[5] = f"+1 ({rng.randrange(200, 999)}) {number}"
        words[9] = str(rng.randrange(10**3))
        if i % 4 == 0:
            words[20] = number
            planted[i] = " ".join(words).rindex(number)
        docs.append((i, " ".join(words), None))
    found = {r.doc_id: r for r in pd.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string, spans string")).collect()}
    assert all(r.n_phone == 1 for r in found.values())
    assert all(f"phone:{start}:{start + 8}" in found[i].spans for i, start in planted.items())
    assert all("," not in found[i].spans for i in found if i not in planted)


def test_numbers_written_in_groups_are_found_again(spark):
    rng = random.Random(8)
    docs, planted = [], {}
    for i in range(400):
        a, b = rng.randrange(1000, 9999), rng.randrange(1000, 9999)
        words = ["word"] * 30
        words[5] = f"+44 20 {a} {b}"
        words[9] = str(rng.randrange(10**3))
        if i % 4 == 0:
            words[20] = f"020{a}{b}"
            planted[i] = " ".join(words).rindex(words[20])
        docs.append((i, " ".join(words)))
    found = {r.doc_id: r for r in pd.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all(f"phone:{start}:{start + 11}" in found[i].spans for i, start in planted.items())
    card = "4111 1111 1111 1111"
    text = f"{card} word 4111111111111111"
    assert (pd.graph([text], [pd.patterns(text)]).edges[:, 2] == 1).any()


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "1" * 200_000 + "@"), (4, "a" * 200_000 + " x@y.example"), (None, "at 10.0.0.1!"), (6, "é" * 9 + " 10.0.0.1")]
    found = {r.doc_id: r for r in pd.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [found[i].spans for i in (1, 2, 3)] == ["", "", ""]
    assert found[4].n_email == found[None].n_ip == 1
    assert found[6].spans == "ip:10:18"
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
