"""Personal data in texts: exact patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail addresses, IPv4 addresses, payment card and phone numbers.
The field then labels every token that has a digit or an ``@``, which each kind
of entity has.  Neighbouring tokens share potentials, and so do distant ones
with the same address or the same last digits, so a number that a pattern
recognises in one place is also found where it is written in part or in another
way.  Messages pass along both kinds of edges, around loops too, until a
document's labels agree; tokens inside a pattern's match keep its label.

The weights are learned from all texts, with the patterns' matches as labels.
What the driver gathers for it is a table of token shapes, whose number is
bounded by their features.  Null texts are empty and have no entities.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.words import chunks
from quotelake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: The label of tokens that aren't part of an entity.
OTHER = len(KINDS)

#: Least probability of a label for a span that no pattern matched, and rounds of message passing.
SURE, ROUNDS = 0.95, 12
#: Last digits that make a token similar to another, those of the numbers right before it included.
SAME_DIGITS = 7
#: Pairs of equal and of different labels that each kind of edge is assumed to have been seen with.
EQUAL_SEEN, DIFFERENT_SEEN = 20.0, 1.0

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match always begins where a run of digits does; saying so keeps the search linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_EDGE = "\"'.,;:!?<>[]{}"


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else 2 * digit - 9 * (digit > 4)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def patterns(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all pattern matches, sorted; kinds are numbered as in KINDS."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _steps(value: int, limits: tuple[int, ...]) -> list[bool]:
    return [value >= limit for limit in limits]


def shape(token: str) -> int:
    """A token's features, one bit each."""
    digits = _NOT_DIGIT.sub("", token)
    letters = sum(map(str.isalpha, token))
    bits = [
        True,
        *_steps(len(digits), (1, 2, 3, 4, 5, 7, 8, 10, 12, 13, 17, 20)),
        *_steps(letters, (1, 4)),
        *_steps(token.count("."), (1, 2, 3, 4)),
        *_steps(token.count("-"), (1, 2)),
        "@" in token,
        token[:1] == "+",
        "(" in token or ")" in token,
        len(digits) + letters < len(token) - sum(map(token.count, ".-@+()")),
        12 <= len(digits) <= 19 and luhn(digits),
    ]
    return sum(1 << i for i, bit in enumerate(bits) if bit)


FEATURES = 26


@dataclass
class Graph:
    """The tokens of several texts and the edges between them, as arrays."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    #: The kind of the pattern match that a token lies in, or OTHER.
    label: np.ndarray
    #: Whether the next token is of the same text, with only white space between.
    joined: np.ndarray
    #: Edges as (token, token, 0 for neighbours and 1 for similar tokens).
    edges: np.ndarray


def _similar_by(group: list[str]) -> tuple[str | None, int]:
    """What makes the last token of a group of numbers similar to others, and how many tokens that takes."""
    if "@" in group[-1]:
        return group[-1].lower(), 1
    digits = ""
    for n, token in enumerate(reversed(group), 1):
        digits = _NOT_DIGIT.sub("", token) + digits
        if len(digits) >= SAME_DIGITS:
            return digits[-SAME_DIGITS:], n
    return None, 0


def graph(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Graph:
    nodes, edges, joined = [], [], []
    for doc, text in enumerate(texts):
        seen: dict[str, int] = {}
        known, last = iter(spans[doc]), None
        group: list[str] = []  # numbers with only white space between them, as far as they can matter
        span = next(known, None)
        for m in _TOKEN.finditer(text) if "@" in text or _DIGIT.search(text) else ():
            core = m[0].strip(_EDGE)
            start = m.start() + m[0].find(core)
            end, number = start + len(core), len(nodes)
            while span and span[2] <= start:
                span = next(known, None)
            nodes.append((doc, start, end, shape(core), span[1] if span and span[0] < end else OTHER))
            joined.append(False)
            if last is not None and text[last : m.start()].isspace():
                edges.append((number - 1, number, 0))
                joined[number - 1] = True
            else:
                group = []
            if any(map(str.isalpha, core)) or "@" in core:
                group = []
            group = [*group[1 - SAME_DIGITS :], core]
            last, (key, n) = m.end(), _similar_by(group)
            if key in seen:
                edges.extend((seen[key], number - back, 1) for back in range(n) if seen[key] < number - back)
            if key:
                seen[key] = number
    columns = np.array(nodes, dtype=np.int64).reshape(-1, 5).T
    return Graph(*columns, np.array(joined, dtype=bool), np.array(edges, dtype=np.int64).reshape(-1, 3))


def _features(shapes: np.ndarray) -> np.ndarray:
    return (shapes[:, None] >> np.arange(FEATURES) & 1).astype(float)


class Field:
    """Weights of token features per label, and potentials of label pairs per kind of edge."""

    def __init__(self, shapes: np.ndarray, labels: np.ndarray, counts: np.ndarray, pairs: np.ndarray):
        """``pairs[kind, a, b]`` is how often edges of a kind joined these labels."""
        self.weights = np.zeros((FEATURES, OTHER + 1))
        x, share = _features(shapes), np.sqrt(counts)[:, None] / max(1.0, np.sqrt(counts).sum())
        wanted = np.eye(OTHER + 1)[labels]
        for _ in range(3000 if len(x) else 0):
            self.weights += 2.0 * (x.T @ (share * (wanted - _softmax(x @ self.weights))) - 1e-5 * self.weights)
        seen = pairs + pairs.transpose(0, 2, 1) + DIFFERENT_SEEN + (EQUAL_SEEN - DIFFERENT_SEEN) * np.eye(OTHER + 1)
        share = seen / seen.sum(axis=(1, 2), keepdims=True)
        alone = share.sum(axis=2)
        self.pairs = share / (alone[:, :, None] * alone[:, None, :])

    def marginals(self, g: Graph) -> np.ndarray:
        """Probability of each label for each token, by loopy message passing."""
        own = _softmax(_features(g.shape) @ self.weights) + 1e-9
        known = g.label != OTHER
        own[known] = np.eye(OTHER + 1)[g.label[known]] + 1e-9
        if not len(g.edges):
            return own / own.sum(axis=1, keepdims=True)
        source, target = np.concatenate([g.edges[:, :2], g.edges[:, 1::-1]]).T
        between = self.pairs[np.tile(g.edges[:, 2], 2)]
        back = np.roll(np.arange(len(source)), len(g.edges))
        message = np.full((len(source), OTHER + 1), 1 / (OTHER + 1))
        for _ in range(ROUNDS):
            belief = np.log(own)
            np.add.at(belief, target, np.log(message))
            sent = _softmax(belief[source] - np.log(message[back]))
            new = np.einsum("ea,eab->eb", sent, between)
            message = 0.5 * message + 0.5 * new / new.sum(axis=1, keepdims=True)
        belief = np.log(own)
        np.add.at(belief, target, np.log(message))
        return _softmax(belief)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _count(batches):
    for batch in chunks(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        g = graph(texts, [patterns(t) for t in texts])
        a, b, kind = g.edges.T
        # A token that no pattern matched, but is similar to one that was, may be the same entity: don't learn from it.
        open_ = (kind == 1) & (g.label[a] != g.label[b])
        doubtful = np.zeros(len(g.doc), dtype=bool)
        doubtful[np.concatenate([a[open_], b[open_]])] = True
        doubtful &= g.label == OTHER
        pairs = np.stack([-1 - kind, g.label[a] * 8 + g.label[b]], axis=1)[~(doubtful[a] | doubtful[b])]
        tokens = np.stack([g.shape, g.label], axis=1)[~doubtful]
        rows, n = np.unique(np.concatenate([tokens, pairs]), axis=0, return_counts=True)
        yield pa.record_batch({"shape": pa.array(rows[:, 0]), "label": pa.array(rows[:, 1]), "n": pa.array(n)})


def fit(docs: DataFrame) -> Field:
    """Learn from all texts of ``docs``, labelled by the patterns."""
    counts = docs.select("text").mapInArrow(_count, "shape long, label long, n long")
    # Negative shapes count the label pairs of edges.
    table = counts.groupBy("shape", "label").agg(F.sum("n").alias("n")).orderBy("shape", "label").toArrow()
    shapes, labels, n = (table[c].to_numpy() for c in ("shape", "label", "n"))
    pairs = np.zeros((2, OTHER + 1, OTHER + 1))
    edge = shapes < 0
    pairs[-1 - shapes[edge], labels[edge] // 8, labels[edge] % 8] = n[edge]
    return Field(shapes[~edge], labels[~edge], n[~edge].astype(float), pairs)


def more_spans(field: Field, texts: list[str], spans: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
    """Spans of tokens that the field labels as an entity and no pattern matched."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    g = graph(texts, spans)
    if not len(g.doc):
        return out
    chance = field.marginals(g)
    label = np.where((chance.max(axis=1) >= SURE) & (g.label == OTHER), chance.argmax(axis=1), OTHER)
    for i in np.flatnonzero(label != OTHER).tolist():
        start, kind, end = int(g.start[i]), int(label[i]), int(g.end[i])
        if i and g.joined[i - 1] and label[i - 1] == kind:
            start = out[g.doc[i]].pop()[0]
        out[g.doc[i]].append((start, kind, end))
    return out


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _scanner(field):
    def scan(batches):
        for batch in chunks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [patterns(t) for t in texts]
            added = more_spans(field.value, texts, base)
            kinds = np.array([[sum(s[1] == k for s in b) for k in range(OTHER)] for b in base], dtype=np.int64)
            columns = {"doc_id": batch.column("doc_id").cast(pa.int64())}
            columns |= {f"n_{kind}": pa.array(kinds[:, k]) for k, kind in enumerate(KINDS)}
            columns["base_sha256"] = pa.array([hashlib.sha256(_joined(b).encode()).hexdigest() for b in base])
            columns["spans"] = pa.array([_joined(b + a) for b, a in zip(base, added, strict=True)])
            yield pa.record_batch(columns)

    return scan


def find_personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Entities in every text of ``docs`` (``doc_id``, ``text``).

    One row per row: ``doc_id``; the number of pattern matches of each kind,
    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``; ``base_sha256``, a digest
    of those matches; and ``spans``, all entities as ``kind:start:end`` in characters.
    """
    field = docs.sparkSession.sparkContext.broadcast(field or fit(docs))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select("doc_id", "text").mapInArrow(_scanner(field), f"doc_id long, {counts}, base_sha256 string, spans string")


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document of the folder."""
    return find_personal_data(read_table(spark, source_dir, "documents"))
