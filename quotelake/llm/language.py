"""Language identification with unigram pieces summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which a forward pass computes without listing them.
A text's language is the one that makes its words most probable.

Probabilities are learned by expectation maximisation from at most
``LEARN_ROWS`` labelled texts of each language.  Prediction reads whole texts
and scores each distinct word once.  A null text, or one without letters, is
``und`` with score 0; so is everything if no labelled text is given.
"""

from __future__ import annotations

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.words import chunks, mix, text_bytes, words_of
from quotelake.sources.tables import read_table

#: Labelled texts that each language's probabilities are learned from, about.
LEARN_ROWS = 1500
#: Rounds of expectation maximisation.
ROUNDS = 4
#: Longer words are scored in parts of this many bytes; longer pieces are left out.
PART_BYTES, PIECE_BYTES = 24, 12
#: Word parts in one forward pass, and distinct words whose scores a task remembers.
PASS_PARTS, REMEMBERED = 20_000, 400_000
#: Weight of the uniform distribution over pieces, so no word is impossible.
FLOOR = 1e-3

UNKNOWN = "und"
_START = np.frombuffer("▁".encode(), dtype=np.uint8)


def vocabulary(path: str | None = None) -> list[bytes]:
    """Lower-case pieces of a sentencepiece model, all single bytes among them."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {bytes([i]) for i in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
            pieces.add(model.id_to_piece(i).encode())
    return sorted(p for p in pieces if len(p) <= PIECE_BYTES and p == p.lower() or len(p) == 1)


class Lattice:
    """Finds every vocabulary piece at every place of many words at once, by walking a prefix tree."""

    def __init__(self, pieces: list[bytes]):
        nodes, last = {b"": 0}, [-1]
        for number, piece in enumerate(pieces):
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    last.append(-1)
            last[nodes[piece]] = number
        edges = sorted((nodes[p[:-1]] << 8 | p[-1], n) for p, n in nodes.items() if p)
        self.steps, self.to = np.array(edges, dtype=np.int64).T.copy()
        #: The piece that ends at each node, or -1.
        self.piece = np.array(last)

    def edges(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(word, start, end, piece)`` by end and word; ``data`` has a word per row, ``size`` its length."""
        word, start = np.nonzero(np.arange(data.shape[1]) < size[:, None])
        node, found = np.zeros(len(word), dtype=np.int64), []
        for length in range(1, PIECE_BYTES + 1):
            inside = start + length <= size[word]
            word, start, node = word[inside], start[inside], node[inside]
            step = node << 8 | data[word, start + length - 1]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[at] == step
            word, start, node = word[known], start[known], self.to[at[known]]
            ends = self.piece[node] >= 0
            found.append((word[ends], start[ends], start[ends] + length, self.piece[node[ends]]))
        word, start, end, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((word, end))
        return word[order], start[order], end[order], piece[order]


def _forward(edges: tuple, chance: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """Probability of each word's first bytes, summed over segmentations: ``[word, bytes, language]``."""
    word, start, end, piece = edges
    total = np.zeros((len(size), width + 1, chance.shape[1]))
    total[:, 0] = 1
    cuts = np.searchsorted(end, np.arange(1, width + 2))
    for e in range(1, width + 1):
        a, b = cuts[e - 1], cuts[e]
        if a < b:
            w = word[a:b]
            first = np.flatnonzero(np.append(True, w[1:] != w[:-1]))
            total[w[first], e] = np.add.reduceat(total[w, start[a:b]] * chance[piece[a:b]], first)
    return total


def _parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as rows of at most PART_BYTES bytes: the word's number, its bytes and their number.

    A word's first part begins with the mark that vocabulary pieces use for a word's start.
    """
    size = ends - starts
    many = -(-size // PART_BYTES)
    word = np.repeat(np.arange(len(size)), many)
    part = np.arange(len(word)) - np.repeat(np.cumsum(many) - many, many)
    place = starts[word] + part * PART_BYTES
    length = np.minimum(ends[word] - place, PART_BYTES)
    mark = np.where(part == 0, len(_START), 0)
    rows = np.zeros((len(word), PART_BYTES + len(_START)), dtype=np.uint8)
    rows[part == 0, : len(_START)] = _START
    row = np.repeat(np.arange(len(word)), length)
    at = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    value = data[place[row] + at]
    rows[row, mark[row] + at] = value + 32 * ((value >= 65) & (value <= 90))
    return word, rows, length + mark


def _learn(rows: pa.Table, lattice: Lattice, n_pieces: int) -> pa.Table:
    """Piece probabilities of one language from its words and their counts."""
    counts = rows["n"].to_numpy().astype(float)
    data, offsets = text_bytes(rows["word"])
    word, cut, size = _parts(data, offsets[:-1], offsets[1:])
    chance = np.full(n_pieces, 1 / n_pieces)
    blocks = []
    for low in range(0, len(word), PASS_PARTS):
        some = slice(low, low + PASS_PARTS)
        blocks.append((counts[word[some]], size[some], lattice.edges(cut[some], size[some])))
    for _ in range(ROUNDS):
        expected = np.zeros(n_pieces)
        for weight, length, edges in blocks:
            w, start, end, piece = edges
            before = _forward(edges, chance[:, None], length, cut.shape[1])[..., 0]
            after = np.zeros_like(before)
            after[np.arange(len(length)), length] = 1
            cuts = np.searchsorted(end, np.arange(1, cut.shape[1] + 2))
            for e in range(cut.shape[1], 0, -1):
                a, b = cuts[e - 1], cuts[e]
                np.add.at(after, (w[a:b], start[a:b]), after[w[a:b], e] * chance[piece[a:b]])
            used = before[w, start] * chance[piece] * after[w, end] * (weight / after[:, 0])[w]
            expected += np.bincount(piece, used, n_pieces)
        chance = (1 - FLOOR) * expected / expected.sum() + FLOOR / n_pieces
    return pa.table({"lang": rows["lang"].slice(0, 1), "chance": pa.array([chance])})


def _count_words(batches):
    for batch in chunks(batches):
        words = words_of(batch.column("text"))
        data, _ = text_bytes(batch.column("text"))
        lang = np.repeat(batch.column("lang").dictionary_encode().indices.to_numpy(), words.counts())
        key, first, n = np.unique(mix(words.hashes) + lang.astype(np.uint64), return_index=True, return_counts=True)
        text = [bytes(data[words.starts[i] : words.ends[i]]).lower().decode() for i in first]
        doc = np.searchsorted(words.rows, first, side="right") - 1
        yield pa.record_batch({"lang": batch.column("lang").take(pa.array(doc)), "word": pa.array(text, pa.string()), "n": pa.array(n)})


class Model:
    """Languages and their piece probabilities, one column each; small enough for every task (pieces by languages)."""

    def __init__(self, pieces: list[bytes], chances: dict[str, list[float]]):
        self.langs = sorted(chances)
        self.lattice = Lattice(pieces)
        self.chance = np.array([chances[x] for x in self.langs]).T

    def score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language."""
        word, cut, size = _parts(data, starts, ends)
        out = np.zeros((len(starts), len(self.langs)))
        for low in range(0, len(word), PASS_PARTS):
            some = slice(low, low + PASS_PARTS)
            total = _forward(self.lattice.edges(cut[some], size[some]), self.chance, size[some], cut.shape[1])
            np.add.at(out, word[some], np.log(total[np.arange(len(size[some])), size[some]]))
        return out


def fit(labelled: DataFrame, path: str | None = None) -> Model:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Of a language with more than LEARN_ROWS rows, an even share of about that
    many is used, chosen by a hash of the text and, where there is one, the
    ``doc_id``: a language may consist of copies of one text.
    """
    pieces = vocabulary(path)
    key = F.xxhash64(*[c for c in ("doc_id", "text") if c in labelled.columns])
    labelled = labelled.select("text", "lang", key.alias("key")).where("text IS NOT NULL AND lang IS NOT NULL")
    share = labelled.groupBy("lang").agg((F.lit(LEARN_ROWS) / F.count("*")).alias("share"))
    chosen = F.pmod("key", F.lit(1_000_000)) < F.col("share") * 1_000_000
    sample = labelled.join(F.broadcast(share), "lang").where(chosen).select("text", "lang")
    words = sample.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    learn = _learner(Lattice(pieces), len(pieces))
    learned = words.groupBy("lang").applyInArrow(learn, "lang string, chance array<double>")
    return Model(pieces, {r.lang: r.chance for r in learned.toLocalIterator()})


def _learner(lattice: Lattice, n_pieces: int):
    return lambda rows: _learn(rows, lattice, n_pieces)


def _predict(batches, model):
    model = model.value
    known, scores = np.zeros(0, np.uint64), np.zeros((0, len(model.langs)))
    for batch in chunks(batches):
        text = batch.column("text")
        words, (data, _) = words_of(text), text_bytes(text)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(known) > REMEMBERED:
            known, scores = known[:0], scores[:0]
        new = first[~np.isin(distinct, known, assume_unique=True)]
        known = np.concatenate([known, words.hashes[new]])
        scores = np.concatenate([scores, model.score(data, words.starts[new], words.ends[new])])
        order = np.argsort(known)
        known, scores = known[order], scores[order]
        each = scores[np.searchsorted(known, distinct)][which]
        doc = np.repeat(np.arange(batch.num_rows), words.counts())
        total = np.stack([np.bincount(doc, each[:, k], batch.num_rows) for k in range(len(model.langs))], axis=1)
        best = total.argmax(axis=1)
        sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        spoken = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        lang = np.where(spoken, np.array(model.langs, dtype=object)[best], UNKNOWN)
        columns = [*batch.columns, pa.array(lang, pa.string()), pa.array(np.where(spoken, sure, 0.0))]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])


def identify(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``text``, ``lang_pred`` and ``score``, the language's probability."""
    rows = docs.select(*keep, *[c for c in ("text",) if c not in keep])
    if not model.langs:
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    model = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*rows.schema.fields]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(partial(_predict, model=model), schema)


def keep_identified(docs: DataFrame, model: Model, surest: float = 0.5) -> DataFrame:
    """Drop documents whose language can't be told, and set ``lang`` to the one found.

    Dropped are ``und`` texts and those in which no language reaches the probability ``surest``.
    """
    names = ["text" if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]
    found = identify(docs.toDF(*names), model, *names).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= surest))
    back = [F.col("lang_pred" if c == "lang" else n).alias(c) for c, n in zip(docs.columns, names, strict=True)]
    return found.select(*back)


def held_out(key: Column) -> Column:
    """A quarter of the rows, chosen by key, that the report doesn't learn from."""
    return F.crc32(key.cast("string")) % 4 == 2


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model, "doc_id")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
