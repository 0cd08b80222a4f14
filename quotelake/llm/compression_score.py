"""Language-model scores by prediction by partial matching.

The model is a trie of byte contexts.  A byte is predicted from the longest
context seen in training; a context that never saw the byte gives the chance
of an escape, and the next shorter context decides among the bytes that the
longer one hadn't seen (symbol exclusion).  A document's score is the sum over
its tokens, which are runs of non-white-space bytes with A-Z lower-cased, and
one end mark.  Contexts run on across tokens, with one space for any white
space, so a token's chance depends on the text before it.

Above the bytes stand whole tokens: the corpus's token counts are mixed with the
trie, and each document adapts as it goes: a token is predicted from the
document's earlier ones, with an escape to the pretrained model that is the
likelier the more distinct tokens the document has had.

All documents marked for training are counted.  The trie keeps every node seen
LEAST times, so it grows with the corpus; what is dropped counts towards
escapes.  It is a table that is never gathered in one place: each distinct
context and byte is predicted once, next to the nodes it needs, and blocks of
text get the chances of those they hold.  Next to the model's score stands a
baseline of smoothed token counts, which reach the blocks in the same way.

A null text is empty: it consists of its end mark.  Repeated rows count each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.stored import stored
from quotelake.llm.words import Words, chunks, lower_ascii, mix, text_bytes, tokens_of
from quotelake.sources.tables import read_table

#: Bytes of the longest context, and occurrences of the rarest node that is kept.
ORDER, LEAST = 5, 2
#: Share of a token's chance that the pretrained model takes from the trie.
FROM_BYTES = 0.5
#: What a document takes off each of its own tokens' counts for escapes to the
#: pretrained model, and the count with which escapes begin.
DISCOUNT, FIRST = 0.95, 20
#: Text scored together, in bytes.
BLOCK_BYTES = 8 << 20
#: Bytes of context by which nodes are dealt out; the nodes of shorter contexts are sent to every task.
DEALT_BY = 3
#: Distinct contexts predicted together, roughly, and the least number of such parts.
PART_CODES, PARTS = 200_000, 256
#: Distinct contexts merged at once.
GATHERED = 1_500_000

#: White space can't be part of a token: these bytes stand for a token's end and the text's end.
_TOKEN_END, _TEXT_END = 0x20, 0x0A
#: The hash under which the end mark is counted.
_END = np.int64(-1)
_LOWER = lower_ascii()


def _codes(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte of each text with the ORDER bytes before it, as one number; where tokens begin, and the texts' end marks."""
    size = words.ends - words.starts
    before = np.concatenate([[0], np.cumsum(size + 1)])
    last = before[words.rows[1:]] + np.arange(len(words.rows) - 1)
    first = before[:-1] + np.repeat(np.arange(len(last)), words.counts())
    symbol = np.full(before[-1] + len(last), _TOKEN_END, dtype=np.int64)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    symbol[np.repeat(first, size) + within] = _LOWER[data[np.repeat(words.starts, size) + within]]
    symbol[last] = _TEXT_END
    length = np.diff(last, prepend=-1)
    place = np.arange(len(symbol)) - np.repeat(last + 1 - length, length)
    codes = symbol.copy()
    for back in range(1, ORDER + 1):
        codes[back:] |= np.where(place[back:] >= back, symbol[:-back], _TOKEN_END) << (8 * back)
        codes[:back] |= _TOKEN_END << (8 * back)
    return codes, first, last


def _merge(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else order
    return codes[first], np.add.reduceat(counts, first) if len(codes) else counts


def _contexts(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of a block's texts, and how often those learned from hold them."""
    codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in chunks(texts.select(["text", "learned"]).to_batches()):
        new, _, last = _codes(tokens_of(batch.column("text")), text_bytes(batch.column("text"))[0])
        learned = batch.column("learned").to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.sort(new << 1 | np.repeat(learned, np.diff(last, prepend=-1)))
        first = np.flatnonzero(np.append(True, new[1:] != new[:-1]))
        codes.append(new[first] >> 1)
        counts.append(np.diff(np.append(first, len(new))) * (new[first] & 1))
    return _merge(np.concatenate(codes), np.concatenate(counts))


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the first bytes of all of them first."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(packed, n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(size, n).T).view(kind).ravel()


def _by_piece(codes: np.ndarray, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of sorted codes by piece, and where each piece begins in it."""
    piece = (mix(codes.view(np.uint64)) % np.uint64(pieces)).astype(np.int64)
    order = np.argsort(piece, kind="stable")
    return order, np.searchsorted(piece[order], np.arange(pieces + 1))


class Trie:
    """The contexts of one length or more, with their bytes' counts, as sorted arrays per length."""

    def __init__(self, nodes: pa.Table):
        order, codes, counts, totals = (nodes[c].to_numpy() for c in ("length", "code", "n", "total"))
        self.levels = []
        for k in range(ORDER + 1):
            at = np.flatnonzero(order == k)
            at = at[np.argsort(codes[at])]
            code, n, total = codes[at], counts[at].astype(float), totals[at].astype(float)
            context, first, distinct = np.unique(code >> 8, return_index=True, return_counts=True)
            kept = np.add.reduceat(n, first) if len(first) else n
            level = {"code": code, "n": n, "context": context, "total": total[first], "kept": kept, "distinct": distinct}
            if k and len(code):  # the same bytes' counts in the next shorter context
                below = self.levels[-1]
                shorter = below["n"][np.searchsorted(below["code"], code & ((1 << 8 * k) - 1))]
                level["excluded"] = np.add.reduceat(shorter, first)
            else:
                level["excluded"] = np.zeros(len(context))
            self.levels.append(level)

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each code's last byte after the bytes before it."""
        out = np.zeros(len(codes))
        open_ = np.arange(len(codes))
        gone, gone_distinct = np.zeros(len(codes)), np.zeros(len(codes))
        for k in range(ORDER, -1, -1):
            level = self.levels[k]
            if not len(level["code"]):
                continue
            code = codes[open_] & ((1 << 8 * (k + 1)) - 1)
            context = np.minimum(np.searchsorted(level["context"], code >> 8), len(level["context"]) - 1)
            known = level["context"][context] == code >> 8
            node = np.minimum(np.searchsorted(level["code"], code), len(level["code"]) - 1)
            found = level["code"][node] == code
            distinct = level["distinct"][context] - gone_distinct
            whole = level["total"][context] - gone + distinct
            escape = level["total"][context] - level["kept"][context] + distinct
            chance = np.where(found, level["n"][node], escape) / np.maximum(whole, 1)
            out[open_] += np.log10(np.where(known & (whole > 0), chance, 1.0))
            gone = np.where(known, level["excluded"][context], 0.0)[~found]
            gone_distinct = np.where(known, level["distinct"][context], 0)[~found]
            open_ = open_[~found]
        out[open_] -= np.log10(np.maximum(256 - gone_distinct, 1))
        return out


def _add_up(rows: pa.Table) -> pa.Table:
    """A piece's distinct codes and their counts in all blocks."""
    codes, counts, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for size, code, n in zip(*(rows[c].to_pylist() for c in ("size", "codes", "counts")), strict=True):
        codes.append(np.cumsum(_unpack(code, size, np.int64)))
        counts.append(_unpack(n, size, np.int64))
        waiting += size
        if waiting > GATHERED:
            merged, summed = _merge(np.concatenate(codes), np.concatenate(counts))
            codes, counts, waiting = [merged], [summed], 0
    merged, summed = _merge(np.concatenate(codes), np.concatenate(counts))
    return pa.table({"code": merged, "n": summed})


def fit(codes: DataFrame, least: int = LEAST) -> DataFrame:
    """The trie's nodes (``length``, ``code``, ``n`` and the context's ``total``) from counted codes."""
    lengths = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("length")
    shortened = F.expr("code & (shiftleft(1L, 8 * (length + 1)) - 1)")
    nodes = codes.where("n > 0").select("code", "n", lengths).groupBy("length", shortened.alias("code")).agg(F.sum("n").alias("n"))
    totals = F.sum("n").over(Window.partitionBy("length", F.shiftright("code", 8)))
    return nodes.withColumn("total", totals).where(F.col("n") >= least)


def predict(codes: DataFrame, nodes: DataFrame, pieces: int) -> DataFrame:
    """Log probability of each code's last byte after the bytes before it, as ``piece``, ``code`` and ``chance``."""
    short = codes.sparkSession.sparkContext.broadcast(nodes.where(F.col("length") < DEALT_BY).toArrow())
    parts = max(PARTS, codes.count() // PART_CODES)
    context = F.shiftright("code", 8).bitwiseAND((1 << 8 * DEALT_BY) - 1)
    part = F.pmod(F.xxhash64(context), F.lit(parts))

    def predicted(asked: pa.Table, own: pa.Table) -> pa.Table:
        code = asked["code"].to_numpy()
        trie = Trie(pa.concat_tables([short.value, own.select(short.value.column_names).cast(short.value.schema)]))
        piece = (mix(code.view(np.uint64)) % np.uint64(pieces)).astype(np.int64)
        return pa.table({"piece": piece, "code": code, "chance": trie.log10(code)})

    asked = codes.select("code", part.alias("part")).groupBy("part")
    own = nodes.where(F.col("length") >= DEALT_BY).withColumn("part", part).groupBy("part")
    return asked.cogroup(own).applyInArrow(predicted, "piece long, code long, chance double")


def _answer(asked: pa.Table, chances: pa.Table) -> pa.Table:
    """The chances of each block's codes of one piece, in the order of the codes."""
    code, chance = chances["code"].to_numpy(), chances["chance"].to_numpy().astype(np.float32)
    order = np.argsort(code)
    code, chance = code[order], chance[order]
    unpacked = (np.cumsum(_unpack(c, n, np.int64)) for c, n in zip(asked["codes"].to_pylist(), asked["size"].to_pylist(), strict=True))
    packed = pa.array([_pack(chance[np.searchsorted(code, c)]) for c in unpacked], pa.binary())
    return pa.table({"block": asked["block"], "piece": asked["piece"], "size": asked["size"], "chances": packed})


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, first, which = np.unique(words.hashes.view(np.int64), return_index=True, return_inverse=True)
    return hashes, first, which


COUNTED = "block long, token long, n long, piece long, size long, codes binary, counts binary"


def _count(rows: pa.Table, pieces: int) -> pa.Table:
    """Distinct tokens of a block and how often its training texts hold them; then the same of codes, by piece."""
    words = tokens_of(rows["text"])
    learned = rows["learned"].to_numpy().astype(float)
    hashes, _, which = _distinct(words)
    n = np.bincount(which, np.repeat(learned, words.counts()), len(hashes))
    tokens = pa.table({"token": np.append(hashes, _END), "n": np.append(n, learned.sum()).astype(np.int64)})
    codes, counts = _contexts(rows)
    order, begin = _by_piece(codes, pieces)
    some = np.flatnonzero(np.diff(begin))
    places = [order[begin[i] : begin[i + 1]] for i in some]
    packed = {
        "piece": some,
        "size": np.diff(begin)[some],
        "codes": pa.array([_pack(np.diff(codes[p], prepend=0)) for p in places], pa.binary()),
        "counts": pa.array([_pack(counts[p]) for p in places], pa.binary()),
    }
    out = pa.concat_tables([tokens, pa.table(packed)], promote_options="default")
    return out.add_column(0, "block", pa.array(np.full(len(out), rows["block"][0].as_py())))


def count(docs: DataFrame, pieces: int) -> tuple[DataFrame, DataFrame]:
    """Tokens and codes by block of ``docs`` (``block``, ``text``, ``learned``), and the codes of all blocks together."""
    counted = stored(docs.groupBy("block").applyInArrow(lambda rows: _count(rows, pieces), COUNTED), "counted", "zstd")
    codes = counted.where("piece IS NOT NULL").select("piece", "size", "codes", "counts")
    return counted, stored(codes.groupBy("piece").applyInArrow(_add_up, "code long, n long"), "contexts", "zstd")


def _chances(rows: pa.Table, known: pa.Table, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Log probability by the trie of each token of a block's texts, and of each text's end mark."""
    # Each part of the text is sorted once; only its distinct codes are looked up.
    distinct, parts = [], []
    for batch in chunks(rows.select(["text"]).to_batches()):
        words = tokens_of(batch.column("text"))
        own, first, last = _codes(words, text_bytes(batch.column("text"))[0])
        order = np.argsort(own)
        own = own[order]
        new = np.append(True, own[1:] != own[:-1])
        which = np.empty(len(own), dtype=np.int32)
        which[order] = np.cumsum(new) - 1
        distinct.append(own[new])
        parts.append((which, first, first + words.ends - words.starts + 1, last))
    codes = np.unique(np.concatenate(distinct))
    order, begin = _by_piece(codes, pieces)
    chance = np.zeros(len(codes))
    for piece, size, packed in zip(*(known[c].to_pylist() for c in ("piece", "size", "chances")), strict=True):
        chance[order[begin[piece] : begin[piece + 1]]] = _unpack(packed, size, np.float32)
    tokens, ends = [], []
    for own, (which, first, after, last) in zip(distinct, parts, strict=True):
        each = chance[np.searchsorted(codes, own)][which]
        total = np.append(0, np.cumsum(each))
        tokens.append(total[after] - total[first])
        ends.append(each[last])
    return np.concatenate(tokens), np.concatenate(ends)


def _adaptive(rows: np.ndarray, doc: np.ndarray, token: np.ndarray, chance: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Log probability of each text's tokens and end mark, learning from its earlier tokens.

    ``chance`` and ``end`` are what the pretrained model gives to each token in its place and to each end mark.
    """
    order = np.argsort(doc << 32 | token, kind="stable")
    key = doc[order] << 32 | token[order]
    group = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    before = np.empty(len(key), dtype=np.int64)  # earlier places of the same token in the text
    before[order] = np.arange(len(key)) - np.repeat(group, np.diff(np.append(group, len(key))))
    distinct = np.append(0, np.cumsum(before == 0))
    place = np.arange(len(key)) - rows[doc]
    escape = FIRST + DISCOUNT * (distinct[:-1] - distinct[rows[doc]])
    each = (np.maximum(before - DISCOUNT, 0) + escape * chance) / (place + FIRST)
    last = (FIRST + DISCOUNT * np.diff(distinct[rows])) * end / (np.diff(rows) + FIRST)
    return np.bincount(doc, np.log10(each), len(last)) + np.log10(last)


def _score(rows: pa.Table, known: pa.Table, learned: int, pieces: int) -> pa.Table:
    """Scores of a block's texts, and in a row without them the block's part of the corpus totals."""
    answers = known.filter(pc.is_valid(known["piece"]))
    model, model_end = (10**x for x in _chances(rows, answers, pieces))
    known = known.filter(pc.is_null(known["piece"]))
    words = tokens_of(rows["text"])
    hashes, _, which = _distinct(words)
    order = np.argsort(known["token"].to_numpy())
    token, count = known["token"].to_numpy()[order], known["count"].to_numpy()[order]
    own = count[np.searchsorted(token, hashes)]
    end = count[np.searchsorted(token, _END)]
    model = (1 - FROM_BYTES) * own[which] / max(1, learned) + FROM_BYTES * model
    model_end = (1 - FROM_BYTES) * end / max(1, learned) + FROM_BYTES * model_end
    doc = np.repeat(np.arange(len(rows)), words.counts())
    add = lambda values: np.bincount(doc, values[which], len(rows))
    columns = {
        "doc_id": rows["doc_id"].combine_chunks(),
        "learned": rows["learned"].combine_chunks(),
        "n_tokens": words.counts() + 1,
        "n_known": add((own > 0).astype(float)).astype(np.int64) + int(end > 0),
        "counts": add(np.log10(own + 1.0)) + np.log10(end + 1.0),
        "score": _adaptive(words.rows, doc, which, model, model_end),
    }
    scores = pa.table(columns)
    nothing = pa.nulls(len(scores), pa.int64())
    fresh = known["fresh"].to_numpy(zero_copy_only=False) & (known["count"].to_numpy() > 0)
    totals = pa.table({"all_distinct": [int(fresh.sum())]})
    scores = scores.append_column("all_distinct", nothing)
    return pa.concat_tables([scores, totals], promote_options="default")


def score(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``), learning from rows where ``learned`` holds.

    Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by token
    counts with one added to each) and ``score`` (log10 probability by the trie).
    """
    docs = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    pieces = max(64, blocks // 16)
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 200)), F.lit(blocks)))
    counted, codes = count(blocked, pieces)
    nodes = stored(fit(codes), "nodes", "zstd")
    asked = counted.where("piece IS NOT NULL").select("block", "piece", "size", "codes").groupBy("piece")
    answers = asked.cogroup(predict(codes, nodes, pieces).groupBy("piece"))
    answers = answers.applyInArrow(_answer, "block long, piece long, size long, chances binary")
    tokens = counted.where("piece IS NULL").select("block", "token", "n")
    n = tokens.agg(F.sum("n")).first()[0] or 0
    everywhere = Window.partitionBy("token")
    known = tokens.select(
        "block",
        "token",
        F.sum("n").over(everywhere).alias("count"),
        (F.min("block").over(everywhere) == F.col("block")).alias("fresh"),
    )
    known = known.unionByName(answers, allowMissingColumns=True)
    schema = "doc_id long, learned boolean, n_tokens long, n_known long, counts double, score double, all_distinct long"
    scored = blocked.groupBy("block").cogroup(known.groupBy("block"))
    scores = stored(scored.applyInArrow(lambda rows, known: _score(rows, known, n, pieces), schema), "scores")
    distinct = scores.agg(F.sum("all_distinct")).first()[0] or 0
    smoothed = math.log10(n + distinct + 1)
    return scores.where("n_tokens IS NOT NULL").select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * smoothed).alias("base_score"),
        "score",
    )


def score_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; one in seven, chosen by key, isn't learned from."""
    docs = read_table(spark, source_dir, "documents")
    scores = score(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return scores.withColumn("held_out", ~F.col("learned")).drop("learned")
