"""Token ids packed into rows of fixed length, ready for training.

Texts are encoded with a public tokenizer and end with its separator.  A
sequence longer than a row is cut into full rows and a rest, so no token is
lost or truncated.  Each task packs a few million tokens at a time by
best-fit-decreasing: the longest piece first, each into the fullest row that
still has room.  A tree over the possible free spaces finds that row in a few
steps, however many rows are open.

A packed row holds little-endian 16-bit ids and position resets, and the
cumulative lengths of its segments, so attention can stop at document borders.
Null and empty texts have no tokens and aren't packed.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.words import chunks
from quotelake.sources.tables import read_table

ROW_TOKENS = 2048
#: Text packed together, in bytes.
PACK_BYTES = 8 << 20

#: How the tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, parts array<int>"

_encoders: dict[str, tiktoken.Encoding] = {}


def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, read once per process; its separator is the id after the last rank."""
    if path not in _encoders:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        _encoders[path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encoders[path]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class FreeSpace:
    """Open rows by free space, as a binary tree over 0..size that marks the spaces some row has."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.some = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        node = space + self.leaves
        while node and not self.some[node]:
            self.some[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove the row with the least space of at least ``need``; its space and number."""
        node, some = need + self.leaves, self.some
        if not some[node]:
            while node > 1 and (node & 1 or not some[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not some[2 * node])
        space = node - self.leaves
        row = self.rows[space].pop()
        if not self.rows[space]:
            some[node] = 0
            while node > 1 and not some[node ^ 1]:
                node >>= 1
                some[node] = 0
        return space, row


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Pieces (by number, none longer than ``size``) in each row, longest first."""
    free, rows = FreeSpace(size), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        found = free.take(need)
        if found is None:
            found = size, len(rows)
            rows.append([])
        rows[found[1]].append(piece)
        if found[0] > need:
            free.add(found[0] - need, found[1])
    return rows


def _pack(batches: Iterator[pa.RecordBatch], ranks: str, size: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(ranks)
    for batch in chunks(batches, limit=PACK_BYTES):
        docs, parts, pieces = [], [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            if text := text.as_py():
                ids = np.array([*encode.encode_ordinary(text), encode.n_vocab], dtype="<u2")
                for part, low in enumerate(range(0, len(ids), size)):
                    docs.append(doc)
                    parts.append(part)
                    pieces.append(ids[low : low + size])
        out = {name: [] for name in ("n_tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "parts")}
        places = np.arange(size, dtype="<u2")
        for row in best_fit(np.array([len(p) for p in pieces], dtype=np.int64), size):
            ends = np.cumsum([0, *(len(pieces[p]) for p in row)])
            out["n_tokens"].append(int(ends[-1]))
            out["input_ids"].append(b"".join(pieces[p].tobytes() for p in row))
            out["position_ids"].append(b"".join(places[: len(pieces[p])].tobytes() for p in row))
            out["cu_seqlens"].append(ends)
            out["doc_ids"].append([docs[p] for p in row])
            out["parts"].append([parts[p] for p in row])
        types = pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())
        yield pa.record_batch({name: pa.array(out[name], kind) for name, kind in zip(out, types, strict=True)})


def pack(docs: DataFrame, ranks: str | None = None, size: int = ROW_TOKENS) -> DataFrame:
    """Encode and pack ``doc_id`` and ``text`` into rows of at most ``size`` tokens.

    ``ranks`` is a tokenizer's rank file, on every machine at the same path.
    Segment ``i`` of a row is tokens ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]``:
    part ``parts[i]`` of document ``doc_ids[i]``.  Only the last tokens of a row may be missing.
    """
    if size > 1 << 16:
        raise ValueError("positions are 16-bit numbers")
    return docs.select("doc_id", "text").mapInArrow(partial(_pack, ranks=ranks or default_ranks(), size=size), SCHEMA)


def id_matrix(rows: list, column: str, size: int = ROW_TOKENS, fill: int = 0) -> np.ndarray:
    """``input_ids`` or ``position_ids`` of collected rows as a matrix, filled up at the end."""
    out = np.full((len(rows), size), fill, dtype=np.uint16)
    for i, row in enumerate(rows):
        values = np.frombuffer(row[column], dtype="<u2")
        out[i, : len(values)] = values
    return out


def packing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of the folder as packed token ids."""
    return pack(read_table(spark, source_dir, "documents"))
