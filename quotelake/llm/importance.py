"""Resample documents so that their words follow a target collection's.

A text's features are its words and its pairs of neighbouring words, each put
into one of BUCKETS buckets by its CRC-32.  A bucket's gain is the logarithm of
how much more frequent it is in the target than in the documents, both counted
over every feature.  A document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement, with chances that follow their weights.

A vocabulary of the most frequent features, the head, is sent to all executors:
the CRC state of each word, with which the CRC of a pair goes on, and the bucket
of each pair.  Words and pairs outside it, the tail, get their CRC from their
bytes.  Both ways give the same buckets, so the choice of the head affects
speed alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.stored import rows_with, stored
from quotelake.llm.words import Words, chunks, lower_ascii, split_words, text_bytes
from quotelake.operators.ranking import rank_by_sort
from quotelake.sources.tables import read_table

BUCKETS = 10_000
#: Features in the head, about 1 MB, and how often a piece of text must hold one for it to be considered.
HEAD_FEATURES, OFTEN = 50_000, 8
#: Bytes of a word up to which all words of a piece are worked on side by side; longer ones follow one by one.
SHORT_WORD = 64
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20

_ONES = np.uint32(0xFFFFFFFF)
_LOWER = lower_ascii()


def _crc_table() -> np.ndarray:
    """The change of a CRC-32 register for each value of its last byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of bytes, going on from the CRC ``before`` it (0 for none)."""
    state, length = before ^ _ONES, ends - starts
    left, i = np.flatnonzero((length > 0) & (length <= SHORT_WORD)), 0
    while len(left):
        old = state[left]
        state[left] = _CRC[(old ^ data[starts[left] + i]) & 255] ^ (old >> 8)
        i += 1
        left = left[length[left] > i]
    for j in np.flatnonzero(length > SHORT_WORD):
        state[j] = zlib.crc32(data[starts[j] : ends[j]], int(before[j])) ^ 0xFFFFFFFF
    return state ^ _ONES


@dataclass
class Head:
    """Sorted hashes of the frequent words with their CRC, and of the frequent pairs with their bucket."""

    words: np.ndarray
    states: np.ndarray
    pairs: np.ndarray
    buckets: np.ndarray


def _pair_hashes(words: Words, at: np.ndarray) -> np.ndarray:
    return words.hashes[at] * np.uint64(3) + words.hashes[at + 1]


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each wanted key, and which ones have none."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype), np.arange(len(wanted))
    slot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[slot], np.flatnonzero(keys[slot] != wanted)


@dataclass
class Features:
    """Buckets of several texts' words and of the pairs that begin ``at`` a word."""

    words: Words
    of_words: np.ndarray
    at: np.ndarray
    of_pairs: np.ndarray


def _split(texts: pa.Array) -> tuple[np.ndarray, Words, np.ndarray]:
    """Lower-cased bytes, words, and the words that another one of the same text follows."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    words = split_words(data, offsets)
    followed = np.ones(len(words.hashes), dtype=bool)
    followed[words.rows[1:][words.counts() > 0] - 1] = False
    return data, words, np.flatnonzero(followed)


def features(texts: pa.Array, head: Head) -> Features:
    data, words, at = _split(texts)
    state, tail = _look_up(head.words, head.states, words.hashes)
    state[tail] = crc32_of_runs(data, words.starts[tail], words.ends[tail], np.zeros(len(tail), np.uint32))
    bucket, tail = _look_up(head.pairs, head.buckets, _pair_hashes(words, at))
    first = at[tail]
    spaced = state[first] ^ _ONES
    spaced = _CRC[(spaced ^ 32) & 255] ^ (spaced >> 8) ^ _ONES  # the space between the two words
    bucket[tail] = crc32_of_runs(data, words.starts[first + 1], words.ends[first + 1], spaced) % BUCKETS
    return Features(words, (state % BUCKETS).astype(np.int64), at, bucket)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features that are frequent in a piece of text, with their number there."""
    for batch in chunks(batches):
        data, words, at = _split(batch.column("text"))
        found, counts = [], []
        for hashes, first, size in ((words.hashes, np.arange(len(words.hashes)), 1), (_pair_hashes(words, at), at, 2)):
            _, place, count = np.unique(hashes, return_index=True, return_counts=True)
            begin = first[place]
            short = words.ends[begin + size - 1] - words.starts[begin] <= SHORT_WORD
            for i in np.flatnonzero((count >= OFTEN) & short):
                found.append(b" ".join(data[words.starts[w] : words.ends[w]].tobytes() for w in range(begin[i], begin[i] + size)))
                counts.append(count[i])
        yield pa.record_batch({"feature": pa.array(found, pa.binary()), "n": pa.array(counts, pa.int64())})


def frequent_features(docs: DataFrame) -> Head:
    """The most frequent words and pairs of all documents, HEAD_FEATURES at most."""
    counts = docs.select("text").mapInArrow(_frequent, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("doublings", F.floor(F.log2("n"))), "frequent")
    # Whole powers of two from the top, as many as fit: a sort with such a limit would send that many rows per task.
    least, taken = 64, 0
    for r in counts.groupBy("doublings").count().orderBy(F.desc("doublings")).collect():
        taken += r["count"]
        if taken > HEAD_FEATURES:
            break
        least = r.doublings
    found = [bytes(r.feature) for r in counts.where(F.col("doublings") >= least).select("feature").collect()]
    head = []
    for size in (1, 2):
        texts = [f for f in found if f.count(b" ") == size - 1]
        _, words, at = _split(pa.array(texts, pa.binary()).cast(pa.string()))
        keys = words.hashes if size == 1 else _pair_hashes(words, at)
        order, crc = np.argsort(keys), np.array([zlib.crc32(t) for t in texts], dtype=np.uint32)
        head += [keys[order], crc[order] if size == 1 else (crc[order] % BUCKETS).astype(np.int64)]
    return Head(*head)


def bucket_counts(docs: DataFrame, head) -> np.ndarray:
    """How many features of all texts fall into each bucket; ``head`` is a broadcast :class:`Head`."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in chunks(batches):
            found = features(batch.column("text"), head.value)
            total += np.bincount(found.of_words, minlength=BUCKETS) + np.bincount(found.of_pairs, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(total[used])})

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for r in rows.collect():  # one row per bucket
        total[r.bucket] = r.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's thousandfold log ratio of its shares in the target and the source, rounded down."""
    size = [float(counts.sum() + BUCKETS) for counts in (source, target)]
    ratio = (target + 1.0) * size[0] / ((source + 1.0) * size[1])
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def importance(docs: DataFrame, target: DataFrame, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight and noise) of every row of ``docs``.

    Both tables have whole texts in ``text``; a null text has no words, and
    without words the weight is 0.  The noise depends on ``seed`` and ``doc_id``
    alone.  A row without an id has no score.
    """
    context = docs.sparkSession.sparkContext
    head = context.broadcast(frequent_features(docs))
    gain = context.broadcast(gains(bucket_counts(docs, head), bucket_counts(target, head)))

    def weigh(batches):
        for batch in chunks(batches):
            found = features(batch.column("text"), head.value)
            per_word = gain.value[found.of_words]
            per_word[found.at] += gain.value[found.of_pairs]
            total = np.append(0, np.cumsum(per_word))[found.words.rows]
            n = found.words.counts()
            made = np.maximum(2 * n - 1, 0)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(n.astype(np.int64)),
                "n_features": pa.array(made.astype(np.int64)),
                "weight": pa.array(np.diff(total) // np.maximum(made, 1)),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(even))).cast("long")
    return weighed.withColumn("score", F.col("weight") + noise)


def draw(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """:func:`importance` of every row, and the ``rank`` of those drawn.

    Drawn are ``percent`` per cent, rounded down, of the rows with an id and at
    least LEAST_WORDS words: the highest scores, and of equal ones the smaller ids.
    """
    scored = stored(importance(docs, target, seed), "importance")
    fit = F.col("doc_id").isNotNull() & (F.col("n_words") >= LEAST_WORDS)
    ranked = rank_by_sort(scored.withColumn("fit", fit), "fit", "score", "doc_id")
    drawn = scored.where(fit).count() * percent // 100
    rank = F.when(F.col("fit") & (F.col("rank") <= drawn), F.col("rank").cast("long"))
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """The drawn documents, with all their columns."""
    drawn = stored(draw(docs, target, percent, seed).where("rank IS NOT NULL").select("doc_id").distinct(), "drawn")
    return rows_with(docs, drawn, "doc_id").select(*docs.columns)


def importance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the folder's documents, drawn to resemble its benchmark."""
    return draw(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
