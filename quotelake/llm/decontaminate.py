"""Benchmark decontamination with a distributed positional inverted index.

:func:`build_index` stores one posting list per term and segment, a segment
being a few megabytes of documents.  :func:`find_phrases` looks up word
sequences: in each segment it starts from a sequence's rarest term, shifts its
positions to where the sequence would begin, and intersects them with the
other terms' lists from rare to common.  Segments are searched independently,
so work and memory don't depend on how often a term occurs in the corpus.

Texts that are null or have no words are never hit and hit nothing.  Repeated
documents are reported once per row.  An item's repeated rows count as one item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.stored import stored
from quotelake.llm.words import chunks, words_of
from quotelake.sources.tables import read_table

#: Text of one index segment, in bytes.
SEGMENT_BYTES = 4 << 20
#: Word sequences searched for at once; more of them are searched in several passes.
PHRASES_PER_PASS = 400_000
#: Words of a benchmark item that must occur in a row to count as a leak.
WINDOW_WORDS = 10

#: A row is a term's posting list (positions within the segment) or, where
#: ``term`` is null, a document (its first position and number of words).
INDEX_SCHEMA = "segment long, term long, doc_id long, positions array<int>"


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(np.int32)))


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in chunks(batches, limit=SEGMENT_BYTES):
        # Splitting needs far more memory than its result, so it takes a part of the segment at a time.
        parts = [words_of(part.column("text")) for part in chunks(iter([batch]))]
        terms = np.concatenate([words.hashes for words in parts]).view(np.int64)
        counts = np.concatenate([words.counts() for words in parts])
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        first = np.flatnonzero(np.diff(terms, prepend=terms[:1] - 1))
        n, m = len(first), batch.num_rows
        places = np.stack([np.cumsum(counts) - counts, counts], axis=1).ravel()
        yield pa.record_batch(
            {
                "segment": pa.array(np.full(m, segment)),
                "term": pa.nulls(m, pa.int64()),
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "positions": _lists(places, np.arange(m + 1) * 2),
            }
        )
        if n:
            yield pa.record_batch(
                {
                    "segment": pa.array(np.full(n, segment)),
                    "term": pa.array(terms[first]),
                    "doc_id": pa.nulls(n, pa.int64()),
                    "positions": _lists(order, np.append(first, len(terms))),
                }
            )
        segment += 1


def build_index(docs: DataFrame) -> DataFrame:
    """Store positional posting lists of all words of ``docs`` (columns ``doc_id``, ``text``)."""
    return stored(docs.select("doc_id", "text").mapInArrow(_postings, INDEX_SCHEMA), "postings")


def word_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Each run of ``size`` words of an item; a shorter item is one run."""

    def cut(batches):
        for batch in chunks(batches):
            words = words_of(batch.column("text"))
            terms = words.hashes.view(np.int64)
            made = np.where(words.counts() >= size, words.counts() - size + 1, np.minimum(words.counts(), 1))
            start = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made - words.rows[:-1], made)
            length = np.repeat(np.minimum(words.counts(), size), made)
            ends = np.concatenate([[0], np.cumsum(length)])
            each = np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(terms[each]))
            row = pa.array(np.repeat(np.arange(batch.num_rows), made))
            yield pa.record_batch({"item_id": batch.column("item_id").take(row), "terms": lists})

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, terms array<long>")


class _Phrases:
    """Word sequences as a matrix of terms, short ones filled up with gaps."""

    def __init__(self, terms: pa.ChunkedArray, items: pa.DictionaryArray):
        #: Number of each phrase's item; items without an id share the last number.
        self.items = items.indices.fill_null(len(items.dictionary)).to_numpy().astype(np.int64)
        terms = terms.combine_chunks()
        self.length = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.terms = np.zeros((len(terms), int(self.length.max(initial=1))), dtype=np.int64)
        self.used = np.arange(self.terms.shape[1]) < self.length[:, None]
        self.vocabulary, which, often = np.unique(terms.flatten().to_numpy(), return_inverse=True, return_counts=True)
        self.terms[self.used] = self.vocabulary[which]
        # Phrases are grouped by the term that the fewest of them share.
        share = np.full(self.terms.shape, np.iinfo(np.int64).max)
        share[self.used] = often[which]
        rarest = self.terms[np.arange(len(terms)), share.argmin(axis=1)]
        self.by_rarest = np.argsort(rarest, kind="stable")
        self.rarest, self.first = np.unique(rarest[self.by_rarest], return_index=True)

    def possible(self, term: np.ndarray) -> np.ndarray:
        """Phrases whose rarest term is among the sorted ``term``; the others can't match."""
        found = np.minimum(np.searchsorted(self.rarest, term), len(self.rarest) - 1)
        found = found[self.rarest[found] == term]
        ends = np.append(self.first, len(self.by_rarest))
        many = ends[found + 1] - ends[found]
        return self.by_rarest[np.arange(many.sum()) + np.repeat(ends[found] - np.cumsum(many) + many, many)]

    def search(
        self, term: np.ndarray, ends: np.ndarray, positions: np.ndarray, docs: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches as (phrase, document, start); ``docs`` has each document's first position and end."""
        some = self.possible(term)
        slot = np.minimum(np.searchsorted(term, self.terms[some]), len(term) - 1)
        full = ((term[slot] == self.terms[some]) | ~self.used[some]).all(axis=1)
        alive, slot = some[full], slot[full]
        often = np.where(self.used[alive], np.diff(ends)[slot], np.iinfo(np.int64).max)
        order = np.argsort(often, axis=1, kind="stable")  # from the rarest term
        slot = np.take_along_axis(slot, order, axis=1)
        many = np.take_along_axis(often, order, axis=1)[:, 0]
        at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        row = np.repeat(np.arange(len(alive)), many)
        start = positions[ends[slot[row, 0]] + at] - order[row, 0]
        doc = np.searchsorted(docs[:, 0], start + order[row, 0], side="right") - 1
        fits = (start >= docs[doc, 0]) & (start + self.length[alive[row]] <= docs[doc, 1])
        row, start, doc = row[fits], start[fits], doc[fits]
        keyed = (np.repeat(np.arange(len(term)), np.diff(ends)) << 32) | positions
        for k in range(1, self.terms.shape[1]):
            offset, base = order[row, k], slot[row, k] << 32
            low = np.maximum(start + offset - slop, docs[doc, 0])
            high = np.minimum(start + offset + slop, docs[doc, 1] - 1)
            found = np.minimum(np.searchsorted(keyed, base | low), len(keyed) - 1)
            keep = ((keyed[found] >= (base | low)) & (keyed[found] <= (base | high))) | (k >= self.length[alive[row]])
            row, start, doc = row[keep], start[keep], doc[keep]
        return alive[row], doc, start


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Documents that hold a phrase (``item_id``, ``terms``), with the words it covers.

    With ``slop`` 0 the words must follow each other exactly.  A larger value
    finds proximity matches: every word lies within ``slop`` words of its place,
    counted from the phrase's rarest word in the segment.

    Returns ``segment``, ``first`` (both name the document row), ``doc_id``,
    ``item_id`` and the covered words ``start`` (inclusive) to ``end``.
    """
    spark = index.sparkSession
    item = phrases.schema["item_id"].dataType.simpleString()
    schema = f"segment long, first int, doc_id long, item_id {item}, start int, end int"
    passes = max(1, math.ceil(phrases.count() / PHRASES_PER_PASS))
    found = []
    for k in range(passes):
        some = phrases.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(passes)) == k).toArrow()
        ids = some["item_id"].combine_chunks().dictionary_encode()
        sought = spark.sparkContext.broadcast((_Phrases(some["terms"], ids), ids.dictionary))

        # At most PHRASES_PER_PASS phrases' terms, and null for the documents' own rows.
        terms = pa.table({"wanted": pa.array([None, *sought.value[0].vocabulary.tolist()], pa.int64())})
        wanted = F.broadcast(spark.createDataFrame(terms))
        needed = index.join(wanted, F.col("term").eqNullSafe(F.col("wanted")), "left_semi")
        found.append(needed.groupBy("segment").applyInArrow(_searcher(sought, slop), schema))
    return reduce(DataFrame.union, found)


def _searcher(sought: Broadcast, slop: int):
    return lambda rows: _search_segment(rows, *sought.value, slop)


def _search_segment(rows: pa.Table, phrases: _Phrases, item_ids: pa.Array, slop: int) -> pa.Table:
    """All matches in one segment, overlapping ones of an item joined into one run of words."""
    documents = rows.filter(pc.is_null(rows["term"]))
    places = documents["positions"].combine_chunks().flatten().to_numpy().reshape(-1, 2).astype(np.int64)
    order = np.lexsort((places[:, 1], places[:, 0]))
    places = np.cumsum(places[order], axis=1)
    lists = rows.filter(pc.is_valid(rows["term"])).sort_by("term").combine_chunks()
    phrase, doc, start = np.zeros((3, 0), dtype=np.int64)
    if len(lists) and len(phrases.length):
        positions = lists["positions"].combine_chunks()
        ends = np.append(0, np.cumsum(positions.value_lengths().to_numpy(zero_copy_only=False)))
        values = positions.flatten().to_numpy().astype(np.int64)
        phrase, doc, start = phrases.search(lists["term"].to_numpy(), ends, values, places, slop)
    item = phrases.items[phrase]
    by = np.lexsort((start, item, doc))
    item, doc, start, end = item[by], doc[by], start[by], (start + phrases.length[phrase])[by]
    # An item's phrases are equally long, so each run ends with its last match.
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    last = np.append(new[1:], True)[: len(new)]
    doc, start, end = doc[new], start[new], end[last]
    return pa.table(
        {
            "segment": pa.array(np.full(len(doc), rows["segment"][0].as_py())),
            "first": pa.array(places[doc, 0].astype(np.int32)),
            "doc_id": documents["doc_id"].take(pa.array(order[doc])),
            "item_id": item_ids.take(pa.array(item[new], mask=item[new] == len(item_ids))),
            "start": pa.array((start - places[doc, 0]).astype(np.int32)),
            "end": pa.array((end - places[doc, 0]).astype(np.int32)),
        }
    )


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document consists of passages of benchmark items.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of ``size`` consecutive item words), ``n_items``,
    ``items_sha256`` (digest of the sorted item ids), ``items`` (those ids as
    strings) and ``contaminated``.
    """
    index = build_index(docs)
    hits = find_phrases(index, word_windows(items, size))
    covered = Window.partitionBy("segment", "first").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    per_doc = (
        hits.withColumn("reached", F.coalesce(F.max("end").over(covered), F.lit(0)))
        .withColumn("fresh", F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached")))
        .groupBy("segment", "first")
        .agg(
            F.sum("fresh").alias("n_hit"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
    )
    n_words = F.col("positions")[1]
    documents = index.where("term IS NULL").select(
        "segment",
        "doc_id",
        # A document without words shares its first position with the next one.
        F.when(n_words > 0, F.col("positions")[0]).alias("first"),
        n_words.cast("long").alias("n_words"),
    )
    found = F.coalesce("items", F.array().cast("array<string>"))
    return documents.join(per_doc, ["segment", "first"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found), 256).alias("items_sha256"),
        found.alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document of the folder."""
    return contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
