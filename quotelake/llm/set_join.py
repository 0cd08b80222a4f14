"""Similarity join of documents on word n-grams by chosen paths.

Documents are sets of hashed word n-grams; equal sets are joined once and
count as copies.  A path starts from a run's seed and grows token by token: at
each node a set follows each of its tokens with a chance of
``1 / (threshold * size)``.  Two sets at or above the threshold share at least
one next token on average, so they keep meeting in some bucket, while sets
that only share a passage part after a few tokens.  Buckets that are still
large grow further tokens; small ones are compared pair by pair, exactly.
The number of runs follows from the wanted recall.  Pairs also part by chance
as their paths grow, so sets in large buckets get as many more runs as the
longest path needs for the same recall.

A pair is counted only in the first bucket that both sets share, so link
counts are exact for the pairs found and no list of pairs is ever made.

Null and wordless texts are linked with nothing.  A text of fewer words than
the n-gram size has one n-gram of all its words.  Equal texts always meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.stored import rows_with, stored
from quotelake.llm.words import chunks, mix, shingles, words_of
from quotelake.operators.components import connected_components
from quotelake.sources.tables import read_table

#: Tokens on every path before buckets are looked at, and on the longest path.
FIRST_DEPTH, LAST_DEPTH = 4, 12
#: Tokens compared with each other at once, a set counting for SMALL_SET tokens at
#: least; larger buckets grow further tokens or are compared block by block.
BUCKET_TOKENS, SMALL_SET = 400_000, 200
#: Numbers in a block of the matrix of sets by tokens.
BLOCK_CELLS = 4 << 20

_TOP = float(1 << 64)


def runs_for(recall: float, depth: int = FIRST_DEPTH) -> int:
    """Runs after which a pair at the threshold has met with a chance of at least ``recall``."""
    meets = 1.0
    for _ in range(depth):  # one shared token on average, Poisson distributed
        meets = 1 - math.exp(-meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _seeds(first: int, end: int) -> np.ndarray:
    """Where the paths of the runs from ``first`` up to ``end`` begin."""
    return mix(np.arange(first + 1, end + 1, dtype=np.uint64))


def grow(paths: np.ndarray, tokens: np.ndarray, threshold: float) -> np.ndarray:
    """The paths that a set with these tokens follows from ``paths``, one token further."""
    chance = min(1.0, 1 / (threshold * max(1, len(tokens))))
    below = np.uint64(min(_TOP - 2048, chance * _TOP))
    step = max(1, (1 << 18) // max(1, len(paths)))
    grown = []
    for low in range(0, len(tokens), step):
        part = tokens[low : low + step]
        path, token = np.nonzero(part * (paths | np.uint64(1))[:, None] <= below)
        grown.append(mix(paths[path] * np.uint64(0x9E3779B97F4A7C15) + part[token]))
    return np.concatenate(grown) if grown else paths[:0]


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Each text's row, distinct n-grams and a 64-bit id of that set."""
    found, rows = shingles(words_of(batch.column("text")), size)
    for row in np.flatnonzero(np.diff(rows)):
        tokens = np.unique(found[rows[row] : rows[row + 1]])
        yield int(row), tokens, int(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).astype(np.uint64, copy=False)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _sign(batches, size: int, threshold: float, runs: int):
    seeds = _seeds(0, runs)
    for batch in chunks(batches):
        ids, sizes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int32)
        paths = [seeds[:0]] * batch.num_rows
        for row, tokens, ids[row] in _sets(batch, size):
            sizes[row], grown = len(tokens), seeds
            for _ in range(FIRST_DEPTH):
                grown = grow(grown, tokens, threshold)
            paths[row] = grown
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "set_id": pa.array(ids, mask=sizes == 0),
                "size": pa.array(sizes),
                "paths": _lists(paths),
            }
        )


def _tokens(batches, size: int):
    for batch in chunks(batches):
        sets = list(_sets(batch, size))
        yield pa.record_batch({"set_id": pa.array([x[2] for x in sets], pa.int64()), "tokens": _lists([x[1] for x in sets])})


def _grow_further(batches, threshold: float, steps: int):
    for batch in batches:
        ids, sizes, paths = [], [], []
        for set_id, old, tokens in zip(*(batch.column(c).to_pylist() for c in ("set_id", "paths", "tokens")), strict=True):
            new, own = np.array(old, np.int64).view(np.uint64), np.array(tokens, np.int64).view(np.uint64)
            for _ in range(steps):
                new = grow(new, own, threshold)
            ids.append(np.full(len(new), set_id))
            sizes.append(np.full(len(new), len(tokens), np.int32))
            paths.append(new)
        if ids:
            paths = np.concatenate(paths).view(np.int64)
            columns = {"path": paths, "set_id": np.concatenate(ids), "size": np.concatenate(sizes)}
            yield pa.record_batch({name: pa.array(values) for name, values in columns.items()})


def _meetings(members: DataFrame) -> DataFrame:
    """Buckets of two sets or more as ``path``, ``set_id``, ``size`` and ``weight`` (tokens in the bucket)."""
    members = members.distinct()
    weight = F.sum(F.greatest("size", F.lit(SMALL_SET))).alias("weight")
    met = members.groupBy("path").agg(weight, F.count("*").alias("met")).where("met > 1").drop("met")
    return members.join(met, "path")


def _shared(values: list[np.ndarray]) -> np.ndarray:
    """How many values each two lists of distinct values have in common."""
    owner = np.repeat(np.arange(len(values)), [len(v) for v in values])
    flat = np.concatenate(values)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.append(True, flat[1:] != flat[:-1])
    often = np.diff(np.append(np.flatnonzero(new), len(flat)))
    keep = np.repeat(often > 1, often)
    owner, column = owner[keep], np.cumsum(new[keep]) - 1
    out = np.zeros((len(values), len(values)), dtype=np.float32)
    width = max(1, BLOCK_CELLS // len(values))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        has = np.zeros((len(values), min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        out += has @ has.T
    return out


def _compare(rows: pa.Table, threshold: float) -> pa.Table:
    """Links within one bucket, or between two blocks of one, that no earlier bucket has.

    Sets with such links are returned with their number and the smallest set they connect to.
    """
    numbers = lambda name: rows[name].combine_chunks().to_numpy(zero_copy_only=False)
    lists = lambda name: [np.asarray(x.values) for x in rows[name].combine_chunks()]
    tokens, ids, block = lists("tokens"), numbers("set_id"), numbers("block")
    size = np.array([len(t) for t in tokens], dtype=np.float32)
    common = _shared(tokens)
    linked = common >= threshold * (size[:, None] + size - common) - 1e-3
    np.fill_diagonal(linked, False)
    if rows["low"][0].as_py() != rows["high"][0].as_py():
        linked &= block[:, None] != block
    path = rows["path"][0].as_py()
    linked &= _shared([x[x < path] for x in lists("buckets")]) == 0
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
    any_link = linked.any(axis=1)
    links = (linked @ numbers("copies")).astype(np.int64)
    return pa.table({"set_id": ids[any_link], "links": links[any_link], "root": root[any_link]})


def similar_documents(
    docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.99, bucket_tokens: int = BUCKET_TOKENS
) -> DataFrame:
    """Group documents whose sets of ``size`` consecutive words have a Jaccard similarity of ``threshold`` or more.

    One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` reachable by links, itself included) and ``n_links`` (other rows
    linked directly, copies included).  A null ``doc_id`` has a null class and
    no links, and isn't linked to.
    """
    text = docs.select("doc_id", "text")
    sign = partial(_sign, size=size, threshold=threshold, runs=runs_for(recall))
    signed = stored(text.mapInArrow(sign, "doc_id long, set_id long, size int, paths array<long>"), "signed")
    known = signed.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    sets = stored(
        known.groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("paths").alias("paths"),
        ),
        "sets",
    )
    met = stored(_meetings(sets.select(F.explode("paths").alias("path"), "set_id", "size")), "met")
    active = stored(met.select("set_id").distinct(), "active")
    owners = stored(rows_with(sets.select("set_id", "doc_id"), active, "set_id").select("doc_id").distinct(), "owners")
    tokens = rows_with(text, owners, "doc_id").mapInArrow(partial(_tokens, size=size), "set_id long, tokens array<long>")
    tokens = stored(tokens.join(active, "set_id", "left_semi").dropDuplicates(["set_id"]), "tokens")

    def grown(paths: DataFrame, steps: int) -> DataFrame:
        further = paths.join(tokens, "set_id").select("set_id", "paths", "tokens")
        further = further.mapInArrow(partial(_grow_further, threshold=threshold, steps=steps), "path long, set_id long, size int")
        return stored(_meetings(further), "met")

    crowded = met.where(F.col("weight") > bucket_tokens).select("set_id").distinct()
    if not crowded.isEmpty():
        more = _seeds(runs_for(recall), runs_for(recall, LAST_DEPTH)).view(np.int64).tolist()
        met = met.union(grown(crowded.withColumn("paths", F.array(*map(F.lit, more))), FIRST_DEPTH))
    small = [met.where(F.col("weight") <= bucket_tokens)]
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        large = met.where(F.col("weight") > bucket_tokens)
        if large.isEmpty():
            break
        if depth == LAST_DEPTH:  # alike throughout: all pairs, block by block
            small.append(large)
            break
        paths = large.groupBy("set_id").agg(F.collect_list("path").alias("paths"))
        met = grown(paths, 1)
        small.append(met.where(F.col("weight") <= bucket_tokens))
    buckets = small[0]
    for more in small[1:]:
        buckets = buckets.union(more)
    # Of buckets with the same sets, one will do.
    alike = buckets.groupBy("path").agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(38)")).alias("sum"))
    buckets = stored(buckets.join(alike.groupBy("n", "sum").agg(F.min("path").alias("path")), "path", "left_semi"), "buckets")

    blocks = F.ceil(F.col("weight") / bucket_tokens).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    rows = (
        buckets.join(buckets.groupBy("set_id").agg(F.collect_list("path").alias("buckets")), "set_id")
        .join(sets.select("set_id", "copies"), "set_id")
        .join(tokens, "set_id")
        .withColumn("blocks", blocks)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("path", "low", "high", "block", "set_id", "copies", "buckets", "tokens")
    )
    compared = stored(
        rows.groupBy("path", "low", "high").applyInArrow(_comparer(threshold), "set_id long, links long, root long"), "links"
    )
    groups = connected_components(compared.where("root < set_id").select("set_id", "root"))
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    grouped = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").join(links, "set_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = grouped.join(smallest, "component").select("set_id", "class_id", "copies", "links")
    in_class = F.col("doc_id").isNotNull()
    return signed.join(classes, "set_id", "left").select(
        "doc_id",
        F.when(in_class, F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(in_class, F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)))
        .otherwise(0)
        .cast("long")
        .alias("n_links"),
    )


def _comparer(threshold: float):
    return lambda rows: _compare(rows, threshold)


def similar_documents_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among all documents of the folder."""
    return similar_documents(read_table(spark, source_dir, "documents"))
