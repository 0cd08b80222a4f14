"""Near-duplicate vectors by product quantisation.

Vectors of one label are compared by cosine.  Each unit vector belongs to the
inverted list of its nearest coarse centre and is stored there as a code: for
each subspace, the number of the centre nearest to its residual.  A query looks
into every list whose border it comes close to: a vector within the wanted
distance may lie beyond it.  Such a vector rarely lies straight across the
border, so the limit is PROBE_DEVIATIONS standard deviations of its distance in
that direction, as measured on the sample.  Distances are estimated from lookup tables of
query-to-centre distances.  A code keeps its rounding error, so a candidate is
only discarded if it can't be near.  The rest are compared exactly, in double
precision.

Equal vectors (of one label and direction bytes) are compared once and count
as copies.  Only vectors of the same length are compared, each length with
centres of its own.  Vectors that are null, zero or with null or non-finite
components, and those without a label, are linked with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.stored import stored
from quotelake.operators.components import connected_components
from quotelake.sources.tables import read_table

#: Vectors that the centres are fitted on, about; every vector is then indexed.
FIT_ROWS = 8000
#: Centres per subspace, dimensions per subspace, and rounds of k-means.
SUB_CENTRES, SUB_DIMENSIONS, ROUNDS = 64, 8, 8
#: Vectors per inverted list that is aimed at, members of a block, and queries looked up at once.
LIST_ROWS, BLOCK_ROWS, QUERIES = 1000, 2000, 500
MOST_LISTS = 2048
#: At 3, fewer than one link in a hundred is missed; at the root of the number of dimensions, none.
PROBE_DEVIATIONS = 3.0


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def _centres(points: np.ndarray, k: int) -> np.ndarray:
    """k-means from evenly spaced starting points."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(ROUNDS):
        nearest = _distances(points, centres).argmin(axis=1)
        n = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        centres = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], centres)
    return centres


class Codebook:
    """Coarse centres and the centres of residuals per subspace; its size doesn't depend on the data's."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.coarse = _centres(sample, lists)
        rest = sample - self.coarse[_distances(sample, self.coarse).argmin(axis=1)]
        # How differences between close vectors spread over the directions, at least as evenly in part.
        values, directions = np.linalg.eigh(rest.T @ rest / max((rest**2).sum(), 1e-300))
        self.spread = (self.coarse @ directions) * np.sqrt(np.maximum(values, 1 / sample.shape[1]))
        self.cuts = [slice(i, i + SUB_DIMENSIONS) for i in range(0, sample.shape[1], SUB_DIMENSIONS)]
        self.fine = [_centres(rest[:, cut], SUB_CENTRES) for cut in self.cuts]

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and rounding error of each point."""
        home = _distances(points, self.coarse).argmin(axis=1)
        rest = points - self.coarse[home]
        codes = np.stack([_distances(rest[:, c], f).argmin(axis=1) for c, f in zip(self.cuts, self.fine, strict=True)], axis=1)
        error = np.linalg.norm(rest - self.decode(codes), axis=1)
        return home, codes.astype(np.uint8), error

    def probes(self, points: np.ndarray, home: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a list that may hold points within ``reach`` of it, its own list included."""
        away = _distances(points, self.coarse)
        # Twice the distance to the border between two lists, times the distance of their centres.
        border = away - away[np.arange(len(points)), home][:, None]
        across = np.minimum(_distances(self.coarse, self.coarse), PROBE_DEVIATIONS**2 * _distances(self.spread, self.spread))
        return np.nonzero(border <= 2 * reach * np.sqrt(across)[home] + 1e-9)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([f[codes[:, i]] for i, f in enumerate(self.fine)], axis=1)

    def lookup(self, queries: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Estimated distance of each query to each code in list ``home``, from one table per subspace."""
        rest = queries - self.coarse[home]
        total = np.zeros((len(queries), len(codes)))
        for i, (cut, fine) in enumerate(zip(self.cuts, self.fine, strict=True)):
            total += _distances(rest[:, cut], fine)[:, codes[:, i]]
        return np.sqrt(total)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _indexer(codebook, reach: float):
    """Emit each vector once as a member of its list, and once as a query for each list within reach."""

    def index(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch.column("vector"))
            home, codes, error = codebook.value.encode(points)
            row, probe = codebook.value.probes(points, home, reach)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            probes = pa.ListArray.from_arrays(pa.array(ends), pa.array(probe.astype(np.int32)))
            for rows, lists, member in ((np.arange(len(points)), home, True), (row, probe, False)):
                taken = batch.take(pa.array(rows))
                yield pa.record_batch(
                    {
                        "label": taken.column("label"),
                        "list": pa.array(lists.astype(np.int32)),
                        "member": pa.array(np.full(len(rows), member)),
                        "home": pa.array(home[rows].astype(np.int32)),
                        "id": taken.column("id"),
                        "copies": taken.column("copies"),
                        "vector": taken.column("vector"),
                        "code": pa.array([c.tobytes() for c in codes] if member else [None] * len(rows), pa.binary()),
                        "error": pa.array(error) if member else pa.nulls(len(rows), pa.float64()),
                        "probes": probes if member else pa.nulls(len(rows), probes.type),
                    }
                )

    return index


def _smallest_reachable(ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The smallest id that each of ``ids`` reaches by ``pairs``."""
    nodes, which = np.unique(ids, return_inverse=True)
    a, b = np.searchsorted(nodes, pairs)
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
    return nodes[root][which]


def _searcher(codebook, cosine: float, reach: float):
    """Links between the queries and the members of one block of one list."""

    def search(rows: pa.Table) -> pa.Table:
        members, queries = rows.filter(rows["member"]), rows.filter(pc.invert(rows["member"]))
        ids, asked = members["id"].to_numpy(), queries["id"].to_numpy()
        copies, asked_copies = members["copies"].to_numpy(), queries["copies"].to_numpy()
        links, asked_links, pairs = np.zeros(len(ids), np.int64), np.zeros(len(asked), np.int64), []
        if len(ids) and len(asked):
            home, points, book = members["list"][0].as_py(), _matrix(members["vector"]), codebook.value
            codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            error, asked_home = members["error"].to_numpy(), queries["home"].to_numpy()
            probes = members["probes"].combine_chunks()
            looks = np.zeros((len(ids), len(book.coarse)), dtype=bool)
            looks[np.repeat(np.arange(len(ids)), probes.value_lengths().to_numpy()), probes.flatten().to_numpy()] = True
            for low in range(0, len(asked), QUERIES):
                vectors = _matrix(queries["vector"].slice(low, QUERIES))
                q, m = np.nonzero(book.lookup(vectors, home, codes) - error <= reach + 1e-6)
                near = (asked[q + low] != ids[m]) & (np.einsum("ij,ij->i", vectors[q], points[m]) >= cosine)
                q, m = q[near] + low, m[near]
                pairs.append(np.stack([asked[q], ids[m]]))
                np.add.at(asked_links, q, copies[m])
                # If the member doesn't look into the query's list, only this block knows of their link.
                alone = ~looks[m, asked_home[q]]
                np.add.at(links, m[alone], asked_copies[q[alone]])
        links, both = np.append(links, asked_links), np.append(ids, asked)
        least = _smallest_reachable(both, np.concatenate([*pairs, np.zeros((2, 0), np.int64)], axis=1))
        found = (links > 0) | (least < both)
        return pa.table({"id": both[found], "links": links[found], "least": least[found]})

    return lambda rows: search(rows)


def _blocked(entries: DataFrame) -> DataFrame:
    """Cut large lists into blocks: each query meets each block of members in one place."""
    rows = F.count_if("member").alias("members"), F.count_if(~F.col("member")).alias("queries")
    sizes = entries.groupBy("label", "list").agg(*rows)
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_ROWS), F.lit(1)).cast("int")
    query_blocks = F.greatest(F.ceil(F.col("queries") / BLOCK_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("member"), blocks).otherwise(query_blocks)).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("member"), query_blocks).otherwise(blocks) - 1)
    cut = entries.join(sizes, ["label", "list"]).withColumns({"own": own, "other": F.explode(others)})
    places = {
        "block": F.when(F.col("member"), F.col("own")).otherwise(F.col("other")),
        "query_block": F.when(F.col("member"), F.col("other")).otherwise(F.col("own")),
    }
    return cut.withColumns(places).drop("members", "queries", "own", "other")


def _links(distinct: DataFrame, cosine: float) -> DataFrame:
    """``id``, ``links`` and the ``least`` id reached, a row for each block in which a vector has links.

    All vectors are equally long.
    """
    n = distinct.count()
    fit_on = distinct if n <= FIT_ROWS else distinct.where(F.pmod(F.xxhash64("id"), F.lit(n)) < FIT_ROWS)
    sample = fit_on.select("vector").toArrow()["vector"]
    lists = min(MOST_LISTS, max(1, n // LIST_ROWS))
    codebook = distinct.sparkSession.sparkContext.broadcast(Codebook(_matrix(sample), lists))
    reach = math.sqrt(max(0.0, 2 - 2 * cosine))
    label = distinct.schema["label"].dataType.simpleString()
    schema = (
        f"label {label}, list int, member boolean, home int, id long, copies long, "
        "vector array<double>, code binary, error double, probes array<int>"
    )
    index = stored(distinct.select("id", "label", "copies", "vector").mapInArrow(_indexer(codebook, reach), schema), "lists")
    places = "label", "list", "block", "query_block"
    return _blocked(index).groupBy(*places).applyInArrow(_searcher(codebook, cosine, reach), "id long, links long, least long")


def _usable(vectors: DataFrame) -> DataFrame:
    """Unit vectors that can have links."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    scaled = vectors.withColumn("norm", norm).where("vec_id IS NOT NULL AND label IS NOT NULL")
    # A null, NaN or infinite component carries over to the norm.
    scaled = scaled.where((F.col("norm") > 0) & (F.col("norm") < math.inf))
    return scaled.select("vec_id", "label", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))


def similar_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is ``cosine`` or more.

    Takes ``vec_id``, ``embedding`` (an array of numbers) and ``label``; returns
    one row per row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``
    (whether that is the row itself).  A null ``vec_id`` is linked with nothing.
    """
    given = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label")
    unit = _usable(given)
    own = stored(unit.withColumn("digest", F.sha2(F.to_json("vector"), 256)), "vectors")
    copies = F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    distinct = stored(own.groupBy("label", "digest").agg(*copies), "distinct")
    length = F.size("vector")
    found = distinct.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("least")).limit(0)
    for r in distinct.select(length.alias("length")).distinct().collect():  # one, unless models are mixed
        found = found.union(_links(distinct.where(length == r.length), cosine))
    found = stored(found, "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "least")).withColumnRenamed("node", "id")
    classes = distinct.select("id", "label", "digest", "copies").join(links, "id", "left").join(components, "id", "left")
    member = own.select("vec_id", "label", "digest").join(classes, ["label", "digest"])
    member = member.select(
        F.col("vec_id").alias("of"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    # Rows that share an id, which only odd tables have, share a result.
    member = member.groupBy("of").agg(F.max("links").alias("links"), F.min("component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.join(member, F.col("vec_id") == F.col("of"), "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def similar_vectors_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among all vectors of the folder."""
    return similar_vectors(read_table(spark, source_dir, "embeddings"))
