"""Hard negatives by integer matrix products of anchor and candidate tiles.

Vectors become integers, so every score is exact and ties are real.  Anchors and
candidates are dealt into blocks, and each pair of blocks is one group: a matrix
of all its scores, multiplied by Strassen's scheme.  A first round of products
keeps each anchor's best rows of its own label, its positives.  They fix the
windows of scores in which the second round looks for rows of other labels.

Each group returns only its best rows, for every anchor and, in the second
round, every positive.  The best of several groups' best rows are the best of
all, so these short lists merge in any order, before and after the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quotelake.llm.stored import stored

#: Most anchors and candidates of a block, and rows and columns of a score matrix.
BLOCK_ROWS, TILE_ROWS = 4096, 1024
#: Products with a side of this length or less are multiplied directly.
DIRECT_SIDE = 32
#: Whole numbers up to this are exact as doubles.
EXACT = 1 << 53
SCALE = 256

_NOTHING = np.iinfo(np.int64).min


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of integer matrices; by floating point where every partial sum is exact in it."""
    most = [max(abs(int(m.max(initial=0))), abs(int(m.min(initial=0)))) for m in (a, b)]
    if most[0] * most[1] * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices with seven products of halves instead of eight.

    Odd sides are filled up with a zero row or column.  Sums and products wrap
    around at 64 bits, which cancels out: the result is right whenever it fits
    into 64 bits itself.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT_SIDE:
        return _direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = ([half for half in np.hsplit(part, 2)] for part in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = ([half for half in np.hsplit(part, 2)] for part in np.vsplit(b, 2))
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of equal length, short ones filled up with zeros."""
    column = column.combine_chunks()
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    return out


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores of each row; of equal ones, the leftmost."""
    left = np.where(allowed, scores, _NOTHING)
    rows = np.arange(len(left))
    found = []
    for _ in range(min(k, left.shape[1])):
        column = left.argmax(axis=1)
        taken = left[rows, column] > _NOTHING
        found.append((rows[taken], column[taken]))
        left[rows, column] = _NOTHING
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _meetings(anchors: DataFrame, rows: DataFrame, by: list[str]) -> GroupedData:
    """Each block of anchors with each block of rows, among those that agree in ``by``.

    Both have the numbers of blocks in ``anchor_blocks`` and ``row_blocks``.
    """

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int")
        met = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
        return side.withColumns({own: block, "is_anchor": F.lit(own == "anchor_block")}).withColumn(other, met)

    both = dealt(anchors, "anchor_block", "row_block").unionByName(
        dealt(rows, "row_block", "anchor_block"), allowMissingColumns=True
    )
    return both.groupBy(*by, "anchor_block", "row_block")


def _block_count(rows: Column) -> Column:
    return F.ceil(rows / BLOCK_ROWS).cast("int")


def _tiles(group: pa.Table):
    """The group's anchors and rows, and the scores of one tile after another."""
    anchors = group.filter(group["is_anchor"]).sort_by("vec_id")
    rows = group.filter(pc.invert(group["is_anchor"])).sort_by("vec_id")
    width = max((pc.max(pc.list_value_length(t["vector"])).as_py() or 0) for t in (anchors, rows))
    for top in range(0, len(anchors), TILE_ROWS):
        asked = anchors.slice(top, TILE_ROWS)
        left = _matrix(asked["vector"], width)
        for low in range(0, len(rows), TILE_ROWS):
            given = rows.slice(low, TILE_ROWS)
            yield asked, given, multiply(left, np.ascontiguousarray(_matrix(given["vector"], width).T))


def _positives(k: int):
    """Best rows of a group for each anchor, all of its label."""

    def search(group: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        for asked, given, scores in _tiles(group):
            anchor, row = asked["vec_id"].to_numpy(), given["vec_id"].to_numpy()
            i, j = _best(scores, anchor[:, None] != row, k)
            found.append(np.stack([anchor[i], row[j], scores[i, j]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found, axis=1), strict=True)))

    return search


def _negatives(k: int, low: int, high: int):
    """Best rows of a group for each anchor and positive: of another label and inside the positive's window."""

    def search(group: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        for asked, given, scores in _tiles(group):
            anchor, row = asked["vec_id"].to_numpy(), given["vec_id"].to_numpy()
            other = asked["label"].to_numpy()[:, None] != given["label"].to_numpy()
            positives = asked["positives"].combine_chunks()
            count, each = positives.value_lengths().to_numpy(zero_copy_only=False), positives.flatten()
            ids, best = (each.field(n).to_numpy() for n in ("positive_id", "positive_score"))
            # low% of the score rounded up and high% rounded down, without leaving 64 bits.
            least = best // 100 * low - (-(best % 100 * low) // 100)
            most = best // 100 * high + best % 100 * high // 100
            first = np.cumsum(count) - count
            for place in range(count.max(initial=0)):
                rows = np.flatnonzero(count > place)
                at = first[rows] + place
                some = scores[rows]
                i, j = _best(some, other[rows] & (some >= least[at, None]) & (some <= most[at, None]), k)
                found.append(np.stack([anchor[rows[i]], ids[at[i]], best[at[i]], row[j], some[i, j]]))
        names = "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"
        return pa.table(dict(zip(names, np.concatenate(found, axis=1), strict=True)))

    return search


def _first(rows: DataFrame, by: list[str], kind: str, k: int) -> DataFrame:
    """Merge the groups' best rows; each task passes on at most ``k`` rows per key."""
    order = Window.partitionBy(*by).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(vectors: DataFrame) -> DataFrame:
    """Integer vectors of all rows that take part, one per id, with labels as numbers."""
    components = F.col("embedding").cast("array<double>")
    fits = F.forall(components, lambda x: F.coalesce(F.abs(x * SCALE) < float(1 << 63), F.lit(False)))
    whole = F.transform(components, lambda x: F.floor(x * SCALE).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fits)
    # Equal labels get equal numbers, whatever their type.
    label = F.col("label").cast("long") if _is_whole(vectors) else F.xxhash64("label")
    rows = rows.select(F.col("vec_id").cast("long"), label.alias("label"), whole.alias("vector"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")


def _is_whole(vectors: DataFrame) -> bool:
    return vectors.schema["label"].dataType.typeName() in ("byte", "short", "integer", "long")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels that are clearly less similar.

    Takes ``vec_id`` (a whole number), ``embedding`` and ``label``; ``is_anchor``
    is a condition on ``vec_id``.  A component counts as its value times 256,
    rounded down, and a score is the inner product with the anchor.  An anchor's
    positives are its ``positives`` best other rows of the same label.  Their
    negatives are the ``negatives`` best rows of other labels with ``low`` to
    ``high`` per cent of the positive's score.  Of equal scores, the smaller
    ``vec_id`` comes first.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Pairs without a negative have no row.

    Rows with a null id, label or vector take no part, nor do those with a
    component that is null, not finite or too large for a 64-bit number.
    Vectors of different lengths are compared as if the shorter one ended in
    zeros.  Rows that share an id count as one, the one with the smallest label,
    then vector.  Scores beyond 64 bits wrap around.
    """
    rows = stored(_usable(vectors), "integers")
    anchors = rows.where(is_anchor)
    near = "anchor_id long, positive_id long, positive_score long"
    blocks = _block_count(F.count_if(is_anchor)).alias("anchor_blocks"), _block_count(F.count("*")).alias("row_blocks")
    sizes = rows.groupBy("label").agg(*blocks).where("anchor_blocks > 0")
    same = _meetings(anchors.join(sizes, "label"), rows.join(sizes, "label"), ["label"])
    best = _first(same.applyInArrow(_positives(positives), near), ["anchor_id"], "positive", positives)
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    asked = stored(anchors.join(lists, "vec_id"), "anchors")
    counts = {"anchor_blocks": _block_count(F.lit(asked.count())), "row_blocks": _block_count(F.lit(rows.count()))}
    found = _meetings(asked.withColumns(counts), rows.withColumns(counts), []).applyInArrow(
        _negatives(negatives, low, high), f"{near}, negative_id long, negative_score long"
    )
    return _first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
