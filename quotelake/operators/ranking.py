"""Rankings: one-day top-k, per-group ranks and the top-k semi join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import stable


def ranking_order(by: str, tie_break: str = "coin_name", descending: bool = True) -> list[Column]:
    """Measure first (NULLs last), then the tie-break key in code-point order."""
    measure = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return [measure, F.col(tie_break).asc()]


def top_k(df: DataFrame, by: str, k: int = 10, tie_break: str = "coin_name", descending: bool = True) -> DataFrame:
    """The ``k`` best rows by ``by`` with a 1-based ``rank`` column.

    ``orderBy`` next to ``limit`` plans as ``TakeOrderedAndProject``: each task
    keeps its own best ``k`` and only those reach the final merge, so the
    numbering window runs over at most ``k`` rows.
    """
    order = ranking_order(by, tie_break, descending)
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    by: str,
    tie_break: str = "coin_name",
    descending: bool = True,
    k: int | None = None,
    name: str = "rank",
) -> DataFrame:
    """1-based ``row_number`` inside each group; keep the first ``k`` when given.

    With ``k`` Spark inserts a partial ``WindowGroupLimit`` before the shuffle,
    so only ``k`` rows per group and map task are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*ranking_order(by, tie_break, descending))
    ranked = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(name) <= F.lit(k))
    return ranked


def rank_by_sort(
    df: DataFrame,
    group: str,
    by: str,
    tie_break: str = "coin_name",
    descending: bool = True,
    name: str = "rank",
) -> DataFrame:
    """1-based place of every row inside its ``group``, without a per-group window.

    A window partitioned by ``group`` sorts each group in one task, so one
    large group (a day with every coin) would sit in a single task.  Here the
    rows are range-partitioned and sorted globally, which splits a large group
    over many tasks; each row takes its position inside its task, and a small
    table of per-(task, group) counts turns positions into places.  That table
    has at most one row per task plus one per group, so it is broadcast.  The
    numbered rows are checkpointed so both uses read the same partitioning.
    """
    order = [F.col(group).asc_nulls_first()] + ranking_order(by, tie_break, descending)
    numbered = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_pos")
    )
    numbered = stable(numbered)
    spans = numbered.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_pid", group, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(spans), ["_pid", group])
    place = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return ranked.withColumn(name, place).drop("_pid", "_pos", "_first", "_offset")


def ntile_from_rank(rank: str, count: str, tiles: int) -> Column:
    """``ntile(tiles)`` from a 1-based place and the group size: with n = tiles*q + r,
    the first r tiles hold q + 1 rows and the others q."""
    n, r = F.col(count), F.col(rank)
    q = F.floor(n / F.lit(tiles))
    rem = n - q * F.lit(tiles)
    big = rem * (q + F.lit(1))
    first_part = F.ceil(r / (q + F.lit(1)))
    second_part = rem + F.ceil((r - big) / q)
    return F.when(r <= big, first_part).otherwise(second_part).cast("int")


def restrict_to(df: DataFrame, coins: DataFrame, key: str = "coin_name") -> DataFrame:
    """Rows of ``df`` whose key is in ``coins``; adaptive execution broadcasts ``coins`` if it is small."""
    return df.join(coins.select(key).distinct(), on=key, how="left_semi")
