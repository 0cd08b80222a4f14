"""Pick one winning row per key with a partial (map-side) aggregate.

``max(struct(order..., payload...))`` orders structs field by field, so the
winner is the row with the greatest order tuple.  The aggregate combines on the
map side before the shuffle: a hot key (a coin polled every minute) sends one
candidate per map partition, never all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[tuple[str, Column]],
    payload: Sequence[tuple[str, Column]],
    winner: str = "_w",
) -> DataFrame:
    """One row per ``keys`` holding the struct of the row with the largest ``order``.

    ``order`` and ``payload`` are ``(field, expression)`` pairs.  The result has
    the key columns and a struct column ``winner`` with every order and payload
    field.  Ties on the whole order tuple must only occur between identical rows.
    """
    fields = [expr.alias(name) for name, expr in list(order) + list(payload)]
    return df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(winner))


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[tuple[str, Column]],
    payload: Sequence[tuple[str, Column]],
    winner: str = "_w",
) -> DataFrame:
    """Like :func:`latest_per_key` but keeps the row with the smallest ``order``."""
    fields = [expr.alias(name) for name, expr in list(order) + list(payload)]
    return df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias(winner))
