"""Per-coin time-series helpers over the refined daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coin_window(key: str = "coin_name", order: str = "date"):
    """Rows of one coin in date order (one row per coin and day, so no skew)."""
    return Window.partitionBy(key).orderBy(order)


def with_previous(df: DataFrame, value: str, name: str, key: str = "coin_name", order: str = "date") -> DataFrame:
    """Adds ``name`` = ``value`` of the coin's previous observed row (NULL on its first)."""
    return df.withColumn(name, F.lag(value, 1).over(coin_window(key, order)))
