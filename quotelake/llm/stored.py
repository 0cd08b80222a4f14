"""Intermediate tables in the session's shared folder, so lost executors don't lose them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import work_dir


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Keys sent to every executor at most, about 100 MB as a hash table; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def rows_with(df: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys`` (stored, distinct, one column of numbers).

    With ``how="left_anti"``, the other rows.  Wide rows such as texts stay
    where they are unless there are too many keys to broadcast.
    """
    few = keys.count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if few else keys, column, how)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``rejected``; the columns stay as they are."""
    keys = stored(rejected.select("doc_id").where("doc_id IS NOT NULL").distinct(), "rejected")
    return rows_with(docs, keys, "doc_id", "left_anti").select(*docs.columns)
