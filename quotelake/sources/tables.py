"""Reading the landed Parquet tables of a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def rate_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "rate_entries")


def rate_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "rate_responses")


def list_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "list_responses")


def coin_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "coin_snapshots")
