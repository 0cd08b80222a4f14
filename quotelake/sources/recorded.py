"""Recorded API answers in place of the network.

For each request the answers are taken in the order they were recorded until
one is usable, as a caller that asks again after a failure would receive them.
The rows have the response tables' shape, so ingestion takes them as they are;
failed answers stay in for the quarantine.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import utc_day
from quotelake.sources.responses import inspect_response
from quotelake.sources.tables import list_responses, rate_responses


def _answers(responses: DataFrame, kind: str, unit: list) -> DataFrame:
    """Add ``attempt``, the answer's place in its unit, up to the first usable answer."""
    reason = inspect_response(F.col("http_status"), F.col("body"), kind).getField("reason")
    once = responses.dropDuplicates(["response_id"]).withColumn("_usable", reason.isNull().cast("int"))
    asked = Window.partitionBy(*unit).orderBy("requested_at", "response_id")
    before = F.coalesce(F.max("_usable").over(asked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = once.withColumns({"attempt": F.row_number().over(asked), "_answered": before})
    return numbered.where("_answered = 0").select(*responses.columns, "attempt")


def recorded_rates(responses: DataFrame, start: date, end: date) -> DataFrame:
    """Answers of the historical endpoint for every requested day in ``[start, end]`` and symbol batch."""
    asked = responses.where((F.col("endpoint") == "historical") & F.col("requested_day").between(start, end))
    return _answers(asked, "rates", ["requested_day", "symbols"])


def recorded_coin_lists(responses: DataFrame) -> DataFrame:
    """Answers of the coin-list endpoint for every page and day of the call."""
    return _answers(responses, "list", [utc_day("requested_at"), F.col("page")])


RECORDED_START, RECORDED_END = date(2023, 3, 1), date(2023, 3, 14)


def recorded_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The folder's recorded rates answers for two weeks of requests."""
    return recorded_rates(rate_responses(spark, source_dir), RECORDED_START, RECORDED_END)


def recorded_coin_lists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recorded_coin_lists(list_responses(spark, source_dir))
