"""Bring the whole lake up to date in one call.

:func:`catch_up` takes the new answers of both endpoints and carries them
through ingestion, refinement and the coin dimension to a table of labelled
daily rows.  Every step replaces what it writes and finds its work again from
stored tables, so new days can be loaded together or one by one, and a run
that stopped anywhere is simply started again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.columns import relative_change, utc_day
from quotelake.lake import Lake
from quotelake.operators.series import with_previous
from quotelake.operators.winners import latest_per_key
from quotelake.plans.coins import join_versions, merge_dimension, weekly_run
from quotelake.plans.current import raw_as_entries
from quotelake.plans.ingest import ingest_rates, take_changed
from quotelake.plans.refine import REFINED_TABLE, entries_between, refine_entries, refine_into
from quotelake.schemas import REFINED
from quotelake.sources.recorded import RECORDED_END, RECORDED_START, recorded_coin_lists, recorded_rates
from quotelake.sources.tables import coin_snapshots, list_responses, rate_entries, rate_responses

LABELLED_TABLE = "labelled_rates"

LABELLED = T.StructType(
    [
        T.StructField("coin_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("exchange_rate", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("perc_diff", T.DoubleType()),
        T.StructField("display_name", T.StringType()),
    ]
)

#: Above every position in a response, so that of a stored and a new response
#: that agree in instant, request and id the new one is taken.
_NEWEST = 2**31 - 1


def refine_changed_with(lake: Lake, history: DataFrame, raw: str = "raw_rates") -> None:
    """Refine the payload days whose raw rows changed, from ``history`` and the raw table together."""

    def refine(days: list) -> None:
        old = entries_between(history, min(days), max(days)).where(utc_day("timestamp").isin(days))
        new = raw_as_entries(lake.partitions(raw, "DT_PARTITION", days)).withColumn("pos", F.lit(_NEWEST))
        rows = refine_entries(old.select(*new.columns).unionByName(new))
        lake.replace_days(rows, REFINED_TABLE, REFINED, days, sort_by=("coin_name",))

    take_changed(lake, refine)


def labelled_rows(refined: DataFrame, versions: DataFrame, snapshot_days: list, since: date) -> DataFrame:
    """Daily rows from ``since`` on with their return and the coin's name as listed on that day.

    Of the days before, each coin's last one is all that a return needs; it is
    found by an aggregate, so the history itself isn't sorted or shuffled.
    """
    kept = ["coin_name", "date", "exchange_rate"]
    before = latest_per_key(
        refined.where(F.col("DT_PARTITION") < F.lit(since)),
        keys=["coin_name"],
        order=[("date", F.col("date"))],
        payload=[("exchange_rate", F.col("exchange_rate"))],
    ).select("coin_name", "_w.*")
    new = refined.where(F.col("DT_PARTITION") >= F.lit(since)).select(*kept, "market_cap")
    rows = with_previous(new.unionByName(before, allowMissingColumns=True), "exchange_rate", "open")
    rows = rows.where(F.col("date") >= F.lit(since)).withColumn("perc_diff", relative_change("exchange_rate", "open"))
    return join_versions(rows, versions, snapshot_days).select(*LABELLED.fieldNames())


def catch_up(lake: Lake, history: DataFrame, rates: DataFrame, pages: DataFrame, since: date) -> DataFrame:
    """Load new answers of both endpoints and publish the labelled rows from ``since`` on.

    ``history`` are the rate entries that the lake's refined table was made
    from; they are read only for the days that new answers touch.  ``rates``
    and ``pages`` may call the API whenever they are read, so each is read once.
    """
    ingest_rates(lake, lake.stable(rates))
    refine_changed_with(lake, history)
    versions = weekly_run(lake, pages)
    days = lake.stored_days("coin_dimension_snapshots")
    rows = labelled_rows(lake.table(REFINED_TABLE), versions, days, since)
    published = [day for day in lake.stored_days(LABELLED_TABLE) if day >= since]
    lake.replace_days(rows, LABELLED_TABLE, LABELLED, published, partition_by="date", sort_by=("coin_name",))
    return lake.table(LABELLED_TABLE).where(F.col("date") >= F.lit(since)).select(*LABELLED.fieldNames())


def lake_of(history: DataFrame, snapshots: DataFrame) -> Lake:
    """A new lake with the refined table and the coin dimension of stored entries and coin snapshots."""
    lake = Lake.scratch(history.sparkSession, "catch-up")
    refine_into(lake, history)
    merge_dimension(lake, snapshots)
    return lake


def catch_up_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two weeks of recorded answers on top of the folder's stored history."""
    rates = recorded_rates(rate_responses(spark, source_dir), RECORDED_START, RECORDED_END)
    pages = recorded_coin_lists(list_responses(spark, source_dir))
    history = rate_entries(spark, source_dir)
    return catch_up(lake_of(history, coin_snapshots(spark, source_dir)), history, rates, pages, RECORDED_START)
