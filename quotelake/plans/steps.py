"""Single steps of the jobs, runnable on their own over a lake folder.

Useful to inspect what one step produces: documents parsed with the declared
schema, entries unnested from them, one day or one coin list of the refined
rows, the leaders' rows kept by the semi join, each coin's open and close, and
SQL run by name over a table written to the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.lake import Lake
from quotelake.operators.ranking import restrict_to
from quotelake.operators.series import with_previous
from quotelake.plans import eda, ingest
from quotelake.plans.ingest import rates_document
from quotelake.plans.refine import daily_rates, refine_into, with_refined
from quotelake.schemas import COIN_LIST_PAYLOAD, WATCHLIST
from quotelake.sources.tables import list_responses, rate_entries, rate_responses


def _landed_rate_documents(spark, source_dir):
    return ingest.latest_documents(ingest.accepted_documents(ingest.inspect_rates(rate_responses(spark, source_dir))))


def parsed_rate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed rates document read with the declared schema, envelope fields flattened."""
    docs = _landed_rate_documents(spark, source_dir)
    parsed = docs.select("response_id", rates_document("body").alias("d"))
    return parsed.select(
        "response_id", "d.success", "d.terms", "d.privacy", "d.timestamp", "d.target",
        F.size("d.rates").cast("long").alias("entries"),
    )


def parsed_coin_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each accepted coin-list page read with the declared schema."""
    pages = ingest.accepted(ingest.inspect_lists(list_responses(spark, source_dir))).dropDuplicates(["response_id"])
    parsed = pages.select("response_id", "page", F.from_json("body", COIN_LIST_PAYLOAD).alias("d"))
    return parsed.select("response_id", "page", "d.success", F.size("d.crypto").cast("long").alias("coins"))


def unnested_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per coin entry of every landed rates document (last occurrence of a key)."""
    return ingest.unnest_rates(_landed_rate_documents(spark, source_dir))


def unnested_coins(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per coin of every accepted coin-list page."""
    pages = ingest.accepted(ingest.inspect_lists(list_responses(spark, source_dir)))
    return ingest.unnest_coin_list(pages.dropDuplicates(["response_id"])).drop("requested_at")


def day_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refined rows of one day."""
    return eda.on_day(daily_rates(spark, source_dir, eda.DEFAULT_DAY, eda.DEFAULT_DAY), eda.DEFAULT_DAY)


def watchlist_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refined rows of the watched coins over all days."""
    return eda.for_coins(daily_rates(spark, source_dir), WATCHLIST)


def leaders_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every refined row of the coins that lead by market cap on one day (broadcast semi join)."""
    leaders = eda.top_coins(daily_rates(spark, source_dir, eda.DEFAULT_DAY, eda.DEFAULT_DAY, ["market_cap"]))
    return restrict_to(daily_rates(spark, source_dir), leaders)


def open_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each coin's previous observed rate (open) next to its rate (close), every day."""
    rows = daily_rates(spark, source_dir, columns=["exchange_rate"]).select(
        "date", "coin_name", F.col("exchange_rate").alias("close"))
    return with_previous(rows, "close", "open").select("date", "coin_name", "open", "close")


#: The coverage profile as SQL over the refined table, addressed by name.
PROFILE_BY_NAME_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT coin_name) AS total_coins,
       count(DISTINCT date) AS total_period_in_days, min(date) AS first_date, max(date) AS max_date
FROM {daily_rates}"""


def catalog_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the refined table to a lake, register it, and profile it with SQL by table name."""
    lake = Lake.scratch(spark, "catalog-sql")
    refine_into(lake, rate_entries(spark, source_dir))
    return lake.sql(PROFILE_BY_NAME_SQL)


# Reference SQL (DuckDB).

DAY_ROWS_SQL = with_refined(f"SELECT * FROM d WHERE DT_PARTITION = DATE '{eda.DEFAULT_DAY}'")
WATCHLIST_ROWS_SQL = with_refined(
    "SELECT * FROM d WHERE coin_name IN (" + ", ".join(f"'{c}'" for c in WATCHLIST) + ")"
)
LEADERS_ROWS_SQL = with_refined(f"""
, t AS (SELECT coin_name FROM d WHERE DT_PARTITION = DATE '{eda.DEFAULT_DAY}'
        ORDER BY market_cap DESC NULLS LAST, coin_name LIMIT {eda.DEFAULT_K})
SELECT * FROM d WHERE coin_name IN (SELECT coin_name FROM t)""")
OPEN_CLOSE_SQL = with_refined("""
SELECT date, coin_name, lag(exchange_rate) OVER (PARTITION BY coin_name ORDER BY date) AS open,
       exchange_rate AS close FROM d""")

