"""Exploratory analyses of the refined daily table.

Preview, coverage profile, one-day rankings, the history of the coins that
lead on one day, and day-over-day returns of the watched coins.  Each analysis
takes the refined rows as a DataFrame; the ``*_report(spark, source_dir)``
functions build those rows from the landed entries of a lake folder first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import relative_change, scaled, spread
from quotelake.operators.ranking import restrict_to, top_k
from quotelake.operators.series import with_previous
from quotelake.plans.refine import daily_key_rows, daily_rates, with_refined
from quotelake.schemas import REFINED_COLUMNS, WATCHLIST

#: The ranking day and size the exploratory notebooks were written for.
DEFAULT_DAY = date(2023, 1, 11)
DEFAULT_K = 10
BILLION = 1e9
MILLION = 1e6


def on_day(df: DataFrame, day: date) -> DataFrame:
    """One day, by equality on the partition column (pruned on a stored table)."""
    return df.where(F.col("DT_PARTITION") == F.lit(day))


def for_coins(df: DataFrame, coins: list[str]) -> DataFrame:
    """Rows of the listed coins, matched exactly; NULL never matches."""
    return df.where(F.col("coin_name").isin(list(coins)))


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` refined rows, for a first look; which rows is not defined."""
    return df.select(*REFINED_COLUMNS).limit(n)


def profile(df: DataFrame) -> DataFrame:
    """Rows, distinct coins, distinct days and the first and last day, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("coin_name").alias("total_coins"),
        F.count_distinct("date").alias("total_period_in_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("max_date"),
    )


def top_market_cap(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    best = top_k(on_day(df, day), "market_cap", k)
    return best.select("rank", "coin_name", scaled("market_cap", BILLION).alias("market_cap_billion"))


def top_supply(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    best = top_k(on_day(df, day), "supply_ammount", k)
    return best.select("rank", "coin_name", scaled("supply_ammount", BILLION).alias("supply_ammount"))


def top_volume(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    best = top_k(on_day(df, day), "volume_exchanged", k)
    return best.select("rank", "coin_name", scaled("volume_exchanged", MILLION).alias("volume_exchanged_million"))


def top_price(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    best = top_k(on_day(df, day), "exchange_rate", k)
    return best.select("rank", "coin_name", "exchange_rate")


def top_coins(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    """The day's leading coins by market cap; stays a DataFrame (at most ``k`` rows)."""
    return top_k(on_day(df, day), "market_cap", k).select("coin_name", "rank")


def _leaders_history(df: DataFrame, day: date, k: int) -> DataFrame:
    return restrict_to(df, top_coins(df, day, k))


def price_series(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return _leaders_history(df, day, k).select("date", "coin_name", "exchange_rate")


def market_cap_series(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return _leaders_history(df, day, k).select("date", "coin_name", scaled("market_cap", BILLION).alias("market_cap"))


def supply_series(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return _leaders_history(df, day, k).select(
        "date", "coin_name", scaled("supply_ammount", BILLION).alias("supply_ammount")
    )


def volume_series(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    """Volume in billions here (the one-day ranking uses millions)."""
    return _leaders_history(df, day, k).select(
        "date", "coin_name", scaled("volume_exchanged", BILLION).alias("volume_exchanged")
    )


def spread_series(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return _leaders_history(df, day, k).select(
        "date", "coin_name", spread("highest_rate", "lowest_rate").alias("spread")
    )


def leader_measures(history: DataFrame) -> DataFrame:
    """Every tracked measure of a history, scaled as in the single-measure series."""
    return history.select(
        "date",
        "coin_name",
        "exchange_rate",
        scaled("market_cap", BILLION).alias("market_cap_billion"),
        scaled("supply_ammount", BILLION).alias("supply_billion"),
        scaled("volume_exchanged", BILLION).alias("volume_billion"),
        spread("highest_rate", "lowest_rate").alias("spread"),
    )


def leaders_history(df: DataFrame, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    """All tracked measures of the day's leaders over the whole history, in one table."""
    return leader_measures(_leaders_history(df, day, k))


def daily_returns(df: DataFrame, coins: list[str] | None = None) -> DataFrame:
    """Change since each coin's previous observed day, as a fraction.

    ``open`` is the previous row's rate, not the previous calendar day's; the
    first row of a coin keeps a NULL return.  Without ``coins`` every coin is
    covered.  The coin filter is on the window's partition key, so it is applied
    before the shuffle and reaches the scan.
    """
    rows = df if coins is None else for_coins(df, coins)
    rows = with_previous(rows.select("date", "coin_name", "exchange_rate"), "exchange_rate", "open")
    return rows.select("date", "coin_name", relative_change("exchange_rate", "open").alias("perc_diff"))


# Reports over the landed entries of a lake folder.


def preview_report(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """``n`` refined rows; over a stored refined table, :func:`preview` reads only what it shows."""
    return preview(daily_rates(spark, source_dir), n)


def profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    # The profile needs only the refined rows' keys.
    return profile(daily_key_rows(spark, source_dir))


def top_market_cap_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return top_market_cap(daily_rates(spark, source_dir, day, day, ["market_cap"]), day, k)


def top_supply_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return top_supply(daily_rates(spark, source_dir, day, day, ["supply_ammount"]), day, k)


def top_volume_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return top_volume(daily_rates(spark, source_dir, day, day, ["volume_exchanged"]), day, k)


def top_price_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return top_price(daily_rates(spark, source_dir, day, day, ["exchange_rate"]), day, k)


def top_coins_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return top_coins(daily_rates(spark, source_dir, day, day, ["market_cap"]), day, k)


def _series_report(spark, source_dir, day, k, fn, columns):
    # The leaders come from a one-day refinement, the history from all days.
    leaders = top_coins(daily_rates(spark, source_dir, day, day, ["market_cap"]), day, k)
    return fn(restrict_to(daily_rates(spark, source_dir, columns=columns), leaders))


def price_series_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return _series_report(spark, source_dir, day, k, lambda d: d.select("date", "coin_name", "exchange_rate"),
                          ["exchange_rate"])


def market_cap_series_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return _series_report(
        spark, source_dir, day, k,
        lambda d: d.select("date", "coin_name", scaled("market_cap", BILLION).alias("market_cap")), ["market_cap"],
    )


def supply_series_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return _series_report(
        spark, source_dir, day, k,
        lambda d: d.select("date", "coin_name", scaled("supply_ammount", BILLION).alias("supply_ammount")),
        ["supply_ammount"],
    )


def volume_series_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return _series_report(
        spark, source_dir, day, k,
        lambda d: d.select("date", "coin_name", scaled("volume_exchanged", BILLION).alias("volume_exchanged")),
        ["volume_exchanged"],
    )


def spread_series_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return _series_report(
        spark, source_dir, day, k,
        lambda d: d.select("date", "coin_name", spread("highest_rate", "lowest_rate").alias("spread")),
        ["highest_rate", "lowest_rate"],
    )


def leaders_history_report(spark: SparkSession, source_dir: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    return _series_report(spark, source_dir, day, k, leader_measures,
                          ["exchange_rate", "market_cap", "supply_ammount", "volume_exchanged", "highest_rate",
                           "lowest_rate"])


def watchlist_returns_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_returns(daily_rates(spark, source_dir, columns=["exchange_rate"]), WATCHLIST)


def all_returns_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_returns(daily_rates(spark, source_dir, columns=["exchange_rate"]))


# Reference SQL (DuckDB) of the reports, over ``d`` = the refined rows.

def _top_sql(measure: str, expr: str, alias: str, day: date = DEFAULT_DAY, k: int = DEFAULT_K) -> str:
    return with_refined(f"""
SELECT CAST(row_number() OVER (ORDER BY {measure} DESC NULLS LAST, coin_name) AS INTEGER) AS rank,
       coin_name, {expr} AS {alias}
FROM d WHERE DT_PARTITION = DATE '{day.isoformat()}'
ORDER BY {measure} DESC NULLS LAST, coin_name
LIMIT {k}""")


PROFILE_SQL = with_refined("""
SELECT count(*) AS total_rows, count(DISTINCT coin_name) AS total_coins,
       count(DISTINCT date) AS total_period_in_days, min(date) AS first_date, max(date) AS max_date
FROM d""")

TOP_MARKET_CAP_SQL = _top_sql("market_cap", "market_cap / 1e9", "market_cap_billion")
TOP_SUPPLY_SQL = _top_sql("supply_ammount", "supply_ammount / 1e9", "supply_ammount")
TOP_VOLUME_SQL = _top_sql("volume_exchanged", "volume_exchanged / 1e6", "volume_exchanged_million")
TOP_PRICE_SQL = _top_sql("exchange_rate", "exchange_rate", "exchange_rate")

TOP_COINS_SQL = with_refined(f"""
SELECT coin_name, CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, coin_name) AS INTEGER) AS rank
FROM d WHERE DT_PARTITION = DATE '{DEFAULT_DAY.isoformat()}'
ORDER BY market_cap DESC NULLS LAST, coin_name LIMIT {DEFAULT_K}""")


def _series_sql(select: str) -> str:
    return with_refined(f"""
, t AS (SELECT coin_name FROM d WHERE DT_PARTITION = DATE '{DEFAULT_DAY.isoformat()}'
        ORDER BY market_cap DESC NULLS LAST, coin_name LIMIT {DEFAULT_K})
SELECT {select} FROM d WHERE coin_name IN (SELECT coin_name FROM t)""")


PRICE_SERIES_SQL = _series_sql("date, coin_name, exchange_rate")
MARKET_CAP_SERIES_SQL = _series_sql("date, coin_name, market_cap / 1e9 AS market_cap")
SUPPLY_SERIES_SQL = _series_sql("date, coin_name, supply_ammount / 1e9 AS supply_ammount")
VOLUME_SERIES_SQL = _series_sql("date, coin_name, volume_exchanged / 1e9 AS volume_exchanged")
SPREAD_SERIES_SQL = _series_sql("date, coin_name, highest_rate - lowest_rate AS spread")
LEADERS_HISTORY_SQL = _series_sql(
    "date, coin_name, exchange_rate, market_cap / 1e9 AS market_cap_billion, "
    "supply_ammount / 1e9 AS supply_billion, volume_exchanged / 1e9 AS volume_billion, "
    "highest_rate - lowest_rate AS spread"
)

ALL_RETURNS_SQL = with_refined("""
SELECT date, coin_name,
       (exchange_rate - lag(exchange_rate) OVER w) / nullif(lag(exchange_rate) OVER w, 0e0) AS perc_diff
FROM d WINDOW w AS (PARTITION BY coin_name ORDER BY date)""")

WATCHLIST_RETURNS_SQL = (
    f"SELECT * FROM ({ALL_RETURNS_SQL}) r WHERE coin_name IN ("
    + ", ".join(f"'{c}'" for c in WATCHLIST)
    + ")"
)
