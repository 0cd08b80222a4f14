"""Market-wide daily analyses: leaderboards, ranks, tiers, totals and shares.

Per-day rankings partition by date.  Where only the top ``k`` of a day is
needed, Spark's partial ``WindowGroupLimit`` keeps ``k`` rows per day and map
task before the shuffle, so a day's many coins never meet in one task.
Per-day totals are aggregates (map-side combined) joined back by date; the
totals hold one row per calendar day, which bounds the broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import safe_ratio, scaled, utc_day
from quotelake.operators.ranking import ntile_from_rank, rank_by_sort, rank_within, restrict_to
from quotelake.plans.eda import BILLION, daily_returns
from quotelake.plans.refine import daily_key_rows, daily_rates, with_refined
from quotelake.session import stable
from quotelake.sources.tables import rate_entries

LEADERBOARD_K = 10
MOVERS_K = 5


def leaderboards(df: DataFrame, k: int = LEADERBOARD_K) -> DataFrame:
    """Every day's top ``k`` by market cap (NULL caps fill spare places)."""
    ranked = rank_within(df, ["date"], "market_cap", k=k)
    return ranked.select(
        "date", "rank", "coin_name", scaled("market_cap", BILLION).alias("market_cap_billion")
    )


def rank_changes(df: DataFrame) -> DataFrame:
    """Each coin's daily cap rank and the places gained since its previous ranked day.

    Full daily ranks come from a global sort (see ``rank_by_sort``), so a day
    with many coins is spread over many tasks.
    """
    rows = df.where(F.col("market_cap").isNotNull()).select("date", "coin_name", "market_cap")
    ranked = rank_by_sort(rows, "date", "market_cap")
    prev = F.lag("rank", 1).over(Window.partitionBy("coin_name").orderBy("date"))
    return ranked.select("date", "coin_name", "rank", prev.alias("prev_rank")).withColumn(
        "rank_change", (F.col("prev_rank") - F.col("rank")).cast("int")
    )


def movers(returns: DataFrame, k: int = MOVERS_K) -> DataFrame:
    """Each day's ``k`` biggest risers and ``k`` biggest fallers."""
    valid = returns.where(F.col("perc_diff").isNotNull())
    up = rank_within(valid, ["date"], "perc_diff", k=k).withColumn("side", F.lit("gainer"))
    down = rank_within(valid, ["date"], "perc_diff", descending=False, k=k).withColumn("side", F.lit("loser"))
    cols = ["date", "side", "rank", "coin_name", "perc_diff"]
    return up.select(*cols).unionByName(down.select(*cols))


def leaderboard_membership(boards: DataFrame) -> DataFrame:
    """Days each coin spent in a daily leaderboard, and the first and last of them."""
    return boards.groupBy("coin_name").agg(
        F.count(F.lit(1)).alias("days_in_top"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def cap_deciles(df: DataFrame) -> DataFrame:
    """Ten market-cap tiers per day (tier 1 the largest), summarised.

    Tiers follow ``ntile(10)`` over the day's cap order, computed from each
    row's place (a global sort) and the day's row count (an aggregate joined
    back; one row per day), so no task has to hold a whole day.
    """
    rows = df.where(F.col("market_cap").isNotNull()).select("date", "coin_name", "market_cap")
    counts = rows.groupBy("date").agg(F.count(F.lit(1)).alias("_count"))
    ranked = rank_by_sort(rows, "date", "market_cap").join(counts, "date")
    tiers = ranked.withColumn("decile", ntile_from_rank("rank", "_count", 10))
    return tiers.groupBy("date", "decile").agg(
        F.count(F.lit(1)).alias("coins"),
        F.sum("market_cap").alias("total_cap"),
        F.min("market_cap").alias("min_cap"),
        F.max("market_cap").alias("max_cap"),
    )


def market_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("date").agg(
        F.count(F.lit(1)).alias("coins"),
        F.count("market_cap").alias("coins_with_cap"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("volume_exchanged").alias("total_volume"),
    )


def btc_dominance(df: DataFrame, coin: str = "BTC") -> DataFrame:
    """BTC's share of the day's total market cap, in one aggregate (no join)."""
    daily = df.groupBy("date").agg(
        F.max(F.when(F.col("coin_name") == F.lit(coin), F.col("market_cap"))).alias("btc_market_cap"),
        F.sum("market_cap").alias("total_market_cap"),
    )
    return daily.where(F.col("btc_market_cap").isNotNull()).select(
        "date",
        "btc_market_cap",
        "total_market_cap",
        safe_ratio("btc_market_cap", "total_market_cap").alias("btc_share"),
    )


def volume_shares(df: DataFrame) -> DataFrame:
    """Each coin's share of the day's total volume."""
    rows = df.where(F.col("volume_exchanged").isNotNull()).select("date", "coin_name", "volume_exchanged")
    totals = rows.groupBy("date").agg(F.sum("volume_exchanged").alias("_total"))
    # One row per calendar day: a bounded broadcast.
    joined = rows.join(F.broadcast(totals), "date")
    return joined.select(
        "date", "coin_name", "volume_exchanged", safe_ratio("volume_exchanged", "_total").alias("volume_share")
    )


def new_coins(df: DataFrame) -> DataFrame:
    first = df.groupBy("coin_name").agg(F.min("date").alias("date"))
    return first.groupBy("date").agg(F.count(F.lit(1)).alias("new_coins"))


def in_btc(df: DataFrame, coin: str = "BTC") -> DataFrame:
    """Every rate divided by the same day's BTC rate."""
    btc = df.where(F.col("coin_name") == F.lit(coin)).select("date", F.col("exchange_rate").alias("_btc"))
    # BTC has one refined row per day: a bounded broadcast.
    joined = df.select("coin_name", "date", "exchange_rate").join(F.broadcast(btc), "date")
    return joined.select("coin_name", "date", safe_ratio("exchange_rate", "_btc").alias("rate_in_btc"))


def approx_distinct_coins(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct coin keys per payload day (1% standard error)."""
    valid = entries.where(F.col("timestamp").isNotNull())
    return valid.groupBy(utc_day("timestamp").alias("date")).agg(
        F.approx_count_distinct("name", rsd).alias("approx_coins")
    )


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-day median and 95th percentile of returns from mergeable quantile sketches."""
    valid = returns.where(F.col("perc_diff").isNotNull())
    q = F.percentile_approx("perc_diff", [0.5, 0.95], accuracy)
    agg = valid.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


# Reports over the landed entries of a lake folder.


def leaderboards_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards(daily_rates(spark, source_dir, columns=["market_cap"]))


def rank_changes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return rank_changes(daily_rates(spark, source_dir, columns=["market_cap"]))


def movers_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return movers(daily_returns(daily_rates(spark, source_dir, columns=["exchange_rate"])))


def leaderboard_membership_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboard_membership(leaderboards(daily_rates(spark, source_dir, columns=["market_cap"])))


def cap_deciles_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap_deciles(daily_rates(spark, source_dir, columns=["market_cap"]))


def market_totals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_totals(daily_rates(spark, source_dir, columns=["market_cap", "volume_exchanged"]))


def btc_dominance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return btc_dominance(daily_rates(spark, source_dir, columns=["market_cap"]))


def volume_shares_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume_shares(daily_rates(spark, source_dir, columns=["volume_exchanged"]))


def new_coins_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_coins(daily_key_rows(spark, source_dir))


def in_btc_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return in_btc(daily_rates(spark, source_dir, columns=["exchange_rate"]))


def approx_distinct_coins_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_coins(rate_entries(spark, source_dir))


def approx_return_quantiles_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_return_quantiles(daily_returns(daily_rates(spark, source_dir, columns=["exchange_rate"])))


# Reference SQL (DuckDB) over ``d`` = the refined rows.

LEADERBOARDS_SQL = with_refined(f"""
SELECT date, rank, coin_name, market_cap / 1e9 AS market_cap_billion FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, coin_name) AS INTEGER) AS rank
  FROM d) WHERE rank <= {LEADERBOARD_K}""")

RANK_CHANGES_SQL = with_refined("""
SELECT date, coin_name, rank, prev_rank, CAST(prev_rank - rank AS INTEGER) AS rank_change FROM (
  SELECT date, coin_name, rank, lag(rank) OVER (PARTITION BY coin_name ORDER BY date) AS prev_rank FROM (
    SELECT date, coin_name,
           CAST(row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, coin_name) AS INTEGER) AS rank
    FROM d WHERE market_cap IS NOT NULL))""")

MOVERS_SQL = with_refined(f"""
, r AS (SELECT date, coin_name,
          (exchange_rate - lag(exchange_rate) OVER w) / nullif(lag(exchange_rate) OVER w, 0e0) AS perc_diff
        FROM d WINDOW w AS (PARTITION BY coin_name ORDER BY date))
SELECT date, side, rank, coin_name, perc_diff FROM (
  SELECT date, 'gainer' AS side,
         CAST(row_number() OVER (PARTITION BY date ORDER BY perc_diff DESC, coin_name) AS INTEGER) AS rank,
         coin_name, perc_diff FROM r WHERE perc_diff IS NOT NULL
  UNION ALL
  SELECT date, 'loser', CAST(row_number() OVER (PARTITION BY date ORDER BY perc_diff ASC, coin_name) AS INTEGER),
         coin_name, perc_diff FROM r WHERE perc_diff IS NOT NULL)
WHERE rank <= {MOVERS_K}""")

LEADERBOARD_MEMBERSHIP_SQL = f"""
SELECT coin_name, count(*) AS days_in_top, min(date) AS first_day, max(date) AS last_day
FROM ({LEADERBOARDS_SQL}) GROUP BY coin_name"""

CAP_DECILES_SQL = with_refined("""
SELECT date, CAST(decile AS INTEGER) AS decile, count(*) AS coins, sum(market_cap) AS total_cap,
       min(market_cap) AS min_cap, max(market_cap) AS max_cap
FROM (SELECT *, ntile(10) OVER (PARTITION BY date ORDER BY market_cap DESC, coin_name) AS decile
      FROM d WHERE market_cap IS NOT NULL)
GROUP BY date, decile""")

MARKET_TOTALS_SQL = with_refined("""
SELECT date, count(*) AS coins, count(market_cap) AS coins_with_cap,
       sum(market_cap) AS total_market_cap, sum(volume_exchanged) AS total_volume
FROM d GROUP BY date""")

BTC_DOMINANCE_SQL = with_refined("""
SELECT b.date, b.market_cap AS btc_market_cap, t.total AS total_market_cap,
       b.market_cap / nullif(t.total, 0e0) AS btc_share
FROM d b JOIN (SELECT date, sum(market_cap) AS total FROM d GROUP BY date) t ON b.date = t.date
WHERE b.coin_name = 'BTC' AND b.market_cap IS NOT NULL""")

VOLUME_SHARES_SQL = with_refined("""
SELECT date, coin_name, volume_exchanged,
       volume_exchanged / nullif(sum(volume_exchanged) OVER (PARTITION BY date), 0e0) AS volume_share
FROM d WHERE volume_exchanged IS NOT NULL""")

NEW_COINS_SQL = with_refined("""
SELECT first_day AS date, count(*) AS new_coins
FROM (SELECT coin_name, min(date) AS first_day FROM d GROUP BY coin_name) GROUP BY first_day""")

IN_BTC_SQL = with_refined("""
SELECT d.coin_name, d.date, d.exchange_rate / nullif(b.exchange_rate, 0e0) AS rate_in_btc
FROM d JOIN d b ON b.date = d.date AND b.coin_name = 'BTC'""")


# A market index.

INDEX_MEMBERS = 10


def market_index(refined: DataFrame, k: int = INDEX_MEMBERS) -> DataFrame:
    """An index of the ``k`` leading coins, starting at 100 and reweighted by market cap each month.

    Members are chosen on a month's first day with rows.  Until the next choice
    the index moves with their weighted rates, a coin without a quote keeping
    its last one.  Returns ``date``, ``index_value`` and ``members``.

    All joins are between the calendar, the members of each month and those
    coins' own rows; windows over all days hold one row per calendar day.
    """
    rows = refined.select("coin_name", "date", "exchange_rate", "market_cap")
    days = stable(rows.select("date").distinct())
    month = F.trunc("date", "month")
    first = days.groupBy(month).agg(F.min("date").alias("date")).select("date")
    leading = Window.partitionBy("date").orderBy(F.desc("market_cap"), "coin_name")
    chosen = rows.where("market_cap > 0 AND exchange_rate > 0").join(first, "date")
    chosen = chosen.withColumn("_rank", F.row_number().over(leading)).where(F.col("_rank") <= k)
    share = F.col("market_cap") / F.sum("market_cap").over(Window.partitionBy("date"))
    chosen = stable(
        chosen.select(F.col("date").alias("base"), "coin_name", share.alias("weight"), F.col("exchange_rate").alias("base_rate"))
    )

    # Each day belongs to the last choice before it; the day of a choice still to the one before.
    bases = chosen.groupBy("base").agg(F.count("*").cast("int").alias("chosen"))
    by_day = Window.orderBy("date")
    calendar = days.join(bases, F.col("date") == F.col("base"), "left")
    calendar = calendar.withColumns(
        {
            "base": F.last("base", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
            "members": F.last("chosen", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
            "is_base": F.col("chosen").isNotNull(),
        }
    ).where("members IS NOT NULL")
    held = calendar.join(chosen, "base").select("date", "coin_name", "weight", "base_rate")
    quotes = restrict_to(rows.where("exchange_rate IS NOT NULL"), chosen).select("coin_name", "date", "exchange_rate")
    known = Window.partitionBy("coin_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    rated = held.join(quotes, ["coin_name", "date"], "full").withColumn("rate", F.last("exchange_rate", ignorenulls=True).over(known))
    growth = rated.groupBy("date").agg(F.sum(F.col("weight") * F.col("rate") / F.col("base_rate")).alias("growth"))

    # The level at a day's base is the product of the growth up to each choice before the day.
    moved = calendar.join(growth, "date", "left").withColumn("growth", F.coalesce("growth", F.lit(1.0)))
    steps = F.collect_list(F.when(F.col("is_base"), F.col("growth"))).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    level = F.aggregate(steps, F.lit(100.0), lambda total, step: total * step)
    return moved.select("date", (level * F.col("growth")).alias("index_value"), "members")


def market_index_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_index(daily_rates(spark, source_dir, columns=["exchange_rate", "market_cap"]))
