"""Per-coin time-series analyses of the refined daily rows.

Windows partition by coin and order by date.  A coin holds at most one row
per calendar day, so a window partition is bounded by the calendar, not by
the data volume; a hot coin is no larger than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import relative_change, safe_ratio
from quotelake.operators.series import coin_window
from quotelake.plans.refine import daily_key_rows, daily_rates, with_refined

SPIKE_LOOKBACK = 30
SPIKE_MIN_HISTORY = 10
SPIKE_FACTOR = 5.0


def _day_number(c="date"):
    return F.unix_date(F.col(c))


def coverage(df: DataFrame) -> DataFrame:
    """Per coin: first and last day, days observed and calendar days missing in between."""
    agg = df.groupBy("coin_name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days_observed")
    )
    span = (F.datediff("last_date", "first_date") + F.lit(1)).cast("long")
    return agg.withColumn("missing_days", span - F.col("days_observed"))


def gaps(df: DataFrame) -> DataFrame:
    """Every calendar day strictly inside a coin's span without a row.

    Each row looks at the coin's next row and emits the days between them, so
    the output is generated where it is needed; no calendar is joined.
    """
    nxt = F.lead("date", 1).over(coin_window())
    rows = df.select("coin_name", "date", nxt.alias("_next"))
    rows = rows.where(F.datediff("_next", "date") > F.lit(1))
    days = F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))
    return rows.select("coin_name", F.explode(days).alias("date"))


def weekly_bars(df: DataFrame) -> DataFrame:
    """Monday-based weekly open, high, low, close and days per coin."""
    week = F.trunc("date", "week").alias("week_start")
    return df.groupBy("coin_name", week).agg(
        F.min_by("exchange_rate", "date").alias("open"),
        F.max("highest_rate").alias("high"),
        F.min("lowest_rate").alias("low"),
        F.max_by("exchange_rate", "date").alias("close"),
        F.count(F.lit(1)).alias("days"),
    )


def monthly_returns(df: DataFrame) -> DataFrame:
    rows = df.where(F.col("exchange_rate").isNotNull())
    month = F.trunc("date", "month").alias("month")
    agg = rows.groupBy("coin_name", month).agg(
        F.min_by("exchange_rate", "date").alias("first_rate"), F.max_by("exchange_rate", "date").alias("last_rate")
    )
    return agg.withColumn("monthly_return", relative_change("last_rate", "first_rate"))


def calendar_filled(df: DataFrame) -> DataFrame:
    """A gap-free daily rate per coin, carrying the last known rate forward.

    Each observed row carries the latest non-NULL rate up to it and then covers
    the days until the coin's next row, which are marked ``filled``.
    """
    w = coin_window()
    carried = F.last("exchange_rate", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    rows = df.select("coin_name", "date", carried.alias("_rate"), F.lead("date", 1).over(w).alias("_next"))
    filler = F.when(
        F.datediff("_next", "date") > F.lit(1), F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))
    ).otherwise(F.array().cast("array<date>"))
    days = F.concat(F.array(F.struct(F.col("date").alias("d"), F.lit(False).alias("f"))),
                    F.transform(filler, lambda x: F.struct(x.alias("d"), F.lit(True).alias("f"))))
    out = rows.select("coin_name", "_rate", F.explode(days).alias("_d"))
    return out.select(
        "coin_name", F.col("_d.d").alias("date"), F.col("_rate").alias("exchange_rate"), F.col("_d.f").alias("filled")
    )


def moving_average(df: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day mean rate (gaps are not filled)."""
    w = Window.partitionBy("coin_name").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    return df.select(
        "coin_name",
        "date",
        F.avg("exchange_rate").over(w).alias(f"ma_{days}d"),
        F.count("exchange_rate").over(w).alias(f"obs_{days}d"),
    )


def supply_changes(df: DataFrame) -> DataFrame:
    w = coin_window()
    rows = df.select(
        "coin_name",
        "date",
        "supply_ammount",
        F.lag("supply_ammount", 1).over(w).alias("prev_supply"),
        F.lag("date", 1).over(w).alias("_prev_date"),
    ).where(F.col("_prev_date").isNotNull())
    change = F.col("supply_ammount") - F.col("prev_supply")
    return rows.select(
        "coin_name",
        "date",
        "prev_supply",
        change.alias("supply_change"),
        (safe_ratio(change, "prev_supply") * F.lit(100.0)).alias("supply_change_pct"),
    )


def volume_spikes(
    df: DataFrame, lookback: int = SPIKE_LOOKBACK, min_history: int = SPIKE_MIN_HISTORY, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Days whose volume exceeds ``factor`` times the median of the previous ``lookback`` volumes."""
    rows = df.where(F.col("volume_exchanged").isNotNull()).select("coin_name", "date", "volume_exchanged")
    w = coin_window().rowsBetween(-lookback, -1)
    base = rows.select(
        "coin_name",
        "date",
        "volume_exchanged",
        F.count("volume_exchanged").over(w).alias("_n"),
        F.percentile("volume_exchanged", 0.5).over(w).alias("_median"),
    )
    median = F.when(F.col("_n") >= F.lit(min_history), F.col("_median"))
    spikes = base.select("coin_name", "date", "volume_exchanged", median.alias("baseline_median")).where(
        (F.col("baseline_median") > F.lit(0.0))
        & (F.col("volume_exchanged") > F.lit(factor) * F.col("baseline_median"))
    )
    return spikes.withColumn("ratio", F.col("volume_exchanged") / F.col("baseline_median"))


# Reports over the landed entries of a lake folder.


def coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage(daily_key_rows(spark, source_dir))


def gaps_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return gaps(daily_key_rows(spark, source_dir))


def weekly_bars_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_bars(daily_rates(spark, source_dir, columns=["exchange_rate", "highest_rate", "lowest_rate"]))


def monthly_returns_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_returns(daily_rates(spark, source_dir, columns=["exchange_rate"]))


def calendar_filled_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar_filled(daily_rates(spark, source_dir, columns=["exchange_rate"]))


def moving_average_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return moving_average(daily_rates(spark, source_dir, columns=["exchange_rate"]))


def supply_changes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return supply_changes(daily_rates(spark, source_dir, columns=["supply_ammount"]))


def volume_spikes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume_spikes(daily_rates(spark, source_dir, columns=["volume_exchanged"]))


# Reference SQL (DuckDB) over ``d`` = the refined rows.

COVERAGE_SQL = with_refined("""
SELECT coin_name, min(date) AS first_date, max(date) AS last_date, count(*) AS days_observed,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days
FROM d GROUP BY coin_name""")

GAPS_SQL = with_refined("""
, span AS (SELECT coin_name, min(date) AS lo, max(date) AS hi FROM d GROUP BY coin_name)
SELECT s.coin_name, CAST(g.day AS DATE) AS date
FROM span s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(day)
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.coin_name = s.coin_name AND d.date = CAST(g.day AS DATE))""")

WEEKLY_BARS_SQL = with_refined("""
SELECT coin_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
       arg_min_null(exchange_rate, date) AS open, max(highest_rate) AS high, min(lowest_rate) AS low,
       arg_max_null(exchange_rate, date) AS close, count(*) AS days
FROM d GROUP BY coin_name, week_start""")

MONTHLY_RETURNS_SQL = with_refined("""
SELECT coin_name, month, first_rate, last_rate, (last_rate - first_rate) / nullif(first_rate, 0e0) AS monthly_return
FROM (SELECT coin_name, CAST(date_trunc('month', date) AS DATE) AS month,
             arg_min(exchange_rate, date) AS first_rate, arg_max(exchange_rate, date) AS last_rate
      FROM d WHERE exchange_rate IS NOT NULL GROUP BY coin_name, month)""")

CALENDAR_FILLED_SQL = with_refined("""
, span AS (SELECT coin_name, min(date) AS lo, max(date) AS hi FROM d GROUP BY coin_name),
cal AS (SELECT s.coin_name, CAST(g.day AS DATE) AS date FROM span s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(day))
SELECT c.coin_name, c.date,
       (SELECT arg_max(x.exchange_rate, x.date) FROM d x
        WHERE x.coin_name = c.coin_name AND x.date <= c.date AND x.exchange_rate IS NOT NULL) AS exchange_rate,
       NOT EXISTS (SELECT 1 FROM d y WHERE y.coin_name = c.coin_name AND y.date = c.date) AS filled
FROM cal c""")

MOVING_AVERAGE_SQL = with_refined("""
SELECT coin_name, date, avg(exchange_rate) OVER w AS ma_7d, count(exchange_rate) OVER w AS obs_7d
FROM d WINDOW w AS (PARTITION BY coin_name ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)""")

SUPPLY_CHANGES_SQL = with_refined("""
SELECT coin_name, date, prev_supply, supply_ammount - prev_supply AS supply_change,
       (supply_ammount - prev_supply) / nullif(prev_supply, 0e0) * 1e2 AS supply_change_pct
FROM (SELECT coin_name, date, supply_ammount,
             lag(supply_ammount) OVER (PARTITION BY coin_name ORDER BY date) AS prev_supply,
             row_number() OVER (PARTITION BY coin_name ORDER BY date) AS rn FROM d)
WHERE rn > 1""")

VOLUME_SPIKES_SQL = with_refined(f"""
SELECT coin_name, date, volume_exchanged, baseline_median, volume_exchanged / baseline_median AS ratio
FROM (SELECT coin_name, date, volume_exchanged,
             CASE WHEN count(volume_exchanged) OVER w >= {SPIKE_MIN_HISTORY}
                  THEN quantile_cont(volume_exchanged, 0.5) OVER w END AS baseline_median
      FROM d WHERE volume_exchanged IS NOT NULL
      WINDOW w AS (PARTITION BY coin_name ORDER BY date ROWS BETWEEN {SPIKE_LOOKBACK} PRECEDING AND 1 PRECEDING))
WHERE baseline_median > 0 AND volume_exchanged > {SPIKE_FACTOR} * baseline_median""")
