"""Quantiles of the market's returns over any months, from small summaries stored per day.

A day's summary is a mergeable quantile sketch of bounded size, however many
coins the day has.  A range of months merges the sketches of its days and never
reads returns again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.lake import Lake
from quotelake.plans.eda import all_returns_report

SUMMARIES_TABLE = "return_summaries"
SUMMARIES = T.StructType(
    [
        T.StructField("returns", T.LongType()),
        T.StructField("sketch", T.BinaryType()),
        T.StructField("DT_PARTITION", T.DateType()),
    ]
)
#: Values a sketch keeps per level: ranks are right to about a quarter of a per cent, at 10 to 20 KB a day.
SKETCH_SIZE = 1200
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def store_summaries(lake: Lake, returns: DataFrame) -> None:
    """Write one summary for each day of ``returns`` (``date``, ``perc_diff``), replacing the day's old one."""
    per_day = returns.where("perc_diff IS NOT NULL").groupBy(F.col("date").alias("DT_PARTITION")).agg(
        F.count("*").alias("returns"), F.kll_sketch_agg_double("perc_diff", SKETCH_SIZE).alias("sketch")
    )
    lake.write_partitions(per_day, SUMMARIES_TABLE, SUMMARIES)


def quantiles_of_ranges(lake: Lake) -> DataFrame:
    """Quantiles for every range of calendar months within the stored summaries.

    Returns ``range_start``, ``range_end``, ``n`` (the exact number of returns)
    and the columns of :data:`QUANTILES`.  Months are merged first, so a range
    merges one sketch per month.
    """
    days = lake.table(SUMMARIES_TABLE)
    merged = F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    months = lake.stable(days.groupBy(F.trunc("DT_PARTITION", "month").alias("month")).agg(F.sum("returns").alias("n"), merged))
    every_month = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    first = months.agg(every_month.alias("all")).select("all", F.explode("all").alias("range_start"))
    ranges = first.select("range_start", F.explode("all").alias("last")).where("last >= range_start")
    # Each range lists its months, so that these are joined by equality.
    listed = ranges.withColumn("month", F.explode(F.expr("sequence(range_start, last, INTERVAL 1 MONTH)")))
    found = listed.join(months, "month").groupBy("range_start", "last").agg(F.sum("n").alias("n"), merged)
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return found.select("range_start", F.last_day("last").alias("range_end"), "n", *values)


def quantiles_of_ranges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the folder's daily summaries and answer every range of months from them."""
    lake = Lake.scratch(spark, "summaries")
    store_summaries(lake, all_returns_report(spark, source_dir))
    return quantiles_of_ranges(lake)
