"""Live prices as a stream: alerts on sharp moves, and confirmation by the official close.

Both jobs keep the live prices and closes they have seen, one folder per UTC
day, and work out again only the days that a batch can change.  A late, repeated
or corrected entry therefore gives the same result as if it had come in time, and
a batch that is run again after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.columns import MICROS_PER_DAY, utc_day, utc_midnight
from quotelake.lake import Lake
from quotelake.operators.winners import latest_per_key
from quotelake.schemas import RATE_ENTRIES
from quotelake.streaming.jobs import file_stream, run_available


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in (columns | {"DT_PARTITION": T.DateType()}).items()])


_CALL = {"requested_at": T.TimestampType(), "response_id": T.LongType(), "pos": T.IntegerType()}
LIVE_PRICES = _schema(coin_name=T.StringType(), timestamp=T.TimestampType(), rate=T.DoubleType(), **_CALL)
CLOSES = _schema(coin_name=T.StringType(), rate=T.DoubleType(), **_CALL)
ALERTS = _schema(
    coin_name=T.StringType(), alert_at=T.TimestampType(), direction=T.StringType(), rate=T.DoubleType(), reference_rate=T.DoubleType()
)
MATCHES = _schema(
    coin_name=T.StringType(), polled_at=T.TimestampType(), live_rate=T.DoubleType(), close_rate=T.DoubleType(), closed_at=T.TimestampType()
)
SEEN = T.StructType([T.StructField("until", T.TimestampType())])


def _keep(
    lake: Lake, name: str, schema: T.StructType, rows: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, Column]]
) -> list[date]:
    """Merge ``rows`` into a table of one winner per key and return the days they touch."""
    days = lake.days_of(rows.select("DT_PARTITION"))
    if lake.exists(name):
        rows = rows.unionByName(lake.partitions(name, "DT_PARTITION", days))
    # Fields that order the winners come first; the struct repeats them under their own names.
    sorting = [(f"_{i}", column) for i, (_, column) in enumerate(order)]
    payload = [(c, F.col(c)) for c in schema.fieldNames() if c not in keys]
    best = latest_per_key(rows, keys, sorting, payload)
    best = best.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in schema.fieldNames()])
    lake.write_partitions(lake.stable(best), name, schema)
    return days


def _latest_call() -> list[tuple[str, Column]]:
    return [(c, F.col(c)) for c in ("requested_at", "response_id", "pos")]


def _live_prices(entries: DataFrame) -> DataFrame:
    live = entries.where("requested_day IS NULL AND timestamp IS NOT NULL AND rates.rate IS NOT NULL")
    return live.select(
        F.col("name").alias("coin_name"), "timestamp", F.col("rates.rate").alias("rate"), *_CALL, utc_day("timestamp").alias("DT_PARTITION")
    )


# Alerts.

#: A move by this share of the lowest or highest price of the last 24 hours raises an alert.
MOVE = 0.05


def price_alerts(prices: DataFrame, move: float = MOVE) -> DataFrame:
    """Moments at which a coin's price comes to lie ``move`` or more from its low or high of the last 24 hours.

    Takes one row per ``coin_name`` and ``timestamp`` with its ``rate``; returns
    the columns of :data:`ALERTS`.  While a move lasts, only its first price
    is reported.  Whether it is the first depends on prices up to 48 hours old, so
    each price is also handed on to the next two days, and every coin and day
    is a group of its own.
    """
    own = F.explode(F.array(*map(F.lit, range(3)))).alias("ahead")
    dealt = prices.select("coin_name", "timestamp", "rate", own).withColumn("day", F.date_add(utc_day("timestamp"), F.col("ahead")))
    in_day = Window.partitionBy("coin_name", "day").orderBy("micros")
    last_day = in_day.rangeBetween(-MICROS_PER_DAY, -1)
    seen = dealt.withColumn("micros", F.unix_micros("timestamp"))
    seen = seen.withColumns({"low": F.min("rate").over(last_day), "high": F.max("rate").over(last_day)})
    holds = {"rise": F.col("rate") >= (1 + move) * F.col("low"), "fall": F.col("rate") <= (1 - move) * F.col("high")}
    seen = seen.withColumns({name: F.coalesce(held, F.lit(False)) for name, held in holds.items()})
    seen = seen.withColumns({f"was_{name}": F.coalesce(F.lag(name).over(in_day), F.lit(False)) for name in holds})

    def alert(name: str, reference: str) -> Column:
        new = F.col(name) & ~F.col(f"was_{name}")
        return F.when(new, F.struct(F.lit(name).alias("direction"), F.col(reference).alias("reference_rate")))

    raised = F.explode(F.array_compact(F.array(alert("rise", "low"), alert("fall", "high")))).alias("alert")
    return seen.where("ahead = 0").select("coin_name", "timestamp", "rate", "day", raised).select(
        "coin_name", F.col("timestamp").alias("alert_at"), "alert.direction", "rate", "alert.reference_rate", F.col("day").alias("DT_PARTITION")
    )


def merge_alerts(lake: Lake, entries: DataFrame) -> None:
    """Add a batch of entries; alerts of its days and the days after are worked out again."""
    prices = _live_prices(entries).where("rate > 0")
    days = _keep(lake, "alert_prices", LIVE_PRICES, prices, ["coin_name", "timestamp"], _latest_call())
    changed = sorted({d + timedelta(days=k) for d in days for k in (0, 1)})
    needed = sorted({d - timedelta(days=k) for d in changed for k in (0, 1, 2)})
    alerts = price_alerts(lake.partitions("alert_prices", "DT_PARTITION", needed))
    lake.replace_days(alerts.where(F.col("DT_PARTITION").isin(changed)), "price_alerts", ALERTS, changed)


def alerts_stream(lake: Lake, source_folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Catch up the alerts with every entry file landed so far."""
    stream = file_stream(lake.spark, source_folder, RATE_ENTRIES, pattern, files_per_batch)
    run_available(stream, lambda batch, _id: merge_alerts(lake, batch), lake.path("_checkpoints/price_alerts"))
    lake.register("price_alerts", ALERTS)
    return lake.table("price_alerts").drop("DT_PARTITION")


def alerts_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts_stream(Lake.scratch(spark, "price-alerts"), source_dir, "rate_entries.parquet")


#: Reference SQL (DuckDB) of the final alerts over a ``rate_entries`` view.
ALERTS_SQL = """
WITH p AS (
  SELECT name AS coin_name, "timestamp" AS t, rates.rate AS rate FROM rate_entries
  WHERE requested_day IS NULL AND "timestamp" IS NOT NULL AND rates.rate > 0
  QUALIFY row_number() OVER (PARTITION BY name, "timestamp" ORDER BY requested_at DESC, response_id DESC, pos DESC) = 1),
s AS (
  SELECT *, min(rate) OVER w AS low, max(rate) OVER w AS high FROM p
  WINDOW w AS (PARTITION BY coin_name ORDER BY t RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
h AS (SELECT *, coalesce(rate >= 1.05e0 * low, false) AS rise, coalesce(rate <= 0.95e0 * high, false) AS fall FROM s),
e AS (SELECT *, lag(rise, 1, false) OVER w AS was_rise, lag(fall, 1, false) OVER w AS was_fall FROM h
      WINDOW w AS (PARTITION BY coin_name ORDER BY t))
SELECT coin_name, t AS alert_at, 'rise' AS direction, rate, low AS reference_rate FROM e WHERE rise AND NOT was_rise
UNION ALL SELECT coin_name, t, 'fall', rate, high FROM e WHERE fall AND NOT was_fall"""


# Confirmation by the close.

#: Days after a live price's own day within which its close must be requested.
CLOSE_WITHIN = 8


def merge_matches(lake: Lake, entries: DataFrame) -> None:
    """Add a batch of entries; match the days it touches and those whose closes are now overdue."""
    usable = entries.where("timestamp IS NOT NULL AND rates.rate IS NOT NULL")
    days = _keep(lake, "polled_prices", LIVE_PRICES, _live_prices(usable), ["coin_name", "timestamp"], _latest_call())
    in_time = F.col("requested_at") < utc_midnight(F.date_add("requested_day", CLOSE_WITHIN))
    closes = usable.where(F.col("requested_day").isNotNull() & in_time).select(
        F.col("name").alias("coin_name"), F.col("rates.rate").alias("rate"), *_CALL, F.col("requested_day").alias("DT_PARTITION")
    )
    # The first call counts, and of its entries the last.
    first = [("asked", -F.unix_micros("requested_at")), ("response", -F.col("response_id")), ("place", F.col("pos"))]
    days += _keep(lake, "closes", CLOSES, closes, ["coin_name", "DT_PARTITION"], first)

    before = lake.table("seen").first() if lake.exists("seen") else None
    latest = entries.agg(F.max("requested_at").alias("until"))
    until = F.greatest("until", F.lit(before.until if before else None).cast("timestamp"))
    seen = lake.stable(latest.select(until.alias("until")))
    last = seen.select(utc_day("until")).first()[0]
    if last is None:
        return
    due = last - timedelta(days=CLOSE_WITHIN)
    was_due = before and before.until and lake.table("seen").select(utc_day("until")).first()[0] - timedelta(days=CLOSE_WITHIN)
    days = set(days) | {d for d in lake.stored_days("polled_prices") if d <= due and not (was_due and d <= was_due)}
    polled, closed = (lake.partitions(name, "DT_PARTITION", sorted(days)) for name in ("polled_prices", "closes"))
    closed = closed.select("coin_name", "DT_PARTITION", F.col("rate").alias("close_rate"), F.col("requested_at").alias("closed_at"))
    found = polled.join(closed, ["coin_name", "DT_PARTITION"], "left").where(F.col("closed_at").isNotNull() | (F.col("DT_PARTITION") <= F.lit(due)))
    found = found.withColumnsRenamed({"timestamp": "polled_at", "rate": "live_rate"})
    lake.replace_days(found, "close_matches", MATCHES, sorted(days))
    lake.write_table(seen, "seen", SEEN)  # last, so that a batch run again finds the same days overdue


def matches_stream(lake: Lake, source_folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Catch up the matches of live prices and closes with every entry file landed so far."""
    stream = file_stream(lake.spark, source_folder, RATE_ENTRIES, pattern, files_per_batch)
    run_available(stream, lambda batch, _id: merge_matches(lake, batch), lake.path("_checkpoints/close_matches"))
    lake.register("close_matches", MATCHES)
    return lake.table("close_matches").drop("DT_PARTITION")


def matches_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches_stream(Lake.scratch(spark, "close-matches"), source_dir, "rate_entries.parquet")


#: Reference SQL (DuckDB) of the final matches over a ``rate_entries`` view.
MATCHES_SQL = """
WITH e AS (SELECT name AS coin_name, "timestamp" AS t, requested_day, requested_at, response_id, pos, rates.rate AS rate
           FROM rate_entries WHERE "timestamp" IS NOT NULL AND rates.rate IS NOT NULL),
p AS (SELECT *, CAST(timezone('UTC', t) AS DATE) AS day FROM e WHERE requested_day IS NULL
      QUALIFY row_number() OVER (PARTITION BY coin_name, t ORDER BY requested_at DESC, response_id DESC, pos DESC) = 1),
c AS (SELECT * FROM e WHERE timezone('UTC', requested_at) < requested_day + INTERVAL 8 DAY
      QUALIFY row_number() OVER (PARTITION BY coin_name, requested_day ORDER BY requested_at, response_id, pos DESC) = 1)
SELECT p.coin_name, p.t AS polled_at, p.rate AS live_rate, c.rate AS close_rate, c.requested_at AS closed_at
FROM p LEFT JOIN c ON c.coin_name = p.coin_name AND c.requested_day = p.day
WHERE c.coin_name IS NOT NULL
   OR p.day + INTERVAL 8 DAY <= (SELECT timezone('UTC', max(requested_at)) FROM rate_entries)"""
