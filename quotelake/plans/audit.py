"""Audits of the landed entries: lateness, revisions, duplicates, key hygiene,
quote quality and the live endpoint's staleness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import safe_ratio, seconds_between, utc_day, utc_hour, utc_midnight
from quotelake.operators.winners import latest_per_key
from quotelake.plans.refine import ENTRY_ORDER, daily_keys, daily_rates, with_refined
from quotelake.schemas import QUOTE_FIELDS, REFINED_MEASURES, WATCHLIST
from quotelake.sources.tables import rate_entries

STALE_SECONDS = 120.0

#: Leading/trailing Unicode white space (the White_Space property).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def late_entries(entries: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Historical responses per requested day, and how many came two or more days late."""
    hist = entries.where(F.col("requested_day").isNotNull())
    per_response = hist.groupBy("requested_day", "response_id").agg(F.max("requested_at").alias("requested_at"))
    late = F.col("requested_at") >= utc_midnight(F.date_add("requested_day", late_after_days))
    return per_response.groupBy("requested_day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(late, F.lit(1))).alias("late_responses"),
        F.max("requested_at").alias("latest_requested_at"),
    )


def _one_entry_per_response(entries: DataFrame) -> DataFrame:
    """The highest-position entry of each (response, name): the one later steps keep."""
    best = latest_per_key(
        entries,
        keys=["response_id", "name"],
        order=[("pos", F.col("pos"))],
        payload=[(c, F.col(c)) for c in ("timestamp", "requested_day", "requested_at", "rates")],
    )
    return best.select("response_id", "name", *[F.col(f"_w.{c}").alias(c) for c in
                                                 ("pos", "timestamp", "requested_day", "requested_at", "rates")])


def revised_closes(entries: DataFrame) -> DataFrame:
    """Historical closes answered by several responses, first and final rate compared."""
    hist = entries.where(F.col("requested_day").isNotNull() & F.col("timestamp").isNotNull())
    kept = _one_entry_per_response(hist)
    order = [("requested_at", F.col("requested_at")), ("response_id", F.col("response_id"))]
    payload = [("rate", F.col("rates.rate"))]
    fields = [e.alias(n) for n, e in order + payload]
    agg = kept.groupBy("name", "requested_day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min(F.struct(*fields)).alias("_first"),
        F.max(F.struct(*fields)).alias("_final"),
    )
    agg = agg.where(F.col("responses") > F.lit(1))
    return agg.select(
        "name",
        "requested_day",
        "responses",
        F.col("_first.rate").alias("first_rate"),
        F.col("_final.rate").alias("final_rate"),
        (~F.col("_first.rate").eqNullSafe(F.col("_final.rate"))).alias("rate_revised"),
    )


def duplicate_entries(entries: DataFrame) -> DataFrame:
    """Responses naming one coin more than once, and whether those entries disagree."""
    value = F.struct(*[F.col(f"rates.{f}").alias(f) for f in QUOTE_FIELDS])
    agg = entries.groupBy("response_id", "name").agg(
        F.count_distinct("pos").alias("entries"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
        F.max("pos").alias("kept_pos"),
    )
    return agg.where(F.col("entries") > F.lit(1)).select(
        "response_id", "name", "entries", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("values_differ"), "kept_pos"
    )


def normalized_name(c="name"):
    """Key with surrounding Unicode white space removed, upper-cased with full case mapping."""
    return F.upper(F.regexp_replace(F.col(c), _EDGE_SPACE, ""))


def case_collisions(entries: DataFrame) -> DataFrame:
    """Distinct keys that differ only in letter case or surrounding white space."""
    per_name = entries.groupBy("name").agg(F.count_distinct("response_id", "pos").alias("entries"))
    per_name = per_name.withColumn("normalized_name", normalized_name())
    groups = per_name.groupBy("normalized_name").agg(F.count(F.lit(1)).alias("_names"))
    groups = groups.where(F.col("_names") >= F.lit(2)).select("normalized_name")
    return per_name.join(groups, "normalized_name", "left_semi").select("normalized_name", "name", "entries")


#: Quote quality rules; a comparison with a NULL operand breaks no rule.
def _quality_rules():
    rate, high, low = F.col("exchange_rate"), F.col("highest_rate"), F.col("lowest_rate")
    cap, sup = F.col("market_cap"), F.col("supply_ammount")
    measures = ["exchange_rate", "highest_rate", "lowest_rate", "volume_exchanged", "market_cap", "supply_ammount"]
    negative = F.lit(False)
    for m in measures:
        negative = negative | F.coalesce(F.col(m) < F.lit(0.0), F.lit(False))
    return [
        ("null_rate", rate.isNull()),
        ("zero_rate", rate == F.lit(0.0)),
        ("negative_value", negative),
        ("high_below_low", high < low),
        ("rate_outside_range", (high >= low) & ((rate < low) | (rate > high))),
        ("null_cap", cap.isNull()),
        ("cap_mismatch", (cap != F.lit(0.0)) & (F.abs(cap - rate * sup) > F.lit(0.001) * F.abs(cap))),
    ]


def quality_checks(df: DataFrame) -> DataFrame:
    """One row per (coin, day, broken rule), in a single pass over the refined rows."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _quality_rules()]
    broken = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return df.select("coin_name", "date", F.explode(broken).alias("rule"))


def _live_responses(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("requested_day").isNull() & F.col("timestamp").isNotNull())


def poll_staleness(entries: DataFrame, stale_seconds: float = STALE_SECONDS) -> DataFrame:
    """Per UTC hour of polling: polls, stale polls and the worst delay."""
    per_poll = _live_responses(entries).groupBy("response_id").agg(
        F.max("timestamp").alias("timestamp"), F.max("requested_at").alias("requested_at")
    )
    lag = seconds_between("requested_at", "timestamp")
    rows = per_poll.select(utc_hour("requested_at").alias("hour_start"), lag.alias("lag_seconds"))
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("lag_seconds") > F.lit(stale_seconds), F.lit(1))).alias("stale_polls"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


def last_live_rates(entries: DataFrame) -> DataFrame:
    """Each coin's last live rate per UTC day (winner order as in refinement)."""
    best = latest_per_key(
        _live_responses(entries),
        keys=[F.col("name").alias("coin_name"), utc_day("timestamp").alias("date")],
        order=[(c, F.col(c)) for c in ENTRY_ORDER],
        payload=[("rate", F.col("rates.rate"))],
    )
    return best.select("coin_name", "date", F.col("_w.rate").alias("last_live_rate"))


def live_vs_close(refined: DataFrame, entries: DataFrame) -> DataFrame:
    """The day's refined close next to the coin's last live price of that day.

    Both sides hold one row per (coin, day), so the join is one-to-one.
    """
    closes = refined.select("coin_name", "date", F.col("exchange_rate").alias("close"))
    joined = closes.join(last_live_rates(entries), ["coin_name", "date"])
    gap = F.col("last_live_rate") - F.col("close")
    return joined.select("coin_name", "date", "close", "last_live_rate", gap.alias("gap"),
                         safe_ratio(gap, "close").alias("gap_pct"))


def close_sources(entries: DataFrame) -> DataFrame:
    """Per UTC day: refined rows decided by a historical close versus by a live poll.

    Live polls and historical closes compete alike for a day's row; this shows
    how often an intraday poll, not the day's close, became the refined quote.
    """
    best = latest_per_key(
        entries.where(F.col("timestamp").isNotNull()),
        keys=[F.col("name"), utc_day("timestamp").alias("date")],
        order=[(c, F.col(c)) for c in ENTRY_ORDER],
        payload=[("requested_day", F.col("requested_day"))],
    )
    hist = F.col("_w.requested_day").isNotNull()
    return best.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(hist, F.lit(1))).alias("from_historical"),
        F.count(F.when(~hist, F.lit(1))).alias("from_live"),
    )


def payload_day_shifts(entries: DataFrame) -> DataFrame:
    """Historical responses whose payload falls on another UTC day than the day requested.

    Such responses count for their payload day, so the requested day may lack
    its close; one row per (requested day, payload day) pair that differ.
    """
    hist = entries.where(F.col("requested_day").isNotNull() & F.col("timestamp").isNotNull())
    per_response = hist.groupBy("response_id").agg(
        F.max("requested_day").alias("requested_day"), F.max(utc_day("timestamp")).alias("payload_day")
    )
    shifted = per_response.where(F.col("payload_day") != F.col("requested_day"))
    return shifted.groupBy("requested_day", "payload_day").agg(F.count(F.lit(1)).alias("responses"))


def watchlist_gaps(keys: DataFrame, coins: list[str] | None = None) -> DataFrame:
    """Watched coins without a refined row on a day on which other coins have one.

    The watched-coin returns skip such days silently (a return spans the gap),
    so these are the days to backfill first.  Each quoted day is paired with
    the short literal watchlist by exploding it, then refined keys are removed
    with an anti join.
    """
    watched = F.array(*[F.lit(c) for c in (coins or WATCHLIST)])
    days = keys.select("date").distinct()
    expected = days.select("date", F.explode(watched).alias("coin_name"))
    return expected.join(keys.select("date", "coin_name"), ["date", "coin_name"], "left_anti")


STALE_DAYS = 7


def stale_coins(keys: DataFrame, stale_days: int = STALE_DAYS) -> DataFrame:
    """Coins whose last refined day lies ``stale_days`` or more before the table's last day.

    A dead feed or a delisting shows up here before it silently shortens the
    analyses.  The table's last day is one value, read first and used as a
    literal.
    """
    last_day = keys.agg(F.max("date")).first()[0]
    per_coin = keys.groupBy("coin_name").agg(F.max("date").alias("last_date"))
    if last_day is None:
        return per_coin.withColumn("days_silent", F.lit(None).cast("int"))
    silent = F.datediff(F.lit(last_day), F.col("last_date"))
    return per_coin.withColumn("days_silent", silent).where(F.col("days_silent") >= F.lit(stale_days))


# Reports over the landed entries of a lake folder.


def stale_coins_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return stale_coins(daily_keys(rate_entries(spark, source_dir)))


def watchlist_gaps_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return watchlist_gaps(daily_keys(rate_entries(spark, source_dir)))


def close_sources_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return close_sources(rate_entries(spark, source_dir))


def payload_day_shifts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload_day_shifts(rate_entries(spark, source_dir))



def late_entries_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_entries(rate_entries(spark, source_dir))


def revised_closes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return revised_closes(rate_entries(spark, source_dir))


def duplicate_entries_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_entries(rate_entries(spark, source_dir))


def case_collisions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_collisions(rate_entries(spark, source_dir))


def quality_checks_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_checks(daily_rates(spark, source_dir, columns=[m for m, _ in REFINED_MEASURES]))


def poll_staleness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return poll_staleness(rate_entries(spark, source_dir))


def live_vs_close_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return live_vs_close(daily_rates(spark, source_dir, columns=["exchange_rate"]), rate_entries(spark, source_dir))


# Reference SQL (DuckDB) over the ``rate_entries`` view.

LATE_ENTRIES_SQL = """
SELECT requested_day, count(*) AS responses,
       count(*) FILTER (WHERE requested_at >= timezone('UTC', CAST(requested_day + 2 AS TIMESTAMP))) AS late_responses,
       timezone('UTC', max(requested_at)) AS latest_requested_at
FROM (SELECT DISTINCT response_id, requested_day, requested_at FROM rate_entries WHERE requested_day IS NOT NULL)
GROUP BY requested_day"""

REVISED_CLOSES_SQL = """
WITH k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id, name ORDER BY pos DESC) AS rn
                 FROM rate_entries WHERE requested_day IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1)
SELECT name, requested_day, count(*) AS responses,
       arg_min_null(rates.rate, (requested_at, response_id)) AS first_rate,
       arg_max_null(rates.rate, (requested_at, response_id)) AS final_rate,
       NOT (arg_min_null(rates.rate, (requested_at, response_id)) IS NOT DISTINCT FROM
            arg_max_null(rates.rate, (requested_at, response_id))) AS rate_revised
FROM k GROUP BY name, requested_day HAVING count(*) > 1"""

DUPLICATE_ENTRIES_SQL = """
SELECT response_id, name, count(DISTINCT pos) AS entries,
       count(DISTINCT (rates.rate, rates.high, rates.low, rates.vol, rates.cap, rates.sup,
                       rates.change, rates.change_pct)) > 1 AS values_differ,
       max(pos) AS kept_pos
FROM (SELECT DISTINCT * FROM rate_entries)
GROUP BY response_id, name HAVING count(DISTINCT pos) > 1"""

QUALITY_CHECKS_SQL = with_refined("""
SELECT coin_name, date, rule FROM (
  SELECT coin_name, date, 'null_rate' AS rule FROM d WHERE exchange_rate IS NULL
  UNION ALL SELECT coin_name, date, 'zero_rate' FROM d WHERE exchange_rate = 0
  UNION ALL SELECT coin_name, date, 'negative_value' FROM d WHERE exchange_rate < 0 OR highest_rate < 0
      OR lowest_rate < 0 OR volume_exchanged < 0 OR market_cap < 0 OR supply_ammount < 0
  UNION ALL SELECT coin_name, date, 'high_below_low' FROM d WHERE highest_rate < lowest_rate
  UNION ALL SELECT coin_name, date, 'rate_outside_range' FROM d
      WHERE highest_rate >= lowest_rate AND (exchange_rate < lowest_rate OR exchange_rate > highest_rate)
  UNION ALL SELECT coin_name, date, 'null_cap' FROM d WHERE market_cap IS NULL
  UNION ALL SELECT coin_name, date, 'cap_mismatch' FROM d WHERE market_cap <> 0
      AND abs(market_cap - exchange_rate * supply_ammount) > 0.001 * abs(market_cap))""")

POLL_STALENESS_SQL = """
SELECT hour_start, count(*) AS polls, count(*) FILTER (WHERE lag_seconds > 120) AS stale_polls,
       max(lag_seconds) AS max_lag_seconds
FROM (SELECT DISTINCT response_id, date_trunc('hour', timezone('UTC', requested_at)) AS hour_start,
             (epoch_us(requested_at) - epoch_us("timestamp")) / 1e6 AS lag_seconds
      FROM rate_entries WHERE requested_day IS NULL AND "timestamp" IS NOT NULL)
GROUP BY hour_start"""

LIVE_VS_CLOSE_SQL = with_refined("""
, live AS (
  SELECT name AS coin_name, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         arg_max_null(rates.rate, ("timestamp", requested_at, response_id, pos)) AS last_live_rate
  FROM rate_entries WHERE requested_day IS NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT d.coin_name, d.date, d.exchange_rate AS close, l.last_live_rate,
       l.last_live_rate - d.exchange_rate AS gap,
       (l.last_live_rate - d.exchange_rate) / nullif(d.exchange_rate, 0e0) AS gap_pct
FROM d JOIN live l ON l.coin_name = d.coin_name AND l.date = d.date""")

CLOSE_SOURCES_SQL = """
SELECT date, count(*) AS rows, count(*) FILTER (WHERE requested_day IS NOT NULL) AS from_historical,
       count(*) FILTER (WHERE requested_day IS NULL) AS from_live
FROM (SELECT name, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
             arg_max_null(requested_day, ("timestamp", requested_at, response_id, pos)) AS requested_day
      FROM rate_entries WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
GROUP BY date"""

PAYLOAD_DAY_SHIFTS_SQL = """
SELECT requested_day, payload_day, count(*) AS responses
FROM (SELECT response_id, max(requested_day) AS requested_day,
             max(CAST(timezone('UTC', "timestamp") AS DATE)) AS payload_day
      FROM rate_entries WHERE requested_day IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY response_id)
WHERE payload_day <> requested_day
GROUP BY requested_day, payload_day"""

WATCHLIST_GAPS_SQL = with_refined("""
SELECT days.date, w.coin_name
FROM (SELECT DISTINCT date FROM d) days
CROSS JOIN (VALUES """ + ", ".join(f"('{c}')" for c in WATCHLIST) + """) AS w(coin_name)
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.date = days.date AND d.coin_name = w.coin_name)""")

STALE_COINS_SQL = with_refined(f"""
SELECT coin_name, max(date) AS last_date, CAST((SELECT max(date) FROM d) - max(date) AS INTEGER) AS days_silent
FROM d GROUP BY coin_name
HAVING (SELECT max(date) FROM d) - max(date) >= {STALE_DAYS}""")


# Outages of the live feed.

#: Polls further apart than this have an outage between them.
LONGEST_PAUSE = "1 hour"


def feed_outages(entries: DataFrame, pause: str = LONGEST_PAUSE) -> DataFrame:
    """Runs of live polls (``up``) and the outages between them (``down``), in turn.

    Returns ``state``, ``started_at``, ``ended_at`` and ``polls``, the number of
    responses in a run.  Only one row per response is compared, so the work
    after the first step grows with the number of calls, not of coins.
    """
    calls = entries.where("requested_day IS NULL").select("requested_at", "response_id").distinct()
    runs = calls.groupBy(F.session_window("requested_at", pause)).agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"), F.count_distinct("response_id").alias("polls")
    )
    after = F.lead("started_at").over(Window.orderBy("started_at"))  # one row per run
    run = F.struct(F.lit("up").alias("state"), "started_at", "ended_at", "polls")
    outage = F.struct(F.lit("down").alias("state"), F.col("ended_at").alias("started_at"), F.col("after").alias("ended_at"), F.lit(0).cast("long").alias("polls"))
    rows = runs.withColumn("after", after).select(F.explode(F.array(run, outage)).alias("row"))
    return rows.select("row.*").where("ended_at IS NOT NULL")


def feed_outages_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_outages(rate_entries(spark, source_dir))


FEED_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT requested_at AS t FROM rate_entries WHERE requested_day IS NULL),
g AS (SELECT t, lag(t) OVER (ORDER BY t) AS before FROM t),
r AS (SELECT t, count(*) FILTER (before IS NULL OR t - before > INTERVAL 1 HOUR) OVER (ORDER BY t) AS run FROM g)
SELECT 'up' AS state, min(t) AS started_at, max(t) AS ended_at, count(DISTINCT response_id) AS polls
FROM r JOIN rate_entries e ON e.requested_at = r.t AND e.requested_day IS NULL GROUP BY run
UNION ALL SELECT 'down', before, t, 0 FROM g WHERE t - before > INTERVAL 1 HOUR"""
