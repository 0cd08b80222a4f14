"""What changed in the refined table, when it was known, and what it rests on."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, relative_change, utc_day
from quotelake.lake import Lake
from quotelake.operators.winners import latest_per_key
from quotelake.plans.eda import ALL_RETURNS_SQL, daily_returns
from quotelake.plans.ingest import ingest_rates
from quotelake.plans.refine import ENTRY_ORDER, REFINED_TABLE, entry_order, refine_entries, refine_into
from quotelake.schemas import REFINED, REFINED_COLUMNS
from quotelake.sources.tables import rate_entries, rate_responses

# Changes after a load.


def refine_arrivals(lake: Lake, stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Refine every payload day that ``arrived`` entries touch, from all ``stored`` ones.

    Returns the refined rows that are new or differ from the ones before:
    ``coin_name``, ``date``, ``change`` (``inserted`` or ``updated``),
    ``old_rate`` and ``new_rate``.
    """
    days = lake.days_of(arrived.where("timestamp IS NOT NULL").select(utc_day("timestamp")))
    touched = stored.where(utc_day("timestamp").isin(days))
    row = F.struct(*[c for c in REFINED_COLUMNS if c not in ("coin_name", "date")])
    before = lake.stable(lake.partitions(REFINED_TABLE, "DT_PARTITION", days).select("coin_name", "date", row.alias("old")))
    lake.replace_days(refine_entries(touched), REFINED_TABLE, REFINED, days, sort_by=("coin_name",))
    after = lake.partitions(REFINED_TABLE, "DT_PARTITION", days).select("coin_name", "date", row.alias("new"))
    both = after.join(before, ["coin_name", "date"], "left").where(~F.col("new").eqNullSafe(F.col("old")))
    return both.select(
        "coin_name",
        "date",
        F.when(F.col("old").isNull(), "inserted").otherwise("updated").alias("change"),
        F.col("old.exchange_rate").alias("old_rate"),
        F.col("new.exchange_rate").alias("new_rate"),
    )


#: The load that the job below shows: entries requested from this instant on.
ARRIVAL = datetime(2023, 2, 1, tzinfo=timezone.utc)


def refine_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows changed by February's calls in a table refined from all earlier ones."""
    entries, lake = rate_entries(spark, source_dir), Lake.scratch(spark, "arrivals")
    refine_into(lake, entries.where(F.col("requested_at") < F.lit(ARRIVAL)))
    return refine_arrivals(lake, entries, entries.where(F.col("requested_at") >= F.lit(ARRIVAL)))


REFINE_ARRIVALS_SQL = """
WITH e AS (SELECT DISTINCT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM rate_entries WHERE "timestamp" IS NOT NULL),
n AS (SELECT name, date, arg_max(e, ("timestamp", requested_at, response_id, pos)) AS r FROM e GROUP BY 1, 2),
o AS (SELECT name, date, arg_max(e, ("timestamp", requested_at, response_id, pos)) AS r FROM e
      WHERE requested_at < TIMESTAMPTZ '2023-02-01 00:00:00+00' GROUP BY 1, 2)
SELECT n.name AS coin_name, n.date, CASE WHEN o.name IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       o.r.rates.rate AS old_rate, n.r.rates.rate AS new_rate
FROM n LEFT JOIN o ON o.name = n.name AND o.date = n.date
WHERE o.name IS NULL OR (n.r."timestamp", n.r.target, n.r.rates.rate, n.r.rates.high, n.r.rates.low, n.r.rates.vol,
                         n.r.rates.cap, n.r.rates.sup)
      IS DISTINCT FROM (o.r."timestamp", o.r.target, o.r.rates.rate, o.r.rates.high, o.r.rates.low, o.r.rates.vol,
                        o.r.rates.cap, o.r.rates.sup)"""


# What was known when.


def version_history(entries: DataFrame) -> DataFrame:
    """Every state a coin's day ever had, with the instants between which it was the known one.

    An entry takes over when it is requested, if it then beats all entries
    requested before it by the refinement order.
    """
    order = F.struct(*ENTRY_ORDER)
    kept = latest_per_key(
        entries.where("timestamp IS NOT NULL").withColumn("date", utc_day("timestamp")),
        keys=[F.col("name").alias("coin_name"), "date", "requested_at"],
        order=[(c, F.col(c)) for c in ENTRY_ORDER if c != "requested_at"],
        payload=[("exchange_rate", F.col("rates.rate")), ("market_cap", F.col("rates.cap"))],
    ).select("coin_name", "date", "requested_at", "_w.*")
    asked = Window.partitionBy("coin_name", "date").orderBy("requested_at")
    best = F.max(order).over(asked.rowsBetween(Window.unboundedPreceding, -1))
    taken = kept.withColumn("_best", best).where(F.col("_best").isNull() | (order > F.col("_best")))
    return taken.select(
        "coin_name",
        "date",
        F.col("requested_at").alias("known_from"),
        F.lead("requested_at").over(asked).alias("known_until"),
        "response_id",
        "exchange_rate",
        "market_cap",
    )


def version_history_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return version_history(rate_entries(spark, source_dir))


VERSION_HISTORY_SQL = """
WITH e AS (SELECT name AS coin_name, CAST(timezone('UTC', "timestamp") AS DATE) AS date, requested_at, response_id,
                  ("timestamp", requested_at, response_id, pos) AS o, rates.rate AS exchange_rate, rates.cap AS market_cap
           FROM (SELECT DISTINCT * FROM rate_entries) WHERE "timestamp" IS NOT NULL),
k AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.coin_name = e.coin_name AND b.date = e.date
                                        AND b.requested_at <= e.requested_at AND b.o > e.o))
SELECT coin_name, date, requested_at AS known_from,
       lead(requested_at) OVER (PARTITION BY coin_name, date ORDER BY requested_at) AS known_until,
       response_id, exchange_rate, market_cap FROM k"""


#: Reports are read at this many hours UTC of the next morning.
REPORT_HOUR = 6


def returns_as_reported(entries: DataFrame, hour: int = REPORT_HOUR) -> DataFrame:
    """Each coin's daily return as the next morning's report had it, beside the one known today.

    A report knows the entries requested until its own hour, so a day corrected
    or backfilled later counts as it was then.  Every entry is put down to the first
    report that could know it.  A report's rows then follow from equality joins
    on coin and day and the few changes that each day has, without comparing
    instants between rows.

    Returns ``coin_name``, ``date``, ``known_rate``, ``known_perc_diff`` and ``final_perc_diff``.
    """
    late = F.unix_micros("requested_at") - F.lit(hour * MICROS_PER_HOUR)
    report = F.date_from_unix_date((F.ceil(late / F.lit(MICROS_PER_DAY)) - 1).cast("int"))
    changes = latest_per_key(
        entries.where("timestamp IS NOT NULL"),
        keys=[F.col("name").alias("coin_name"), utc_day("timestamp").alias("date"), report.alias("report")],
        order=entry_order(),
        payload=[("exchange_rate", F.col("rates.rate"))],
    )
    own = changes.where(F.col("report") <= F.col("date")).groupBy("coin_name", "date").agg(F.max("_w").alias("known"))
    # A day can be the previous one of later days' reports, from its first report on.
    usable = F.greatest(F.min("report"), F.date_add("date", 1)).alias("report")
    earlier = changes.groupBy("coin_name", "date").agg(usable)
    asked = own.select("coin_name", F.col("date").alias("report"), "known")
    so_far = Window.partitionBy("coin_name").orderBy("report").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = earlier.unionByName(asked, allowMissingColumns=True).withColumn("previous", F.max("date").over(so_far))
    asked = asked.where("known IS NOT NULL").select("coin_name", "known", "previous", F.col("report").alias("of"))
    before = asked.join(changes.withColumnRenamed("date", "previous"), ["coin_name", "previous"]).where(F.col("report") <= F.col("of"))
    before = before.groupBy("coin_name", "of").agg(F.max("_w").alias("open"))
    known = asked.select("coin_name", "of", "known").join(before, ["coin_name", "of"], "left").select(
        "coin_name",
        F.col("of").alias("date"),
        F.col("known.exchange_rate").alias("known_rate"),
        relative_change("known.exchange_rate", "open.exchange_rate").alias("known_perc_diff"),
    )
    final = daily_returns(refine_entries(entries, ["exchange_rate"])).withColumnRenamed("perc_diff", "final_perc_diff")
    return known.join(final, ["coin_name", "date"]).select("coin_name", "date", "known_rate", "known_perc_diff", "final_perc_diff")


def returns_as_reported_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns_as_reported(rate_entries(spark, source_dir))


#: Reference SQL (DuckDB): refine anew for every report.
RETURNS_AS_REPORTED_SQL = f"""
WITH e AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM rate_entries WHERE "timestamp" IS NOT NULL),
k AS (
  SELECT r.report, e.name AS coin_name, e.date, e.rates.rate AS rate
  FROM (SELECT DISTINCT date AS report FROM e) r JOIN e ON timezone('UTC', e.requested_at) <= r.report + INTERVAL {24 + REPORT_HOUR} HOUR
  QUALIFY row_number() OVER (PARTITION BY r.report, e.name, e.date
                             ORDER BY e."timestamp" DESC, e.requested_at DESC, e.response_id DESC, e.pos DESC) = 1),
o AS (SELECT *, lag(rate) OVER (PARTITION BY report, coin_name ORDER BY date) AS open FROM k)
SELECT o.coin_name, o.date, rate AS known_rate, (rate - open) / nullif(open, 0) AS known_perc_diff, f.perc_diff AS final_perc_diff
FROM o JOIN ({ALL_RETURNS_SQL}) f ON f.coin_name = o.coin_name AND f.date = o.date WHERE o.report = o.date"""


# From call to refined row.


def response_lineage(lake: Lake, responses: DataFrame) -> DataFrame:
    """Ingest responses and trace each: rejected, replaced or landed, and the rows that rest on it.

    ``responses`` may call the API whenever it is read, so it is read once.
    """
    responses = lake.stable(responses)
    raw = ingest_rates(lake, responses)
    winner = F.max(F.struct("timestamp", "requested_at", "response_id")).alias("w")
    refined = raw.groupBy("name", "DT_PARTITION").agg(winner).groupBy("w.response_id").agg(F.count("*").alias("refined_rows"))
    rows = raw.groupBy("response_id").agg(F.count("*").alias("raw_rows"))
    landed = lake.table("landing_rates").select("response_id", "payload_day", F.lit(True).alias("_landed"))
    calls = responses.select("response_id").distinct().join(lake.table("quarantine_rates"), "response_id", "left")
    for more in (landed, rows, refined):
        calls = calls.join(more, "response_id", "left")
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("_landed"), "landed").otherwise("replaced")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return calls.select("response_id", outcome.alias("outcome"), "reason", "payload_day", count("raw_rows"), count("refined_rows"))


def response_lineage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return response_lineage(Lake.scratch(spark, "lineage"), rate_responses(spark, source_dir))
