"""Landed rate entries to the refined daily table.

The refined table holds one flat row per coin and UTC day.  The day's winner
is the entry with the latest payload timestamp, then the latest request, then
the largest response id, then (inside one response) the highest position, so
a repeated key keeps its last occurrence.  Identical repeated rows tie on the
whole tuple and collapse into one.

All entries of one response share the payload's timestamp and request time,
so one aggregate keyed by (coin, day) applies both the in-response rule and
the day rule.  It is a partial aggregate: map tasks pre-combine the many live
polls of a hot coin before anything is shuffled.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import utc_day
from quotelake.operators.winners import latest_per_key
from quotelake.schemas import REFINED_COLUMNS, REFINED_MEASURES
from quotelake.sources.tables import rate_entries

#: Winner order of entries competing for one (coin, day).
ENTRY_ORDER = ("timestamp", "requested_at", "response_id", "pos")


def entry_order():
    return [(name, F.col(name)) for name in ENTRY_ORDER]


KEY_COLUMNS = ("coin_name", "date", "DT_PARTITION")


def refine_entries(entries: DataFrame, columns=None) -> DataFrame:
    """The refined daily rows of landed entries (columns of :data:`REFINED_COLUMNS`).

    ``columns`` narrows the output to the keys plus the named columns.  Only
    those measures ride in the winner struct, so the Parquet scan reads just
    those fields of ``rates``: Catalyst cannot prune fields from inside the
    aggregate by itself.
    """
    wanted = set(REFINED_COLUMNS if columns is None else columns) | set(KEY_COLUMNS)
    out = [c for c in REFINED_COLUMNS if c in wanted]
    payload = [("target", F.col("target"))] if "currency" in wanted else []
    payload += [(name, F.col(f"rates.{field}")) for name, field in REFINED_MEASURES if name in wanted]
    valid = entries.where(F.col("timestamp").isNotNull())
    best = latest_per_key(
        valid,
        keys=[F.col("name").alias("coin_name"), utc_day("timestamp").alias("date")],
        order=entry_order(),
        payload=payload,
    )
    exprs = {
        "coin_name": F.col("coin_name"),
        "timestamp_data_collected": F.col("_w.timestamp").alias("timestamp_data_collected"),
        "currency": F.col("_w.target").alias("currency"),
        "date": F.col("date"),
        "DT_PARTITION": F.col("date").alias("DT_PARTITION"),
    }
    exprs.update({name: F.col(f"_w.{name}").alias(name) for name, _ in REFINED_MEASURES})
    return best.select(*[exprs[c] for c in out])


def daily_keys(entries: DataFrame) -> DataFrame:
    """The (coin_name, date) keys of the refined rows, without choosing winners.

    A refined row exists for every coin and UTC day with at least one entry
    carrying a timestamp, so reports that only need which coins were quoted on
    which days read two columns and run a narrow hash aggregate instead of the
    full refinement.
    """
    valid = entries.where(F.col("timestamp").isNotNull())
    return valid.select(F.col("name").alias("coin_name"), utc_day("timestamp").alias("date")).distinct()


def daily_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_keys(rate_entries(spark, source_dir))


def entries_between(entries: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Entries whose payload instant falls on a UTC day in ``[start, end]``.

    The bounds are instants, so Parquet row-group statistics on ``timestamp``
    skip the rest of the table.
    """
    ts = F.col("timestamp")
    if start is not None:
        ts_start = datetime.combine(start, time(), tzinfo=timezone.utc)
        entries = entries.where(ts >= F.lit(ts_start))
    if end is not None:
        ts_end = datetime.combine(end + timedelta(days=1), time(), tzinfo=timezone.utc)
        entries = entries.where(ts < F.lit(ts_end))
    return entries


def daily_rates(spark: SparkSession, source_dir: str, start: date | None = None, end: date | None = None,
                columns=None) -> DataFrame:
    """Refined daily rows computed from ``rate_entries`` of a lake folder.

    With ``start``/``end`` only those UTC days are refined; a day's rows are the
    same as in the full refinement because a (coin, day) group only ever holds
    entries of that day.  ``columns`` keeps only the keys and those columns.
    """
    entries = entries_between(rate_entries(spark, source_dir), start, end)
    return refine_entries(entries, columns)


#: Reference SQL (DuckDB) for the refined daily rows over a ``rate_entries``
#: view: a ranked window instead of the aggregate, as an independent check.
def refined_rows_sql(condition: str = "TRUE") -> str:
    """The refined rows of the ``rate_entries`` entries meeting ``condition`` (alias ``e``)."""
    return f"""
SELECT coin_name, timezone('UTC', "timestamp") AS timestamp_data_collected, target AS currency, date,
       rates.rate AS exchange_rate, rates.high AS highest_rate, rates.low AS lowest_rate,
       rates.vol AS volume_exchanged, rates.cap AS market_cap, rates.sup AS supply_ammount,
       date AS DT_PARTITION
FROM (
  SELECT e.*, e.name AS coin_name, CAST(timezone('UTC', e."timestamp") AS DATE) AS date,
         row_number() OVER (PARTITION BY e.name, CAST(timezone('UTC', e."timestamp") AS DATE)
                            ORDER BY e."timestamp" DESC, e.requested_at DESC, e.response_id DESC, e.pos DESC) AS rn
  FROM rate_entries e
  WHERE e."timestamp" IS NOT NULL AND ({condition})
) ranked
WHERE rn = 1
"""


REFINED_DAILY_RATES_SQL = refined_rows_sql()


def with_refined(sql: str) -> str:
    """Prefix a query over ``d`` with the refined rows as a CTE named ``d``."""
    return f"WITH d AS ({REFINED_DAILY_RATES_SQL})\n{sql}"


# Jobs that maintain the refined table in a lake.

REFINED_TABLE = "daily_rates"


def refine_into(lake, entries: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Refine entries into the lake's refined table, replacing only the days refined.

    With ``start``/``end`` exactly those days are rebuilt, from all the entries
    given, and cleared if they have none; every other day keeps its files.
    Rerunning writes the same rows.
    """
    from quotelake.schemas import REFINED

    rows = refine_entries(entries_between(entries, start, end))
    days = []
    if start is not None or end is not None:
        days = [d for d in lake.stored_days(REFINED_TABLE) if (start or d) <= d <= (end or d)]
    lake.replace_days(rows, REFINED_TABLE, REFINED, days, sort_by=("coin_name",))
    return lake.table(REFINED_TABLE)


def refine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refine every landed entry into a new lake's refined table and read it back."""
    from quotelake.lake import Lake

    lake = Lake.scratch(spark, "refine")
    return refine_into(lake, rate_entries(spark, source_dir)).select(*REFINED_COLUMNS)


#: The backfill the range-reload job demonstrates: a January rebuilt from all
#: entries on top of a table refined from what had arrived by February 1st.
RELOAD_START = date(2023, 1, 1)
RELOAD_END = date(2023, 1, 31)
RELOAD_PRIOR_CUTOFF = datetime(2023, 2, 1, tzinfo=timezone.utc)


def reload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from quotelake.lake import Lake

    entries = rate_entries(spark, source_dir)
    lake = Lake.scratch(spark, "reload")
    refine_into(lake, entries.where(F.col("requested_at") < F.lit(RELOAD_PRIOR_CUTOFF)))
    return refine_into(lake, entries, RELOAD_START, RELOAD_END).select(*REFINED_COLUMNS)


def rows_per_day(refined: DataFrame) -> DataFrame:
    return refined.groupBy("DT_PARTITION").agg(
        F.count(F.lit(1)).alias("rows"), F.count("exchange_rate").alias("coins_with_rate")
    )


def rows_per_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts read through the catalog after writing and registering the partitions."""
    from quotelake.lake import Lake

    lake = Lake.scratch(spark, "rows-per-day")
    return rows_per_day(refine_into(lake, rate_entries(spark, source_dir)))


ROWS_PER_DAY_SQL = with_refined("""
SELECT DT_PARTITION, count(*) AS rows, count(exchange_rate) AS coins_with_rate FROM d GROUP BY DT_PARTITION""")

RELOAD_SQL = f"""
WITH prior AS ({refined_rows_sql("e.requested_at < TIMESTAMPTZ '2023-02-01 00:00:00+00'")}),
fresh AS ({REFINED_DAILY_RATES_SQL})
SELECT * FROM prior WHERE date < DATE '{RELOAD_START}' OR date > DATE '{RELOAD_END}'
UNION ALL
SELECT * FROM fresh WHERE date BETWEEN DATE '{RELOAD_START}' AND DATE '{RELOAD_END}'"""
