"""Current rates and the daily end-to-end run.

The current-rates table keeps each coin's most recent quote.  Merging a batch
of entries unions the stored rows with the batch's per-coin winners and keeps
the winner of each coin under the refinement order (payload timestamp, then
request time, then response id, then position), so an older entry can never
replace a newer one and batches may arrive in any order or size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.columns import utc_day
from quotelake.lake import Lake
from quotelake.operators.winners import latest_per_key
from quotelake.plans.ingest import ingest_rates, take_changed
from quotelake.plans.refine import ENTRY_ORDER, REFINED_TABLE, refine_entries
from quotelake.schemas import QUOTE_FIELDS, REFINED, REFINED_COLUMNS, REFINED_MEASURES
from quotelake.sources.tables import rate_entries, rate_responses

CURRENT_TABLE = "current_rates"

#: Stored columns: the published ones plus the order fields a merge compares.
CURRENT = T.StructType(
    [
        T.StructField("coin_name", T.StringType()),
        T.StructField("timestamp_data_collected", T.TimestampType()),
        T.StructField("as_of_date", T.DateType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name, _ in REFINED_MEASURES]
    + [
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

CURRENT_COLUMNS = ["coin_name", "timestamp_data_collected", "as_of_date"] + [n for n, _ in REFINED_MEASURES]


def _candidates_from_entries(entries: DataFrame) -> DataFrame:
    valid = entries.where(F.col("timestamp").isNotNull())
    return valid.select(
        F.col("name").alias("coin_name"),
        "timestamp",
        "requested_at",
        "response_id",
        "pos",
        *[F.col(f"rates.{field}").alias(name) for name, field in REFINED_MEASURES],
    )


def _candidates_from_table(current: DataFrame) -> DataFrame:
    return current.select(
        "coin_name",
        F.col("timestamp_data_collected").alias("timestamp"),
        "requested_at",
        "response_id",
        "pos",
        *[name for name, _ in REFINED_MEASURES],
    )


def latest_quotes(candidates: DataFrame) -> DataFrame:
    """Each coin's winning candidate, in the stored layout."""
    best = latest_per_key(
        candidates,
        keys=["coin_name"],
        order=[(c, F.col(c)) for c in ENTRY_ORDER],
        payload=[(name, F.col(name)) for name, _ in REFINED_MEASURES],
    )
    return best.select(
        "coin_name",
        F.col("_w.timestamp").alias("timestamp_data_collected"),
        utc_day("_w.timestamp").alias("as_of_date"),
        *[F.col(f"_w.{name}").alias(name) for name, _ in REFINED_MEASURES],
        F.col("_w.requested_at").alias("requested_at"),
        F.col("_w.response_id").alias("response_id"),
        F.col("_w.pos").alias("pos"),
    )


def merge_latest(lake: Lake, entries: DataFrame, name: str = CURRENT_TABLE) -> DataFrame:
    """Merge a batch of entries into the current-rates table and return the table."""
    candidates = _candidates_from_entries(entries)
    if lake.exists(name):
        candidates = candidates.unionByName(_candidates_from_table(lake.table(name)))
        merged = lake.stable(latest_quotes(candidates))
    else:
        merged = latest_quotes(candidates)
    lake.write_table(merged, name, CURRENT)
    return lake.table(name)


def upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all landed entries into a new current-rates table."""
    table = merge_latest(Lake.scratch(spark, "current-rates"), rate_entries(spark, source_dir))
    return table.select(*CURRENT_COLUMNS)


LATEST_QUOTES_SQL = """
SELECT coin_name, timezone('UTC', "timestamp") AS timestamp_data_collected,
       CAST(timezone('UTC', "timestamp") AS DATE) AS as_of_date,
       rates.rate AS exchange_rate, rates.high AS highest_rate, rates.low AS lowest_rate,
       rates.vol AS volume_exchanged, rates.cap AS market_cap, rates.sup AS supply_ammount
FROM (SELECT e.*, e.name AS coin_name,
             row_number() OVER (PARTITION BY e.name ORDER BY e."timestamp" DESC, e.requested_at DESC,
                                e.response_id DESC, e.pos DESC) AS rn
      FROM rate_entries e WHERE e."timestamp" IS NOT NULL)
WHERE rn = 1"""


# The daily run.

#: The business day the end-to-end job runs for by default.
END_TO_END_DAY = date(2023, 3, 5)


def raw_as_entries(raw: DataFrame) -> DataFrame:
    """Raw rows in the entry layout (one row per response and coin already)."""
    return raw.select(
        "response_id",
        F.lit(0).alias("pos"),
        "name",
        "timestamp",
        "target",
        "requested_day",
        "requested_at",
        F.struct(*[F.col(f) for f in QUOTE_FIELDS]).alias("rates"),
    )


def refine_changed(lake: Lake, raw: str = "raw_rates") -> None:
    """Refine the payload days whose raw rows changed, however old, from the raw table."""

    def refine(days: list) -> None:
        rows = refine_entries(raw_as_entries(lake.partitions(raw, "DT_PARTITION", days)))
        lake.replace_days(rows, REFINED_TABLE, REFINED, days, sort_by=("coin_name",))

    take_changed(lake, refine)


def run_day(lake: Lake, responses: DataFrame, day: date) -> DataFrame:
    """Ingest responses, refine every payload day they changed and publish ``day``.

    Every step replaces what it writes (quarantine set, landing documents per
    unit, raw and refined partitions per day), and changed days stay marked
    until they are refined, so a run stopped after any step and started again
    publishes the same rows without duplicates.
    """
    ingest_rates(lake, responses)
    refine_changed(lake)
    if not lake.exists(REFINED_TABLE):
        lake.write_partitions(lake.spark.createDataFrame([], REFINED), REFINED_TABLE, REFINED)
    return lake.table(REFINED_TABLE).where(F.col("DT_PARTITION") == F.lit(day)).select(*REFINED_COLUMNS)


def end_to_end_job(spark: SparkSession, source_dir: str, day: date = END_TO_END_DAY) -> DataFrame:
    lake = Lake.scratch(spark, "daily-run")
    return run_day(lake, rate_responses(spark, source_dir), day)

