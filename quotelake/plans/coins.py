"""The coin list: snapshot history as a dimension, list changes, and the
reconciliation of listed coins with quoted coins.

Snapshots are weekly, so the snapshot calendar is small; the ordered snapshot
dates are numbered once and broadcast.  Per-coin windows hold at most one row
per snapshot or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.columns import utc_day
from quotelake.lake import Lake
from quotelake.operators.winners import latest_per_key
from quotelake.plans.ingest import ingest_coin_list, inspect_lists
from quotelake.plans.refine import daily_key_rows, daily_rates, with_refined
from quotelake.schemas import COIN_FIELDS
from quotelake.sources.tables import coin_snapshots, list_responses

ATTRIBUTES = ["symbol", "display_name", "name_full", "icon_url"]

DIMENSION = T.StructType(
    [T.StructField("name", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in ATTRIBUTES]
    + [
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def resolved_snapshots(snapshots: DataFrame) -> DataFrame:
    """One attribute set per (name, snapshot): the greatest of differing rows, NULL lowest."""
    info = F.col("crypto_info")
    rows = snapshots.select(
        "name",
        F.col("DT_PARTITION").alias("snapshot_date"),
        info["symbol"].alias("symbol"),
        info["name"].alias("display_name"),
        info["name_full"].alias("name_full"),
        info["icon_url"].alias("icon_url"),
    )
    best = latest_per_key(rows, keys=["name", "snapshot_date"], order=[(a, F.col(a)) for a in ATTRIBUTES], payload=[])
    return best.select("name", "snapshot_date", *[F.col(f"_w.{a}").alias(a) for a in ATTRIBUTES])


def snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot dates numbered 1..m in order (one row per snapshot)."""
    dates = snapshots.select(F.col("DT_PARTITION").alias("snapshot_date")).distinct()
    everything = Window.orderBy("snapshot_date")
    numbered = dates.withColumn("idx", F.row_number().over(everything))
    latest = F.max("snapshot_date").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return numbered.withColumn("is_latest", F.col("snapshot_date") == latest)


def _attrs_equal(a: str, b: str):
    cond = F.lit(True)
    for attr in ATTRIBUTES:
        cond = cond & F.col(f"{a}.{attr}").eqNullSafe(F.col(f"{b}.{attr}"))
    return cond


def dimension_versions(snapshots: DataFrame) -> DataFrame:
    """Validity ranges: one version per run of consecutive snapshots with equal attributes."""
    cal = snapshot_calendar(snapshots)
    rows = resolved_snapshots(snapshots).join(F.broadcast(cal), "snapshot_date")
    w = Window.partitionBy("name").orderBy("idx")
    attrs = F.struct(*[F.col(a) for a in ATTRIBUTES])
    rows = rows.withColumn("_a", attrs).withColumn("_pa", F.lag("_a").over(w)).withColumn("_pi", F.lag("idx").over(w))
    starts = F.col("_pi").isNull() | (F.col("_pi") != F.col("idx") - 1) | ~_attrs_equal("_a", "_pa")
    rows = rows.withColumn("_v", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = rows.groupBy("name", "_v").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.max("is_latest").alias("is_current"),
        F.first("_a").alias("_a"),
    )
    return versions.select("name", *[F.col(f"_a.{a}").alias(a) for a in ATTRIBUTES], "valid_from", "valid_to",
                           "is_current")


SNAPSHOTS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("crypto_info", T.StructType([T.StructField(f, T.StringType()) for f in COIN_FIELDS])),
        T.StructField("DT_PARTITION", T.DateType()),
    ]
)


def merge_dimension(lake: Lake, snapshots: DataFrame, name: str = "coin_dimension", replace: bool = False) -> DataFrame:
    """Add snapshots, in any order and number, to the lake and bring the dimension up to date.

    A snapshot can extend, split or end versions on both sides of its date, so
    the snapshots are kept and the versions made anew from all of them.  Rows of
    a date that is already known are added to it, or ``replace`` it.
    """
    kept = f"{name}_snapshots"
    rows = snapshots.select("name", F.col("crypto_info").cast(SNAPSHOTS["crypto_info"].dataType), "DT_PARTITION")
    if lake.exists(kept) and not replace:
        days = lake.days_of(rows.select("DT_PARTITION"))
        rows = lake.stable(rows.unionByName(lake.partitions(kept, "DT_PARTITION", days)).distinct())
    lake.write_partitions(rows, kept, SNAPSHOTS)
    lake.write_table(dimension_versions(lake.table(kept)), name, DIMENSION)
    return lake.table(name)


def list_changes(snapshots: DataFrame) -> DataFrame:
    """Listings, delistings and attribute changes between consecutive snapshots."""
    cal = snapshot_calendar(snapshots)
    rows = resolved_snapshots(snapshots).join(F.broadcast(cal), "snapshot_date")
    cur = rows.select("name", "idx", F.struct(*ATTRIBUTES).alias("_c"))
    prev = rows.select("name", (F.col("idx") + 1).alias("idx"), F.struct(*ATTRIBUTES).alias("_p"))
    pairs = cur.join(prev, ["name", "idx"], "full_outer").join(F.broadcast(cal), "idx")
    change = (
        F.when(F.col("_p").isNull(), F.lit("listed"))
        .when(F.col("_c").isNull(), F.lit("delisted"))
        .when(~_attrs_equal("_c", "_p"), F.lit("changed"))
    )
    out = pairs.where(F.col("idx") >= 2).select("snapshot_date", "name", change.alias("change"))
    return out.where(F.col("change").isNotNull())


def unmatched_coins(refined: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Coins quoted but never listed, and listed but never quoted."""
    quoted = refined.select(F.col("coin_name")).distinct().withColumn("_q", F.lit(True))
    listed = snapshots.select(F.col("name").alias("coin_name")).distinct().withColumn("_l", F.lit(True))
    both = quoted.join(listed, "coin_name", "full_outer")
    side = F.when(F.col("_l").isNull(), F.lit("quoted_not_listed")).when(F.col("_q").isNull(), F.lit("listed_not_quoted"))
    return both.select("coin_name", side.alias("side")).where(F.col("side").isNotNull())


def with_coin_names(refined: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each refined row labelled from the latest snapshot on or before its day.

    An as-of join without a range join: snapshot rows and daily rows of a coin
    are interleaved in one date order (a snapshot sorts before a day row of the
    same date) and the last snapshot seen is carried forward.
    """
    snaps = resolved_snapshots(snapshots).select(
        F.col("name").alias("coin_name"),
        F.col("snapshot_date").alias("date"),
        F.lit(0).alias("_kind"),
        F.struct("display_name", "name_full", "snapshot_date").alias("_s"),
    )
    days = refined.select(
        "coin_name", "date", F.lit(1).alias("_kind"), F.lit(None).cast(snaps.schema["_s"].dataType).alias("_s"),
        "exchange_rate", "market_cap",
    )
    both = days.unionByName(snaps, allowMissingColumns=True)
    w = Window.partitionBy("coin_name").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("_m", F.last("_s", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    return carried.select(
        "coin_name", "date", "exchange_rate", "market_cap",
        F.col("_m.display_name").alias("display_name"),
        F.col("_m.name_full").alias("name_full"),
        F.col("_m.snapshot_date").alias("snapshot_date"),
    )


def join_versions(rows: DataFrame, versions: DataFrame, snapshot_days: list) -> DataFrame:
    """Add to rows of ``coin_name`` and ``date`` the version of the coin in the latest snapshot on or before the day.

    The snapshot calendar (one date per week) is looked up in place, so the
    dimension is joined by name, with few versions to choose from.  A coin
    missing from that snapshot has no version.
    """
    calendar = F.array(*[F.lit(d) for d in snapshot_days]).cast("array<date>")
    rows = rows.withColumn("_snapshot", F.array_max(F.filter(calendar, lambda d: d <= F.col("date"))))
    versions = versions.withColumnRenamed("name", "_name")
    valid = (F.col("coin_name") == F.col("_name")) & F.col("_snapshot").between(F.col("valid_from"), F.col("valid_to"))
    return rows.join(versions, valid, "left").drop("_snapshot", "_name")


def with_coin_versions(refined: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each refined row with the version of its coin that was valid on its day."""
    dates = sorted(r[0] for r in snapshots.select("DT_PARTITION").distinct().collect())
    rows = refined.select("coin_name", "date", "exchange_rate", "market_cap")
    return join_versions(rows, dimension_versions(snapshots), dates).select(
        "coin_name", "date", "exchange_rate", "market_cap", *ATTRIBUTES, "valid_from", "valid_to"
    )


def complete_snapshots(pages: DataFrame, coins: DataFrame) -> DataFrame:
    """Raw coin rows, in the snapshots' layout, of the days on which every page asked for was answered.

    ``pages`` are inspected responses.  A day with a page that never succeeded
    would read as delistings, so it waits until the page has been loaded.
    """
    day = utc_day("requested_at").alias("DT_PARTITION")
    answered = pages.groupBy(day, "page").agg(F.max(F.col("_inspect.reason").isNull()).alias("ok"))
    complete = answered.groupBy("DT_PARTITION").agg(F.min("ok").alias("ok")).where("ok").select("DT_PARTITION")
    info = F.struct("symbol", F.col("display_name").alias("name"), "name_full", "icon_url").alias("crypto_info")
    return coins.join(complete, "DT_PARTITION", "left_semi").select("name", info, "DT_PARTITION")


def weekly_run(lake: Lake, responses: DataFrame) -> DataFrame:
    """Ingest coin-list pages and merge the complete snapshot days into the dimension.

    ``responses`` may call the API whenever it is read, so it is read once.
    """
    responses = lake.stable(responses)
    return merge_dimension(lake, complete_snapshots(inspect_lists(responses), ingest_coin_list(lake, responses)), replace=True)


# Reports over the tables of a lake folder.


def dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "coin-dimension")
    return merge_dimension(lake, coin_snapshots(spark, source_dir))


def weekly_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The folder's coin-list pages on top of the dimension made from its earlier snapshots."""
    lake = Lake.scratch(spark, "weekly-run")
    merge_dimension(lake, coin_snapshots(spark, source_dir))
    return weekly_run(lake, list_responses(spark, source_dir))


def with_coin_versions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    refined = daily_rates(spark, source_dir, columns=["exchange_rate", "market_cap"])
    return with_coin_versions(refined, coin_snapshots(spark, source_dir))


def list_changes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return list_changes(coin_snapshots(spark, source_dir))


def unmatched_coins_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_coins(daily_key_rows(spark, source_dir), coin_snapshots(spark, source_dir))


def with_coin_names_report(spark: SparkSession, source_dir: str) -> DataFrame:
    refined = daily_rates(spark, source_dir, columns=["exchange_rate", "market_cap"])
    return with_coin_names(refined, coin_snapshots(spark, source_dir))


# Reference SQL (DuckDB) over the ``coin_snapshots`` and ``rate_entries`` views.

_RESOLVED_CTE = """
res AS (SELECT name, DT_PARTITION AS snapshot_date,
               arg_max((crypto_info.symbol, crypto_info.name, crypto_info.name_full, crypto_info.icon_url),
                       (crypto_info.symbol IS NOT NULL, coalesce(crypto_info.symbol, ''),
                        crypto_info.name IS NOT NULL, coalesce(crypto_info.name, ''),
                        crypto_info.name_full IS NOT NULL, coalesce(crypto_info.name_full, ''),
                        crypto_info.icon_url IS NOT NULL, coalesce(crypto_info.icon_url, ''))) AS a
        FROM coin_snapshots GROUP BY name, DT_PARTITION),
cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
        FROM (SELECT DISTINCT DT_PARTITION AS snapshot_date FROM coin_snapshots)),
r AS (SELECT res.*, cal.idx FROM res JOIN cal USING (snapshot_date))"""

LIST_CHANGES_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT cal.snapshot_date, coalesce(c.name, p.name) AS name,
       CASE WHEN p.name IS NULL THEN 'listed' WHEN c.name IS NULL THEN 'delisted' ELSE 'changed' END AS change
FROM r c FULL OUTER JOIN r p ON p.name = c.name AND p.idx + 1 = c.idx
JOIN cal ON cal.idx = coalesce(c.idx, p.idx + 1)
WHERE cal.idx >= 2 AND (p.name IS NULL OR c.name IS NULL OR c.a IS DISTINCT FROM p.a)"""

DIMENSION_SQL = f"""
WITH {_RESOLVED_CTE},
s AS (SELECT *, CASE WHEN lag(idx) OVER w = idx - 1 AND lag(a) OVER w IS NOT DISTINCT FROM a THEN 0 ELSE 1 END AS st
      FROM r WINDOW w AS (PARTITION BY name ORDER BY idx)),
g AS (SELECT *, sum(st) OVER (PARTITION BY name ORDER BY idx ROWS UNBOUNDED PRECEDING) AS v FROM s)
SELECT name, any_value(a)[1] AS symbol, any_value(a)[2] AS display_name, any_value(a)[3] AS name_full,
       any_value(a)[4] AS icon_url, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       max(idx) = (SELECT max(idx) FROM cal) AS is_current
FROM g GROUP BY name, v"""

UNMATCHED_COINS_SQL = with_refined("""
SELECT coin_name, 'quoted_not_listed' AS side FROM (SELECT DISTINCT coin_name FROM d)
WHERE coin_name NOT IN (SELECT name FROM coin_snapshots)
UNION ALL
SELECT name, 'listed_not_quoted' FROM (SELECT DISTINCT name FROM coin_snapshots)
WHERE name NOT IN (SELECT coin_name FROM d)""")

WITH_COIN_NAMES_SQL = with_refined(f"""
, {_RESOLVED_CTE.strip()}
SELECT d.coin_name, d.date, d.exchange_rate, d.market_cap,
       (arg_max(res.a, res.snapshot_date))[2] AS display_name,
       (arg_max(res.a, res.snapshot_date))[3] AS name_full,
       max(res.snapshot_date) AS snapshot_date
FROM d LEFT JOIN res ON res.name = d.coin_name AND res.snapshot_date <= d.date
GROUP BY d.coin_name, d.date, d.exchange_rate, d.market_cap""")

WITH_COIN_VERSIONS_SQL = with_refined(f"""
, v AS ({DIMENSION_SQL}),
s AS (SELECT d.coin_name, d.date, d.exchange_rate, d.market_cap,
             (SELECT max(DT_PARTITION) FROM coin_snapshots WHERE DT_PARTITION <= d.date) AS snapshot FROM d)
SELECT s.coin_name, s.date, s.exchange_rate, s.market_cap, v.symbol, v.display_name, v.name_full, v.icon_url,
       v.valid_from, v.valid_to
FROM s LEFT JOIN v ON v.name = s.coin_name AND s.snapshot BETWEEN v.valid_from AND v.valid_to""")
