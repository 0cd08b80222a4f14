import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.lake import Lake
from quotelake.plans import current, refine
from quotelake.schemas import REFINED_COLUMNS
from quotelake.sources.tables import rate_entries
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, check_against_sql, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refine_job_writes_the_refined_rows(spark, scale):
    src = data_dir(scale)
    check_against_sql(refine.refine_job(spark, src), src, refine.REFINED_DAILY_RATES_SQL, key=[0, 3],
                      columns=REFINED_COLUMNS)
    check_against_sql(refine.rows_per_day_job(spark, src), src, refine.ROWS_PER_DAY_SQL, key=[0])


def test_refine_rerun_leaves_table_unchanged_and_other_days_survive(spark):
    src = data_dir("sf0.01")
    entries = rate_entries(spark, src)
    lake = Lake.scratch(spark, "rerun")
    first = spark_rows(refine.refine_into(lake, entries))
    again = spark_rows(refine.refine_into(lake, entries))
    assert_same_rows(again, first, key=[0, 3])
    day = dt.date(2023, 1, 11)
    refine.refine_into(lake, entries, day, day)
    assert_same_rows(spark_rows(lake.table(refine.REFINED_TABLE)), first, key=[0, 3])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reload_range(spark, scale):
    src = data_dir(scale)
    check_against_sql(refine.reload_job(spark, src), src, refine.RELOAD_SQL, key=[0, 3])


def test_reload_day_by_day_equals_range(spark):
    src = data_dir("sf0.01")
    entries = rate_entries(spark, src)
    prior = entries.where("requested_at < timestamp'2023-02-01 00:00:00Z'")
    a, b = Lake.scratch(spark, "a"), Lake.scratch(spark, "b")
    refine.refine_into(a, prior)
    refine.refine_into(b, prior)
    refine.refine_into(a, entries, dt.date(2023, 1, 1), dt.date(2023, 1, 10))
    for i in range(10):
        d = dt.date(2023, 1, 1) + dt.timedelta(days=i)
        refine.refine_into(b, entries, d, d)
    assert_same_rows(spark_rows(b.table("daily_rates")), spark_rows(a.table("daily_rates")), key=[0, 3])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_latest(spark, scale):
    src = data_dir(scale)
    check_against_sql(current.upsert_job(spark, src), src, current.LATEST_QUOTES_SQL, key=[0])


def test_upsert_in_reverse_order_gives_same_table(spark):
    src = data_dir("sf0.01")
    entries = rate_entries(spark, src)
    lake = Lake.scratch(spark, "reverse")
    for cond in ["requested_at >= timestamp'2023-01-15 00:00:00Z'",
                 "requested_at < timestamp'2023-01-15 00:00:00Z' AND response_id % 2 = 0",
                 "requested_at < timestamp'2023-01-15 00:00:00Z' AND response_id % 2 = 1"]:
        table = current.merge_latest(lake, entries.where(cond))
    got = spark_rows(table.select(*current.CURRENT_COLUMNS))
    assert_same_rows(got, spark_rows(current.upsert_job(spark, src)), key=[0])


def test_end_to_end_day_and_restart(spark):
    from quotelake.plans import ingest
    from quotelake.sources.tables import rate_responses

    src = data_dir("sf0.01")
    raw = spark_rows(ingest.ingest_rates_job(spark, src))
    day = current.END_TO_END_DAY
    best = {}
    for r in raw:
        if r[-1] != day:
            continue
        key = r[1]
        if key not in best or (r[2], r[5], r[0]) > (best[key][2], best[key][5], best[key][0]):
            best[key] = r
    expected = [(r[1], r[2], r[3], day, r[6], r[7], r[8], r[9], r[10], r[11], day) for r in best.values()]
    lake = Lake.scratch(spark, "e2e")
    responses = rate_responses(spark, src)
    first = spark_rows(current.run_day(lake, responses, day))
    assert_same_rows(first, expected, key=[0])
    # A second start after a completed (or interrupted) run publishes the same rows.
    assert_same_rows(spark_rows(current.run_day(lake, responses, day)), expected, key=[0])


def test_lake_sql_sees_new_partitions_after_sync(spark):
    src = data_dir("sf0.01")
    entries = rate_entries(spark, src)
    lake = Lake.scratch(spark, "catalog")
    refine.refine_into(lake, entries, dt.date(2023, 1, 10), dt.date(2023, 1, 10))
    q = "SELECT count(*) AS n FROM {daily_rates} WHERE DT_PARTITION = :day"
    assert lake.sql(q, day=dt.date(2023, 1, 11)).first().n == 0
    refine.refine_into(lake, entries, dt.date(2023, 1, 11), dt.date(2023, 1, 11))
    expected = refine.daily_rates(spark, src, dt.date(2023, 1, 11), dt.date(2023, 1, 11)).count()
    assert lake.sql(q, day=dt.date(2023, 1, 11)).first().n == expected > 0
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {lake.qualified('daily_rates')}").collect()}
    assert parts == {"DT_PARTITION=2023-01-10", "DT_PARTITION=2023-01-11"}


def test_a_failed_write_leaves_the_old_table_readable(spark):
    lake = Lake.scratch(spark, "failure")
    schema = T.StructType([T.StructField("a", T.LongType())])
    lake.write_table(spark.range(3).toDF("a"), "numbers", schema)
    with pytest.raises(Exception, match="made to fail"):
        lake.write_table(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("a")), "numbers", schema)
    assert lake.table("numbers").count() == 3
    again = Lake(spark, lake.root)
    assert again.exists("numbers") and again.table("numbers").count() == 3
    again.write_table(again.table("numbers").union(spark.range(1)), "numbers", schema)
    assert again.table("numbers").count() == 4


def test_reload_clears_days_without_entries(spark):
    entries = rate_entries(spark, data_dir("sf0.01"))
    lake = Lake.scratch(spark, "clear")
    refine.refine_into(lake, entries, dt.date(2023, 1, 10), dt.date(2023, 1, 12))
    gone = entries.where("timestamp < timestamp'2023-01-11 00:00:00Z' OR timestamp >= timestamp'2023-01-12 00:00:00Z'")
    refine.refine_into(lake, gone, dt.date(2023, 1, 11), dt.date(2023, 1, 12))
    assert {r[0].day for r in lake.table("daily_rates").select("date").distinct().collect()} == {10, 12}
    assert lake.stored_days("daily_rates") == [dt.date(2023, 1, 10), dt.date(2023, 1, 12)]
