import datetime as dt

import pytest

from quotelake.lake import Lake
from quotelake.plans import coins, history, ingest, refine
from quotelake.sources.tables import coin_snapshots, rate_entries, rate_responses
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, check_against_sql, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_arrivals_versions_and_names_match_sql(spark, scale):
    src = data_dir(scale)
    check_against_sql(history.refine_arrivals_job(spark, src), src, history.REFINE_ARRIVALS_SQL, key=[0, 1])
    check_against_sql(history.version_history_report(spark, src), src, history.VERSION_HISTORY_SQL, key=[0, 1, 2])
    check_against_sql(coins.with_coin_versions_report(spark, src), src, coins.WITH_COIN_VERSIONS_SQL, key=[0, 1])


def test_arrivals_in_parts_leave_the_full_refinement(spark):
    src = data_dir("sf0.01")
    entries, lake = rate_entries(spark, src), Lake.scratch(spark, "parts")
    early, odd, even = (entries.where(c) for c in (
        "requested_at < timestamp'2023-02-01 00:00:00Z'",
        "requested_at >= timestamp'2023-02-01 00:00:00Z' AND response_id % 2 = 1",
        "requested_at >= timestamp'2023-02-01 00:00:00Z' AND response_id % 2 = 0",
    ))
    refine.refine_into(lake, early)
    history.refine_arrivals(lake, early.union(odd), odd)
    history.refine_arrivals(lake, entries, even)
    assert_same_rows(spark_rows(lake.table("daily_rates")), spark_rows(refine.daily_rates(spark, src)), key=[0, 3])
    assert history.refine_arrivals(lake, entries, even).isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_lineage_adds_up(spark, scale):
    src = data_dir(scale)
    rows = history.response_lineage_job(spark, src).collect()
    rejected = {r.response_id: r.reason for r in ingest.quarantine_rates_job(spark, src).collect()}
    landed = {r.response_id for r in ingest.land_rates_job(spark, src).collect()}
    raw = ingest.ingest_rates_job(spark, src)
    assert {r.response_id for r in rows} == {r[0] for r in rate_responses(spark, src).select("response_id").collect()}
    assert len({r.response_id for r in rows}) == len(rows)
    assert {r.response_id: r.reason for r in rows if r.outcome == "rejected"} == rejected
    assert {r.response_id for r in rows if r.outcome == "landed"} == landed
    assert sum(r.raw_rows for r in rows) == raw.count()
    assert sum(r.refined_rows for r in rows) == raw.select("name", "DT_PARTITION").distinct().count()
    assert all(r.refined_rows <= r.raw_rows and (r.payload_day is None) == (r.outcome != "landed") for r in rows)


def test_weekly_run_waits_for_missing_pages(spark):
    body = '{"success":true,"crypto":{"%s":{"symbol":"%s"}}}'
    rows = [(1, dt.datetime(2023, 3, 8, 1), 1, 200, body % ("AAA", "A")), (2, dt.datetime(2023, 3, 8, 1), 2, 500, None)]
    rows += [(3, dt.datetime(2023, 3, 15, 1), 1, 200, body % ("AAA", "B"))]
    pages = spark.createDataFrame(rows, "response_id long, requested_at timestamp, page int, http_status int, body string")
    lake = Lake.scratch(spark, "weekly")
    found = [(r.name, r.symbol, r.valid_from.day, r.is_current) for r in coins.weekly_run(lake, pages).collect()]
    assert found == [("AAA", "B", 15, True)]
    src = data_dir("sf0.01")
    versions = coins.weekly_run_job(spark, src)
    assert versions.where("valid_to < valid_from").isEmpty()
    assert versions.agg({"valid_from": "min"}).first()[0] == coin_snapshots(spark, src).agg({"DT_PARTITION": "min"}).first()[0]


def _calls(spark, asked, rows, schema):
    """Made-up answers from a source that counts how often each one is fetched."""

    def fetch(batches):
        for batch in batches:
            asked.add(len(batch))
            yield batch

    return spark.createDataFrame(rows, schema).mapInPandas(fetch, schema)


def test_a_source_is_asked_once(spark):
    at, day = dt.datetime(2023, 3, 2), dt.date(2023, 3, 1)
    body = '{"success":true,"timestamp":1677628800,"target":"USD","rates":{"BTC":{"rate":1.5}}}'
    asked = spark.sparkContext.accumulator(0)
    schema = "response_id long, endpoint string, requested_day date, symbols string, requested_at timestamp, http_status int, body string"
    rates = _calls(spark, asked, [(7, "historical", day, "BTC", at, 200, body)], schema)
    found = history.response_lineage(Lake.scratch(spark, "asked"), rates).collect()
    assert [(r.response_id, r.outcome, r.refined_rows) for r in found] == [(7, "landed", 1)] and asked.value == 1
    page = (1, at, 1, 200, '{"success":true,"crypto":{"AAA":{"symbol":"A"}}}')
    pages = _calls(spark, asked, [page], "response_id long, requested_at timestamp, page int, http_status int, body string")
    assert coins.weekly_run(Lake.scratch(spark, "asked"), pages).count() == 1 and asked.value == 2
