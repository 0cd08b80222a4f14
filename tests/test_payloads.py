"""Hand-written API bodies, all made up for the test, through inspection and unnesting."""

import datetime as dt

import pytest

from quotelake.plans import ingest
from quotelake.sources.responses import inspect_body

GOOD = '{"success":true,"timestamp":1673481599,"target":"USD","rates":{"BTC":{"rate":100,"high":126}}}'

CASES = [
    ("ok", 200, GOOD, None),
    ("timeout", None, None, "no_response"),
    ("status without body", 200, None, "no_response"),
    ("rate limited", 429, '{"success":false}', "http_error"),
    ("gateway page", 502, "<html>Bad Gateway</html>", "http_error"),
    ("truncated", 200, GOOD[:40], "not_json"),
    ("two documents", 200, GOOD + GOOD, "not_json"),
    ("html with 200", 200, "<html></html>", "not_json"),
    ("array body", 200, "[]", "not_json"),
    ("error envelope", 200, '{"success":false,"error":{"code":104}}', "api_error"),
    ("success as text", 200, '{"success":"true","timestamp":1,"rates":{}}', "api_error"),
    ("no timestamp", 200, '{"success":true,"rates":{}}', "no_timestamp"),
    ("null timestamp", 200, '{"success":true,"timestamp":null,"rates":{}}', "no_timestamp"),
    ("quoted timestamp", 200, '{"success":true,"timestamp":"1673481599","rates":{}}', "no_timestamp"),
    ("rates as list", 200, '{"success":true,"timestamp":1,"rates":[]}', "bad_rates"),
    ("rates missing", 200, '{"success":true,"timestamp":1}', "bad_rates"),
    ("bare number entry", 200, '{"success":true,"timestamp":1,"rates":{"A":{"rate":1},"B":2}}', "bad_rates"),
    ("empty rates", 200, '{"success":true,"timestamp":1,"rates":{}}', None),
    ("null entry", 200, '{"success":true,"timestamp":1,"rates":{"A":null}}', None),
    ("padded", 200, "  \n" + GOOD + "\n ", None),
]


@pytest.mark.parametrize("label,status,body,reason", CASES, ids=[c[0] for c in CASES])
def test_inspection_reason(label, status, body, reason):
    assert inspect_body(status, body, "rates")[0] == reason


def test_unnesting_accepted_bodies(spark):
    body = ('{"success":true,"timestamp":1673481599,"target":"USD","mode":"x","rates":{'
            '"BTC":{"rate":1,"high":"1.5","low":"n/a","vol":2.5e3,"rank":3},'
            '"ETH":null,'
            '"BTC":{"rate":7},'
            '" BTC":{"rate":-0.0,"cap":null}}}')
    docs = spark.createDataFrame(
        [(1, dt.date(2023, 1, 11), dt.datetime(2023, 1, 12, 0, 5), body),
         (2, dt.date(2023, 1, 11), dt.datetime(2023, 1, 12, 0, 6), '{"success":true,"timestamp":1673481599,"rates":{}}')],
        "response_id bigint, requested_day date, requested_at timestamp, body string")
    rows = {r.name: r for r in ingest.unnest_rates(docs).collect()}
    assert set(rows) == {"BTC", "ETH", " BTC"}
    assert rows["BTC"].rate == 7.0 and rows["BTC"].high is None
    assert rows["ETH"].rate is None and rows["ETH"].target == "USD"
    assert rows[" BTC"].rate == 0.0 and rows[" BTC"].cap is None
    assert all(r.DT_PARTITION == dt.date(2023, 1, 11) for r in rows.values())
    assert rows["BTC"].timestamp == dt.datetime(2023, 1, 11, 23, 59, 59)


def test_extra_fields_are_reported(spark):
    _, ok, doc_fields, entry_fields = inspect_body(
        200, '{"success":true,"timestamp":1,"mode":"h","day":"x","rates":{"A":{"rate":1,"rank":2},"B":null}}')
    assert ok and doc_fields == ["day", "mode"] and entry_fields == ["rank"]


def test_stored_refined_table_prunes_partitions(spark):
    from quotelake.lake import Lake
    from quotelake.plans import eda, refine
    from quotelake.sources.tables import rate_entries
    from tests.conftest import data_dir

    lake = Lake.scratch(spark, "pruning")
    refine.refine_into(lake, rate_entries(spark, data_dir("sf0.001")))
    plan = eda.top_market_cap(lake.table("daily_rates"), eda.DEFAULT_DAY)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(DT_PARTITION" in plan and "= 2023-01-11" in plan
