"""The catch-up run against hand-made answers, plain SQL, other splits of the days and stopped runs."""

import datetime as dt
import json

import pytest

from quotelake.lake import Lake
from quotelake.plans import catch_up, coins, ingest, refine
from quotelake.schemas import RATE_ENTRIES
from quotelake.sources.recorded import recorded_coin_lists, recorded_rates
from quotelake.sources.tables import coin_snapshots, list_responses, rate_entries, rate_responses
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

SINCE = dt.date(2023, 3, 1)
RATES = "response_id long, endpoint string, requested_day date, symbols string, requested_at timestamp, http_status int, body string"
PAGES = "response_id long, requested_at timestamp, page int, http_status int, body string"


def _entry(response, name, at, rate, requested=None):
    """A made-up stored entry."""
    return (response, 5, name, at, "USD", at.date(), requested or at, (rate,) + (None,) * 7)


def _answer(response, day, requested, **rates):
    """A made-up answer of the rates endpoint, stamped at the day's noon."""
    stamp = dt.datetime(2023, 3, day, 12, tzinfo=dt.timezone.utc).timestamp()
    body = {"success": True, "timestamp": stamp, "target": "USD", "rates": {k: {"rate": v, "cap": 10 * v} for k, v in rates.items()}}
    return (response, "historical", dt.date(2023, 3, day), "all", requested, 200, json.dumps(body))


def _page(response, day, page, status=200, **names):
    """A made-up page of the coin list."""
    body = json.dumps({"success": True, "crypto": {k: {"symbol": k, "name": v} for k, v in names.items()}})
    return (response, dt.datetime(2023, 3, day, 1), page, status, body)


def test_small_run_by_hand(spark):
    at, tie = dt.datetime(2023, 2, 20, 12), dt.datetime(2023, 3, 1, 12)
    asked = dt.datetime(2023, 3, 9)
    # The entry of March 1st has the instant, request and id of the first new answer.
    stored = [_entry(1, "AAA", at, 2.0), _entry(1, "OLD", at, 1.0), _entry(7, "AAA", tie, 99.0, asked), _entry(7, "BBB", tie, 8.0, asked)]
    history = spark.createDataFrame(stored, RATE_ENTRIES)
    listed = spark.createDataFrame([("AAA", ("AAA", "Old name", None, None), dt.date(2023, 2, 25))], coins.SNAPSHOTS)
    lake = catch_up.lake_of(history, listed)
    rates = spark.createDataFrame([_answer(7, 1, asked, AAA=3.0), _answer(8, 3, asked, AAA=6.0, BBB=2.0)], RATES)
    # March 2nd is complete; a page of March 3rd never came.
    pages = spark.createDataFrame([_page(1, 2, 1, AAA="New name"), _page(2, 3, 1, BBB="Bee"), _page(3, 3, 2, 500)], PAGES)
    first, third = dt.date(2023, 3, 1), dt.date(2023, 3, 3)
    want = [
        ("AAA", first, 3.0, 30.0, 0.5, "Old name"),
        ("AAA", third, 6.0, 60.0, 1.0, "New name"),
        ("BBB", first, 8.0, None, None, None),
        ("BBB", third, 2.0, 20.0, -0.75, None),
    ]
    assert_same_rows(spark_rows(catch_up.catch_up(lake, history, rates, pages, SINCE)), want)
    assert lake.table(refine.REFINED_TABLE).where("date < '2023-03-01'").count() == 2


#: The refined rows of stored and new raw rates with their returns; new rows are the view ``raw``.
SQL = """
WITH e AS (
  SELECT name, "timestamp" AS t, requested_at AS q, response_id AS i, 0 AS new, pos, rates.rate AS rate, rates.cap AS cap FROM rate_entries
  UNION ALL SELECT name, "timestamp", requested_at, response_id, 1, 0, rate, cap FROM raw),
d AS (SELECT name, CAST(timezone('UTC', t) AS DATE) AS date, rate, cap FROM e WHERE t IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY name, CAST(timezone('UTC', t) AS DATE)
                                 ORDER BY t DESC, q DESC, i DESC, new DESC, pos DESC) = 1),
r AS (SELECT *, lag(rate) OVER (PARTITION BY name ORDER BY date) AS open FROM d)
SELECT name, date, rate, cap, (rate - open) / nullif(open, 0),
       (SELECT display_name FROM versions v WHERE v.name = r.name AND (SELECT max(day) FROM days WHERE day <= r.date)
        BETWEEN v.valid_from AND v.valid_to)
FROM r WHERE date >= DATE '2023-03-01'"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_plain_sql(spark, tmp_path, scale):
    src = data_dir(scale)
    rates = recorded_rates(rate_responses(spark, src), SINCE, dt.date(2023, 3, 14))
    lake = Lake.scratch(spark, "expected")
    coins.merge_dimension(lake, coin_snapshots(spark, src))
    versions = coins.weekly_run(lake, recorded_coin_lists(list_responses(spark, src)))
    days = lake.table("coin_dimension_snapshots").selectExpr("DT_PARTITION AS day").distinct()
    con = duck(src)
    for name, rows in (("raw", ingest.ingest_rates(lake, rates)), ("versions", versions), ("days", days)):
        rows.write.parquet(str(tmp_path / name))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}/*.parquet')")
    want = duck_rows(con, SQL)
    assert len(want) > 100
    assert_same_rows(spark_rows(catch_up.catch_up_job(spark, src)), want, key=[0, 1])


TABLES = [refine.REFINED_TABLE, "raw_rates", "raw_coins", "coin_dimension", catch_up.LABELLED_TABLE, "quarantine_rates", "quarantine_lists"]


def test_days_one_by_one_and_a_stopped_run_leave_the_same_tables(spark, monkeypatch):
    history = spark.createDataFrame([_entry(1, "AAA", dt.datetime(2023, 2, 28, 12), 2.0)], RATE_ENTRIES)
    listed = spark.createDataFrame([("AAA", ("AAA", "Old name", None, None), dt.date(2023, 2, 25))], coins.SNAPSHOTS)
    answers = [_answer(2, 1, dt.datetime(2023, 3, 2), AAA=3.0), _answer(3, 2, dt.datetime(2023, 3, 3), AAA=6.0, BBB=2.0)]
    pages = [_page(1, 1, 1, AAA="Name"), _page(2, 2, 1, AAA="New name", BBB="Bee")]

    def run(lake, some):
        rates, lists = spark.createDataFrame(answers[some], RATES), spark.createDataFrame(pages[some], PAGES)
        catch_up.catch_up(lake, history, rates, lists, SINCE)

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    whole, parts = catch_up.lake_of(history, listed), catch_up.lake_of(history, listed)
    run(whole, slice(0, 2))
    run(parts, slice(0, 1))
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(catch_up, "refine_entries", stopped)
        run(parts, slice(1, 2))
    run(parts, slice(1, 2))
    for name in TABLES:
        assert_same_rows(spark_rows(parts.table(name)), spark_rows(whole.table(name)))
