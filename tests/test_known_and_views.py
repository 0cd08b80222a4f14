"""Views by name, returns as reported, feed outages and quantiles of stored summaries."""

import bisect
import datetime as dt
import math

import pytest

from quotelake.plans import audit, eda, history, summaries, views
from quotelake.schemas import RATE_ENTRIES
from tests.conftest import data_dir
from tests.oracle import check_against_sql, duck, spark_rows

CASES = [
    (views.explore_job, views.EXPLORE_SQL, [0, 1, 2]),
    (history.returns_as_reported_report, history.RETURNS_AS_REPORTED_SQL, [0, 1]),
    (audit.feed_outages_report, audit.FEED_OUTAGES_SQL, [0, 1]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, scale, job, sql, key):
    check_against_sql(job(spark, data_dir(scale)), data_dir(scale), sql, key=key)


def _entry(number, day, rate, asked):
    at, start = dt.datetime(2023, 1, day, 23, tzinfo=dt.timezone.utc), dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    return number, 0, "BTC", at, "USD", at.date(), start + dt.timedelta(hours=asked), (rate, *[None] * 7)


def test_later_corrections_dont_change_a_report(spark):
    # Made-up closes of January 1 to 3; the second is corrected after the third day's report, the first comes late.
    rows = [_entry(1, 2, 20.0, 50), _entry(2, 3, 30.0, 78), _entry(3, 2, 25.0, 79), _entry(4, 1, 10.0, 77)]
    found = history.returns_as_reported(spark.createDataFrame(rows, RATE_ENTRIES)).orderBy("date").collect()
    assert [(r.date.day, r.known_rate, r.known_perc_diff, r.final_perc_diff) for r in found] == [
        (2, 20.0, None, 1.5), (3, 30.0, 0.5, 0.2)]


def test_reports_are_joined_by_equality(spark):
    plan = history.returns_as_reported_report(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_quantiles_of_every_range_are_close(spark, scale):
    returns = duck(data_dir(scale)).execute(eda.ALL_RETURNS_SQL).fetchall()
    returns = [(d, r) for d, _, r in returns if r is not None]
    found = spark_rows(summaries.quantiles_of_ranges_job(spark, data_dir(scale)))
    months = sorted({d.replace(day=1) for d, _ in returns})
    assert len(found) == len(months) * (len(months) + 1) // 2
    for start, end, n, *values in found:
        inside = sorted(r for d, r in returns if start <= d <= end)
        assert n == len(inside) and start.day == 1 and (end + dt.timedelta(days=1)).day == 1
        slack = max(1, 0.01 * n)
        for q, value in zip((0.05, 0.5, 0.95), values, strict=True):
            low, high = math.floor(math.ceil(q * n) - slack), math.ceil(math.ceil(q * n) + slack)
            assert inside[max(low, 1) - 1] <= value <= inside[min(high, n) - 1], (start, end, q, bisect.bisect(inside, value))
