"""Live price streams: any split, order and restart gives the result of a plain reading."""

import datetime as dt

import pytest

from quotelake.lake import Lake
from quotelake.schemas import RATE_ENTRIES
from quotelake.streaming import live

JOBS = [(live.alerts_stream, live.ALERTS_SQL, [0, 1, 2]), (live.matches_stream, live.MATCHES_SQL, [0, 1])]


def _entry(number, at, rate, day=None, asked=None):
    at = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=at)
    asked = at if asked is None else dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=asked)
    return number, 0, "BTC", at, "USD", day, asked, (rate, *[None] * 7)


def _alerts(spark, lake):
    return {(r.alert_at.isoformat(), r.direction, r.reference_rate) for r in lake.table("price_alerts").collect()}


def test_a_late_price_moves_an_alert(spark):
    lake = Lake.scratch(spark, "live")
    # Made-up prices by hour: 100, then 106 a day later, still within 24 hours.
    live.merge_alerts(lake, spark.createDataFrame([_entry(1, 0, 100.0), _entry(2, 24, 106.0)], RATE_ENTRIES))
    assert _alerts(spark, lake) == {("2023-01-02T00:00:00", "rise", 100.0)}
    live.merge_alerts(lake, spark.createDataFrame([_entry(3, 20, 105.0)], RATE_ENTRIES))
    assert _alerts(spark, lake) == {("2023-01-01T20:00:00", "rise", 100.0)}
    live.merge_alerts(lake, spark.createDataFrame([_entry(4, 0, 104.0, asked=30)], RATE_ENTRIES))  # a correction
    assert _alerts(spark, lake) == set()


def test_an_overdue_close_is_reported_before_the_end(spark):
    lake = Lake.scratch(spark, "live")

    def matches():
        return [(r.live_rate, r.close_rate) for r in lake.table("close_matches").orderBy("polled_at").collect()]

    first, second = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    live.merge_matches(lake, spark.createDataFrame([_entry(1, 1, 5.0), _entry(2, 30, 6.0)], RATE_ENTRIES))
    assert matches() == []
    live.merge_matches(lake, spark.createDataFrame([_entry(3, 47, 7.0, second, 50)], RATE_ENTRIES))
    assert matches() == [(6.0, 7.0)]
    live.merge_matches(lake, spark.createDataFrame([_entry(4, 200, 8.0, asked=8 * 24)], RATE_ENTRIES))
    assert matches() == [(5.0, None), (6.0, 7.0)]
    live.merge_matches(lake, spark.createDataFrame([_entry(5, 23, 9.0, first, 24)], RATE_ENTRIES))  # read late, requested in time
    assert matches() == [(5.0, 9.0), (6.0, 7.0)]
