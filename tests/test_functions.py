import datetime as dt

from pyspark.sql import functions as F

from quotelake.functions.columns import relative_change, safe_ratio, seconds_between, utc_day, utc_hour, utc_midnight

UTC = dt.timezone.utc


def _instants():
    base = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC), dt.datetime(1970, 1, 1, tzinfo=UTC),
            dt.datetime(2023, 1, 11, 23, 59, 59, tzinfo=UTC), dt.datetime(2023, 1, 12, 0, 0, 5, tzinfo=UTC),
            dt.datetime(2099, 12, 31, 23, 30, tzinfo=UTC), dt.datetime(1950, 6, 1, 12, 0, 0, 1, tzinfo=UTC)]
    out = []
    for b in base:
        out += [b, b - dt.timedelta(microseconds=1), b + dt.timedelta(microseconds=1)]
    return out


def test_utc_day_and_hour_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = [(i, t) for i, t in enumerate(_instants())]
        df = spark.createDataFrame(rows, "i int, ts timestamp")
        got = {r.i: (r.d, r.h, r.m) for r in df.select(
            "i", utc_day("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h"),
            F.unix_micros(utc_midnight(utc_day("ts"))).alias("m")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for i, t in rows:
        hour = t.replace(minute=0, second=0, microsecond=0)
        midnight = t.replace(hour=0, minute=0, second=0, microsecond=0)
        epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
        assert got[i] == (t.date(), (hour - epoch) // dt.timedelta(microseconds=1),
                          (midnight - epoch) // dt.timedelta(microseconds=1)), t


def test_ratios_guard_zero_and_null(spark):
    df = spark.createDataFrame([(1, 2.0, 1.0), (2, 2.0, 0.0), (3, None, 1.0), (4, 1.0, None), (5, 0.0, -0.0)],
                               "i int, c double, o double")
    got = {r.i: (r.rc, r.sr) for r in df.select("i", relative_change("c", "o").alias("rc"),
                                                  safe_ratio("c", "o").alias("sr")).collect()}
    assert got == {1: (1.0, 2.0), 2: (None, None), 3: (None, None), 4: (None, None), 5: (None, None)}


def test_seconds_between_keeps_microseconds(spark):
    a = dt.datetime(2023, 1, 1, 0, 0, 26, 818862, tzinfo=UTC)
    b = dt.datetime(2023, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(a, b)], "a timestamp, b timestamp")
    assert df.select(seconds_between("a", "b").alias("s")).first().s == 26.818862
