"""Hand-computed answers on a small made-up refined table, plus plan and session checks."""

import datetime as dt

import pytest

from quotelake.operators.ranking import top_k
from quotelake.plans import eda, market, refine
from quotelake.schemas import REFINED
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, spark_rows

D9, D10, D11 = dt.date(2023, 1, 9), dt.date(2023, 1, 10), dt.date(2023, 1, 11)
TS = dt.datetime(2023, 1, 11, 23, 59, 59)

# Made-up quotes: ETH has a gap and ties BTC on cap, DOGE has a zero rate and NULLs,
# ZZZ is off the watchlist.
GOLDEN = [
    ("BTC", D9, 100, 110, 90, 4e6, 2e9, 2e7),
    ("BTC", D10, 125, 130, 100, 6e6, 2.5e9, 2e7),
    ("BTC", D11, 100, 126, 98, 5e6, 2e9, 2e7),
    ("ETH", D9, 10, 11, 9, 1e6, 1e9, 1e8),
    ("ETH", D11, 20, 22, 18, 8e6, 2e9, 1e8),
    ("DOGE", D10, 0, 0, 0, 0, 0, 4e9),
    ("DOGE", D11, 0.5, 0.75, None, 3e6, None, 4e9),
    ("ZZZ", D11, 2, 3, 1, 1e6, 3e9, 1.5e9),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (c, TS, "USD", d, *[None if v is None else float(v) for v in vals], d)
        for c, d, *vals in GOLDEN
    ]
    return spark.createDataFrame(rows, REFINED)


def test_profile(golden):
    assert spark_rows(eda.profile(golden)) == [(8, 4, 3, D9, D11)]


def test_top_lists_in_order(golden):
    assert spark_rows(eda.top_market_cap(golden, D11)) == [(1, "ZZZ", 3.0), (2, "BTC", 2.0), (3, "ETH", 2.0),
                                                           (4, "DOGE", None)]
    assert [r[1:] for r in spark_rows(eda.top_supply(golden, D11))] == [("DOGE", 4.0), ("ZZZ", 1.5), ("ETH", 0.1),
                                                                         ("BTC", 0.02)]
    assert [r[1:] for r in spark_rows(eda.top_volume(golden, D11))] == [("ETH", 8.0), ("BTC", 5.0), ("DOGE", 3.0),
                                                                         ("ZZZ", 1.0)]
    assert [r[1:] for r in spark_rows(eda.top_price(golden, D11))] == [("BTC", 100.0), ("ETH", 20.0), ("ZZZ", 2.0),
                                                                        ("DOGE", 0.5)]


def test_leaders_and_their_history(golden):
    assert spark_rows(eda.top_coins(golden, D11, k=2)) == [("ZZZ", 1), ("BTC", 2)]
    spreads = sorted(spark_rows(eda.spread_series(golden, D11, k=2)))
    assert spreads == [(D9, "BTC", 20.0), (D10, "BTC", 30.0), (D11, "BTC", 28.0), (D11, "ZZZ", 2.0)]


def test_watchlist_returns(golden):
    got = {(r[1], r[0]): r[2] for r in spark_rows(eda.daily_returns(golden, ["BTC", "ETH", "DOGE"]))}
    assert got == {("BTC", D9): None, ("BTC", D10): 0.25, ("BTC", D11): -0.2, ("ETH", D9): None,
                   ("ETH", D11): 1.0, ("DOGE", D10): None, ("DOGE", D11): None}


def test_dominance_and_shares(golden):
    dom = {r[0]: r[1:] for r in spark_rows(market.btc_dominance(golden))}
    assert dom[D11] == (2e9, 7e9, 2e9 / 7e9)
    shares = [r for r in spark_rows(market.volume_shares(golden)) if r[0] == D10]
    assert sorted((r[1], r[3]) for r in shares) == [("BTC", 1.0), ("DOGE", 0.0)]


def test_top_k_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 2.0)], "coin_name string, v double")
    assert [(r["rank"], r["coin_name"]) for r in top_k(df, "v", 4).collect()] == [(1, "d"), (2, "a"), (3, "b"),
                                                                                   (4, "c")]


def test_results_do_not_depend_on_session_zone_or_ansi(spark):
    src = data_dir("sf0.01")
    base = spark_rows(refine.daily_rates(spark, src))
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        other = spark_rows(refine.daily_rates(spark, src))
        returns_other = spark_rows(eda.all_returns_report(spark, src))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    assert_same_rows(other, base, key=[0, 3])
    assert_same_rows(returns_other, spark_rows(eda.all_returns_report(spark, src)), key=[0, 1])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_down_and_avoid_python(spark):
    src = data_dir("sf0.01")
    top = _plan(eda.top_market_cap_report(spark, src))
    assert "TakeOrderedAndProject" in top and "timestamp" in top.split("DataFilters")[1].split("]")[0]
    series = _plan(eda.price_series_report(spark, src))
    assert "BroadcastHashJoin" in series and "LeftSemi" in series
    boards = _plan(market.leaderboards_report(spark, src))
    assert "WindowGroupLimit" in boards and "Partial" in boards
    refined = _plan(refine.daily_rates(spark, src))
    assert "partial_max" in refined and "Python" not in refined
    assert "Python" not in _plan(eda.all_returns_report(spark, src))


def test_rank_by_sort_matches_a_per_group_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from quotelake.operators.ranking import ntile_from_rank, rank_by_sort, ranking_order

    rnd = random.Random(5)
    # Made-up rows: one group holds most rows, values repeat so ties fall back to the name.
    rows = [("hot" if i % 4 else f"g{i % 7}", f"c{i:05d}", float(rnd.randint(0, 50)) if i % 9 else None)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "date string, coin_name string, market_cap double")
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        counts = df.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
        got = rank_by_sort(df, "date", "market_cap").join(counts, "date").select(
            "date", "coin_name", "rank", ntile_from_rank("rank", "n", 10).alias("tile"))
        got_rows = spark_rows(got)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    w = Window.partitionBy("date").orderBy(*ranking_order("market_cap"))
    want = df.select("date", "coin_name", F.row_number().over(w).alias("rank"), F.ntile(10).over(w).alias("tile"))
    assert_same_rows(got_rows, spark_rows(want), key=[0, 1])
