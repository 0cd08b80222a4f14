"""Learning jobs on small made-up histories with planted structure."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quotelake.plans import models, refine
from quotelake.plans.eda import ALL_RETURNS_SQL, daily_returns
from quotelake.plans.refine import daily_rates
from quotelake.schemas import REFINED
from tests.conftest import data_dir
from tests.oracle import duck


def _history(spark, coins, days, rate_fn):
    start = dt.date(2023, 1, 1)
    rows = []
    for c in coins:
        for i in range(days):
            d = start + dt.timedelta(days=i)
            rate = rate_fn(c, i)
            rows.append((c, None, "USD", d, rate, rate, rate, 1e6 * (1 + (i % 3)), None, None, d))
    return spark.createDataFrame(rows, REFINED)


def test_clusters_separate_planted_shapes(spark):
    rnd = random.Random(1)
    noise = {(c, i): rnd.gauss(0, 0.002) for c in range(10) for i in range(60)}

    def rate(c, i):
        name = int(c[1:])
        wave = math.sin(i / 3.0) if name < 5 else math.cos(i / 2.0 + 1)
        return 100 * (1 + 0.05 * wave + noise[(name, i)])

    # Made-up coins: P0..P4 share one oscillation, P5..P9 another.
    df = _history(spark, [f"P{i}" for i in range(10)], 60, rate)
    out = {r.coin_name: r.cluster for r in models.return_clusters(daily_returns(df), clusters=(2,)).collect()}
    assert len(out) == 10
    assert len({out[f"P{i}"] for i in range(5)}) == 1
    assert len({out[f"P{i}"] for i in range(5, 10)}) == 1
    assert out["P0"] != out["P9"]
    assert models.return_clusters(daily_returns(df)).first().silhouette > 0.8
    short = _history(spark, ["P0", "flat"], 5, lambda c, i: 1.0)
    assert {(r.coin_name, r.cluster) for r in models.return_clusters(daily_returns(short)).collect()} == {("P0", None), ("flat", None)}


def test_every_coin_of_the_folder_is_returned(spark):
    folder = data_dir("sf0.01")
    coins = {r[0] for r in daily_rates(spark, folder).select("coin_name").distinct().collect()}
    clusters = models.return_clusters_report(spark, folder).collect()
    assert {r.coin_name for r in clusters} == coins
    assert {r.coin_name for r in models.direction_model_report(spark, folder).collect()} == coins
    assert -1 <= clusters[0].silhouette <= 1


def test_direction_model_learns_a_planted_rule(spark):
    rnd = random.Random(3)
    # Made-up market: every coin's return alternates sign day by day, with random size.
    sizes = {(c, i): 0.01 + rnd.random() * 0.05 for c in range(20) for i in range(80)}
    rates = {}

    def rate(c, i):
        k = int(c[1:])
        if i == 0:
            rates[(k, 0)] = 100.0
        else:
            sign = 1 if i % 2 else -1
            rates[(k, i)] = rates[(k, i - 1)] * (1 + sign * sizes[(k, i)])
        return rates[(k, i)]

    df = _history(spark, [f"Q{i}" for i in range(20)], 80, rate)
    rows = models.direction_model(df, holdout_days=14).collect()
    assert rows[0].holdout_accuracy > 0.9 > rows[0].majority_share
    assert {r.coin_name for r in rows} == {f"Q{i}" for i in range(20)}
    assert all(r.date == dt.date(2023, 1, 1) + dt.timedelta(days=79) for r in rows)
    # Day 79 is odd-indexed, so it rose; the rule says the next day falls.
    assert sum(not r.predicted_up for r in rows) >= 18


def test_models_run_after_a_table_was_written(spark):
    # Writing a table registers a listener, after which a fitted model can't be sent to executors.
    folder = data_dir("sf0.001")
    refine.rows_per_day_job(spark, folder).count()
    scored = models.direction_model_report(spark, folder).where("prob_up IS NOT NULL").collect()
    assert scored and all(0 < r.prob_up < 1 and r.predicted_up == (r.prob_up > 0.5) for r in scored)
    assert models.return_clusters_report(spark, folder).count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_learns_only_from_the_past(spark, scale):
    returns = daily_returns(daily_rates(spark, data_dir(scale)))
    rows = models.direction_backtest(returns).collect()
    assert rows and all(0 < r.p_rise < 1 for r in rows)

    def loss(column):
        return -sum(math.log(r[column] if r.rose else 1 - r[column]) for r in rows) / len(rows)

    assert loss("p_rise") <= 1.05 * loss("base_rate")
    day = dt.date(2023, 1, 20)
    # Without the days after it, a day's score stays as it was.
    cut = {(r.coin_name, r.date): r.p_rise for r in models.direction_backtest(returns.where(F.col("date") <= day)).collect()}
    assert cut and all(cut[r.coin_name, r.date] == r.p_rise for r in rows if (r.coin_name, r.date) in cut)
    examples = duck(data_dir(scale)).execute(f"""
        SELECT count(*) FROM (SELECT *, lead(perc_diff) OVER (PARTITION BY coin_name ORDER BY date) AS n FROM ({ALL_RETURNS_SQL}))
        WHERE perc_diff IS NOT NULL AND n IS NOT NULL AND date >= DATE '2022-12-01'""").fetchone()[0]
    assert len([r for r in rows if r.date >= dt.date(2022, 12, 1)]) == examples
