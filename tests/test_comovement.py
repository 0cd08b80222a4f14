import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from quotelake.plans import comovement, eda
from quotelake.plans.refine import daily_rates
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, spark_rows


def _brute_force_groups(returns, min_days=30, threshold=0.9):
    series = {}
    for day, coin, r in returns:
        if r is not None:
            series.setdefault(coin, {})[day] = r
    coins = sorted(series)
    parent = {c: c for c in coins}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for i, a in enumerate(coins):
        for b in coins[i + 1:]:
            days = sorted(set(series[a]) & set(series[b]))
            if len(days) < min_days:
                continue
            x = [series[a][d] for d in days]
            y = [series[b][d] for d in days]
            if min(x) == max(x) or min(y) == max(y):
                continue
            mx, my = sum(x) / len(x), sum(y) / len(y)
            cov = sum((p - mx) * (q - my) for p, q in zip(x, y))
            r = cov / math.sqrt(sum((p - mx) ** 2 for p in x) * sum((q - my) ** 2 for q in y))
            if r >= threshold:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in coins:
        groups.setdefault(find(c), []).append(c)
    return [(c, min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_match_brute_force(spark, scale):
    returns = duck(data_dir(scale)).execute(eda.ALL_RETURNS_SQL).fetchall()
    expected = _brute_force_groups(returns)
    got = spark_rows(comovement.correlated_groups_report(spark, data_dir(scale)))
    assert_same_rows(got, expected, key=[0])


def _returns(spark, series):
    start = dt.date(2023, 1, 1)
    rows = [(start + dt.timedelta(days=i), coin, v) for coin, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, coin_name string, perc_diff double")


def test_small_blocks_give_the_same_groups(spark):
    returns = eda.daily_returns(daily_rates(spark, data_dir("sf0.01")))
    big, small = comovement.correlated_groups(returns), comovement.correlated_groups(returns, block_size=7)
    assert_same_rows(spark_rows(small), spark_rows(big), key=[0])


def test_nearly_constant_series_and_chains_of_links(spark):
    rng = random.Random(4)
    noise = [rng.random() for _ in range(40)]
    series = {"N1": [0.5 + 1e-9 * x for x in noise], "N2": [0.7 + 2e-9 * x for x in noise], "flat": [0.1] * 40}
    # Made-up coins, each 0.95 correlated with the next one only.
    walk = [rng.gauss(0, 1) for _ in range(40)]
    for i in range(12):
        series[f"W{i:02}"] = walk
        walk = [0.95 * x + 0.28 * rng.gauss(0, 1) for x in walk]
    returns = _returns(spark, series)
    found = {r.coin_name: r.group_id for r in comovement.correlated_groups(returns, block_size=5).collect()}
    assert found == {c: g for c, g, _ in _brute_force_groups([(d, c, v) for c, x in series.items() for d, v in enumerate(x)])}
    assert found["N2"] == "N1" and "flat" not in found


def test_identical_coins_do_not_emit_all_pairs(spark):
    series = {f"C{i:03}": [0.1 * ((d * 7) % 5) for d in range(31)] for i in range(300)}
    assert comovement.coin_links(_returns(spark, series)).count() < 2000


def _brute_force_tree(returns, min_days=30):
    """All pairs in order, each kept unless its coins are connected already."""
    series = {}
    for day, coin, r in returns:
        if r is not None:
            series.setdefault(coin, {})[day] = r
    pairs = []
    for a in series:
        for b in series:
            days = sorted(set(series[a]) & set(series[b])) if a < b else []
            x, y = np.array([series[a][d] for d in days]), np.array([series[b][d] for d in days])
            if len(days) >= min_days and x.min() < x.max() and y.min() < y.max():
                x, y = x - x.mean(), y - y.mean()
                pairs.append((a, b, float(x @ y / math.sqrt((x @ x) * (y @ y)))))
    group, tree = {c: {c} for c in series}, []
    for a, b, r in sorted(pairs, key=lambda p: (-round(p[2], 9), p[:2])):
        if group[a] is not group[b]:
            group[a] |= group[b]
            for c in group[b]:
                group[c] = group[a]
            tree.append((a, b, r))
    return tree


@pytest.mark.parametrize("scale, block_size", [("sf0.01", 40), ("odd", 256)])
def test_tree_matches_brute_force(spark, scale, block_size):
    returns = duck(data_dir(scale)).execute(eda.ALL_RETURNS_SQL).fetchall()
    daily = eda.daily_returns(daily_rates(spark, data_dir(scale)))
    tree = comovement.correlation_tree(daily, block_size=block_size)
    assert_same_rows(spark_rows(tree), _brute_force_tree(returns), key=[0, 1])
    if scale == "odd":  # cut at 0.9, the tree falls into the groups of linked coins
        groups = {r.coin_name: r.group_id for r in comovement.correlated_groups(daily).collect()}
        cut = {(r.coin_a, r.coin_b) for r in tree.where("correlation >= 0.9").collect()}
        assert {c for pair in cut for c in pair} == set(groups) and all(groups[a] == groups[b] for a, b in cut)


@pytest.mark.parametrize("scale, block_size", [("sf0.01", 30), ("odd", 256)])
def test_pegged_coins_match_sql(spark, scale, block_size):
    found = comovement.pegged_coins(daily_rates(spark, data_dir(scale)), block_size=block_size)
    expected = duck(data_dir(scale)).execute(comovement.PEGGED_COINS_SQL).fetchall()
    assert expected
    assert_same_rows(spark_rows(found), expected, key=[0, 1])


def _blocks(values, split):
    """Columns of ``values`` (NaN: no value that day) as the rows that a task gets for two blocks."""
    there = ~np.isnan(values)
    return pd.DataFrame({
        "coin_name": [f"C{i:03}" for i in range(values.shape[1])], "_days": [np.flatnonzero(t) for t in there.T],
        "_values": [v[t] for v, t in zip(values.T, there.T)], "_block": [int(i >= split) for i in range(values.shape[1])], "_lo": 0, "_hi": int(split < values.shape[1]),
    })


@pytest.mark.parametrize("split", [60, 25])
def test_tree_of_a_block_pair_looks_closely_at_few_pairs(monkeypatch, split):
    for name, value in {"TILE": 16, "HUBS": 12, "MANY": 200}.items():
        monkeypatch.setattr(comovement, name, value)
    looked, exactly = [], comovement.Returns.exactly
    monkeypatch.setattr(comovement.Returns, "exactly", lambda a, b, i, j: looked.append(len(i)) or exactly(a, b, i, j))
    rng = np.random.default_rng(3)  # made-up returns with gaps, copies and a common trend
    values = rng.normal(size=(90, 60)) + rng.normal(size=(90, 1))
    values[:, 50:] = values[:, 5:15]
    values[rng.random(values.shape) < 0.1] = np.nan
    values[:, 20:30][:50] = np.nan
    found = comovement._strongest(30)(_blocks(values, split))
    rows = [(d, f"C{i:03}", v) for (d, i), v in np.ndenumerate(values) if not np.isnan(v)]
    if split == 60:
        assert_same_rows(list(found.itertuples(index=False, name=None)), _brute_force_tree(rows), key=[0, 1])
    else:  # pairs within a block are other tasks' work; those of the whole tree between the blocks must be here
        between = {(a, b) for a, b, _ in _brute_force_tree(rows) if a < "C025" <= b}
        assert between and between <= set(zip(found["coin_a"], found["coin_b"]))
    assert sum(looked) < 60 * 59 / 4


def test_only_prices_close_on_enough_days_are_compared(monkeypatch):
    monkeypatch.setattr(comovement, "CELLS", 100)
    rng = np.random.default_rng(5)
    x, y = (np.where(rng.random((40, n)) < 0.1, np.nan, rng.choice([1.0, 2.0, 3.0], n) + rng.normal(0, 0.004, (40, n))) for n in (30, 23))
    apart = np.abs(x[:, :, None] - y[:, None]) / np.fmax(x[:, :, None], y[:, None])
    expected = set(zip(*np.nonzero((apart <= 0.01).sum(axis=0) >= 20)))
    found = [pair for i, j in comovement._often_close(x, y, 0.01, 20) for pair in zip(i, j)]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_series_travel_as_often_whatever_the_number_of_coins(spark):
    coins = 30 * comovement.LEAST_SIZE
    returns = spark.range(coins).selectExpr("date'2023-01-01' AS date", "concat('C', id) AS coin_name", "0.1D AS perc_diff")
    assert sum(r["count"] for r in comovement.block_pairs(returns).count().collect()) == comovement.BLOCKS * coins
