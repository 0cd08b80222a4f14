"""Price levels against exhaustive search."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from quotelake.plans.regimes import price_regimes, price_regimes_report, split_levels
from tests.conftest import data_dir
from tests.oracle import duck


def exhaustive(x):
    """The best division by trying all."""
    n, found = len(x), []
    price = 3 * x.var() * np.log(n)
    for k in range(n // 7 if n >= 14 else 1):
        for cut in combinations(range(7, n - 6), k):
            starts = [0, *cut]
            parts = [x[a:b] for a, b in zip(starts, [*cut, n])]
            if min(map(len, parts)) >= min(7, n):
                found.append((sum(((p - p.mean()) ** 2).sum() + price for p in parts), len(parts), starts))
    least = min(f[0] for f in found)
    return min((f for f in found if f[0] <= least * (1 + 1e-9) + 1e-15), key=lambda f: f[1:])[2]


@pytest.mark.parametrize("seed", range(12))
def test_equals_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.normal(size=5), 7)[: rng.integers(1, 34)] + rng.normal(size=1) * 0.1
    x = x + rng.normal(size=len(x)) * rng.choice([0, 0.05, 0.5])
    assert split_levels(x) == exhaustive(x)


def test_steps_of_a_made_up_price(spark):
    rates = [1.0] * 8 + [float("nan")] * 0 + [0.0] + [4.0] * 7 + [1.0] * 9
    rows = [("A", dt.date(2023, 1, 1) + dt.timedelta(days=i), r) for i, r in enumerate(rates)] + [("B", dt.date(2023, 1, 5), 3.0)]
    found = price_regimes(spark.createDataFrame(rows, "coin_name string, date date, exchange_rate double")).collect()
    assert sorted((r.coin_name, r.regime, r.first_date.day, r.last_date.day, r.quotes, round(r.level, 9)) for r in found) == [
        ("A", 1, 1, 8, 8, 1.0), ("A", 2, 10, 16, 7, 4.0), ("A", 3, 17, 25, 9, 1.0), ("B", 1, 5, 5, 1, 3.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regimes_cover_each_history(spark, scale):
    from quotelake.plans.refine import with_refined

    expected = duck(data_dir(scale)).execute(with_refined("SELECT coin_name, count(*) FROM d WHERE exchange_rate > 0 GROUP BY 1")).fetchall()
    found = price_regimes_report(spark, data_dir(scale)).groupBy("coin_name").sum("quotes").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
