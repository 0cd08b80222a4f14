import datetime as dt

import numpy as np
import pandas as pd
import pytest

from quotelake.plans import patterns
from quotelake.plans.patterns import pattern_matches
from quotelake.plans.refine import daily_rates, with_refined
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, spark_rows


def brute(prices, length=20):
    windows = []
    for coin in sorted({c for c, _, _ in prices}):
        rows = sorted((d, r) for c, d, r in prices if c == coin)
        for i in range(len(rows) - length + 1):
            rates = np.array([r for _, r in rows[i : i + length]])
            if rates.min() < rates.max():
                after = rows[i + length][1] / rates[-1] - 1 if i + length < len(rows) else None
                windows.append((coin, rows[i][0], rows[i + length - 1][0], (rates - rates.mean()) / rates.std(), after))
    shapes = np.array([w[3] for w in windows])
    for coin, start, end, shape, _ in {w[0]: w for w in windows}.values():
        apart = np.sqrt(((shapes - shape) ** 2).sum(axis=1))
        fits = [(round(d, 9), w[0], w[1], w, d) for d, w in zip(apart, windows) if w[2] < start]
        if fits:
            *_, match, distance = min(fits, key=lambda f: f[:3])
            yield coin, start, end, *match[:3], float(distance), match[4]


@pytest.mark.parametrize("scale, block_size", [("sf0.001", 10), ("odd", 256)])
def test_matches_equal_brute_force(spark, scale, block_size):
    prices = duck(data_dir(scale)).execute(with_refined("SELECT coin_name, date, exchange_rate FROM d WHERE exchange_rate > 0")).fetchall()
    expected = list(brute(prices))
    assert len(expected) > 5
    assert_same_rows(spark_rows(pattern_matches(daily_rates(spark, data_dir(scale)), block_size=block_size)), expected, key=[0], rel=1e-7)


def test_small_parts_find_the_same_matches(monkeypatch):
    for name, value in {"COINS": 3, "ASKED": 2, "GIVEN": 7}.items():
        monkeypatch.setattr(patterns, name, value)
    rng, epoch = np.random.default_rng(2), dt.date(1970, 1, 1)
    rates = {f"C{i:02}": np.exp(np.cumsum(rng.normal(0, 0.1, 30 + 3 * i))) for i in range(11)}  # made-up walks
    rates["C10"] = rates["C04"]
    rows = pd.DataFrame({"coin_name": list(rates), "_days": [np.arange(len(r)) for r in rates.values()], "_values": list(rates.values())})
    found = patterns._matcher(5)(rows.assign(_block=0, _lo=0, _hi=0))
    found = found.sort_values(["distance", "match_coin", "match_start"]).drop_duplicates("coin_name")
    expected = {m[0]: m for m in brute([(c, epoch + dt.timedelta(days=d), v) for c, r in rates.items() for d, v in enumerate(r)], 5)}
    got = {r.coin_name: (r.match_coin, epoch + dt.timedelta(days=int(r.match_start))) for r in found.itertuples()}
    assert got == {c: (m[3], m[4]) for c, m in expected.items()}
