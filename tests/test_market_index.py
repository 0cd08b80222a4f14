import pytest

from quotelake.plans import market
from quotelake.plans.refine import REFINED_DAILY_RATES_SQL
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, spark_rows


def expected(rows, k=10):
    """The index by a plain walk through the days."""
    days = {}
    for coin, day, rate, cap in rows:
        days.setdefault(day, []).append((coin, rate, cap))
    last, base, before, month = {}, None, None, None
    for day in sorted(days):
        last |= {coin: rate for coin, rate, _ in days[day] if rate is not None}
        value = None
        if base:
            value = before * sum(w * last[coin] / r for coin, w, r in base)
        if (day.year, day.month) != month:
            month = day.year, day.month
            top = sorted((x for x in days[day] if (x[2] or 0) > 0 and (x[1] or 0) > 0), key=lambda x: (-x[2], x[0]))[:k]
            if top:
                total = sum(x[2] for x in top)
                value = 100.0 if value is None else value
                base, before = [(coin, cap / total, rate) for coin, rate, cap in top], value
        if value is not None:
            yield day, value, len(base)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_matches_a_walk_through_the_days(spark, scale):
    src = data_dir(scale)
    rows = duck(src).execute(f"SELECT coin_name, date, exchange_rate, market_cap FROM ({REFINED_DAILY_RATES_SQL})").fetchall()
    assert_same_rows(spark_rows(market.market_index_report(spark, src)), list(expected(rows)), key=[0], rel=1e-9)
