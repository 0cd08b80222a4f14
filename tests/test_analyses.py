import math

import pytest

from quotelake.plans import eda, market
from tests.conftest import data_dir
from tests.oracle import  duck, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approximations_stay_within_bounds(spark, scale):
    src = data_dir(scale)
    con = duck(src)
    exact = dict(con.execute(
        "SELECT CAST(timezone('UTC', \"timestamp\") AS DATE), count(DISTINCT name) FROM rate_entries "
        "WHERE \"timestamp\" IS NOT NULL GROUP BY 1").fetchall())
    approx = dict(spark_rows(market.approx_distinct_coins_report(spark, src)))
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(2, 0.05 * n)

    values = {}
    for day, _, r in con.execute(eda.ALL_RETURNS_SQL).fetchall():
        if r is not None:
            values.setdefault(day, []).append(r)
    got = {r[0]: r[1:] for r in spark_rows(market.approx_return_quantiles_report(spark, src))}
    assert set(got) == set(values)
    for day, vals in values.items():
        vals.sort()
        n, p50, p95 = got[day]
        assert n == len(vals)
        for q, v in ((0.5, p50), (0.95, p95)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [j + 1 for j, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol
