import pytest

from quotelake.plans import eda
from quotelake.plans.refine import REFINED_DAILY_RATES_SQL, daily_rates
from quotelake.schemas import REFINED_COLUMNS
from tests.conftest import data_dir
from tests.oracle import check_against_sql

SCALES = ["sf0.01", "odd"]

CASES = [
    (eda.profile_report, eda.PROFILE_SQL, None),
    (eda.top_market_cap_report, eda.TOP_MARKET_CAP_SQL, [0]),
    (eda.top_supply_report, eda.TOP_SUPPLY_SQL, [0]),
    (eda.top_volume_report, eda.TOP_VOLUME_SQL, [0]),
    (eda.top_price_report, eda.TOP_PRICE_SQL, [0]),
    (eda.top_coins_report, eda.TOP_COINS_SQL, [0]),
    (eda.price_series_report, eda.PRICE_SERIES_SQL, [0, 1]),
    (eda.market_cap_series_report, eda.MARKET_CAP_SERIES_SQL, [0, 1]),
    (eda.supply_series_report, eda.SUPPLY_SERIES_SQL, [0, 1]),
    (eda.volume_series_report, eda.VOLUME_SERIES_SQL, [0, 1]),
    (eda.spread_series_report, eda.SPREAD_SERIES_SQL, [0, 1]),
    (eda.leaders_history_report, eda.LEADERS_HISTORY_SQL, [0, 1]),
    (eda.watchlist_returns_report, eda.WATCHLIST_RETURNS_SQL, [0, 1]),
    (eda.all_returns_report, eda.ALL_RETURNS_SQL, [0, 1]),
]


@pytest.mark.parametrize("scale", SCALES)
def test_refined_rows_match_reference(spark, scale):
    d = daily_rates(spark, data_dir(scale))
    check_against_sql(d, data_dir(scale), REFINED_DAILY_RATES_SQL, key=[0, 3], columns=REFINED_COLUMNS)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("report,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, scale, report, sql, key):
    check_against_sql(report(spark, data_dir(scale)), data_dir(scale), sql, key=key)


@pytest.mark.parametrize("n", [5, 100, 10_000_000])
def test_preview_rows_are_refined_rows(spark, n):
    src = data_dir("sf0.01")
    d = daily_rates(spark, src)
    prev = eda.preview_report(spark, src, n=n)
    assert prev.columns == REFINED_COLUMNS
    rows = prev.collect()
    assert len(rows) == min(n, d.count())
    assert prev.subtract(d).count() == 0
    assert prev.distinct().count() == len(rows)
