import pytest

from quotelake.plans import eda, steps
from tests.conftest import data_dir
from tests.oracle import check_against_sql, spark_rows

CASES = [
    (steps.day_rows, steps.DAY_ROWS_SQL, [0]),
    (steps.watchlist_rows, steps.WATCHLIST_ROWS_SQL, [0, 3]),
    (steps.leaders_rows, steps.LEADERS_ROWS_SQL, [0, 3]),
    (steps.open_close, steps.OPEN_CLOSE_SQL, [0, 1]),
    (steps.catalog_profile, eda.PROFILE_SQL, None),
]


@pytest.mark.parametrize("report,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_reference(spark, report, sql, key):
    check_against_sql(report(spark, data_dir("odd")), data_dir("odd"), sql, key=key)


def test_parsed_and_unnested_agree(spark):
    src = data_dir("sf0.01")
    docs = {r.response_id: r.entries for r in steps.parsed_rate_documents(spark, src).collect()}
    per_doc = {}
    for r in steps.unnested_rates(spark, src).select("response_id").collect():
        per_doc[r.response_id] = per_doc.get(r.response_id, 0) + 1
    # The unnested count drops repeated keys; the parsed map keeps them.
    assert set(k for k, v in docs.items() if v) == set(per_doc)
    assert all(per_doc[k] <= docs[k] for k in per_doc)
    pages = spark_rows(steps.parsed_coin_pages(spark, src))
    assert pages and sum(r[3] for r in pages) >= steps.unnested_coins(spark, src).select("name").distinct().count()
