import unicodedata

import pytest

from quotelake.plans import audit, coins
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, check_against_sql, duck, spark_rows

SCALES = ["sf0.01", "odd"]

CASES = [
    (audit.late_entries_report, audit.LATE_ENTRIES_SQL, [0]),
    (audit.revised_closes_report, audit.REVISED_CLOSES_SQL, [0, 1]),
    (audit.duplicate_entries_report, audit.DUPLICATE_ENTRIES_SQL, [0, 1]),
    (audit.quality_checks_report, audit.QUALITY_CHECKS_SQL, [0, 1, 2]),
    (audit.poll_staleness_report, audit.POLL_STALENESS_SQL, [0]),
    (audit.live_vs_close_report, audit.LIVE_VS_CLOSE_SQL, [0, 1]),
    (audit.close_sources_report, audit.CLOSE_SOURCES_SQL, [0]),
    (audit.watchlist_gaps_report, audit.WATCHLIST_GAPS_SQL, [0, 1]),
    (audit.stale_coins_report, audit.STALE_COINS_SQL, [0]),
    (audit.payload_day_shifts_report, audit.PAYLOAD_DAY_SHIFTS_SQL, [0, 1]),
    (coins.list_changes_report, coins.LIST_CHANGES_SQL, [0, 1]),
    (coins.dimension_job, coins.DIMENSION_SQL, [0, 5]),
    (coins.unmatched_coins_report, coins.UNMATCHED_COINS_SQL, [0]),
    (coins.with_coin_names_report, coins.WITH_COIN_NAMES_SQL, [0, 1]),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("report,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, scale, report, sql, key):
    check_against_sql(report(spark, data_dir(scale)), data_dir(scale), sql, key=key, rel=1e-9)


def _white_space(ch):
    return ch.isspace() and unicodedata.category(ch) in ("Zs", "Zl", "Zp", "Cc")


@pytest.mark.parametrize("scale", SCALES)
def test_case_collisions_brute_force(spark, scale):
    rows = duck(data_dir(scale)).execute("SELECT DISTINCT response_id, pos, name FROM rate_entries").fetchall()
    per_name = {}
    for _, _, name in rows:
        per_name[name] = per_name.get(name, 0) + 1

    def norm(n):
        i, j = 0, len(n)
        while i < j and _white_space(n[i]):
            i += 1
        while j > i and _white_space(n[j - 1]):
            j -= 1
        return n[i:j].upper()

    groups = {}
    for name in per_name:
        groups.setdefault(norm(name), []).append(name)
    expected = [(k, n, per_name[n]) for k, names in groups.items() if len(names) >= 2 for n in names]
    assert_same_rows(spark_rows(audit.case_collisions_report(spark, data_dir(scale))), expected, key=[1])


def test_dimension_merges_incrementally(spark):
    from pyspark.sql import functions as F

    from quotelake.lake import Lake
    from quotelake.sources.tables import coin_snapshots

    snaps = coin_snapshots(spark, data_dir("odd"))
    days = sorted(r[0] for r in snaps.select("DT_PARTITION").distinct().collect())
    full = spark_rows(coins.dimension_versions(snaps))
    lake = Lake.scratch(spark, "dimension")
    # The newest half first, then single snapshots out of order, then everything again.
    merged = coins.merge_dimension(lake, snaps.where(F.col("DT_PARTITION") >= days[len(days) // 2]))
    for day in days[1 : len(days) // 2 : 2] + days[0 : len(days) // 2 : 2]:
        merged = coins.merge_dimension(lake, snaps.where(F.col("DT_PARTITION") == day))
    assert_same_rows(spark_rows(merged), full, key=[0, 5])
    assert_same_rows(spark_rows(coins.merge_dimension(lake, snaps)), full, key=[0, 5])
