"""The exploration as SQL by name over catalog views.

``refined`` has the daily rows, ``raw`` every landed entry and ``current`` each
coin's latest quote.  Analysts write statements against these names and need not
know which tables or files are behind them.
"""

from __future__ import annotations

import sys
from contextlib import redirect_stdout
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotelake.lake import Lake
from quotelake.plans.current import CURRENT_TABLE, LATEST_QUOTES_SQL, merge_latest
from quotelake.plans.eda import DEFAULT_DAY, DEFAULT_K
from quotelake.plans.refine import REFINED_DAILY_RATES_SQL, REFINED_TABLE, refine_into
from quotelake.schemas import WATCHLIST
from quotelake.sources.tables import rate_entries, table_path

#: Each view's columns; all have ``coin_name`` and ``date`` (UTC).
VIEWS = {
    "refined": f"SELECT * FROM {{{REFINED_TABLE}}}",
    "raw": """SELECT name AS coin_name, date_from_unix_date(CAST(floor(unix_micros(`timestamp`) / 86400000000) AS INT)) AS date, *
              FROM {rate_entries}""",
    "current": f"SELECT as_of_date AS date, * FROM {{{CURRENT_TABLE}}}",
}


def create_views(lake: Lake, entries_path: str) -> None:
    """Register the landed entries as a table and the three views over the lake's tables."""
    lake.spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.qualified('rate_entries')} USING parquet LOCATION '{entries_path}'")
    for name, query in VIEWS.items():
        lake.sql(f"CREATE OR REPLACE VIEW {{{name}}} AS {query}")


PREVIEW = "SELECT * FROM {refined} LIMIT 100"


def _profile(view: str) -> str:
    """Coverage of a view, dated with its last day."""
    return f"""
SELECT statement, '{view}' AS subject, IF(statement = 'first_date', first, last) AS date, value
FROM (SELECT count(*) AS n, count(DISTINCT coin_name) AS coins, count(DISTINCT date) AS days, min(date) AS first, max(date) AS last
      FROM {{{view}}})
LATERAL VIEW stack(4, 'total_rows', CAST(n AS DOUBLE), 'total_coins', CAST(coins AS DOUBLE),
                   'total_period_in_days', CAST(days AS DOUBLE), 'first_date', CAST(NULL AS DOUBLE)) AS statement, value"""


def _top(statement: str, measure: str, value: str) -> str:
    """The leading coins of one day by a measure."""
    return f"""
SELECT '{statement}' AS statement, coin_name AS subject, date, CAST({value} AS DOUBLE) AS value
FROM (SELECT *, row_number() OVER (ORDER BY {measure} DESC NULLS LAST, coin_name) AS rank FROM
      (SELECT * FROM {{refined}} WHERE DT_PARTITION = DATE'{DEFAULT_DAY}'
       ORDER BY {measure} DESC NULLS LAST, coin_name LIMIT {DEFAULT_K}))"""


_WATCHED = ", ".join(f"'{coin}'" for coin in WATCHLIST)

STATEMENTS = [
    *map(_profile, VIEWS),
    _top("top_market_cap", "market_cap", "market_cap / 1e9"),
    _top("top_supply", "supply_ammount", "supply_ammount / 1e9"),
    _top("top_volume", "volume_exchanged", "volume_exchanged / 1e6"),
    _top("top_price", "exchange_rate", "exchange_rate"),
    _top("top_coin_set", "market_cap", "rank"),
    f"""
SELECT 'daily_return' AS statement, coin_name AS subject, date, (exchange_rate - open) / nullif(open, 0) AS value
FROM (SELECT *, lag(exchange_rate) OVER (PARTITION BY coin_name ORDER BY date) AS open
      FROM {{refined}} WHERE coin_name IN ({_WATCHED}))""",
]


def explore(lake: Lake) -> DataFrame:
    """Results of all statements as ``statement``, ``subject``, ``date`` and ``value``."""
    return reduce(DataFrame.union, [lake.sql(s) for s in STATEMENTS])


def explore_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the refined and current tables, show some rows (on the error stream) and explore by name."""
    lake, entries = Lake.scratch(spark, "views"), rate_entries(spark, source_dir)
    refine_into(lake, entries)
    merge_latest(lake, entries)
    create_views(lake, table_path(source_dir, "rate_entries"))
    with redirect_stdout(sys.stderr):
        lake.sql(PREVIEW).show(100)
    return explore(lake)


def _profile_sql(view: str) -> str:
    counts = {"total_rows": "count(*)", "total_coins": "count(DISTINCT coin_name)", "total_period_in_days": "count(DISTINCT date)"}
    rows = [f"SELECT '{name}', '{view}', max(date), CAST({n} AS DOUBLE) FROM {view}" for name, n in counts.items()]
    return " UNION ALL ".join([*rows, f"SELECT 'first_date', '{view}', min(date), NULL FROM {view}"])


def _top_sql(statement: str, measure: str, value: str) -> str:
    return f"""
SELECT '{statement}', coin_name, date, {value} FROM refined WHERE date = DATE '{DEFAULT_DAY}'
QUALIFY row_number() OVER (ORDER BY {measure} DESC NULLS LAST, coin_name) <= {DEFAULT_K}"""


#: Reference SQL (DuckDB) over a ``rate_entries`` view.
EXPLORE_SQL = f"""
WITH refined AS ({REFINED_DAILY_RATES_SQL}),
raw AS (SELECT name AS coin_name, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM rate_entries),
current AS (SELECT coin_name, as_of_date AS date FROM ({LATEST_QUOTES_SQL}))
""" + " UNION ALL ".join(
    f"SELECT * FROM ({part})"
    for part in [
        *map(_profile_sql, VIEWS),
        _top_sql("top_market_cap", "market_cap", "market_cap / 1e9"),
        _top_sql("top_supply", "supply_ammount", "supply_ammount / 1e9"),
        _top_sql("top_volume", "volume_exchanged", "volume_exchanged / 1e6"),
        _top_sql("top_price", "exchange_rate", "exchange_rate"),
        _top_sql("top_coin_set", "market_cap", "row_number() OVER (ORDER BY market_cap DESC NULLS LAST, coin_name)"),
        f"""
SELECT 'daily_return', coin_name, date, (exchange_rate - lag(exchange_rate) OVER w) / nullif(lag(exchange_rate) OVER w, 0)
FROM refined WHERE coin_name IN ({_WATCHED}) WINDOW w AS (PARTITION BY coin_name ORDER BY date)""",
    ]
)
