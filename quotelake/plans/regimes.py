"""Periods in which a coin's price kept to one level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quotelake.plans.refine import daily_rates

#: Fewest quotes of a period, and the price of one more period in variances per log of the history's length.
LEAST_QUOTES, PENALTY = 7, 3.0
#: Costs that differ by less, relatively, are equal.
EQUAL = 1e-9

REGIMES = "coin_name string, regime int, first_date date, last_date date, quotes long, level double"


def split_levels(x: np.ndarray, least: int = LEAST_QUOTES, penalty: float = PENALTY) -> list[int]:
    """Where to begin each period so that squared deviations from the periods' means, plus a price per period, are least.

    From the end backwards, the best division of each rest of the series follows
    from those of the shorter rests.  Of equal costs, fewer periods win, then
    the earlier first border.
    """
    n = len(x)
    if n < 2 * least or x.min() == x.max():
        return [0]
    x = x - x.mean()
    price = penalty * np.mean(x * x) * np.log(n)
    one, two = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    cost, periods, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for i in range(n - least, -1, -1):
        end = np.arange(i + least, n + 1)
        total = two[end] - two[i] - (one[end] - one[i]) ** 2 / (end - i) + price + cost[end]
        tied = np.flatnonzero(total <= total.min() * (1 + EQUAL))
        best = tied[periods[end[tied]].argmin()]
        cost[i], periods[i], after[i] = total[best], periods[end[best]] + 1, end[best]
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def _regimes(history: pd.DataFrame) -> pd.DataFrame:
    history = history.sort_values("date")
    x = np.log(history["exchange_rate"].to_numpy())
    starts = np.array(split_levels(x))
    ends = np.append(starts[1:], len(x))
    return pd.DataFrame(
        {
            "coin_name": history["coin_name"].iloc[0],
            "regime": np.arange(1, len(starts) + 1),
            "first_date": history["date"].to_numpy()[starts],
            "last_date": history["date"].to_numpy()[ends - 1],
            "quotes": ends - starts,
            "level": [np.exp(x[a:b].mean()) for a, b in zip(starts, ends, strict=True)],
        }
    )


def price_regimes(refined: DataFrame) -> DataFrame:
    """Each coin's periods, numbered by date, with their length and mean level.

    Rows without a positive ``exchange_rate`` don't count.  A coin has at most one
    row per calendar day, so its history fits into a task.
    """
    rows = refined.where("exchange_rate > 0").select("coin_name", "date", "exchange_rate")
    return rows.groupBy("coin_name").applyInPandas(_regimes, REGIMES)


def price_regimes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_regimes(daily_rates(spark, source_dir, columns=["exchange_rate"]))
