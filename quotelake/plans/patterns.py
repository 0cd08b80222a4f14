"""For each coin's latest price pattern, the most similar earlier one of any coin.

A pattern is the shape of LENGTH quotes in a row: centred, and measured in their
own standard deviations.  All shapes then have the same norm, so the nearest is
the one with the largest inner product, which matrix products find for one pair
of blocks of coins after another.  Only shapes about as near as the nearest are
measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans.comovement import BLOCK_SIZE, block_pairs, two_sides
from quotelake.plans.refine import daily_rates

LENGTH = 20
#: Distances are compared by this many decimals.
DECIMALS = 9
#: Inner products this close to the largest are measured exactly, as single precision errs by less for LENGTH quotes.
CLOSE = 2e-4
#: Coins whose windows are held at once, and the latest and the earlier windows of one matrix product.
COINS, ASKED, GIVEN = 512, 256, 2048

MATCHES = (
    "coin_name string, window_start int, window_end int, match_coin string, match_start int, match_end int, "
    "distance double, next_change double"
)


class _Windows:
    """Windows with a shape: their coins, dates, next changes and shapes."""

    def __init__(self, coin, start, end, change, shape):
        self.coin, self.start, self.end, self.change, self.shape = coin, start, end, change, shape

    @classmethod
    def of(cls, coins: pd.DataFrame, length: int) -> _Windows:
        """All windows of several coins, by coin and date."""
        parts = [(np.zeros(0, object), np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros((0, length)))]
        for coin, days, rates in zip(coins["coin_name"], coins["_days"], coins["_values"], strict=True):
            if len(rates) >= length:
                seen = np.lib.stride_tricks.sliding_window_view(rates, length)
                parts.append((np.full(len(seen), coin, object), days[: len(seen)], days[length - 1 :], np.append(rates[length:], np.nan), seen))
        coin, start, end, following, seen = map(np.concatenate, zip(*parts, strict=True))
        kept = np.flatnonzero(seen.min(axis=1) < seen.max(axis=1))
        seen = seen[kept]
        shape = seen / np.abs(seen).max(axis=1, keepdims=True)
        shape -= shape.mean(axis=1, keepdims=True)
        shape /= np.sqrt((shape**2).mean(axis=1, keepdims=True))
        return cls(coin[kept], start[kept], end[kept], following[kept] / seen[:, -1] - 1, shape)

    def at(self, some: np.ndarray) -> _Windows:
        return _Windows(self.coin[some], self.start[some], self.end[some], self.change[some], self.shape[some])

    def latest(self) -> _Windows:
        """Each coin's last window; a coin's windows follow each other."""
        return self.at(np.flatnonzero(np.append(self.coin[1:] != self.coin[:-1], True)[: len(self.coin)]))


def _parts(coins: pd.DataFrame, length: int) -> Iterator[_Windows]:
    for k in range(0, max(1, len(coins)), COINS):
        yield _Windows.of(coins.iloc[k : k + COINS], length)


def _alike(asked: _Windows, given: _Windows, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asked window and one of ``given`` that ended before it, about as near as the nearest so far.

    Both are in order, by start and by end.  ``best`` holds the largest inner products and is kept up to date.
    """
    shapes, wanted, found = given.shape.astype(np.float32), asked.shape.astype(np.float32), [(np.zeros(0, int), np.zeros(0, int))]
    starts, first = np.unique(asked.start, return_index=True)
    for low, high, earlier in zip(first, [*first[1:], len(wanted)], np.searchsorted(given.end, starts), strict=True):
        for i in range(low, high, ASKED):
            rows = slice(i, min(high, i + ASKED))
            for j in range(0, earlier, GIVEN):
                alike = wanted[rows] @ shapes[j : min(earlier, j + GIVEN)].T
                most = alike.max(axis=1)
                near = np.flatnonzero(most >= best[rows] - CLOSE)
                if len(near):
                    best[rows] = np.maximum(best[rows], most)
                    k, m = np.nonzero(alike[near] >= best[rows][near][:, None] - CLOSE)
                    found.append((near[k] + i, m + j))
    i, j = map(np.concatenate, zip(*found, strict=True))
    return i, j


def _nearest(asked: pd.DataFrame, given: pd.DataFrame, length: int) -> pd.DataFrame:
    """The best window of ``given`` that ended before each latest one of ``asked`` began."""
    latest = [part.latest() for part in _parts(asked, length)]
    latest = _Windows(*(np.concatenate([getattr(w, c) for w in latest]) for c in ("coin", "start", "end", "change", "shape")))
    latest = latest.at(np.argsort(latest.start, kind="stable"))
    best, matches = np.full(len(latest.coin), -np.inf, np.float32), []
    for part in _parts(given, length):
        part = part.at(np.argsort(part.end, kind="stable"))
        i, j = _alike(latest, part, best)
        apart = np.concatenate([np.zeros(0), *(
            np.sqrt(((part.shape[j[k : k + 65536]] - latest.shape[i[k : k + 65536]]) ** 2).sum(axis=1)) for k in range(0, len(i), 65536)
        )])
        found = pd.DataFrame({
            "coin_name": latest.coin[i], "window_start": latest.start[i], "window_end": latest.end[i], "match_coin": part.coin[j],
            "match_start": part.start[j], "match_end": part.end[j], "distance": apart, "next_change": part.change[j],
        })
        found = found.assign(rounded=found["distance"].round(DECIMALS)).sort_values(["rounded", "match_coin", "match_start"])
        matches.append(found.drop_duplicates("coin_name").drop(columns="rounded"))
    return pd.concat(matches)


def _matcher(length: int):
    def match(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b, same = two_sides(pdf)
        return _nearest(a, b, length) if same else pd.concat([_nearest(a, b, length), _nearest(b, a, length)])

    return match


def pattern_matches(refined: DataFrame, length: int = LENGTH, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One row per coin that has a match, with the columns of :data:`MATCHES`, days as dates.

    Quotes follow each other by date, whatever lies between, and only positive
    ones count.  Windows of equal rates have no shape.  A match ends before the
    coin's own window begins; of equal distances, the smaller coin and then the
    earlier window wins.  ``next_change`` is the match's next return, NULL if none follows.
    """
    prices = refined.where("exchange_rate > 0")
    matches = block_pairs(prices, block_size, "exchange_rate").applyInPandas(_matcher(length), MATCHES)
    rank = F.struct(F.round("distance", DECIMALS).alias("rounded"), "match_coin", "match_start", *[
        c for c in matches.columns if c not in ("coin_name", "match_coin", "match_start")
    ])
    best = matches.groupBy("coin_name").agg(F.min(rank).alias("best")).select("coin_name", "best.*")
    change = F.when(~F.isnan("next_change"), F.col("next_change")).alias("next_change")
    days = {c: F.date_from_unix_date(c).alias(c) for c in ("window_start", "window_end", "match_start", "match_end")}
    return best.select(*[(days | {"next_change": change}).get(c, F.col(c)) for c in matches.columns])


def pattern_matches_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return pattern_matches(daily_rates(spark, source_dir, columns=["exchange_rate"]))
