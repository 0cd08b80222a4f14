"""Groups of coins whose daily returns move almost together.

Finding every pair above a correlation threshold needs a look at every pair
of coins.  Instead of emitting pairs as rows (a self-join on the date would
create every pair of every day), coins are dealt into blocks and each pair of
blocks is compared in one task, tile by tile, with matrix products over the day
axis.  Series are centred and scaled first; pairs near the threshold, or nearly
constant over their common days, are computed again by deviations from their
means.  A task returns each linked coin with the smallest coin it reaches there,
not every pair, and the groups are the connected components of those links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.components import connected_components
from quotelake.plans.eda import daily_returns
from quotelake.plans.refine import daily_rates, with_refined
from quotelake.session import stable

MIN_DAYS = 30
THRESHOLD = 0.9
#: Correlations this close to the threshold, and variances this small next to
#: the series' own, are computed again exactly, as sums are in single precision.
CLOSE, SMALL = 1e-3, 0.05
#: Coins are dealt into this many blocks, so a series travels as often whatever the number of
#: coins; fewer if blocks had less than LEAST_SIZE coins, more if they had over BLOCK_SIZE.
BLOCKS, LEAST_SIZE, BLOCK_SIZE = 24, 256, 32768
#: Coins of either side that are compared at once.
TILE = 512

LINKS = "coin_a string, coin_b string"


def _series_matrix(rows: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    out = np.full((len(days), len(rows)), np.nan)
    for j, (when, values) in enumerate(zip(rows["_days"], rows["_values"])):
        out[np.searchsorted(days, when), j] = values
    return out


def _calendar(pdf: pd.DataFrame) -> np.ndarray:
    """All days of the series."""
    first, last = min(d[0] for d in pdf["_days"]), max(d[-1] for d in pdf["_days"])
    seen = np.zeros(last - first + 1, dtype=bool)
    for days in pdf["_days"]:
        seen[days - first] = True
    return np.flatnonzero(seen) + first


def correlations(x: np.ndarray, y: np.ndarray, min_days: int = MIN_DAYS) -> np.ndarray:
    """Correlation of each column of ``x`` with the same one of ``y`` over their common days; NaN where it isn't defined."""
    both = ~(np.isnan(x) | np.isnan(y))
    n = both.sum(axis=0)
    defined = n >= min_days
    # Two passes over the common days of each pair: means first, then deviations.
    a, b = np.where(both, x, 0.0), np.where(both, y, 0.0)
    for m in (a, b):
        low, high = (f(np.where(both, m, end), axis=0) for f, end in ((np.min, np.inf), (np.max, -np.inf)))
        defined &= low < high
        m -= np.where(both, m.sum(axis=0) / np.maximum(n, 1), 0.0)
        m /= np.maximum(np.abs(m).max(axis=0), 1e-300)
    size = np.sqrt((a * a).sum(axis=0) * (b * b).sum(axis=0))
    return np.where(defined, (a * b).sum(axis=0) / np.where(size > 0, size, 1.0), np.nan)


def _product(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``p.T @ q``; one column or row for all where a side is all ones, as the days of coins without gaps."""
    if q.min() == q.max() == 1:
        return p.sum(axis=0)[:, None]
    if p.min() == p.max() == 1:
        return q.sum(axis=0)[None]
    return p.T @ q


class Returns:
    """Daily returns of coins that vary on enough days to have a correlation, those with the fewest gaps first."""

    def __init__(self, coins: np.ndarray, values: np.ndarray, min_days: int):
        there = ~np.isnan(values)
        low, high = np.where(there, values, np.inf).min(axis=0), np.where(there, values, -np.inf).max(axis=0)
        some = np.flatnonzero((there.sum(axis=0) >= min_days) & (low < high))
        some = some[np.argsort(-there[:, some].sum(axis=0), kind="stable")]
        self.coins, self.values, there = coins[some], np.take(values, some, axis=1), np.take(there, some, axis=1)
        mean = np.where(there, self.values, 0.0).sum(axis=0) / there.sum(axis=0)
        apart = np.where(there, self.values - mean, 0.0) / (high - low)[some]
        self.scaled = (apart / np.sqrt((apart**2).sum(axis=0) / there.sum(axis=0))).astype(np.float32)
        self.there, self.squares, self.min_days = there.astype(np.float32), self.scaled**2, min_days

    def compare(self, other: Returns, i: slice, j: slice) -> tuple[np.ndarray, np.ndarray]:
        """Correlations of some coins with some of ``other`` by sums, and which pairs have enough days but too little variance for that."""
        x, y, fx, fy = self.scaled[:, i], other.scaled[:, j], self.there[:, i], other.there[:, j]
        n, sx, sy = _product(fx, fy), _product(x, fy), _product(fx, y)
        vx, vy = n * _product(self.squares[:, i], fy) - sx * sx, n * _product(fx, other.squares[:, j]) - sy * sy
        enough, clear = n >= self.min_days, np.minimum(vx, vy) > SMALL * n * n
        r = x.T @ y
        r *= n
        r -= sx * sy
        r /= np.sqrt(np.maximum(vx * vy, 1e-6))
        return np.where(enough & clear, r, np.float32(-np.inf)), np.broadcast_to(enough & ~clear, r.shape)

    def exactly(self, other: Returns, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Correlations of single pairs."""
        parts = [slice(k, k + 4096) for k in range(0, len(i), 4096)]
        found = [correlations(np.take(self.values, i[p], axis=1), np.take(other.values, j[p], axis=1), self.min_days) for p in parts]
        return np.concatenate([np.zeros(0), *found])


def tiles(a: int, b: int, same: bool) -> Iterator[tuple[slice, slice]]:
    """Ranges that cover all pairs of ``a`` with ``b`` columns, or each pair of the same columns at least once."""
    for i in range(0, a, TILE):
        for j in range(i if same else 0, b, TILE):
            yield slice(i, min(a, i + TILE)), slice(j, min(b, j + TILE))


def two_sides(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, bool]:
    """The coins of both blocks of a pair, and whether it is one block with itself."""
    lo, hi = pdf["_lo"].iloc[0], pdf["_hi"].iloc[0]
    return pdf[pdf["_block"] == lo], pdf[pdf["_block"] == hi], bool(lo == hi)


def _both_returns(pdf: pd.DataFrame, min_days: int) -> tuple[Returns, Returns, bool]:
    days, (*sides, same) = _calendar(pdf), two_sides(pdf)
    a = Returns(sides[0]["coin_name"].to_numpy(), _series_matrix(sides[0], days), min_days)
    return a, a if same else Returns(sides[1]["coin_name"].to_numpy(), _series_matrix(sides[1], days), min_days), same


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest member of each one's group, after links between ``i`` and ``j`` joined the groups of ``root``."""
    root = root.copy()
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _compare(threshold: float, min_days: int):
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        """Each linked coin of one block pair with the smallest coin it reaches there."""
        a, b, same = _both_returns(pdf, min_days)
        coins = np.array(sorted({*a.coins, *b.coins}), dtype=object)
        first, second, root = np.searchsorted(coins, a.coins), np.searchsorted(coins, b.coins), np.arange(len(coins))
        for s, t in tiles(len(a.coins), len(b.coins), same):
            r, unclear = a.compare(b, s, t)
            i, j = np.nonzero(r >= threshold + CLOSE)
            k, m = np.nonzero(unclear | (np.abs(r - threshold) < CLOSE))
            linked = a.exactly(b, k + s.start, m + t.start) >= threshold
            i, j = np.append(i, k[linked]) + s.start, np.append(j, m[linked]) + t.start
            root = _joined(root, first[i], second[j])
        moved = root != np.arange(len(coins))
        return pd.DataFrame({"coin_a": coins[moved], "coin_b": coins[root[moved]]})

    return compare


def block_pairs(returns: DataFrame, block_size: int = BLOCK_SIZE, value: str = "perc_diff") -> GroupedData:
    """Daily series dealt into blocks of coins, grouped by pair of blocks.

    Each coin's values travel as one pair of arrays (at most one value per
    calendar day) to every block pair its block belongs to; a task then holds
    two blocks of at most about ``block_size`` coins.
    """
    valid = returns.where(F.col(value).isNotNull())
    series = valid.groupBy("coin_name").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("d"), F.col(value).alias("r")))).alias("_s")
    )
    series = stable(series)
    coins = series.count()
    blocks = max(1, min(BLOCKS, -(-coins // LEAST_SIZE)), -(-coins // block_size))
    rows = series.select(
        "coin_name",
        F.col("_s.d").alias("_days"),
        F.col("_s.r").alias("_values"),
        F.pmod(F.xxhash64("coin_name"), F.lit(blocks)).cast("int").alias("_block"),
    )
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = rows.select(
        "coin_name", "_days", "_values", "_block",
        F.least("_block", "_other").alias("_lo"), F.greatest("_block", "_other").alias("_hi"),
    )
    return rows.repartition(blocks * (blocks + 1) // 2, "_lo", "_hi").groupBy("_lo", "_hi")


def coin_links(
    returns: DataFrame, threshold: float = THRESHOLD, min_days: int = MIN_DAYS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Pairs of coins whose connected components are those of all links."""
    return block_pairs(returns, block_size).applyInPandas(_compare(threshold, min_days), LINKS)


def correlated_groups(
    returns: DataFrame, threshold: float = THRESHOLD, min_days: int = MIN_DAYS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Every coin that is linked with another, its group's smallest coin and the group's size."""
    groups = connected_components(coin_links(returns, threshold, min_days, block_size))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("coin_name"), F.col("component").alias("group_id"), "group_size"
    )


def correlated_groups_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return correlated_groups(daily_returns(daily_rates(spark, source_dir, columns=["exchange_rate"])))


# The tree of the strongest correlations.

PAIRS = "coin_a string, coin_b string, correlation double"
#: Correlations are ranked by this many decimals, so that rounding errors don't decide.
DECIMALS = 9


#: Coins through which others are connected beforehand, and pairs to collect before their tree is made.
HUBS, MANY = 512, 2_000_000


def _widest(r: np.ndarray, hubs: np.ndarray) -> np.ndarray:
    """For each row of ``r``, a correlation that every link of some chain from it to one common hub has.

    ``r`` has one column per hub and ``hubs`` their rows.  The common hub is one with many strong
    correlations.  A pair below the values of both its coins closes a cycle of stronger pairs.
    """
    between = r[hubs]
    top = int(np.argmax(np.partition(between, -min(10, len(hubs)), axis=1)[:, -min(10, len(hubs))]))
    width, reached = between[top].copy(), np.zeros(len(hubs), dtype=bool)
    width[top] = np.inf
    for _ in hubs:
        k = int(np.argmax(np.where(reached, -np.inf, width)))
        reached[k] = True
        width = np.where(reached, width, np.maximum(width, np.minimum(between[k], width[k])))
    out = np.minimum(r, width).max(axis=1)
    out[hubs] = np.maximum(out[hubs], width)
    return out


def _tree(u: np.ndarray, v: np.ndarray, r: np.ndarray, coins: int) -> np.ndarray:
    """Which pairs ``u < v`` belong to the tree, by correlation and then by coins."""
    order = np.lexsort((v, u, -np.round(r, DECIMALS)))
    u, v, left, root = u[order], v[order], np.arange(len(order)), np.arange(coins)
    kept = np.zeros(len(order), dtype=bool)
    while True:
        left = left[root[u[left]] != root[v[left]]]
        if not len(left):
            return order[kept]
        best = np.full(coins, len(order))
        np.minimum.at(best, root[u[left]], left)
        np.minimum.at(best, root[v[left]], left)
        best = np.unique(best[best < len(order)])
        kept[best] = True
        root = _joined(root, u[best], v[best])


def _strongest(min_days: int):
    def forest(pdf: pd.DataFrame) -> pd.DataFrame:
        """The tree of one block pair: a pair left out here is left out of the whole tree as well."""
        a, b, same = _both_returns(pdf, min_days)
        coins = np.array(sorted({*a.coins, *b.coins}), dtype=object)
        first, second = np.searchsorted(coins, a.coins), np.searchsorted(coins, b.coins)
        width, hubs = np.full(len(coins), -np.inf), slice(0, min(HUBS, len(a.coins)))
        if hubs.stop:
            near = np.full((len(coins), hubs.stop), -np.inf)
            for side, at in ((a, first), (b, second)):
                for k in range(0, len(at), TILE):
                    near[at[k : k + TILE]] = side.compare(a, slice(k, k + TILE), hubs)[0] - CLOSE
            width = _widest(near, first[hubs])
        found = np.zeros((3, 0))
        for s, t in tiles(len(a.coins), len(b.coins), same):
            r, unclear = a.compare(b, s, t)
            strong = r >= np.minimum(width[first[s]][:, None], width[second[t]]) - CLOSE
            i, j = np.nonzero((strong & (r > -np.inf)) | unclear)
            i, j = i + s.start, j + t.start
            if same:
                i, j = i[i < j], j[i < j]
            exact = a.exactly(b, i, j)
            u, v = first[i], second[j]
            new = np.array([np.minimum(u, v), np.maximum(u, v), exact])[:, ~np.isnan(exact)]
            found = np.concatenate([found, new], axis=1)
            if found.shape[1] > MANY:
                found = found[:, _tree(*found[:2].astype(int), found[2], len(coins))]
        found = found[:, _tree(*found[:2].astype(int), found[2], len(coins))]
        u, v = found[:2].astype(int)
        return pd.DataFrame({"coin_a": coins[u], "coin_b": coins[v], "correlation": found[2]})

    return forest


def correlation_tree(returns: DataFrame, min_days: int = MIN_DAYS, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The pairs of coins that connect all coins by their strongest correlations, without a cycle.

    Pairs rank by correlation, then by names.  Every block pair hands on only the
    pairs of its own tree.  These are joined in rounds: each group of connected coins
    takes its best pair to another group, which at least halves the number of groups.
    Returns ``coin_a``, ``coin_b`` and ``correlation``.
    """
    pairs = stable(block_pairs(returns, block_size).applyInPandas(_strongest(min_days), PAIRS).dropDuplicates(["coin_a", "coin_b"]))
    rank = F.struct((-F.round("correlation", DECIMALS)).alias("r"), "coin_a", "coin_b", "correlation", "u", "v")
    open_pairs, tree = pairs.withColumns({"u": F.col("coin_a"), "v": F.col("coin_b")}), pairs.limit(0)
    while not open_pairs.isEmpty():
        ends = open_pairs.withColumn("group", F.explode(F.array("u", "v")))
        best = stable(ends.groupBy("group").agg(F.min(rank).alias("best")).select("best.*").distinct())
        tree = tree.union(best.select("coin_a", "coin_b", "correlation"))
        groups = stable(connected_components(best.select("u", "v")))
        for end in ("u", "v"):
            named = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
            # Both ends of an open pair had a best pair, so each is in a group.
            open_pairs = open_pairs.join(named, end).drop(end).withColumnRenamed(f"{end}_group", end)
        open_pairs = stable(open_pairs.where("u != v").select("coin_a", "coin_b", "correlation", "u", "v"))
    return tree


def correlation_tree_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return correlation_tree(daily_returns(daily_rates(spark, source_dir, columns=["exchange_rate"])))


# Coins pegged to each other.

#: Relative gap up to which two prices count as one, and the share of common days on which they must.
PEG_GAP, PEG_SHARE = 0.01, 0.95
PEGS = "coin_a string, coin_b string, shared_dates long, off_peg_dates long, max_gap double, max_gap_day int"


#: Pairs of coins whose close days are counted at once.
CELLS = 4_000_000


def _often_close(x: np.ndarray, y: np.ndarray, gap: float, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of columns with values within ``gap`` on at least ``least`` days: each day, only the values around one are looked at."""
    down, rows, coins = max(0.0, 1 - gap) * (1 - 1e-12), max(1, CELLS // max(1, y.shape[1])), y.shape[1]
    orders = [np.argsort(there)[: np.count_nonzero(~np.isnan(there))] for there in y]
    in_order = [there[order] for there, order in zip(y, orders, strict=True)]
    for first in range(0, x.shape[1], rows):
        part = x[:, first : first + rows]
        times = np.zeros(part.shape[1] * coins, dtype=np.int32)
        for here, order, values in zip(part, orders, in_order, strict=True):
            i = np.flatnonzero(~np.isnan(here))
            start = np.searchsorted(values, here[i] * down)
            end = np.searchsorted(values, here[i] / down, side="right") if down else np.full(len(i), len(values))
            count = end - start
            place = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            times[np.repeat(i * coins, count) + order[place]] += 1
        found = np.flatnonzero(times >= least)
        yield found // coins + first, found % coins


def _pegged(min_days: int, gap: float, share: float):
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        days, (a, b, same) = _calendar(pdf), two_sides(pdf)
        left, right, found = a["coin_name"].to_numpy(), b["coin_name"].to_numpy(), []
        x, y = _series_matrix(a, days), _series_matrix(b, days)
        for i, j in _often_close(x, y, gap, share * min_days - 1e-9) if len(right) else ():
            if same:
                i, j = i[i < j], j[i < j]
            for k in range(0, len(i), 4096):
                one, other = i[k : k + 4096], j[k : k + 4096]
                p, q = np.take(x, one, axis=1), np.take(y, other, axis=1)
                apart = np.abs(p - q) / np.fmax(p, q)  # NaN where either has no price
                shared, off = (~np.isnan(apart)).sum(axis=0), (apart > gap).sum(axis=0)
                kept = np.flatnonzero((shared >= min_days) & (shared - off >= share * shared - 1e-9))
                apart = np.where(np.isnan(apart[:, kept]), -1.0, apart[:, kept])
                names = left[one[kept]], right[other[kept]]
                found.append(pd.DataFrame({
                    "coin_a": np.minimum(*names), "coin_b": np.maximum(*names), "shared_dates": shared[kept], "off_peg_dates": off[kept],
                    "max_gap": apart.max(axis=0), "max_gap_day": days[apart.argmax(axis=0)],
                }))
        empty = pd.DataFrame(columns=[c.split()[0] for c in PEGS.split(", ")])
        return pd.concat(found, ignore_index=True) if found else empty

    return compare


def pegged_coins(
    refined: DataFrame, min_days: int = MIN_DAYS, gap: float = PEG_GAP, share: float = PEG_SHARE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Pairs of coins priced one to one, such as wrapped tokens, and how far they broke away.

    A pair has at least ``min_days`` common days and a relative difference of at
    most ``gap`` on the ``share`` of them.  Returns ``coin_a``, ``coin_b``, ``shared_dates``,
    ``off_peg_dates``, ``max_gap`` and ``max_gap_date``, the first day with the largest difference.
    """
    prices = refined.where("exchange_rate > 0")
    pegs = block_pairs(prices, block_size, "exchange_rate").applyInPandas(_pegged(min_days, gap, share), PEGS)
    return pegs.withColumn("max_gap_day", F.date_from_unix_date("max_gap_day")).withColumnRenamed("max_gap_day", "max_gap_date")


def pegged_coins_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return pegged_coins(daily_rates(spark, source_dir, columns=["exchange_rate"]))


#: Reference SQL (DuckDB) over a ``rate_entries`` view.
PEGGED_COINS_SQL = with_refined(f"""
, p AS (SELECT coin_name, date, exchange_rate AS rate FROM d WHERE exchange_rate > 0),
g AS (SELECT a.coin_name AS coin_a, b.coin_name AS coin_b, date, abs(a.rate - b.rate) / greatest(a.rate, b.rate) AS gap
      FROM p a JOIN p b USING (date) WHERE a.coin_name < b.coin_name)
SELECT coin_a, coin_b, count(*) AS shared_dates, count(*) FILTER (gap > {PEG_GAP}) AS off_peg_dates, max(gap) AS max_gap,
       arg_max(date, (gap, -epoch(date))) AS max_gap_date
FROM g GROUP BY ALL HAVING count(*) >= {MIN_DAYS} AND 100 * count(*) FILTER (gap <= {PEG_GAP}) >= {round(100 * PEG_SHARE)} * count(*)""")
