"""Reusable DataFrame operators: winners, rankings, semi joins, previous observations."""

from quotelake.operators.ranking import ntile_from_rank, rank_by_sort, rank_within, restrict_to, top_k
from quotelake.operators.series import with_previous
from quotelake.operators.winners import earliest_per_key, latest_per_key

__all__ = [
    "earliest_per_key",
    "latest_per_key",
    "ntile_from_rank",
    "rank_by_sort",
    "rank_within",
    "restrict_to",
    "top_k",
    "with_previous",
]
