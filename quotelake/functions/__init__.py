"""Column expressions, all built-in Spark functions so they stay in codegen."""

from quotelake.functions.columns import (
    relative_change,
    safe_ratio,
    scaled,
    seconds_between,
    spread,
    utc_day,
    utc_hour,
    utc_midnight,
)

__all__ = [
    "relative_change",
    "safe_ratio",
    "scaled",
    "seconds_between",
    "spread",
    "utc_day",
    "utc_hour",
    "utc_midnight",
]
