"""quotelake: a Spark-native daily crypto exchange-rate lake.

Responses of a rates API and a coin-list API are validated, landed, unnested
into raw tables, refined into one flat row per coin and UTC day, and analysed
with DataFrame and SQL operations.  Every job is a plain function from
DataFrames (or table paths) to a DataFrame, so Catalyst plans the work.
"""

import sys as _sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    The few steps that run Python on executors (response inspection, grouped
    pandas functions) then work on workers that cannot import the package,
    such as cluster executors without it installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_by_value()
