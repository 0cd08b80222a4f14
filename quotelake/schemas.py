"""Declared schemas of the API payloads and of the lake's tables."""

from pyspark.sql import types as T

#: Measures of one coin's quote, in payload order.
QUOTE_FIELDS = ["rate", "high", "low", "vol", "cap", "sup", "change", "change_pct"]

QUOTE = T.StructType([T.StructField(name, T.DoubleType(), True) for name in QUOTE_FIELDS])

#: The rates payload as the lake reads it: undeclared fields are ignored and
#: ``timestamp`` is epoch seconds, possibly with a fraction.
RATES_PAYLOAD = T.StructType(
    [
        T.StructField("success", T.StringType(), True),
        T.StructField("terms", T.StringType(), True),
        T.StructField("privacy", T.StringType(), True),
        T.StructField("timestamp", T.DoubleType(), True),
        T.StructField("target", T.StringType(), True),
        T.StructField("rates", T.MapType(T.StringType(), QUOTE), True),
    ]
)

#: Only JSON numbers are numbers: ``"NaN"`` in quotes isn't one.
PAYLOAD_OPTIONS = {"allowNonNumericNumbers": "false"}

#: Top-level and per-entry field names the rates schema reads.
RATES_DOCUMENT_FIELDS = ["success", "terms", "privacy", "timestamp", "target", "rates"]

COIN_FIELDS = ["symbol", "name", "name_full", "icon_url"]

COIN = T.StructType([T.StructField(name, T.StringType(), True) for name in COIN_FIELDS])

COIN_LIST_PAYLOAD = T.StructType(
    [
        T.StructField("success", T.StringType(), True),
        T.StructField("crypto", T.MapType(T.StringType(), COIN), True),
    ]
)

#: Refined measures and the quote fields they come from; ``supply_ammount``
#: keeps its historical spelling so existing SQL still runs.
REFINED_MEASURES = [
    ("exchange_rate", "rate"),
    ("highest_rate", "high"),
    ("lowest_rate", "low"),
    ("volume_exchanged", "vol"),
    ("market_cap", "cap"),
    ("supply_ammount", "sup"),
]

REFINED_COLUMNS = (
    ["coin_name", "timestamp_data_collected", "currency", "date"]
    + [name for name, _ in REFINED_MEASURES]
    + ["DT_PARTITION"]
)

REFINED = T.StructType(
    [
        T.StructField("coin_name", T.StringType(), True),
        T.StructField("timestamp_data_collected", T.TimestampType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
    ]
    + [T.StructField(name, T.DoubleType(), True) for name, _ in REFINED_MEASURES]
    + [T.StructField("DT_PARTITION", T.DateType(), True)]
)

#: The raw rates table: one row per coin entry of an accepted response.
RAW_RATES = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("target", T.StringType(), True),
        T.StructField("requested_day", T.DateType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
    + [T.StructField(name, T.DoubleType(), True) for name in QUOTE_FIELDS]
    + [T.StructField("DT_PARTITION", T.DateType(), True)]
)

#: Landed rate entries, the input of refinement.
RATE_ENTRIES = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("target", T.StringType(), True),
        T.StructField("requested_day", T.DateType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("rates", QUOTE, True),
    ]
)

#: Watched coins of the daily-return report, matched exactly.
WATCHLIST = ["BTC", "ETH", "USDT", "BNB", "XRP", "ADA", "DOGE", "LINK", "LTC", "TRX"]
