"""The rates and coin-list APIs as a Spark data source.

``spark.read.format("rates_api")`` plans one input partition per requested day
and symbol batch, so calls run on executors in parallel, never on the driver.
Each call is one row shaped like the raw response tables (status and body
verbatim), ready for inspection and landing.  The access key is read from the
executor's environment and never enters rows, options or error text.

Calls have a timeout and bounded retries with back-off.  Offline runs take
recorded answers instead (:mod:`quotelake.sources.recorded`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = (
    "response_id bigint, endpoint string, requested_day date, symbols string, "
    "requested_at timestamp, http_status int, body string"
)
LIST_SCHEMA = "response_id bigint, requested_at timestamp, page int, http_status int, body string"
RETRY_STATUS = {429, 500, 502, 503, 504}


class CallPartition(InputPartition):
    def __init__(self, endpoint: str, day: dt.date | None, symbols: str):
        super().__init__((endpoint, day, symbols))
        self.endpoint, self.day, self.symbols = endpoint, day, symbols


def response_id(endpoint: str, day, symbols: str, requested_at: dt.datetime) -> int:
    key = f"{endpoint}|{day}|{symbols}|{requested_at.isoformat()}".encode()
    return int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "big") >> 1


def http_call(url: str, timeout: float, retries: int, backoff: float):
    """(status, body) of a GET; (None, None) when every attempt timed out or failed."""
    import urllib.error
    import urllib.request

    status, body = None, None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", errors="replace")
            if status not in RETRY_STATUS:
                return status, body
        except (urllib.error.URLError, TimeoutError, OSError):
            status, body = None, None
        if attempt < retries:
            time.sleep(backoff * (2**attempt))
    return status, body


class RatesApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        o = self.options
        endpoint = o.get("endpoint", "historical")
        if endpoint == "list":
            return [CallPartition(endpoint, None, str(page)) for page in range(1, int(o.get("pages", "1")) + 1)]
        batches = [b for b in o.get("batches", "").split("|") if b] or [""]
        if endpoint != "historical":
            return [CallPartition(endpoint, None, b) for b in batches]
        start = dt.date.fromisoformat(o["start"])
        end = dt.date.fromisoformat(o.get("end", o["start"]))
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        return [CallPartition(endpoint, d, b) for d in days for b in batches]

    def _url(self, p: CallPartition) -> str:
        from urllib.parse import urlencode

        o = self.options
        params = {"access_key": os.environ.get(o.get("key_env", "RATES_API_KEY"), "")}
        if p.endpoint == "list":
            params["page"] = p.symbols
        else:
            params["expand"] = "1"
            if p.symbols:
                params["symbols"] = p.symbols
        path = p.day.isoformat() if p.endpoint == "historical" else p.endpoint
        return f"{o.get('base_url', '').rstrip('/')}/{path}?{urlencode(params)}"

    def read(self, partition: CallPartition):
        o = self.options
        requested_at = dt.datetime.now(dt.timezone.utc)
        status, body = http_call(self._url(partition), float(o.get("timeout", "30")),
                                 int(o.get("retries", "3")), float(o.get("backoff", "1.0")))
        rid = response_id(partition.endpoint, partition.day, partition.symbols, requested_at)
        if partition.endpoint == "list":
            yield (rid, requested_at, int(partition.symbols), status, body)
            return
        yield (rid, partition.endpoint, partition.day, partition.symbols or None, requested_at, status, body)


class RatesApiSource(DataSource):
    """Calls of the rates API (``historical``, ``live``) or the coin-list API (``list``)."""

    @classmethod
    def name(cls):
        return "rates_api"

    def schema(self):
        return LIST_SCHEMA if self.options.get("endpoint") == "list" else RESPONSE_SCHEMA

    def reader(self, schema):
        return RatesApiReader(self.options)


def read_rates_api(spark: SparkSession, start: dt.date, end: dt.date, batches: list[str], **options) -> DataFrame:
    """Historical calls for every day in ``[start, end]`` and symbol batch, made on executors."""
    spark.dataSource.register(RatesApiSource)
    reader = spark.read.format("rates_api").option("start", start.isoformat()).option("end", end.isoformat())
    reader = reader.option("batches", "|".join(batches))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def read_coin_list_api(spark: SparkSession, **options) -> DataFrame:
    """One call of the coin-list endpoint for each of ``pages`` pages, in the shape its ingestion takes."""
    spark.dataSource.register(RatesApiSource)
    reader = spark.read.format("rates_api").option("endpoint", "list")
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
