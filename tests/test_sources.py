"""The API data source (no network) and the JSON landing files."""

import datetime as dt

import pytest

from quotelake.lake import Lake
from quotelake.plans import ingest
from quotelake.sources import api, recorded
from quotelake.sources.tables import rate_responses
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recorded_answers_stop_at_the_first_usable_one(spark, scale):
    responses = rate_responses(spark, data_dir(scale))
    rejected = {r.response_id for r in ingest.quarantine_rates_job(spark, data_dir(scale)).collect()}
    units = {}
    for r in responses.where("endpoint = 'historical' AND requested_day IS NOT NULL").dropDuplicates(["response_id"]).collect():
        units.setdefault((r.requested_day, r.symbols), []).append(r)
    want = []
    for answers in units.values():
        for attempt, r in enumerate(sorted(answers, key=lambda r: (r.requested_at, r.response_id)), 1):
            want.append((r.response_id, attempt))
            if r.response_id not in rejected:
                break
    found = recorded.recorded_rates(responses, dt.date(2023, 3, 1), dt.date(2023, 3, 14))
    assert sorted((r.response_id, r.attempt) for r in found.collect()) == sorted(want)
    assert ingest.ingest_rates(Lake.scratch(spark, "recorded"), found).count() > 0
    pages = recorded.recorded_coin_lists_job(spark, data_dir(scale))
    assert ingest.ingest_coin_list(Lake.scratch(spark, "recorded"), pages).count() > 0


def test_http_transport_reports_unreachable_host_as_no_response():
    # A made-up, unresolvable host: the call fails without any server being started.
    status, body = api.http_call("http://host.invalid/2023-03-01", timeout=0.5, retries=1, backoff=0.0)
    assert (status, body) == (None, None)


def test_http_call_retries_rate_limits_then_returns_the_body(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    calls = []

    class Reply(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        calls.append(url)
        if len(calls) == 1:
            raise urllib.error.HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b'{"success":false}'))
        return Reply(b'{"success":true}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and key are made up for the test; no request leaves the process.
    assert api.http_call("http://rates.invalid/2023-03-01?access_key=made-up", 1.0, 2, 0.0) == (200, '{"success":true}')
    assert len(calls) == 2


def test_http_call_does_not_retry_client_errors(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    def fake_urlopen(url, timeout):
        raise urllib.error.HTTPError(url, 401, "Unauthorized", {}, io.BytesIO(b'{"success":false}'))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert api.http_call("http://rates.invalid/list", 1.0, 3, 0.0) == (401, '{"success":false}')


def test_coin_list_calls_have_the_shape_of_their_ingestion(spark, monkeypatch):
    monkeypatch.setattr(api, "http_call", lambda *args: (200, "{}"))
    reader = api.RatesApiReader({"endpoint": "list", "pages": "2"})
    rows = [row for p in reader.partitions() for row in reader.read(p)]
    assert [(r[2], r[3], r[4]) for r in rows] == [(1, 200, "{}"), (2, 200, "{}")]
    pages = spark.createDataFrame(rows, api.LIST_SCHEMA)
    assert ingest.ingest_coin_list(Lake.scratch(spark, "api"), pages).count() == 0


def test_reader_plans_one_call_per_day_and_batch_and_keeps_the_key_out_of_rows(spark, monkeypatch):
    # The key is made up for the test.
    monkeypatch.setenv("RATES_API_KEY", "made-up-key")
    reader = api.RatesApiReader({"start": "2023-03-01", "end": "2023-03-03", "batches": "BTC,ETH|DOGE",
                                 "base_url": "https://rates.invalid/api/"})
    parts = reader.partitions()
    assert [(p.day.isoformat(), p.symbols) for p in parts] == [
        (d, b) for d in ("2023-03-01", "2023-03-02", "2023-03-03") for b in ("BTC,ETH", "DOGE")]
    url = reader._url(parts[0])
    assert url.startswith("https://rates.invalid/api/2023-03-01?") and "access_key=made-up-key" in url
    assert "symbols=BTC%2CETH" in url and "expand=1" in url
    live = api.RatesApiReader({"endpoint": "live", "batches": "BTC"}).partitions()
    assert [(p.endpoint, p.day, p.symbols) for p in live] == [("live", None, "BTC")]
    monkeypatch.setattr(api, "http_call", lambda *args: (None, None))
    row = next(reader.read(parts[0]))
    assert all("made-up-key" not in str(v) for v in row)
