"""Ingestion checked against a plain-Python reading of the same responses."""

import datetime as dt
import json

import duckdb
import pytest

from quotelake.lake import Lake
from quotelake.plans import current, ingest
from quotelake.sources.tables import rate_responses, table_path
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, spark_rows

SCALES = ["sf0.01", "odd"]
UTC = dt.timezone.utc


def _rows(scale, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{table_path(data_dir(scale), table)}')")
    names = [d[0] for d in cur.description]
    out = {}
    for r in cur.fetchall():
        out[r[names.index("response_id")]] = dict(zip(names, r))
    return list(out.values())


def _pairs(body):
    try:
        doc = json.loads(body, object_pairs_hook=lambda p: ("obj", p), parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    return doc if isinstance(doc, tuple) else None


def _get(obj, key, default=None):
    found = default
    for k, v in obj[1]:
        if k == key:
            found = v
    return found


def _reason(r, container):
    if r["http_status"] is None or r["body"] is None:
        return "no_response"
    if r["http_status"] != 200:
        return "http_error"
    doc = _pairs(r["body"])
    if doc is None:
        return "not_json"
    if _get(doc, "success") is not True:
        return "api_error"
    if container == "rates":
        t = _get(doc, "timestamp")
        if isinstance(t, bool) or not isinstance(t, (int, float)):
            return "no_timestamp"
    c = _get(doc, container)
    if not (isinstance(c, tuple) and all(v is None or isinstance(v, tuple) for _, v in c[1])):
        return "bad_rates" if container == "rates" else "bad_crypto"
    return None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_rates(spark, scale):
    expected = [(r["response_id"], _reason(r, "rates")) for r in _rows(scale, "rate_responses")]
    expected = [e for e in expected if e[1] is not None]
    assert_same_rows(spark_rows(ingest.quarantine_rates_job(spark, data_dir(scale))), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_lists(spark, scale):
    expected = [(r["response_id"], _reason(r, "crypto")) for r in _rows(scale, "list_responses")]
    expected = [e for e in expected if e[1] is not None]
    got = spark_rows(ingest.quarantine_lists_job(spark, data_dir(scale)))
    assert_same_rows(got, expected) if expected else None
    assert len(got) == len(expected)


def _landed(scale):
    units = {}
    for r in _rows(scale, "rate_responses"):
        if _reason(r, "rates") is not None:
            continue
        unit = (r["requested_day"], r["symbols"]) if r["endpoint"] == "historical" else ("live", r["response_id"])
        best = units.get(unit)
        if best is None or (r["requested_at"], r["response_id"]) > (best["requested_at"], best["response_id"]):
            units[unit] = r
    return list(units.values())


@pytest.mark.parametrize("scale", SCALES)
def test_landing_keeps_latest_accepted_per_unit(spark, scale):
    expected = [(r["response_id"], r["endpoint"], r["requested_day"], r["symbols"], len(r["body"])) for r in _landed(scale)]
    assert_same_rows(spark_rows(ingest.land_rates_job(spark, data_dir(scale))), expected)


def _raw_rows(docs):
    out = []
    for r in docs:
        doc = _pairs(r["body"])
        ts = dt.datetime.fromtimestamp(_get(doc, "timestamp"), UTC).replace(tzinfo=None)
        last = {}
        for name, entry in _get(doc, "rates")[1]:
            last[name] = entry
        target = _get(doc, "target")
        req_at = r["requested_at"].astimezone(UTC).replace(tzinfo=None)
        for name, entry in last.items():
            q = [None if entry is None else _num(_get(entry, f)) for f in
                 ["rate", "high", "low", "vol", "cap", "sup", "change", "change_pct"]]
            out.append((r["response_id"], name, ts, target, r["requested_day"], req_at, *q, ts.date()))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_rates_rows(spark, scale):
    got = spark_rows(ingest.ingest_rates_job(spark, data_dir(scale)))
    assert_same_rows(got, _raw_rows(_landed(scale)), key=[0, 1])


def test_range_load_equals_day_by_day_and_rerun_is_idempotent(spark):
    src = data_dir("sf0.01")
    responses = rate_responses(spark, src)
    whole = Lake.scratch(spark, "range")
    ingest.ingest_rates(whole, responses, dt.date(2023, 3, 1), dt.date(2023, 3, 6))
    daily = Lake.scratch(spark, "daily")
    for i in range(6):
        day = dt.date(2023, 3, 1) + dt.timedelta(days=i)
        ingest.ingest_rates(daily, responses, day, day)
    a = spark_rows(whole.table("raw_rates"))
    assert_same_rows(spark_rows(daily.table("raw_rates")), a, key=[0, 1])
    ingest.ingest_rates(whole, responses, dt.date(2023, 3, 1), dt.date(2023, 3, 6))
    assert_same_rows(spark_rows(whole.table("raw_rates")), a, key=[0, 1])
    assert whole.table("landing_rates").count() == daily.table("landing_rates").count()


@pytest.mark.parametrize("scale", SCALES)
def test_coin_list_rows(spark, scale):
    pages = {}
    for r in sorted(_rows(scale, "list_responses"), key=lambda r: (r["requested_at"], r["response_id"])):
        if _reason(r, "crypto") is not None:
            continue
        day = r["requested_at"].astimezone(UTC).date()
        for name, e in _get(_pairs(r["body"]), "crypto")[1]:
            def s(f):
                v = None if e is None else _get(e, f)
                return v if isinstance(v, str) else None
            pages[(name, day)] = (name, s("symbol"), s("name"), s("name_full"), s("icon_url"), day)
    got = spark_rows(ingest.ingest_coin_list_job(spark, data_dir(scale)))
    assert_same_rows(got, list(pages.values()), key=[0, 5])


@pytest.mark.parametrize("scale", SCALES)
def test_attempts_and_extra_fields(spark, scale):
    rows = [r for r in _rows(scale, "rate_responses")]
    groups = {}
    for r in rows:
        if r["endpoint"] != "historical":
            continue
        g = groups.setdefault((r["requested_day"], r["symbols"]), [])
        g.append(r)
    expected = []
    for (day, sym), g in groups.items():
        ok = [r for r in g if _reason(r, "rates") is None]
        ats = [r["requested_at"] for r in g]
        expected.append((day, sym, len(g), len(ok), min(ats), max(ats),
                         min(r["requested_at"] for r in ok) if ok else None, "ok" if ok else "failed"))
    assert_same_rows(spark_rows(ingest.attempts_report(spark, data_dir(scale))), expected, key=[0, 1])

    counts = {}
    declared_doc = {"success", "terms", "privacy", "timestamp", "target", "rates"}
    declared_entry = {"rate", "high", "low", "vol", "cap", "sup", "change", "change_pct"}
    for r in rows:
        doc = _pairs(r["body"]) if r["body"] is not None else None
        if doc is None:
            continue
        for k in {k for k, _ in doc[1]} - declared_doc:
            counts[("document", k)] = counts.get(("document", k), 0) + 1
        rates = _get(doc, "rates")
        if isinstance(rates, tuple):
            names = {k for _, e in rates[1] if isinstance(e, tuple) for k, _ in e[1]} - declared_entry
            for k in names:
                counts[("entry", k)] = counts.get(("entry", k), 0) + 1
    expected = [(lvl, f, n) for (lvl, f), n in counts.items()]
    assert_same_rows(spark_rows(ingest.extra_fields_report(spark, data_dir(scale))), expected, key=[0, 1])


def test_separate_runs_over_one_lake_root_merge_with_stored_data(spark):
    src = data_dir("sf0.01")
    responses = rate_responses(spark, src)
    root = Lake.scratch(spark, "runs").root
    whole = Lake.scratch(spark, "one-run")
    ingest.ingest_rates(whole, responses, dt.date(2023, 3, 1), dt.date(2023, 3, 6))
    for i in range(6):
        day = dt.date(2023, 3, 1) + dt.timedelta(days=i)
        # A new Lake over the same root, as a separate daily application would open it.
        ingest.ingest_rates(Lake(spark, root), responses, day, day)
    later = Lake(spark, root)
    assert later.exists("raw_rates") and later.exists("landing_rates")
    assert_same_rows(spark_rows(later.table("raw_rates")), spark_rows(whole.table("raw_rates")), key=[0, 1])
    assert later.table("landing_rates").count() == whole.table("landing_rates").count()
    assert not later.exists("no_such_table")


def _response(key, body, day=dt.date(2023, 3, 4), hour=1, symbols="AAA"):
    """A made-up successful answer."""
    at = dt.datetime(2023, 3, 5, hour)
    return (key, "historical", day, symbols, at, 200, body)


def _body(day, rate, name="AAA"):
    instant = dt.datetime(2023, 3, day, 12, tzinfo=UTC).timestamp()
    return json.dumps({"success": True, "timestamp": instant, "target": "USD", "rates": {name: {"rate": rate}}})


RESPONSES = (
    "response_id long, endpoint string, requested_day date, symbols string, requested_at timestamp, http_status int, body string"
)


def test_a_replaced_document_leaves_no_rows_on_its_old_day(spark, monkeypatch):
    first = spark.createDataFrame([_response(1, _body(6, 1.0))], RESPONSES)
    second = spark.createDataFrame([_response(2, _body(5, 2.0), hour=2), _response(3, _body(6, 3.0, "BBB"), symbols="BBB")], RESPONSES)
    lake = Lake.scratch(spark, "replace")
    current.run_day(lake, first, dt.date(2023, 3, 6))

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    # Stop after landing, before and after the raw table is written, and while refining; each time start again.
    for module, step in ((ingest, "changed_payload_days"), (ingest, "unnest_rates"), (current, "take_changed"), (current, "refine_entries")):
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            m.setattr(module, step, stopped)
            current.run_day(lake, second, dt.date(2023, 3, 6))
    published = current.run_day(lake, second, dt.date(2023, 3, 6))
    assert [(r.coin_name, r.exchange_rate) for r in published.collect()] == [("BBB", 3.0)]
    assert {(r.response_id, r.DT_PARTITION.day) for r in lake.table("raw_rates").collect()} == {(2, 5), (3, 6)}
    assert {(r.coin_name, r.date.day) for r in lake.table("daily_rates").collect()} == {("AAA", 5), ("BBB", 6)}


def test_fractional_timestamps_and_quoted_numbers(spark):
    body = '{"success":true,"timestamp":1678017600.5,"target":"USD","rates":{"AAA":{"rate":1.5,"high":"NaN","low":"2"}}}'
    lake = Lake.scratch(spark, "numbers")
    (row,) = ingest.ingest_rates(lake, spark.createDataFrame([_response(1, body)], RESPONSES)).collect()
    assert (row.rate, row.high, row.low) == (1.5, None, None)
    assert row.timestamp == dt.datetime(2023, 3, 5, 12, 0, 0, 500_000)


def test_coin_list_pages_arrive_one_by_one(spark):
    pages = [
        (1, dt.datetime(2023, 3, 8, 1), 1, 200, '{"success":true,"crypto":{"AAA":{"symbol":"x","symbol":"A","name":"Aa"}}}'),
        (2, dt.datetime(2023, 3, 8, 2), 2, 500, None),
        (3, dt.datetime(2023, 3, 8, 3), 2, 200, '{"success":true,"crypto":{"BBB":{"symbol":5,"name":"Bb"}}}'),
    ]
    frame = lambda rows: spark.createDataFrame(rows, "response_id long, requested_at timestamp, page int, http_status int, body string")
    lake = Lake.scratch(spark, "pages")
    for page in pages:
        table = ingest.ingest_coin_list(lake, frame([page]))
    found = {(r.name, r.symbol, r.display_name) for r in table.collect()}
    assert found == {("AAA", "A", "Aa"), ("BBB", None, "Bb")}
    together = ingest.ingest_coin_list(Lake.scratch(spark, "together"), frame(pages))
    assert_same_rows(spark_rows(together), spark_rows(table), key=[0])


@pytest.mark.parametrize("scale", SCALES)
def test_one_landed_file_per_unit(spark, scale):
    pages = {}
    for r in sorted(_rows(scale, "list_responses"), key=lambda r: (r["requested_at"], r["response_id"])):
        if _reason(r, "crypto") is None:
            day = r["requested_at"].astimezone(UTC).date()
            pages[day, r["page"]] = ("list", r["response_id"], day, r["body"])
    rates = []
    for r in _landed(scale):
        day = r["requested_day"] or r["requested_at"].astimezone(UTC).date()
        rates.append(("rates", r["response_id"], day, r["body"]))
    assert_same_rows(spark_rows(ingest.landed_files_job(spark, data_dir(scale))), [*rates, *pages.values()], key=[0, 1])


def test_values_of_undeclared_fields(spark):
    # Made-up bodies with repeated keys, every type of value and a field named like a declared one in another case.
    good = (
        '{"mode":"a","mode":"b\\u00e9","n":1.5,"rates":{"X":{"rank":1},"x":{"rate":1,"Rate":2,"rank":null,"tags":[1,{"k":"v"}]},'
        '"X":{"rank":true},"Y":3},"day":{"a":1,"a":2},"timestamp":5}'
    )
    rows = [(1, good), (1, good), (2, '{"x":1} {"y":2}'), (3, None), (4, '{"rates":[],"half":"\\ud800"}'), (5, "[1]")]
    found = ingest.extra_field_values(spark.createDataFrame(rows, "response_id long, body string")).collect()
    assert {tuple(r) for r in found} == {
        (1, "document", None, "mode", "string", "bé", None, None),
        (1, "document", None, "n", "number", None, 1.5, None),
        (1, "document", None, "day", "object", None, None, '{"a": 2}'),
        (1, "entry", "X", "rank", "boolean", "true", None, None),
        (1, "entry", "x", "Rate", "number", None, 2.0, None),
        (1, "entry", "x", "rank", "null", None, None, None),
        (1, "entry", "x", "tags", "array", None, None, '[1, {"k": "v"}]'),
        (4, "document", None, "half", "string", "?", None, None),
    }
    assert len(found) == 8


def test_undeclared_values_name_the_extra_fields(spark):
    src = data_dir("sf0.01")
    values = {(r.level, r.field) for r in ingest.extra_field_values_report(spark, src).select("level", "field").distinct().collect()}
    assert values == {(r.level, r.field) for r in ingest.extra_fields_report(spark, src).collect()} != set()
