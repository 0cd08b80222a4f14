"""Refinement against a brute-force reading of generated entries (made up for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.plans.refine import refine_entries
from quotelake.schemas import RATE_ENTRIES
from tests.oracle import assert_same_rows, spark_rows

BASE = dt.datetime(2023, 1, 10, 23, 59, 0)
NAMES = ["BTC", "btc", " BTC", "ETH"]

quote = st.one_of(st.none(), st.tuples(*[st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, -1.0]))] * 8))
response = st.tuples(
    st.one_of(st.none(), st.integers(0, 3)),          # payload instant: minutes after BASE, around midnight
    st.integers(0, 2),                                # request time: minutes after BASE
    st.lists(st.tuples(st.sampled_from(NAMES), quote), min_size=1, max_size=4),
    st.booleans(),                                    # landed twice
)


def _entries(responses):
    rows = []
    for rid, (ts_min, req_min, items, twice) in enumerate(responses, start=1):
        ts = None if ts_min is None else BASE + dt.timedelta(minutes=ts_min)
        req = BASE + dt.timedelta(minutes=req_min)
        for pos, (name, q) in enumerate(items):
            row = (rid, pos, name, ts, "USD", None, req, q)
            rows += [row, row] if twice else [row]
    return rows


def _brute_force(rows):
    kept = {}
    for rid, pos, name, ts, target, _, req, q in set(rows):
        if ts is None:
            continue
        key = (rid, name)
        if key not in kept or pos > kept[key][1]:
            kept[key] = (rid, pos, name, ts, target, req, q)
    best = {}
    for rid, pos, name, ts, target, req, q in kept.values():
        key = (name, ts.date())
        if key not in best or (ts, req, rid, pos) > best[key][0]:
            best[key] = ((ts, req, rid, pos), target, q)
    out = []
    for (name, day), ((ts, _, _, _), target, q) in best.items():
        measures = [None] * 6 if q is None else list(q[:6])
        out.append((name, ts, target, day, *measures, day))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(response, min_size=1, max_size=6))
def test_refinement_matches_brute_force(spark, responses):
    rows = _entries(responses)
    df = spark.createDataFrame(rows, RATE_ENTRIES)
    assert_same_rows(spark_rows(refine_entries(df)), _brute_force(rows), key=[0, 3])


measure = st.one_of(st.none(), st.integers(-5, 5), st.sampled_from([1.5, -0.25, "n/a", "2.5", True]))
entry = st.one_of(st.none(), st.dictionaries(st.sampled_from(["rate", "high", "cap", "rank"]), measure, max_size=3))
body = st.tuples(st.lists(st.tuples(st.sampled_from(NAMES), entry), max_size=4), st.booleans())


def _render(pairs, with_target):
    import json

    inner = ",".join(f"{json.dumps(k)}:{json.dumps(v)}" for k, v in pairs)
    target = ',"target":"USD"' if with_target else ""
    return '{"success":true,"timestamp":1673481599' + target + ',"rates":{' + inner + "}}"


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(body, min_size=1, max_size=4))
def test_unnesting_matches_brute_force(spark, bodies):
    from quotelake.plans import ingest
    from quotelake.sources.responses import inspect_body

    docs, expected = [], []
    ts = dt.datetime(2023, 1, 11, 23, 59, 59)
    for rid, (pairs, with_target) in enumerate(bodies, start=1):
        text = _render(pairs, with_target)
        assert inspect_body(200, text)[0] is None
        docs.append((rid, dt.date(2023, 1, 11), ts, text))
        last = dict(pairs)
        for name, e in last.items():
            q = [None if e is None else _num(e.get(f)) for f in ("rate", "high", "low", "vol", "cap", "sup")]
            expected.append((rid, name, ts, "USD" if with_target else None, *q))
    df = spark.createDataFrame(docs, "response_id bigint, requested_day date, requested_at timestamp, body string")
    got = ingest.unnest_rates(df).select("response_id", "name", "timestamp", "target",
                                         "rate", "high", "low", "vol", "cap", "sup")
    assert_same_rows(spark_rows(got), expected, key=[0, 1])
