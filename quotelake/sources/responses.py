"""Inspection and parsing of API response documents.

Spark's JSON reader is permissive: it reads the first of two concatenated
documents, turns ``"true"`` and ``true`` into the same string and nulls a whole
map when one entry is a bare number.  Whether a body is *exactly one* JSON
object of the right shape is therefore checked by a small vectorised pandas
function using Python's strict parser, once per response.  Everything else,
including the unnesting of accepted bodies, uses Spark's declared-schema
parser.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import QUOTE_FIELDS, RATES_DOCUMENT_FIELDS

FIELD_VALUES = (
    "response_id long, level string, coin_name string, field string, value_type string, "
    "text_value string, number_value double, json_value string"
)

INSPECTION = "reason string, json_ok boolean, doc_fields array<string>, entry_fields array<string>"


class _Pairs(dict):
    """A JSON object that also remembers every (key, value) pair, repeats included."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _load(body: str):
    """The body as one JSON object, or None when it is anything else."""
    try:
        doc = json.loads(body, object_pairs_hook=_Pairs, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return doc if isinstance(doc, _Pairs) else None


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _entries_ok(container) -> bool:
    return isinstance(container, _Pairs) and all(v is None or isinstance(v, _Pairs) for _, v in container.pairs)


def inspect_body(status, body, kind: str = "rates"):
    """(reason, json_ok, undeclared document fields, undeclared entry fields) of one response.

    ``reason`` is the first rule the response breaks, or None when accepted.
    """
    if body is None:
        return ("no_response", False, [], [])
    doc = _load(body)
    doc_fields, entry_fields = [], []
    if doc is not None and kind == "rates":
        declared_doc, declared_entry = set(RATES_DOCUMENT_FIELDS), set(QUOTE_FIELDS)
        doc_fields = sorted({k for k, _ in doc.pairs} - declared_doc)
        rates = doc.get("rates")
        if isinstance(rates, _Pairs):
            names = {k for _, e in rates.pairs if isinstance(e, _Pairs) for k, _ in e.pairs}
            entry_fields = sorted(names - declared_entry)
    if status is None:
        return ("no_response", doc is not None, doc_fields, entry_fields)
    if int(status) != 200:
        return ("http_error", doc is not None, doc_fields, entry_fields)
    if doc is None:
        return ("not_json", False, [], [])
    if doc.get("success") is not True:
        return ("api_error", True, doc_fields, entry_fields)
    if kind == "rates":
        if not _is_number(doc.get("timestamp")):
            return ("no_timestamp", True, doc_fields, entry_fields)
        if not _entries_ok(doc.get("rates")):
            return ("bad_rates", True, doc_fields, entry_fields)
    else:
        if not _entries_ok(doc.get("crypto")):
            return ("bad_crypto", True, doc_fields, entry_fields)
    return (None, True, doc_fields, entry_fields)


def _inspector(kind: str):
    @F.pandas_udf(INSPECTION)
    def inspect(status: pd.Series, body: pd.Series) -> pd.DataFrame:
        out = [inspect_body(None if pd.isna(s) else int(s), b, kind) for s, b in zip(status, body)]
        return pd.DataFrame(out, columns=["reason", "json_ok", "doc_fields", "entry_fields"])

    return inspect


_INSPECTORS: dict[str, object] = {}


def inspect_response(status: Column, body: Column, kind: str = "rates") -> Column:
    """Struct column ``INSPECTION`` of a response (``kind`` is ``rates`` or ``list``)."""
    if kind not in _INSPECTORS:
        _INSPECTORS[kind] = _inspector(kind)
    return _INSPECTORS[kind](status, body)


def _typed(value) -> tuple:
    """A JSON value's type and, in one of three places, its text, number or JSON text."""
    if value is None:
        return "null", None, None, None
    if isinstance(value, bool):
        return "boolean", str(value).lower(), None, None
    if isinstance(value, str):
        return "string", _storable(value), None, None
    if _is_number(value):
        return "number", None, float(str(value)), None
    return "object" if isinstance(value, dict) else "array", None, None, _storable(json.dumps(value, ensure_ascii=False))


def _storable(text: str) -> str:
    """JSON can escape half a character, which no table can hold."""
    return text.encode(errors="replace").decode()


def undeclared_values(bodies: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The :data:`FIELD_VALUES` of ``response_id`` and ``body``: one row per value that the declared schema skips.

    Bodies that aren't one JSON object have none.  Of a repeated key, the last value counts.
    """
    for part in bodies:
        found = []
        for number, body in zip(part["response_id"], part["body"], strict=True):
            doc = _load(body) if body is not None else None
            objects = [("document", None, doc, RATES_DOCUMENT_FIELDS)] if doc is not None else []
            if objects and isinstance(doc.get("rates"), dict):
                objects += [("entry", _storable(coin), e, QUOTE_FIELDS) for coin, e in doc["rates"].items() if isinstance(e, dict)]
            for level, coin, values, declared in objects:
                found += [(number, level, coin, _storable(k), *_typed(v)) for k, v in values.items() if k not in declared]
        names = [field.split()[0] for field in FIELD_VALUES.split(", ")]
        yield pd.DataFrame(found, columns=names).astype({"number_value": float})
