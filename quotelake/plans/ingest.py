"""Ingestion of API responses: quarantine, landing and the raw tables.

1. Every response is inspected once.  Failed calls, error envelopes and
   unusable bodies go to a quarantine table with the first reason that
   applies, so a failed call can never pass as an empty success.
2. Accepted bodies are landed verbatim, one document per request unit: a
   historical unit is (requested day, symbol batch), a live poll is its own
   unit.  The latest accepted response of a unit wins; rejected responses
   never replace a document.  Landing is a merge, so reruns write the same
   documents.
3. Landed documents are parsed with the declared schema and unnested into the
   raw table, one row per coin entry (a repeated key keeps its last
   occurrence), partitioned by the payload's UTC day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.columns import epoch_instant, utc_day
from quotelake.lake import Lake
from quotelake.operators.winners import latest_per_key
from quotelake.schemas import PAYLOAD_OPTIONS, QUOTE_FIELDS, RATES_PAYLOAD, RAW_RATES
from quotelake.sources.landing_files import read_landing_files, unit_key, write_landing_files
from quotelake.sources.responses import FIELD_VALUES, inspect_response, undeclared_values
from quotelake.sources.tables import list_responses, rate_responses

QUARANTINE = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("reason", T.StringType())])

LANDED_RATES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("requested_day", T.DateType()),
        T.StructField("symbols", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("payload_day", T.DateType()),
        T.StructField("landing_day", T.DateType()),
    ]
)

RAW_COINS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("name_full", T.StringType()),
        T.StructField("icon_url", T.StringType()),
        T.StructField("DT_PARTITION", T.DateType()),
    ]
)


# Inspection and quarantine.


def inspect_rates(responses: DataFrame) -> DataFrame:
    """Responses with an ``_inspect`` struct (reason, json_ok, undeclared fields)."""
    return responses.withColumn("_inspect", inspect_response(F.col("http_status"), F.col("body"), "rates"))


def inspect_lists(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_inspect", inspect_response(F.col("http_status"), F.col("body"), "list"))


def quarantined(inspected: DataFrame) -> DataFrame:
    """One row per rejected response id with its reason (repeated landings collapse)."""
    rejected = inspected.where(F.col("_inspect.reason").isNotNull())
    return rejected.select("response_id", F.col("_inspect.reason").alias("reason")).distinct()


def accepted(inspected: DataFrame) -> DataFrame:
    return inspected.where(F.col("_inspect.reason").isNull())


# Landing.


DOCUMENT_COLUMNS = ["response_id", "endpoint", "requested_day", "symbols", "requested_at", "body"]


def accepted_documents(inspected: DataFrame) -> DataFrame:
    return accepted(inspected).select(*DOCUMENT_COLUMNS)


def landing_day() -> Column:
    """The requested day, or for live polls the day of the call."""
    return F.coalesce(F.col("requested_day"), utc_day("requested_at"))


def latest_documents(docs: DataFrame) -> DataFrame:
    """The winning document of every request unit.

    A partial aggregate keyed by the unit keeps the latest request (then the
    largest id); identical repeated landings tie and collapse.
    """
    hist = F.col("endpoint") == F.lit("historical")
    best = latest_per_key(
        docs,
        keys=[
            F.col("endpoint"),
            F.when(hist, F.col("requested_day")).alias("_unit_day"),
            F.when(hist, F.col("symbols")).alias("_unit_symbols"),
            F.when(~hist, F.col("response_id")).alias("_unit_id"),
        ],
        order=[("requested_at", F.col("requested_at")), ("response_id", F.col("response_id"))],
        payload=[(c, F.col(c)) for c in ("requested_day", "symbols", "body")],
    )
    out = best.select(*[F.col(f"_w.{c}").alias(c) if c != "endpoint" else F.col(c) for c in DOCUMENT_COLUMNS])
    payload_ts = epoch_instant(F.from_json("body", "timestamp double", PAYLOAD_OPTIONS).getField("timestamp"))
    return out.withColumn("payload_day", utc_day(payload_ts)).withColumn("landing_day", landing_day())


def land(lake: Lake, inspected: DataFrame, name: str = "landing_rates") -> DataFrame:
    """Merge accepted documents into the landing store and return the store.

    Existing documents of the touched landing days compete with the new ones,
    so a later accepted response replaces its unit's document, a rejected one
    never does, and a rerun changes nothing.  The merged days are checkpointed
    before they overwrite the files they were read from.
    """
    docs = latest_documents(accepted_documents(inspected))
    if lake.exists(name):
        old = lake.partitions(name, "landing_day", lake.days_of(docs.select("landing_day")))
        docs = lake.stable(latest_documents(old.select(*DOCUMENT_COLUMNS).unionByName(docs.select(*DOCUMENT_COLUMNS))))
    lake.write_partitions(docs, name, LANDED_RATES, partition_by="landing_day")
    return lake.table(name)


def changed_payload_days(lake: Lake, landing_days: list, raw: str, name: str = "landing_rates") -> list:
    """Payload days to rebuild after documents of ``landing_days`` were landed.

    Those of the documents landed for these days, and those of raw rows whose
    response is no longer landed.  Both come from stored tables, so a run that
    stopped after landing finds them again.
    """
    docs = lake.partitions(name, "landing_day", landing_days)
    days = docs.select(F.col("payload_day").alias("day"))
    if lake.exists(raw):
        stored = lake.table(raw).where(landing_day().isin(landing_days)).select("response_id", "DT_PARTITION").distinct()
        replaced = stored.join(docs.select("response_id"), "response_id", "left_anti")
        days = days.union(replaced.select("DT_PARTITION"))
    return lake.days_of(days)


#: Payload days whose raw rows changed since they were last refined.
CHANGED_DAYS = "changed_days"
_CHANGED = T.StructType([T.StructField("day", T.DateType())])


def mark_changed(lake: Lake, days: list) -> None:
    known = lake.days_of(lake.table(CHANGED_DAYS)) if lake.exists(CHANGED_DAYS) else []
    if set(days) - set(known):
        rows = [(day,) for day in sorted({*known, *days})]
        lake.write_table(lake.spark.createDataFrame(rows, _CHANGED), CHANGED_DAYS, _CHANGED)


def take_changed(lake: Lake, refine) -> None:
    """Call ``refine(days)`` for the changed days; they stay marked until it has returned."""
    if lake.exists(CHANGED_DAYS) and (days := lake.days_of(lake.table(CHANGED_DAYS))):
        refine(days)
        lake.write_table(lake.spark.createDataFrame([], _CHANGED), CHANGED_DAYS, _CHANGED)


def record_quarantine(lake: Lake, rejected: DataFrame, name: str) -> None:
    """Add rejected responses to the quarantine table (a set: reruns add nothing)."""
    if lake.exists(name):
        rejected = lake.stable(lake.table(name).unionByName(rejected).distinct())
    lake.write_table(rejected, name, QUARANTINE)


def landing_summary(landed: DataFrame) -> DataFrame:
    return landed.select(
        "response_id", "endpoint", "requested_day", "symbols", F.char_length("body").cast("long").alias("body_chars")
    )


# Raw rates.


def rates_document(body: str) -> Column:
    """A rates body by the declared schema, its ``timestamp`` as an instant."""
    doc = F.from_json(body, RATES_PAYLOAD, PAYLOAD_OPTIONS)
    return doc.withField("timestamp", epoch_instant(doc.getField("timestamp")))


def unnest_rates(documents: DataFrame) -> DataFrame:
    """One row per coin entry of each document; a repeated key keeps its last occurrence.

    The duplicate check sorts each document's entries by key and position and
    keeps the last of every key, inside the row: no shuffle.
    """
    parsed = documents.select("response_id", "requested_day", "requested_at", rates_document("body").alias("_doc"))
    entries = F.transform(
        F.map_entries("_doc.rates"), lambda e, i: F.struct(e["key"].alias("name"), i.alias("pos"), e["value"].alias("q"))
    )
    ordered = F.array_sort(entries)
    last = F.filter(ordered, lambda e, i: ~F.coalesce(F.get(ordered, i + 1)["name"] == e["name"], F.lit(False)))
    rows = parsed.select(
        "response_id",
        F.col("_doc.timestamp").alias("timestamp"),
        F.col("_doc.target").alias("target"),
        "requested_day",
        "requested_at",
        F.explode(last).alias("_e"),
    )
    return rows.select(
        "response_id",
        F.col("_e.name").alias("name"),
        "timestamp",
        "target",
        "requested_day",
        "requested_at",
        *[F.col(f"_e.q.{f}").alias(f) for f in QUOTE_FIELDS],
        utc_day("timestamp").alias("DT_PARTITION"),
    )


def ingest_rates(
    lake: Lake, responses: DataFrame, start: date | None = None, end: date | None = None, raw: str = "raw_rates"
) -> DataFrame:
    """Quarantine, land and load the raw rates table; returns the raw table.

    With ``start``/``end`` only units requested in that range are inspected and
    landed.  Each payload day touched is then rebuilt from every landed
    document of that day, and cleared if none is left, so a range load equals
    loading its days one by one, a rerun is idempotent and a replaced document
    leaves no rows behind, also if a run stops part-way and is started again.
    """
    if start is not None or end is not None:
        day = landing_day()
        if start is not None:
            responses = responses.where(day >= F.lit(start))
        if end is not None:
            responses = responses.where(day <= F.lit(end))
    inspected = lake.stable(inspect_rates(responses))
    record_quarantine(lake, quarantined(inspected), "quarantine_rates")
    landed = land(lake, inspected)
    landing_days = lake.days_of(accepted(inspected).select(landing_day()))
    payload_days = changed_payload_days(lake, landing_days, raw)
    mark_changed(lake, payload_days)
    # Landing partitions holding documents of those payload days, found from
    # two date columns only; then only those partitions' bodies are read.
    pairs = landed.select("landing_day", "payload_day").where(F.col("payload_day").isin(payload_days))
    docs = lake.partitions("landing_rates", "landing_day", lake.days_of(pairs.select("landing_day")))
    docs = docs.where(F.col("payload_day").isin(payload_days))
    lake.replace_days(unnest_rates(docs), raw, RAW_RATES, payload_days, sort_by=("name",))
    return lake.table(raw)


# Coin list.


def _string_field(entry: Column, field: str) -> Column:
    """The last occurrence of a field, if it is a string."""
    same = F.filter(F.map_entries(entry), lambda e: e["key"] == F.lit(field))
    value = F.try_element_at(same, F.lit(-1))["value"]
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def unnest_coin_list(pages: DataFrame) -> DataFrame:
    """One row per coin of each accepted page; fields that are not strings become NULL."""
    doc = F.from_json("body", "crypto map<string, map<string, variant>>")
    parsed = pages.select("response_id", "requested_at", doc.getField("crypto").alias("_crypto"))
    rows = parsed.select("response_id", "requested_at", F.posexplode("_crypto").alias("pos", "name", "_entry"))
    return rows.select(
        "response_id",
        "requested_at",
        "pos",
        "name",
        _string_field(F.col("_entry"), "symbol").alias("symbol"),
        _string_field(F.col("_entry"), "name").alias("display_name"),
        _string_field(F.col("_entry"), "name_full").alias("name_full"),
        _string_field(F.col("_entry"), "icon_url").alias("icon_url"),
        utc_day("requested_at").alias("DT_PARTITION"),
    )


def coin_list_rows(pages: DataFrame) -> DataFrame:
    """One row per (coin, snapshot day) of accepted pages: the latest page, then the key's last occurrence."""
    rows = unnest_coin_list(pages)
    best = latest_per_key(
        rows,
        keys=["name", "DT_PARTITION"],
        order=[("requested_at", F.col("requested_at")), ("response_id", F.col("response_id")), ("pos", F.col("pos"))],
        payload=[(c, F.col(c)) for c in ("symbol", "display_name", "name_full", "icon_url")],
    )
    return best.select("name", *[F.col(f"_w.{c}").alias(c) for c in ("symbol", "display_name", "name_full", "icon_url")],
                       "DT_PARTITION")


LANDED_LISTS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("DT_PARTITION", T.DateType()),
    ]
)


def ingest_coin_list(lake: Lake, pages: DataFrame, raw: str = "raw_coins") -> DataFrame:
    """Quarantine, land and load coin-list pages; returns the raw coin table.

    Pages are added to those landed before, and each snapshot day touched is
    rebuilt from all its pages, so they may arrive one by one or be retried.
    """
    inspected = lake.stable(inspect_lists(pages))
    record_quarantine(lake, quarantined(inspected), "quarantine_lists")
    landed = accepted(inspected).select(
        "response_id", "requested_at", "page", "body", utc_day("requested_at").alias("DT_PARTITION")
    )
    days = lake.days_of(landed.select("DT_PARTITION"))
    if lake.exists("landing_lists"):
        landed = lake.stable(landed.unionByName(lake.partitions("landing_lists", "DT_PARTITION", days)))
    lake.write_partitions(landed.dropDuplicates(["response_id"]), "landing_lists", LANDED_LISTS)
    lake.write_partitions(coin_list_rows(lake.partitions("landing_lists", "DT_PARTITION", days)), raw, RAW_COINS)
    return lake.table(raw)


def landed_files(lake: Lake, rates: DataFrame, lists: DataFrame) -> DataFrame:
    """Land the accepted bodies of both endpoints as one JSON file per request unit, and read them back.

    A rates unit is that of the landing table; a coin-list unit is a page on the
    day of the call.  Returns ``source``, ``response_id``, ``landing_day`` and ``body``.
    """
    page = F.concat(F.lit("page-"), F.col("page").cast("string"))
    pages = latest_per_key(
        accepted(lake.stable(inspect_lists(lists))),
        keys=[utc_day("requested_at").alias("landing_day"), "page"],
        order=[("requested_at", F.col("requested_at")), ("response_id", F.col("response_id"))],
        payload=[("body", F.col("body"))],
    ).select("landing_day", "page", "_w.response_id", "_w.body")
    out = []
    for source, documents, unit in (
        ("rates", land(lake, lake.stable(inspect_rates(rates))), unit_key()),
        ("list", lake.stable(pages), page),
    ):
        write_landing_files(documents, lake.path(f"files_{source}"), unit)
        calls = documents.select("landing_day", unit.alias("unit"), "response_id")
        files = read_landing_files(lake.spark, lake.path(f"files_{source}")).join(calls, ["landing_day", "unit"])
        out.append(files.select(F.lit(source).alias("source"), "response_id", "landing_day", "body"))
    return out[0].union(out[1])


# Audits of the responses.


def attempts(inspected: DataFrame) -> DataFrame:
    """Calls per (requested day, symbol batch) and whether any succeeded."""
    hist = inspected.where(F.col("endpoint") == F.lit("historical"))
    per_call = hist.groupBy("requested_day", "symbols", "response_id").agg(
        F.max("requested_at").alias("requested_at"),
        F.max(F.col("_inspect.reason").isNull().cast("int")).alias("ok"),
    )
    agg = per_call.groupBy("requested_day", "symbols").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("ok").cast("long").alias("accepted"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.min(F.when(F.col("ok") == 1, F.col("requested_at"))).alias("first_accepted_at"),
    )
    return agg.withColumn("outcome", F.when(F.col("accepted") > 0, F.lit("ok")).otherwise(F.lit("failed")))


def extra_fields(inspected: DataFrame) -> DataFrame:
    """Undeclared field names per level, with the number of responses sending them."""
    ok = inspected.where(F.col("_inspect.json_ok"))
    doc = ok.select("response_id", F.lit("document").alias("level"), F.explode("_inspect.doc_fields").alias("field"))
    ent = ok.select("response_id", F.lit("entry").alias("level"), F.explode("_inspect.entry_fields").alias("field"))
    return doc.unionByName(ent).groupBy("level", "field").agg(F.count_distinct("response_id").alias("responses"))


def extra_field_values(responses: DataFrame) -> DataFrame:
    """Every value that the declared rates schema skips, so that a new field can be adopted from stored responses.

    One row per response, coin (NULL at document level) and field, with the
    value's type and its text, number or JSON text.
    """
    bodies = responses.where("body IS NOT NULL").select("response_id", "body").dropDuplicates(["response_id"])
    return bodies.mapInPandas(undeclared_values, FIELD_VALUES)


# Jobs over the landed responses of a lake folder.


def quarantine_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "quarantine-rates")
    lake.write_table(quarantined(inspect_rates(rate_responses(spark, source_dir))), "quarantine_rates", QUARANTINE)
    return lake.table("quarantine_rates")


def land_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "land-rates")
    inspected = lake.stable(inspect_rates(rate_responses(spark, source_dir)))
    record_quarantine(lake, quarantined(inspected), "quarantine_rates")
    return landing_summary(land(lake, inspected))


def ingest_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "ingest-rates")
    return ingest_rates(lake, rate_responses(spark, source_dir))


def landed_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "landed-files")
    return landed_files(lake, rate_responses(spark, source_dir), list_responses(spark, source_dir))


def quarantine_lists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "quarantine-lists")
    lake.write_table(quarantined(inspect_lists(list_responses(spark, source_dir))), "quarantine_lists", QUARANTINE)
    return lake.table("quarantine_lists")


def ingest_coin_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "ingest-coins")
    return ingest_coin_list(lake, list_responses(spark, source_dir))


def attempts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return attempts(inspect_rates(rate_responses(spark, source_dir)))


def extra_fields_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return extra_fields(inspect_rates(rate_responses(spark, source_dir)))


def extra_field_values_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return extra_field_values(rate_responses(spark, source_dir))
