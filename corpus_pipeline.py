"""From raw documents to packed training rows, stage by stage.

Each stage is a function of (session, documents, table folder).  Its result is
written as Parquet and read back as the next stage's documents, so a stage can
be run again alone and none recomputes another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm import decontaminate, language, mixture, packing, set_join
from quotelake.llm.stored import stored, without
from quotelake.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told, labelled with it."""
    return language.keep_identified(docs, language.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document, by id, of each group of near copies."""
    return without(docs, set_join.similar_documents(docs).where("class_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontaminate.contamination(docs, read_table(spark, source_dir, "benchmark"))
    return without(docs, found.where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or thinned so that small sources count for more."""
    return mixture.mix(docs, mixture.smoothed_weights(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packed token ids of all documents."""
    return packing.pack(docs)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed rows."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
