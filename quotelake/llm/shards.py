"""Shuffle documents globally and write them as equally long shards, in two passes.

The first pass scatters the rows over buckets by a seeded hash, as many buckets
as it takes for each to fit into memory.  The second shuffles each bucket and
writes it.  Rows of all buckets in turn make one random order, which is cut into
shards whose numbers of rows differ by one at most.  A row's place depends on
the seed and the data alone, so a lost task writes the same rows again; only
rows equal in id and text may change places.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.session import work_dir
from quotelake.sources.tables import read_table

#: Text of one bucket, in bytes, on average.
BUCKET_BYTES = 32 << 20
#: Counted for a row besides its text.
ROW_BYTES = 16
SHARDS = 40


def text_size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")


def _shuffler(rows: int, shards: int, seed: int):
    def shuffle(bucket: pa.Table) -> pa.Table:
        number, first = bucket["bucket"][0].as_py(), bucket["first"][0].as_py()
        # The order of arrival varies, so begin from a fixed one.  ``permutation`` is a Fisher-Yates shuffle.
        bucket = bucket.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        bucket = bucket.take(pa.array(np.random.default_rng([seed, number]).permutation(len(bucket))))
        place = first + np.arange(len(bucket))
        shard = place * shards // rows
        slot = place + (-shard * rows) // shards  # less the shard's first place, shard * rows / shards rounded up
        return pa.table({"row": bucket["row"], "shard": pa.array(shard.astype(np.int32)), "slot": pa.array(slot)})

    return shuffle


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """Write all rows of ``docs`` to new folders ``path/shard=0`` and so on, and return them as a table.

    ``docs`` has ``doc_id``, ``text`` and any other columns.  All are kept, with
    ``slot``, the row's place in its shard from 0, and ``shard``; columns that had
    these names before are replaced.  Nulls are ordinary values.  Without rows
    there is nothing to write, and the table is empty.  With fewer rows than
    shards, some shards are left out.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    size = docs.agg(F.count("*").alias("rows"), F.sum(text_size()).alias("bytes")).first()
    buckets = max(1, math.ceil((size.bytes or 0) / BUCKET_BYTES))
    text_hash = F.xxhash64(F.lit(seed), "text")
    # The text counts too, so that many rows without an id don't meet in one bucket.
    dealt = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", text_hash), F.lit(buckets)).alias("bucket"),
        "doc_id",
        text_hash.alias("text_hash"),
        F.struct(*kept).alias("row"),
    )
    # One row per bucket, so per BUCKET_BYTES of text.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("bucket").agg(F.count("*").alias("rows"))
    firsts = firsts.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    schema = T.StructType([dealt.schema["row"]]).add("shard", T.IntegerType()).add("slot", T.LongType())
    shuffled = dealt.join(firsts, "bucket").groupBy("bucket").applyInArrow(_shuffler(size.rows, shards, seed), schema)
    out = shuffled.select("row.*", "slot", "shard")
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(out.schema).parquet(path)


def shards_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document of the folder ends up, read back from the shards."""
    written = write_shards(read_table(spark, source_dir, "documents"), work_dir(spark, "shards"))
    return written.select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
