"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixture's characters.  A document of a
source is repeated a Poisson-distributed number of times whose mean is the
source's repetition rate, found by inverting the distribution at a hash of the
document and a seed.  Every document is decided alone, so the mixture needs no
sort or quota, is the same on every run, and small sources are repeated while
large ones are thinned.  The copies are then shuffled globally.

A null source is a source of its own.  Null and empty texts weigh nothing but
are repeated like the rest of their source.  Equal rows are repeated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.stored import stored
from quotelake.sources.tables import read_table

#: Exponent that lies between each source's own share (1) and equal shares (0).
EVENNESS = 0.5
#: A larger mean is reached as the sum of several independent counts.
LARGEST_MEAN = 16.0
#: Counts with a chance above 1e-16 at LARGEST_MEAN.
LARGEST_COUNT = 80


def smoothed_weights(docs: DataFrame, evenness: float = EVENNESS) -> DataFrame:
    """Target ``weight`` of each ``source``: its number of characters to the power ``evenness``."""
    size = F.sum(F.length(F.coalesce("text", F.lit(""))))
    return docs.groupBy("source").agg(F.pow(size, F.lit(evenness)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``rate`` of each ``source`` at which the mixture has the target weights and the corpus's size.

    Sources without a weight, or with a weight of 0 or less, get rate 0.
    """
    size = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("size"))
    wanted = weights.groupBy(F.col("source").alias("wanted")).agg(F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"))
    size = stored(
        size.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").select(
            "source", "size", F.when(F.col("size") > 0, F.coalesce("weight", F.lit(0.0))).alias("weight")
        ),
        "sources",
    )
    whole, weight = size.agg(F.sum("size"), F.sum("weight")).first()
    per_weight = whole / weight if weight else 0.0
    return size.select("source", F.coalesce(F.lit(per_weight) * F.col("weight") / F.col("size"), F.lit(0.0)).alias("rate"))


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) that depends on the key alone."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def poisson_count(rate: Column, *key: Column) -> Column:
    """The Poisson-distributed count with mean ``rate`` at the key's place in the distribution."""
    parts = F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1)).cast("int")
    mean = rate / parts
    # chance, then cumulative chance of 0, 1, 2, ... at this mean
    first = F.struct(F.exp(-mean).alias("chance"), F.exp(-mean).alias("below"), F.lit(0).alias("count"))

    def one(part: Column) -> Column:
        place = _uniform(*key, part)

        def step(state: Column, k: Column) -> Column:
            chance = state.chance * mean / k
            passed = (place >= state.below).cast("int")
            return F.struct(chance.alias("chance"), (state.below + chance).alias("below"), (state["count"] + passed).alias("count"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_COUNT)), first, step, lambda state: state["count"])

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + one(part))


def mix(docs: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat and shuffle ``docs`` (with ``doc_id``, ``text``, ``source``) to the target weights.

    Returns the columns of ``docs``, one row per copy.
    """
    rates = repetition_rates(docs, weights).select(F.col("source").alias("_of"), F.col("rate").alias("_rate"))
    key = (F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    copies = poisson_count(F.col("_rate"), *key)
    repeated = docs.join(rates, F.col("source").eqNullSafe(F.col("_of"))).withColumn("_copies", copies).where("_copies > 0")
    repeated = repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    # Copies go to random partitions, and lie in random order there.
    place = F.xxhash64(*key, F.col("_copy"), F.lit("place"))
    shuffled = repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
    return shuffled.select(*[shuffled[c] for c in docs.columns])


def mixture_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of the folder, repeated so that small sources count for more."""
    docs = read_table(spark, source_dir, "documents")
    return mix(docs, smoothed_weights(docs))
