import math

from pyspark.sql import functions as F

from quotelake.llm import mixture


def test_counts_invert_the_poisson_distribution(spark):
    for rate in (0.0, 0.3, 2.5, 15.9, 40.0):
        count = mixture.poisson_count(F.lit(rate), F.col("id"))
        rows = {r["n"]: r["count"] for r in spark.range(20_000).select(count.alias("n")).groupBy("n").count().collect()}
        mean = sum(n * c for n, c in rows.items()) / 20_000
        assert abs(mean - rate) <= 5 * math.sqrt(rate / 20_000)
        spread = sum((n - rate) ** 2 * c for n, c in rows.items()) / 20_000
        assert abs(spread - rate) <= 0.08 * rate
        assert abs(rows.get(0, 0) / 20_000 - math.exp(-rate)) < 0.02


def test_mixture_reaches_its_weights_and_keeps_rows_whole(spark):
    rows = [(i, f"text {i % 89}", "big" if i % 10 else "small" if i % 20 else None, i) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixture.mix(docs, weights)
    assert mixed.columns == docs.columns
    assert mixed.select(*docs.columns).subtract(docs).isEmpty()
    found = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    total = sum(found.values())
    assert found.keys() == {"big", "small", None}
    for source, share in (("big", 0.25), ("small", 0.25), (None, 0.5)):
        assert abs(found[source] / total - share) < 0.03
    assert sorted(mixed.collect(), key=str) == sorted(mixture.mix(docs.repartition(5), weights).collect(), key=str)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (None, "", "a"), (3, "x", None)], "doc_id long, text string, source string")
    assert {r.source for r in mixture.mix(docs, mixture.smoothed_weights(docs)).collect()} <= {None, "a"}
    assert mixture.mix(docs.limit(0), mixture.smoothed_weights(docs)).count() == 0
    assert mixture.mix(docs, spark.createDataFrame([("a", -1.0)], "source string, weight double")).count() == 0
