"""Learning on return histories with Spark ML: shape clusters and a next-day
direction model.

Both build one feature row per coin or per coin-day with built-in functions
and train distributed Spark ML estimators; nothing is collected to the driver
except the fitted model's coefficients and centres.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import relative_change
from quotelake.operators.series import coin_window
from quotelake.plans.eda import daily_returns
from quotelake.plans.refine import daily_rates
from quotelake.session import stable

#: Numbers of clusters that are tried.
CLUSTERS = (2, 4, 8)
MIN_RETURNS = 10
#: Standard deviations at which a single day's return stops counting for more.
SPIKE = 3.0
SEED = 7


def shape_vectors(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Every coin's ``observations`` and, where it has a shape, a vector of its returns on the calendar axis.

    Returns are centred, measured in standard deviations, limited to SPIKE so
    that one wild day can't decide, set to 0 where missing and scaled to unit
    length, so distance reflects the shape of the history alone.  Coins with
    fewer than ``min_returns`` returns or constant ones have a NULL vector.
    """
    first, last = returns.where("perc_diff IS NOT NULL").agg(F.min("date"), F.max("date")).first()
    w = Window.partitionBy("coin_name")
    z = (F.col("perc_diff") - F.avg("perc_diff").over(w)) / F.nullif(F.stddev_pop("perc_diff").over(w), F.lit(0.0))
    limited = F.greatest(F.least(z, F.lit(SPIKE)), F.lit(-SPIKE))
    day = F.when(F.col("_z").isNotNull(), F.struct(F.datediff("date", F.lit(first)).alias("d"), "_z"))
    per_coin = returns.withColumn("_z", limited).groupBy("coin_name").agg(
        F.map_from_entries(F.collect_list(day)).alias("_m"), F.count("perc_diff").alias("observations")
    )
    axis = F.sequence(F.lit(0), F.lit((last - first).days if first is not None else 0))
    dense = F.transform(axis, lambda i: F.coalesce(F.try_element_at("_m", i), F.lit(0.0)))
    length = F.sqrt(F.aggregate("_dense", F.lit(0.0), lambda total, v: total + v * v))
    shaped = (F.col("observations") >= min_returns) & (F.col("_length") > 0)
    return per_coin.withColumn("_dense", dense).withColumn("_length", length).select(
        "coin_name", "observations", F.when(shaped, F.transform("_dense", lambda v: v / F.col("_length"))).alias("shape")
    )


def return_clusters(returns: DataFrame, clusters: tuple = CLUSTERS, seed: int = SEED) -> DataFrame:
    """k-means clusters of coins by return shape.

    One row per coin: ``coin_name``, ``cluster`` and ``distance`` to its centre
    (NULL if the coin has too few or constant returns), ``observations``, and
    ``silhouette``, the quality from -1 to 1 of the clustering, which is the
    best of those tried.
    """
    coins = stable(shape_vectors(returns))
    vectors = coins.where("shape IS NOT NULL").select("coin_name", array_to_vector("shape").alias("features"))
    n, best = vectors.count(), None
    for k in sorted({min(k, n - 1) for k in clusters}):
        if k >= 2:
            model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=20).fit(vectors)
            quality = ClusteringEvaluator(predictionCol="cluster").evaluate(model.transform(vectors))
            if best is None or quality > best[0]:
                best = quality, model
    if best is None:  # too few coins to split
        nothing = {"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("double"), "silhouette": F.lit(None).cast("double")}
        return coins.withColumns(nothing).select("coin_name", "cluster", "observations", "distance", "silhouette")
    quality, model = best
    centres = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    # At most as many rows as clusters.
    centres = F.broadcast(returns.sparkSession.createDataFrame(centres, "cluster int, centre array<double>"))
    scored = model.transform(vectors).select("coin_name", "cluster").join(centres, "cluster")
    apart = F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, v: total + v))
    return coins.join(scored, "coin_name", "left").select(
        "coin_name", "cluster", "observations", distance.alias("distance"), F.lit(quality).alias("silhouette")
    )


FEATURES = ["r0", "r1", "r2", "vol_change", "ma_gap", "abs_r_mean"]


def direction_features(refined: DataFrame) -> DataFrame:
    """Per coin-day features from the history up to that day, whether they are ``complete``, and the next day's direction."""
    w = coin_window()
    rows = refined.select("coin_name", "date", "exchange_rate", "volume_exchanged")
    rows = rows.withColumn("r0", relative_change("exchange_rate", F.lag("exchange_rate").over(w)))
    rows = rows.withColumn("r1", F.lag("r0", 1).over(w)).withColumn("r2", F.lag("r0", 2).over(w))
    rows = rows.withColumn("vol_change", relative_change("volume_exchanged", F.lag("volume_exchanged").over(w)))
    ma = F.avg("exchange_rate").over(w.rowsBetween(-6, 0))
    rows = rows.withColumn("ma_gap", relative_change("exchange_rate", ma))
    rows = rows.withColumn("abs_r_mean", F.avg(F.abs("r0")).over(w.rowsBetween(-6, 0)))
    nxt = F.lead("r0").over(w)
    rows = rows.withColumn("label", F.when(nxt.isNotNull(), (nxt > F.lit(0.0)).cast("double")))
    rows = rows.withColumn("is_latest", F.lead("date").over(w).isNull())
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return rows.withColumn("complete", complete)


def rise_probability(train: DataFrame, features: list = FEATURES) -> Column:
    """A logistic regression fitted on ``train`` (column ``label``), as an expression over the features.

    The expression holds only the coefficients.  The fitted model itself keeps
    the session it was trained in and can't always be sent to executors.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01, standardization=True)
    model = lr.fit(assembler.transform(train))
    score = F.lit(float(model.intercept))
    for name, weight in zip(features, model.coefficients, strict=True):
        score = score + F.lit(float(weight)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def direction_model(refined: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Fit on history and score each coin's latest day.

    One row per coin: ``coin_name``, its last ``date``, ``prob_up`` and
    ``predicted_up`` (NULL if its history is too short for all features), and
    how far the scores can be trusted: ``holdout_accuracy``, the share of right
    predictions for the last ``holdout_days`` days by a model of the days
    before, next to ``majority_share``, what always naming the more frequent
    direction would have reached.  Both are NULL if there is nothing to hold out.
    """
    feats = stable(direction_features(refined))
    labelled = feats.where("complete AND label IS NOT NULL")
    last_day = labelled.agg(F.max("date")).first()[0]
    latest = feats.where("is_latest").select("coin_name", "date", "complete", *FEATURES)
    accuracy = majority = None
    if last_day is None:
        scores = latest.withColumns({"prob_up": F.lit(None).cast("double"), "predicted_up": F.lit(None).cast("boolean")})
    else:
        cut = F.date_sub(F.lit(last_day), holdout_days)
        train, test = labelled.where(F.col("date") <= cut), labelled.where(F.col("date") > cut)
        if not train.isEmpty():
            right = (rise_probability(train) > 0.5) == (F.col("label") == 1.0)
            accuracy, up = test.agg(F.avg(right.cast("double")), F.avg("label")).first()
            majority = max(up, 1 - up)
        scores = latest.withColumn("prob_up", F.when(F.col("complete"), rise_probability(labelled)))
        scores = scores.withColumn("predicted_up", F.col("prob_up") > 0.5)
    return scores.select(
        "coin_name",
        "date",
        "prob_up",
        "predicted_up",
        F.lit(accuracy).cast("double").alias("holdout_accuracy"),
        F.lit(majority).cast("double").alias("majority_share"),
    )


#: Returns beyond this don't count for more in the backtest, and probabilities keep this distance from 0 and 1.
WILD_RETURN, SURE = 0.2, 1e-6
PAST = ["r0", "r1", "r2", "up0", "up1", "size"]


def direction_examples(returns: DataFrame) -> DataFrame:
    """Coin-days with a return and a next one: whether that one ``rose``, its ``next_date`` and features of the past."""
    w = coin_window()
    limited = F.coalesce(F.greatest(F.least("perc_diff", F.lit(WILD_RETURN)), F.lit(-WILD_RETURN)), F.lit(0.0))
    rows = returns.withColumns({"r0": limited, "rose": F.lead("perc_diff").over(w) > 0, "next_date": F.lead("date").over(w)})
    before = {name: F.coalesce(F.lag("r0", k).over(w), F.lit(0.0)) for k, name in ((1, "r1"), (2, "r2"))}
    rows = rows.withColumns(before | {"size": F.avg(F.abs("r0")).over(w.rowsBetween(-6, 0))})
    rows = rows.withColumns({"up0": F.signum("r0"), "up1": F.signum("r1")})
    return rows.where("perc_diff IS NOT NULL AND rose IS NOT NULL").select("coin_name", "date", "next_date", "rose", *PAST)


def direction_backtest(returns: DataFrame) -> DataFrame:
    """Score each month's coin-days by a model of what was known before the month began.

    Returns ``coin_name``, ``date``, ``rose`` (on the next quoted day), ``p_rise``
    and ``base_rate``, the share of rises before the month, which a useful
    model must beat.  A month before which the price of no coin rose, or fell, is left out.
    """
    examples = stable(direction_examples(returns))
    scored = examples.select("coin_name", "date", "rose", F.lit(0.0).alias("base_rate"), F.lit(0.0).alias("p_rise")).limit(0)
    for (month,) in examples.select(F.trunc("date", "month")).distinct().sort("trunc(date, month)").collect():
        train = examples.where(F.col("next_date") < F.lit(month)).withColumn("label", F.col("rose").cast("double"))
        rises = train.agg(F.avg("label")).first()[0]
        if rises is None or rises in (0.0, 1.0):
            continue
        p = F.greatest(F.least(rise_probability(train, PAST), F.lit(1 - SURE)), F.lit(SURE))
        inside = examples.where(F.trunc("date", "month") == F.lit(month))
        # Sums in another order change the last digits of the coefficients, not these.
        scored = scored.union(inside.select("coin_name", "date", "rose", F.lit(rises), F.round(p, 6)))
    return scored


def return_clusters_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return return_clusters(daily_returns(daily_rates(spark, source_dir, columns=["exchange_rate"])))


def direction_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return direction_model(daily_rates(spark, source_dir, columns=["exchange_rate", "volume_exchanged"]))


def direction_backtest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return direction_backtest(daily_returns(daily_rates(spark, source_dir, columns=["exchange_rate"])))
