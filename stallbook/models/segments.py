"""Cluster sellers by order volume, active days, weekend share and order value."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import ratio
from stallbook.session import checkpoint, run_concurrently

N_SEGMENTS = 5
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
SEEDS = (1, 2, 3)
SATURDAY = 5


def seller_features(facts: DataFrame) -> DataFrame:
    """Compute each seller's order count, active days, share of weekend orders and mean absolute amount."""
    seller_facts = facts.filter(F.col("seller_id").isNotNull())
    return seller_facts.groupBy("seller_id").agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("dt").alias("n_days"),
        (F.count_if(F.weekday("dt") >= SATURDAY) / F.count("*")).alias("weekend_share"),
        F.zeroifnull(
            ratio(F.sum(F.abs("total_amount")), F.count("total_amount"))
        ).alias("mean_amount"),
    )


def segment_sellers(facts: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Return each seller's features and `segment`. Segments are numbered from 0 by ascending order volume."""
    sellers = checkpoint(seller_features(facts))
    if sellers.isEmpty():
        return sellers.withColumn("segment", F.lit(0))
    features = [
        F.log("n_orders"),
        F.col("n_days"),
        F.col("weekend_share"),
        F.log1p("mean_amount"),
    ]
    points = sellers.withColumn(
        "features", array_to_vector(F.array(*_standardise_features(sellers, features)))
    )

    # Unlike the block solver, the row solver handles fewer distinct points than segments.
    estimators = [
        KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01, solver="row")
        for seed in SEEDS
    ]
    fit_tasks = [partial(estimator.fit, points) for estimator in estimators]
    model = min(
        run_concurrently(facts.sparkSession, *fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_to_segment = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(points).select(
        *sellers.columns, F.get(cluster_to_segment, "prediction").alias("segment")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`. Constant features become 0."""
    stats = df.agg(
        *(F.struct(F.min(x) < F.max(x), F.avg(x), F.stddev_pop(x)) for x in features)
    ).first()
    return [
        (feature - mean) / stddev if varies else F.lit(0.0)
        for feature, (varies, mean, stddev) in zip(features, stats)
    ]
