"""Redeemer segmentation by recency, frequency and points."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    datediff,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from perkmart.plans.journeys import redeemer_activity
from perkmart.sources.raw import read_raw
from perkmart.sources.scratch import materialize

FEATURE_COLUMNS = ["days_since", "active_days", "points"]

# K-means can reach a poor local optimum, e.g. around an outlier reseller, so try several seeds.
SEEDS = (1, 2, 3)


def _fit_best_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, weightCol="weight", maxIter=60, tol=0.01
        ).fit(points)

    with ThreadPoolExecutor(len(SEEDS)) as pool:
        models = pool.map(inheritable_thread_target(points.sparkSession)(fit), SEEDS)
        return min(models, key=lambda model: model.summary.trainingCost)


def assign_segments(customers: DataFrame, n_segments: int) -> DataFrame:
    """Add ``segment`` using k-means on the log-transformed, standardized :data:`FEATURE_COLUMNS`.

    Customers with identical features are fitted as one weighted point. Segments are numbered from
    most to least recently active, so that segment IDs are comparable across runs.
    """
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    count, *moments = customers.agg(
        F.count("*"), *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    if count == 0:
        return customers.withColumn("segment", lit(0))
    scaled = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, moments)
    ]
    features = array_to_vector(array(scaled)).alias("features")

    points = customers.groupBy(*FEATURE_COLUMNS).agg(
        F.count("*").cast("double").alias("weight")
    )
    model = _fit_best_kmeans(materialize(points).select(features, "weight"), n_segments)
    recency = [center[0] for center in model.clusterCenters()]
    by_recency = sorted(range(len(recency)), key=recency.__getitem__)
    segment_ids = lit([by_recency.index(cluster) for cluster in range(len(recency))])
    clustered = model.transform(customers.select("*", features))
    return clustered.select(
        *customers.columns, get(segment_ids, "prediction").alias("segment")
    )


def redeemer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Return each redeemer's features and segment for campaign planning."""
    activity = materialize(
        redeemer_activity(read_raw(spark, data_dir, "voucher_redemption"))
    )
    latest_date = activity.agg(F.max("last_date")).first()[0]
    customers = activity.select(
        "customer_id",
        datediff(lit(latest_date), "last_date").alias("days_since"),
        "active_days",
        greatest("points", lit(0)).alias("points"),
    )
    return assign_segments(customers, segments)
