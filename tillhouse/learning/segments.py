"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.analytics.customers import rfm_metrics
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

FEATURES = ("recency_days", "log_days", "log_spend")


def segment_customers(
    sales: DataFrame,
    as_of: date | None = None,
    num_segments: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Return each buyer's RFM features and `segment`, using k-means on standardized features.

    k-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` is used.
    Segments are numbered in ascending order of centroid spend.
    """
    features = materialize(
        rfm_metrics(sales, as_of).select(
            "customer_id",
            "recency_days",
            log1p("purchase_days").alias("log_days"),
            log1p(greatest("exact_amount", lit(0))).alias("log_spend"),
        )
    )
    moments = [struct(avg(name), stddev_pop(name)) for name in FEATURES]
    customer_count, *feature_stats = features.agg(count("*"), *moments).first()
    if not customer_count:
        return features.withColumn("segment", lit(0))

    standardized = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    ]
    vectors = features.withColumn("features", array_to_vector(array(*standardized)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=0.01, solver="row"
        ).fit(vectors)

    models = run_concurrently(sales.sparkSession, fit, range(num_runs))
    model = min(models, key=lambda fitted: fitted.summary.trainingCost)

    centroid_spend = [
        center[FEATURES.index("log_spend")] for center in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(vectors).select(
        *features.columns, segment.cast("int").alias("segment")
    )
