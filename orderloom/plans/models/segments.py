"""Customer segmentation by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import clamp_to_finite
from orderloom.plans.reports.behaviour import read_rfm
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike

_MEASURES = ("recency_days", "frequency", "monetary_usd")


def segment_customers(
    spark: SparkSession,
    source: SourceLike,
    *,
    as_of: str = "2025-01-01",
    segments: int = 5,
    seed: int = 1
) -> DataFrame:
    """Assign every buyer to a segment based on recency, frequency and monetary value (RFM).

    The segments are k-means clusters of the log-transformed, standardized measures, numbered from 1
    in ascending order of monetary value.
    """
    buyers = materialize(read_rfm(spark, source, as_of))
    log_features = [
        F.log1p(clamp_to_finite(F.greatest(name, F.lit(0)))) for name in _MEASURES
    ]
    stats = buyers.agg(
        *[
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in log_features
        ]
    ).first()
    if segments == 1 or not any(varies for _, _, varies in stats):
        return buyers.withColumn("segment", F.lit(1))

    scaled = [
        (x - mean) / stddev if varies else F.lit(0.0)
        for x, (mean, stddev, varies) in zip(log_features, stats)
    ]
    features = buyers.withColumn("features", array_to_vector(F.array(*scaled)))
    clustered = (
        KMeans(k=segments, seed=seed, maxIter=200, tol=5e-3)
        .fit(features)
        .transform(features)
    )
    monetary_by_cluster = dict(
        clustered.groupBy("prediction").agg(F.avg(scaled[-1])).collect()
    )
    sorted_cluster_ids = F.lit(sorted(monetary_by_cluster, key=monetary_by_cluster.get))
    segment = F.array_position(sorted_cluster_ids, F.col("prediction")).cast("int")
    return clustered.select(*buyers.columns, segment.alias("segment"))
