"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents
from tallyhouse.plans.control import scheduled
from tallyhouse.reports.bookings import with_order_value
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import ORDERS

_RFM_FEATURES = ("recency_days", "order_count", "order_amount")


def customer_segments(
    spark: SparkSession, source_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers on RFM features computed from orders before the batch date.

    The features are long-tailed, so they are log-transformed and standardized before k-means.
    """
    source, batch = scheduled(spark, source_dir)
    orders = source.current(ORDERS, "orderdate", "customernumber").dropna()
    rfm = materialize(
        with_order_value(
            orders.filter(F.col("orderdate") < batch.day), source, keep_empty=True
        )
        .groupBy("customernumber")
        .agg(
            F.datediff(F.lit(batch.day), F.max("orderdate")).alias("recency_days"),
            F.count("*").alias("order_count"),
            F.expr(from_cents("greatest(sum(cents), 0)")).alias("order_amount"),
        )
    )
    logs = [F.log1p(feature) for feature in _RFM_FEATURES]
    moments = rfm.agg(
        *(F.struct(F.avg(log), F.stddev_pop(log)) for log in logs)
    ).first()
    scaled_features = [
        (log - mean) / stddev
        for log, (mean, stddev) in zip(logs, moments, strict=True)
        if stddev
    ]
    if not scaled_features:
        return rfm.withColumn("segment", F.lit(0))
    points = rfm.withColumn("features", array_to_vector(F.array(*scaled_features)))
    model = KMeans(
        k=segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment"
    ).fit(points)
    return model.transform(points).drop("features")
