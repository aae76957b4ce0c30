"""Repurchase propensity model for existing customers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.logistic import fit_probability
from tallyhouse.plans.control import scheduled
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import ORDERS

_FEATURES = ("order_count", "recency_days", "tenure_days", "recent_orders")
_RECENT_DAYS = 180


def customer_repurchase_score(
    spark: SparkSession, source_dir: str, horizon_days: int = 60
) -> DataFrame:
    """Score each past buyer's probability of ordering within `horizon_days` of the batch date.

    The model is trained on a cutoff one horizon earlier, the latest date whose labels are fully
    observed before the batch date.
    """
    source, batch = scheduled(spark, source_dir)
    orders = source.current(ORDERS, "orderdate", "customernumber").dropna()
    train_date = batch.day - timedelta(days=horizon_days)
    features = materialize(
        _build_customer_features(orders, [train_date, batch.day], horizon_days)
    )
    training_set = features.filter(F.col("cutoff") == train_date)
    score = fit_probability(
        training_set, [F.log1p(name) for name in _FEATURES], "reordered"
    )
    return features.filter(F.col("cutoff") == batch.day).select(
        "customernumber",
        "order_count",
        "recency_days",
        "reordered",
        score.alias("score"),
    )


def _build_customer_features(
    orders: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build features and the `reordered` label per cutoff, for customers with an earlier order."""
    age_days = F.datediff("cutoff", "orderdate")
    past_age_days = F.when(age_days > 0, age_days)
    features = (
        orders.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("cutoff", "customernumber")
        .agg(
            F.count(past_age_days).alias("order_count"),
            F.min(past_age_days).alias("recency_days"),
            F.max(past_age_days).alias("tenure_days"),
            F.count_if(past_age_days <= _RECENT_DAYS).alias("recent_orders"),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("reordered"),
        )
    )
    return features.filter("order_count > 0")
