"""Predict the cancellation probability of new orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.logistic import fit_probability
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.upsert import filter_new_keys
from tallyhouse.operators.versions import get_latest_with_aggregates
from tallyhouse.plans.control import scheduled
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import ORDERS, UPDATE_TIMESTAMP

# Smoothing pseudocount added to each customer's observed and expected cancellations.
_PRIOR_CANCELLATIONS = 2
# Approximate mean time from order creation to cancellation.
_DAYS_TO_CANCEL = 14

_ORDER_EXPRS = (
    "ordernumber",
    "customernumber",
    "coalesce(datediff(requireddate, orderdate), 0) AS lead_days",
    "cancelleddate IS NOT NULL AS cancelled",
)


def order_cancellation_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the new orders in the scheduled batch with a model trained on earlier data.

    Risk depends on lead time and on the cancellation rate of the customer's other orders. Orders
    created just before the batch date have had little time to be cancelled, so recency (`youth`) is
    a feature during training and is set to zero for scoring.
    """
    source, batch = scheduled(spark, source_dir)
    order_versions = source.before(batch.day).versions(ORDERS)
    age_days = F.datediff(F.lit(batch.day), F.to_date(F.min(UPDATE_TIMESTAMP)))
    history = get_latest_with_aggregates(
        order_versions,
        ORDERS.key,
        ORDERS.attributes,
        youth=F.exp(-age_days / _DAYS_TO_CANCEL),
    )
    history = materialize(history.selectExpr(*_ORDER_EXPRS, "youth"))
    customer_stats = history.groupBy("customernumber").agg(
        F.count("*").alias("orders"), F.count_if("cancelled").alias("cancellations")
    )
    base_rate = history.selectExpr("coalesce(avg(int(cancelled)), 0)").first()[0]
    observed = F.zeroifnull("cancellations")
    expected = F.zeroifnull("orders") * base_rate
    features = [
        # Log-scale the lead time so outliers from mistyped dates don't distort the fit.
        F.expr("signum(lead_days) * log1p(abs(lead_days))"),
        F.log((observed + _PRIOR_CANCELLATIONS) / (expected + _PRIOR_CANCELLATIONS)),
        F.col("youth"),
    ]
    # Exclude each order from its own customer's counts to avoid target leakage.
    examples = lookup(history, customer_stats, "customernumber", "left").withColumns(
        {
            "orders": F.expr("orders - 1"),
            "cancellations": F.expr("cancellations - int(cancelled)"),
        }
    )
    risk = fit_probability(examples, features, "cancelled")
    new_orders = filter_new_keys(
        source.since(batch.day).current(ORDERS), history, ORDERS.key
    )
    new_orders = lookup(
        new_orders.selectExpr(*_ORDER_EXPRS, "0d AS youth"),
        customer_stats,
        "customernumber",
        "left",
    )
    return new_orders.select(
        "ordernumber", "lead_days", "cancelled", risk.alias("risk")
    )
