"""Forecast next month's demand per product.

A forecast is the product's exponentially smoothed share of demand, times the expected total. The
expected total is last month's, optionally scaled by the change between the same two months a year
earlier. A backtest on recent months selects the seasonal adjustment, the decay factor, and the
shrinkage towards the median, which minimizes absolute error.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_months_between
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.control import scheduled
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import ORDERDETAILS, ORDERS

# Candidate monthly decay factors for exponential smoothing.
_DECAY_FACTORS = (0.3, 0.6, 0.8, 0.95)
_SHRINKAGE_FACTORS = (0.8, 0.9, 1.0)
_BACKTEST_MONTHS = (1, 2, 3)


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast and actual quantities per product for the month after the batch month."""
    source, batch = scheduled(spark, source_dir)
    # `age` counts months backwards: 0 is the forecast month and 1 is the batch month.
    orders = source.current(ORDERS, "orderdate").select(
        "ordernumber",
        (calendar_months_between(F.lit(batch.day), "orderdate") + 1).alias("age"),
    )
    details = source.current(ORDERDETAILS, "quantityordered")
    monthly_demand = materialize(
        lookup(details, orders.filter("age >= 0"), "ordernumber")
        .groupBy("productcode", "age")
        .agg(F.zeroifnull(F.sum("quantityordered")).alias("quantity"))
    )
    history = monthly_demand.filter("age > 0 AND quantity > 0")
    totals = dict(history.groupBy("age").sum("quantity").collect())
    candidates = _candidate_forecasts()
    error_exprs = (
        F.sum(F.expr(f"abs({forecast} - actual_quantity)")) for forecast in candidates
    )
    backtest_errors = (
        _build_forecast_features(monthly_demand, totals, _BACKTEST_MONTHS)
        .agg(F.array(*error_exprs))
        .first()[0]
    )
    best_index = min(range(len(candidates)), key=lambda i: backtest_errors[i] or 0)
    return _build_forecast_features(monthly_demand, totals, (0,)).selectExpr(
        "productcode",
        "previous_quantity",
        "actual_quantity",
        f"{candidates[best_index]} AS forecast_quantity",
    )


def _candidate_forecasts() -> list[str]:
    """Return candidate forecasts as SQL expressions over the forecast features.

    The first is the naive baseline, which repeats last month and wins ties.
    """
    param_grid = product(
        ("1", "seasonal_step"), range(len(_DECAY_FACTORS)), _SHRINKAGE_FACTORS
    )
    smoothed = (
        f"{seasonality} * level_{n} * {shrinkage}"
        for seasonality, n, shrinkage in param_grid
    )
    return ["greatest(previous_quantity, 0d)", *smoothed]


def _build_forecast_features(
    monthly_demand: DataFrame, totals: dict[int, int], target_ages: tuple[int, ...]
) -> DataFrame:
    """Compute actual demand, prior-month demand and smoothed levels per product and target age."""
    lagged_demand = (
        monthly_demand.withColumn("target", F.explode(F.lit(list(target_ages))))
        .filter("age >= target")
        .withColumn("lag", F.expr("age - target - 1"))
        .withColumn(
            "share",
            F.expr("if(lag < 0, 0, greatest(quantity, 0))")
            / _map_lookup(totals, "age"),
        )
    )
    previous_total = _map_lookup(
        {target: totals.get(target + 1, 0) for target in target_ages}, "target"
    )
    seasonality = _map_lookup(
        {target: _seasonal_ratio(totals, target) for target in target_ages}, "target"
    )

    def compute_level(decay: float) -> Column:
        weighted_sum = f"coalesce(sum(share * pow({decay}, lag)), 0)"
        total_weight = f"(1 - pow({decay}, max(lag) + 1)) / (1 - {decay})"
        return F.expr(f"try_divide({weighted_sum}, {total_weight})") * previous_total

    features = lagged_demand.groupBy("productcode", "target").agg(
        F.expr("max(lag) >= 0 AS has_past"),
        F.expr("sum(if(lag = 0, quantity, 0)) AS previous_quantity"),
        F.expr("sum(if(lag < 0, quantity, 0)) AS actual_quantity"),
        *(
            compute_level(decay).alias(f"level_{n}")
            for n, decay in enumerate(_DECAY_FACTORS)
        ),
    )
    return features.filter("has_past").withColumn("seasonal_step", seasonality)


def _seasonal_ratio(totals: dict[int, int], target_age: int) -> float:
    year_ago_total = totals.get(target_age + 12)
    preceding_total = totals.get(target_age + 13)
    return (
        year_ago_total / preceding_total if year_ago_total and preceding_total else 1.0
    )


def _map_lookup(mapping: dict[int, float], key_column: str) -> Column:
    entries = ", ".join(f"{key}, double({value})" for key, value in mapping.items())
    return F.expr(f"cast(map({entries}) AS map<int, double>)[{key_column}]")
