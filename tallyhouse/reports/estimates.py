"""Single-pass approximate metrics that use mergeable sketches to avoid sorts and distinct sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import from_cents
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.union import union_all
from tallyhouse.reports.bookings import with_order_value
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.schemas import CUSTOMERS, ORDERDETAILS, ORDERS, PAYMENTS
from tallyhouse.sources.source import SourceDirectory
from tallyhouse.sources.table import save

# 2^14 registers give a standard error of 0.8%. Small sets use a sparse representation instead.
_REGISTER_BITS = 14

_PERCENTILES = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# Join keys used for parent lookups during loads.
_LOOKUP_COLUMNS = (
    (ORDERDETAILS, "productcode"),
    (ORDERS, "customernumber"),
    (PAYMENTS, "customernumber"),
    (CUSTOMERS, "salesrepemployeenumber"),
)
# This many counters keep the count error under 0.1% of the rows, so a 0.75% threshold reports
# every value with a frequency above 1% and none below 0.5%.
_SKETCH_COUNTERS = 4096
_HEAVY_HITTER_THRESHOLD = 0.0075


def approx_monthly_product_buyers(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per product and month, plus an all-time row with a null month.

    Writes one HyperLogLog sketch per product and day to `daily_product_buyers`. Unlike daily
    counts, sketches can be merged across any set of days without double-counting buyers.
    """
    source = SourceDirectory(spark, source_dir)
    orders = source.current(ORDERS, "orderdate", "customernumber").dropna()
    daily = (
        lookup(source.keys(ORDERDETAILS), orders, "ordernumber")
        .groupBy("productcode", "orderdate")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customernumber", _REGISTER_BITS).alias("buyer_sketch"),
        )
    )
    daily = save(daily, f"{resolve_output_dir(spark, out_dir)}/daily_product_buyers")
    rollup_aggs = (
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("buyer_sketch").alias("buyer_sketch"),
    )
    monthly = daily.groupBy(
        "productcode", month_start("orderdate").alias("order_month")
    ).agg(*rollup_aggs)
    return union_all(
        [monthly, monthly.groupBy("productcode").agg(*rollup_aggs)]
    ).select(
        "productcode",
        "order_month",
        "line_count",
        F.least(F.hll_sketch_estimate("buyer_sketch"), "line_count").alias("buyers"),
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of order value per month."""
    source = SourceDirectory(spark, source_dir)
    orders = source.current(ORDERS, "orderdate").filter("orderdate IS NOT NULL")
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    monthly = (
        with_order_value(orders, source)
        .groupBy(month_start("orderdate").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("cents", probabilities, _PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(_PERCENTILES)), "values"))
    return monthly.select("*", quantiles.alias("quantile_pct", "cents")).selectExpr(
        "order_month",
        "quantile_pct",
        "order_count",
        f"{from_cents('cents')} AS order_value",
    )


def find_heavy_hitters(df: DataFrame, column: str) -> DataFrame:
    """Find values in about 1% or more of a column's non-null rows. Only sketches are shuffled."""
    top_k = int(2 / _HEAVY_HITTER_THRESHOLD)
    summary = df.filter(F.isnotnull(column)).selectExpr(
        f"approx_top_k({column}, {top_k}, {_SKETCH_COUNTERS}) AS top",
        "count(*) AS total_rows",
    )
    return (
        summary.select(F.inline("top"), "total_rows")
        .filter(F.col("count") >= _HEAVY_HITTER_THRESHOLD * F.col("total_rows"))
        .selectExpr(
            "string(item) AS key_value", "count AS estimated_rows", "total_rows"
        )
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the product, customer and sales rep keys that skew lookup joins during a load."""
    source = SourceDirectory(spark, source_dir)
    return union_all(
        find_heavy_hitters(source.raw(table), column).selectExpr(
            f"'{table.name}' AS table_name", f"'{column}' AS column_name", "*"
        )
        for table, column in _LOOKUP_COLUMNS
    )
