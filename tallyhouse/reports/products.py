"""Reports on product sales, margins, basket affinity and stock cover."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import from_cents, line_total_cents, total
from tallyhouse.operators.baskets import frequent_pairs
from tallyhouse.operators.history import join_as_of
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.versions import get_latest_per_day
from tallyhouse.plans.control import scheduled
from tallyhouse.reports.bookings import join_order_details
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import ORDERDETAILS, ORDERS, PRODUCTS
from tallyhouse.sources.source import SourceWindow, SourceDirectory


def _read_details_with_order_date(source: SourceWindow) -> DataFrame:
    return join_order_details(
        source.current(ORDERS, "orderdate").filter("orderdate IS NOT NULL"), source
    )


def sales_at_historic_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value monthly sales per product line at both order-date and current cost and list prices.

    Prices apply for a whole day, so details are aggregated by product and day before the as-of join.
    """
    source = SourceDirectory(spark, source_dir)
    daily_sales = (
        _read_details_with_order_date(source)
        .groupBy("productcode", F.col("orderdate").alias("day"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantityordered").alias("quantityordered"),
            F.sum("cents").alias("cents"),
        )
    )
    latest_first = Window.partitionBy("productcode").orderBy(F.desc("day"))
    prices = get_latest_per_day(
        source.versions(PRODUCTS), PRODUCTS.key, ["buyprice", "msrp", "productline"]
    ).withColumn("today", F.first(F.struct("buyprice", "msrp")).over(latest_first))
    return (
        join_as_of(daily_sales, prices, "productcode")
        .groupBy(month_start("day").alias("order_month"), "productline")
        .agg(
            F.sum("lines").alias("line_count"),
            total("cents").alias("order_amount"),
            total(line_total_cents("buyprice")).alias("historic_cost"),
            total(line_total_cents("msrp")).alias("historic_list"),
            total(line_total_cents("today.buyprice")).alias("current_cost"),
            total(line_total_cents("today.msrp")).alias("current_list"),
        )
    )


def top_products_by_line(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top products per product line and month, with line totals and prior-month sales.

    Line totals are aggregated separately so Spark can apply the top-N limit within each partition
    before the shuffle.
    """
    source = SourceDirectory(spark, source_dir)
    product_window = Window.partitionBy("productcode").orderBy("order_month")
    is_consecutive = F.lag("order_month").over(product_window) == F.add_months(
        "order_month", -1
    )
    sales = (
        _read_details_with_order_date(source)
        .groupBy("productcode", month_start("orderdate").alias("order_month"))
        .agg(F.zeroifnull(F.sum("cents")).alias("cents"))
        .join(source.current(PRODUCTS, "productline"), "productcode")
        .withColumn(
            "previous_cents",
            F.when(is_consecutive, F.lag("cents").over(product_window)),
        )
        .withColumn("shelf", F.struct("order_month", "productline"))
    )
    product_line_totals = sales.groupBy("shelf").agg(
        total("cents").alias("line_amount")
    )
    rank_window = Window.partitionBy("shelf").orderBy(F.desc("cents"), "productcode")
    top_products = sales.withColumn("place", F.row_number().over(rank_window)).filter(
        f"place <= {places}"
    )
    return top_products.join(product_line_totals, "shelf").selectExpr(
        "shelf.*",
        "place",
        "productcode",
        f"{from_cents('cents')} AS order_amount",
        "line_amount",
        f"{from_cents('previous_cents')} AS previous_amount",
    )


def product_stock_cover(
    spark: SparkSession, source_dir: str, demand_days: int = 90
) -> DataFrame:
    """Compute each product's stock net of open orders and its days of cover at recent demand."""
    source, batch = scheduled(spark, source_dir)
    order_date = F.col("orderdate")
    is_recent = (order_date >= batch.day - timedelta(days=demand_days)) & (
        order_date < batch.day
    )
    orders = (
        source.current(ORDERS)
        .filter("cancelleddate IS NULL")
        .withColumns({"is_open": F.isnull("shippeddate"), "is_recent": is_recent})
        .filter("is_open OR is_recent")
    )
    demand = (
        lookup(source.current(ORDERDETAILS, "quantityordered"), orders, "ordernumber")
        .groupBy("productcode")
        .agg(
            F.expr("sum(quantityordered) FILTER (WHERE is_open) AS open_quantity"),
            F.expr("sum(quantityordered) FILTER (WHERE is_recent) AS recent_quantity"),
        )
    )
    free_qty = F.expr("quantityinstock - open_quantity")
    recent_qty = F.col("recent_quantity")
    return (
        source.current(PRODUCTS, "quantityinstock")
        .join(demand, "productcode", "left")
        .fillna(0, ["open_quantity", "recent_quantity"])
        .withColumn("free_quantity", free_qty)
        .withColumn(
            "cover_days", F.when(recent_qty > 0, demand_days * free_qty / recent_qty)
        )
    )


def product_pair_affinity(
    spark: SparkSession, source_dir: str, support: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `support` orders and compute their lift."""
    basket_items = materialize(
        SourceDirectory(spark, source_dir).keys(ORDERDETAILS).toDF("basket", "item")
    )
    order_count = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    return frequent_pairs(basket_items, support).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("both").alias("orders_both"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (F.col("both") * order_count / F.expr("double(baskets_a) * baskets_b")).alias(
            "lift"
        ),
    )
