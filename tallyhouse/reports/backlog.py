"""End-of-day backlog of open orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents, line_total_cents
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.schemas import ORDERDETAILS, ORDERS, PRODUCTS, UPDATE_TIMESTAMP
from tallyhouse.sources.source import SourceDirectory

# Per-event delta for each metric: added when an order opens or becomes overdue, subtracted on close.
_BACKLOG_DELTA_EXPRS = {
    "open_orders": "opened",
    "open_units": "opened * units",
    "open_cents": "opened * cents",
    "overdue_orders": "lapsed",
    "overdue_cents": "lapsed * cents",
}


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report open and overdue orders by day and product line.

    An order is open from its order date until it is shipped or cancelled, and overdue after its
    required date. The report ends on the date of the latest order update. Deltas are aggregated
    before date ranges are exploded, so long-open orders cost no more to process than others.
    """
    source = SourceDirectory(spark, source_dir)
    end_date = (
        source.versions(ORDERS)
        .agg(F.date_add(F.max(UPDATE_TIMESTAMP).cast("date"), 1))
        .scalar()
    )
    orders = source.current(ORDERS).withColumn(
        "closes", F.least("shippeddate", "cancelleddate", end_date)
    )
    orders = orders.filter("orderdate < closes").selectExpr(
        "ordernumber",
        "orderdate AS opens",
        "least(greatest(coalesce(requireddate + 1, closes), orderdate), closes) AS lapses",
        "closes",
    )
    details = source.current(ORDERDETAILS, "quantityordered", "priceeach")
    details = lookup(
        details, source.current(PRODUCTS, "productline"), "productcode", "left"
    )
    order_subtotals = details.groupBy("ordernumber", "productline").agg(
        F.expr("zeroifnull(sum(quantityordered)) AS units"),
        F.expr(f"zeroifnull(sum({line_total_cents()})) AS cents"),
    )
    events = lookup(order_subtotals, orders, "ordernumber").selectExpr(
        "*",
        "stack(3, opens, 1, 0, lapses, 0, 1, closes, -1, -1) AS (day, opened, lapsed)",
    )
    delta_sums = (
        F.expr(f"sum({delta}) AS {name}")
        for name, delta in _BACKLOG_DELTA_EXPRS.items()
    )
    window = Window.partitionBy("productline").orderBy("day")
    running_totals = {name: F.sum(name).over(window) for name in _BACKLOG_DELTA_EXPRS}
    intervals = events.groupBy("productline", "day").agg(*delta_sums)
    intervals = intervals.withColumns(
        running_totals | {"next_change": F.lead("day").over(window)}
    )
    return intervals.filter("open_orders > 0").selectExpr(
        "explode(sequence(day, next_change - 1)) AS backlog_date",
        "productline",
        "open_orders",
        "open_units",
        f"{from_cents('open_cents')} AS open_amount",
        "overdue_orders",
        f"{from_cents('overdue_cents')} AS overdue_amount",
    )
