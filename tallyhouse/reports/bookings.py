"""Join current orders to their current details, at order or line-item grain, for use in reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_total_cents
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.schemas import ORDERDETAILS
from tallyhouse.sources.source import SourceWindow


def with_order_value(
    orders: DataFrame, source: SourceWindow, *, keep_empty: bool = False
) -> DataFrame:
    """Add each order's value as `cents`. Orders without details are dropped, or get 0 if `keep_empty`."""
    order_totals = (
        _read_order_details(source)
        .groupBy("ordernumber")
        .agg(F.sum("cents").alias("cents"))
    )
    joined = orders.join(order_totals, "ordernumber", "left" if keep_empty else "inner")
    return joined.withColumn("cents", F.zeroifnull("cents"))


def join_order_details(orders: DataFrame, source: SourceWindow) -> DataFrame:
    """Return one row per line item with its quantity, value in `cents` and the `orders` columns."""
    return lookup(_read_order_details(source), orders, "ordernumber")


def _read_order_details(source: SourceWindow) -> DataFrame:
    details = source.current(ORDERDETAILS, "quantityordered", "priceeach")
    return details.selectExpr(
        *ORDERDETAILS.key, "quantityordered", f"{line_total_cents()} AS cents"
    )
