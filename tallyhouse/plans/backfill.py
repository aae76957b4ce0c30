"""Backfill jobs that reproduce hundreds of daily batches in a single pass over all versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.history import build_daily_history, build_timestamped_history
from tallyhouse.operators.lookup import detect_hot_keys, lookup
from tallyhouse.operators.versions import (
    get_latest,
    get_latest_per_day,
    get_latest_with_aggregates,
)
from tallyhouse.plans.control import CLOSED
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    ORDERDETAILS,
    ORDERS,
    PRODUCTS,
    UPDATE_TIMESTAMP,
    SourceTable,
)
from tallyhouse.sources.source import SourceWindow, SourceDirectory
from tallyhouse.sources.table import Table, save

_TRACKED_ATTRIBUTES = ("city", "country", "salesrepemployeenumber", "creditlimit")
_FIRST_DAY = f"date(min({UPDATE_TIMESTAMP}))"


def _first_seen_dates(source: SourceWindow, table: SourceTable, name: str) -> DataFrame:
    """Return each key with the date of its earliest version in the column `name`."""
    return (
        source.versions(table).groupBy(*table.key).agg(F.expr(_FIRST_DAY).alias(name))
    )


def orders_daily_catch_up(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the order fact table as if one batch had run per calendar day.

    An order is inserted on the first day its end-of-day version references a known customer. The
    order date and customer are fixed at insert; later versions overwrite the other attributes.
    """
    source = SourceDirectory(spark, source_dir)
    daily_versions = get_latest_per_day(source.versions(ORDERS), ORDERS.key)
    daily_versions = lookup(
        daily_versions,
        _first_seen_dates(source, CUSTOMERS, "customer_day"),
        "customernumber",
        "left",
    )
    # Deduplication leaves at most one row per order per day, which bounds the window partitions.
    latest_first = Window.partitionBy("ordernumber").orderBy(F.desc("day"))
    unbounded_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    update_columns = ("requireddate", "shippeddate", "cancelleddate", "status")
    order_states = daily_versions.select(
        "ordernumber",
        "orderdate",
        "customernumber",
        *(
            F.first(column).over(unbounded_window).alias(column)
            for column in update_columns
        ),
        F.min(F.expr("if(customer_day <= day, day, NULL)"))
        .over(unbounded_window)
        .alias("inserted_on"),
        F.first("day").over(unbounded_window).alias("etl_batch_date"),
        (F.row_number().over(latest_first) - 1).cast("bigint").alias("update_count"),
        "day",
    )
    orders = order_states.filter("day = inserted_on").drop("day")
    return save(orders, f"{resolve_output_dir(spark, out_dir)}/backfill/orders")


def customer_history_backfill(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the credit limit history as if one batch had run per calendar day."""
    versions = SourceDirectory(spark, source_dir).versions(CUSTOMERS)
    daily_versions = get_latest_per_day(versions, CUSTOMERS.key, ["creditlimit"])
    history = build_daily_history(daily_versions, "customernumber", "creditlimit")
    return save(
        history, f"{resolve_output_dir(spark, out_dir)}/backfill/customer_history"
    )


def with_batch_day(versions: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Add `day`, the date of the first closed batch on or after each version's update date.

    Versions with no such batch are dropped.
    """
    closed_batches = batch_log.filter(F.col("etl_batch_status") == CLOSED)
    # The batch date array and the date lookup stay small: at most one entry per calendar day.
    batch_days = closed_batches.agg(
        F.sort_array(F.collect_set("etl_batch_date")).alias("days")
    )
    batch_day_lookup = batch_days.selectExpr(
        "days", "posexplode(days) AS (place, day)"
    ).selectExpr(
        "explode(sequence(coalesce(get(days, place - 1) + 1, day), day)) AS due_on",
        "day",
    )
    due_on = F.greatest(
        F.to_date(UPDATE_TIMESTAMP),
        closed_batches.agg(F.min("etl_batch_date")).scalar(),
    )
    return (
        versions.withColumn("due_on", due_on)
        .join(F.broadcast(batch_day_lookup), "due_on")
        .drop("due_on")
    )


def product_history_backfill(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the list price history as written by the closed batches in the batch log."""
    source = SourceDirectory(spark, source_dir)
    versions = with_batch_day(source.versions(PRODUCTS), source.batch_log())
    daily_versions = get_latest(versions, ["productcode", "day"], ["msrp"])
    history = build_daily_history(daily_versions, "productcode", "msrp")
    return save(
        history, f"{resolve_output_dir(spark, out_dir)}/backfill/product_history"
    )


def customer_attribute_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a timestamped history of each customer's city, country, sales rep and credit limit."""
    versions = SourceDirectory(spark, source_dir).versions(CUSTOMERS)
    history = build_timestamped_history(versions, "customernumber", _TRACKED_ATTRIBUTES)
    return save(
        history,
        f"{resolve_output_dir(spark, out_dir)}/backfill/customer_attribute_history",
    )


def order_status_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the validity period of each order status. The fact table keeps only the latest."""
    versions = SourceDirectory(spark, source_dir).versions(ORDERS)
    history = build_timestamped_history(versions, "ordernumber", ["status"])
    return save(
        history, f"{resolve_output_dir(spark, out_dir)}/backfill/order_status_history"
    )


def late_dimension_retry(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Defer order details with a late-arriving order, customer or product, and report the delays.

    The latest version of each detail is written to the `backfill/orderdetails` table: to the
    `loaded` partition with its load date, or to the `parked` partition if a parent is still missing.
    """
    source = SourceDirectory(spark, source_dir)
    first_seen_date = F.expr(_FIRST_DAY)
    orders = source.versions(ORDERS)
    details = source.versions(ORDERDETAILS)
    orders = get_latest_with_aggregates(
        orders, ORDERS.key, ["customernumber"], order_day=first_seen_date
    )
    orders = lookup(
        orders,
        _first_seen_dates(source, CUSTOMERS, "customer_day"),
        "customernumber",
        "left",
    )
    hot_keys = detect_hot_keys(details, "productcode", "ordernumber")
    details = get_latest_with_aggregates(
        details, ORDERDETAILS.key, ORDERDETAILS.attributes, arrived_on=first_seen_date
    )
    details = lookup(details, orders, "ordernumber", "left")
    products = _first_seen_dates(source, PRODUCTS, "product_day")
    details = lookup(details, products, "productcode", "left", hot_keys)
    missing_parent_cases = " ".join(
        f"WHEN ({parent}_day <= arrived_on) IS NOT TRUE THEN '{parent}'"
        for parent in ("order", "customer", "product")
    )
    load_schedule = details.selectExpr(
        *ORDERDETAILS.key,
        *ORDERDETAILS.attributes,
        "arrived_on",
        "if(customer_day IS NULL OR product_day IS NULL, NULL,"
        " greatest(arrived_on, order_day, customer_day, product_day)) AS loaded_on",
        f"CASE {missing_parent_cases} END AS waits_for",
    )
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/backfill/orderdetails")
    table.replace(
        load_schedule, into=F.expr("if(loaded_on IS NULL, 'parked', 'loaded')")
    )
    return (
        table.read()
        .filter("waits_for IS NOT NULL")
        .selectExpr(
            *ORDERDETAILS.key,
            "arrived_on AS parked_on",
            "loaded_on",
            "datediff(loaded_on, arrived_on) AS wait_days",
            "waits_for",
        )
    )
