"""Reports on credit limits, receivables and customer payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import from_cents, to_cents, total
from tallyhouse.operators.history import join_as_of
from tallyhouse.operators.versions import get_latest_per_day
from tallyhouse.plans.control import scheduled
from tallyhouse.reports.bookings import with_order_value
from tallyhouse.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, SHIPPED
from tallyhouse.sources.source import SourceDirectory

# Maps each aging bucket column to its predicate on days since shipment.
_AGING_BUCKETS = {
    "open_1_30": "age <= 30",
    "open_31_60": "age BETWEEN 31 AND 60",
    "open_61_90": "age BETWEEN 61 AND 90",
    "open_over_90": "age > 90",
}


def credit_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the days when a customer's closing balance exceeded the credit limit in effect.

    Non-cancelled orders increase the balance and payments reduce it. Both are pre-aggregated by
    day, so the running-total window has at most one row per day even for the busiest customer.
    """
    source = SourceDirectory(spark, source_dir)
    orders = source.current(ORDERS).filter("cancelleddate IS NULL")
    charges = with_order_value(orders, source, keep_empty=True).selectExpr(
        "customernumber", "orderdate AS day", "cents"
    )
    payments = source.versions(PAYMENTS)
    credits = payments.selectExpr("customernumber", "paymentdate", to_cents("-amount"))
    daily_net = (
        charges.union(credits)
        .filter("customernumber IS NOT NULL AND day IS NOT NULL")
        .groupBy("customernumber", "day")
        .agg(F.zeroifnull(F.sum("cents")).alias("cents"))
    )
    limits = get_latest_per_day(
        source.versions(CUSTOMERS), CUSTOMERS.key, ["creditlimit"]
    )
    running_balance = F.sum("cents").over(
        Window.partitionBy("customernumber").orderBy("day")
    )
    balances = join_as_of(
        daily_net, limits, "customernumber", keep_early=True
    ).withColumn("owed", running_balance)
    excess = f"owed - {to_cents('creditlimit')}"
    return balances.filter(f"{excess} > 0").selectExpr(
        "customernumber",
        "day AS balance_date",
        f"{from_cents('owed')} AS balance",
        "creditlimit",
        f"{from_cents(excess)} AS excess",
    )


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply payments to shipped orders in FIFO order and age open balances as of the batch date.

    A customer's invoices from the same day have the same age, so they are aggregated first.
    """
    source, batch = scheduled(spark, source_dir)
    shipped_orders = source.current(
        ORDERS, "shippeddate", "status", "customernumber"
    ).filter(
        (F.col("status") == SHIPPED)
        & (F.col("shippeddate") < batch.day)
        & F.isnotnull("customernumber")
    )
    daily_invoices = (
        with_order_value(shipped_orders, source)
        .filter("cents > 0")
        .groupBy("customernumber", "shippeddate")
        .agg(F.sum("cents").alias("billed"))
    )
    payment_totals = (
        source.versions(PAYMENTS)
        .filter(F.col("paymentdate") < batch.day)
        .groupBy("customernumber")
        .agg(F.expr(f"sum({to_cents('amount')}) AS paid"))
    )
    fifo_window = Window.partitionBy("customernumber").orderBy("shippeddate")
    running_unpaid = F.sum("billed").over(fifo_window) - F.greatest("paid", F.lit(0))
    receivables = daily_invoices.join(
        payment_totals, "customernumber", "left"
    ).withColumns(
        {
            "open": F.least("billed", running_unpaid),
            "age": F.datediff(F.lit(batch.day), "shippeddate"),
        }
    )
    open_by_customer = receivables.filter("open > 0").groupBy("customernumber")
    return open_by_customer.agg(
        total("open").alias("open_total"),
        *(
            total(f"if({predicate}, open, 0)").alias(name)
            for name, predicate in _AGING_BUCKETS.items()
        ),
        F.min("shippeddate").alias("oldest_open_date"),
    )


def new_customer_first_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each customer's first payment date on or after signup and the total paid that day."""
    source = SourceDirectory(spark, source_dir)
    customers = (
        source.current(CUSTOMERS, "create_timestamp")
        .filter("create_timestamp IS NOT NULL")
        .select("customernumber", F.to_date("create_timestamp").alias("created_date"))
    )
    daily_payments = (
        source.versions(PAYMENTS)
        .filter("amount > 0")
        .groupBy(F.col("customernumber").alias("payer"), "paymentdate")
        .agg(total(to_cents("amount")).alias("amount"))
    )
    join_condition = F.expr("payer = customernumber AND paymentdate >= created_date")
    first_payments = (
        customers.join(daily_payments, join_condition, "left")
        .groupBy("customernumber", "created_date")
        .agg(
            F.min("paymentdate").alias("first_payment_date"),
            F.min_by("amount", "paymentdate").alias("first_day_amount"),
        )
    )
    days_to_payment = F.datediff("first_payment_date", "created_date")
    is_same_month = month_start("first_payment_date").eqNullSafe(
        month_start("created_date")
    )
    return first_payments.select(
        "customernumber",
        "created_date",
        "first_payment_date",
        days_to_payment.alias("days_to_payment"),
        "first_day_amount",
        days_to_payment.eqNullSafe(0).cast("int").alias("paid_first_day"),
        is_same_month.cast("int").alias("paid_first_month"),
    )
