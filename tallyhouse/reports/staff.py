"""Reports on employee, office and territory performance, and on the management hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import from_cents, total
from tallyhouse.operators.hierarchy import find_ancestors, subtree_totals
from tallyhouse.operators.lookup import lookup
from tallyhouse.reports.bookings import with_order_value
from tallyhouse.session import materialize, resolve_output_dir
from tallyhouse.sources.schemas import CUSTOMERS, EMPLOYEES, OFFICES, ORDERS, SHIPPED
from tallyhouse.sources.source import SourceWindow, SourceDirectory
from tallyhouse.sources.table import save


def _read_customer_accounts(source: SourceWindow) -> DataFrame:
    """Return each customer with the `employeenumber` of its assigned sales rep."""
    accounts = source.current(CUSTOMERS, "salesrepemployeenumber")
    return accounts.toDF("customernumber", "employeenumber")


def _read_accounts_with_sales_rep(source: SourceWindow) -> DataFrame:
    """Return customers whose sales rep exists, with the rep's `officecode`."""
    return lookup(
        _read_customer_accounts(source),
        source.current(EMPLOYEES, "officecode"),
        "employeenumber",
    )


def territory_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report yearly order value by territory (level 1), office (2) and sales rep (3).

    Level 0 is the yearly total. Each customer maps to one path in the hierarchy, so after orders
    are aggregated by customer, a plain count gives the distinct customer count at every level.
    """
    source = SourceDirectory(spark, source_dir)
    orders = source.current(ORDERS, "orderdate", "customernumber").filter(
        "orderdate IS NOT NULL"
    )
    yearly_sales = (
        with_order_value(orders, source)
        .groupBy(F.year("orderdate").alias("order_year"), "customernumber")
        .agg(F.count("*").alias("orders"), F.sum("cents").alias("cents"))
    )
    offices = source.current(OFFICES, "territory").withColumn(
        "named_office", F.col("officecode")
    )
    accounts = _read_accounts_with_sales_rep(source).withColumnRenamed(
        "officecode", "named_office"
    )
    accounts = lookup(accounts, offices, "named_office", "left")
    rollup_columns = ["territory", "officecode", "employeenumber"]
    grouping_sets = [
        ["order_year", *rollup_columns[:depth]]
        for depth in range(len(rollup_columns) + 1)
    ]
    totals = (
        yearly_sales.join(accounts, "customernumber", "left")
        .groupingSets(grouping_sets, "order_year", *rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("rollup_level"),
            F.sum("orders").alias("order_count"),
            F.count("customernumber").alias("customer_count"),
            total("cents").alias("order_amount"),
        )
    )
    return totals.select(
        "order_year",
        "rollup_level",
        *rollup_columns,
        "order_count",
        "customer_count",
        "order_amount",
    )


def order_fulfilment_by_office(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure cancellations, late shipments and days to ship per month and sales office.

    The median is exact. It is computed from a histogram of days to ship, which has low cardinality.
    """
    source = SourceDirectory(spark, source_dir)
    orders = (
        source.current(ORDERS)
        .filter("orderdate IS NOT NULL")
        .withColumn(
            "shipped_on", F.when(F.col("status") == SHIPPED, F.col("shippeddate"))
        )
        .select(
            "customernumber",
            month_start("orderdate").alias("order_month"),
            F.datediff("shipped_on", "orderdate").alias("days"),
            F.isnotnull("cancelleddate").alias("is_cancelled"),
            F.expr("shipped_on > requireddate").alias("is_late"),
        )
    )
    histogram = (
        lookup(orders, _read_accounts_with_sales_rep(source), "customernumber", "left")
        .groupBy("order_month", "officecode", "days")
        .agg(
            F.count("*").alias("orders"),
            F.count("days").alias("shipped"),
            F.count_if("is_cancelled").alias("cancelled"),
            F.count_if("is_late").alias("late"),
        )
    )
    return histogram.groupBy("order_month", "officecode").agg(
        F.sum("orders").alias("order_count"),
        F.sum("cancelled").alias("cancelled_count"),
        F.sum("shipped").alias("shipped_count"),
        F.sum("late").alias("late_count"),
        F.expr("try_divide(sum(days * shipped), sum(shipped))").alias("mean_days"),
        F.percentile("days", 0.5, F.col("shipped")).alias("median_days"),
    )


def employee_reporting_chain(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each employee's full management chain and its termination status."""
    chain = find_ancestors(
        SourceDirectory(spark, source_dir).current(EMPLOYEES, "reportsto")
    )
    chain = chain.withColumnsRenamed(
        {"node": "employeenumber", "ancestor": "manager_number"}
    )
    return save(chain, f"{resolve_output_dir(spark, out_dir)}/reporting_chain")


def manager_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total customers and sales per employee, both alone and with all direct and indirect reports."""
    source = SourceDirectory(spark, source_dir)
    customer_sales = (
        with_order_value(source.current(ORDERS, "customernumber"), source)
        .groupBy("customernumber")
        .agg(F.sum("cents").alias("cents"))
    )
    rep_totals = (
        _read_customer_accounts(source)
        .join(customer_sales, "customernumber", "left")
        .groupBy(F.col("employeenumber").alias("node"))
        .agg(F.count("*").alias("customers"), F.sum("cents").alias("cents"))
    )
    employees = (
        source.current(EMPLOYEES, "reportsto")
        .toDF("node", "parent")
        .join(rep_totals, "node", "left")
    )
    employees = materialize(
        employees.fillna(0, ["customers", "cents"]).withColumn("size", F.lit(1))
    )
    team_totals = subtree_totals(employees).toDF(
        "node", "team_customers", "team_cents", "team_size"
    )
    return employees.join(team_totals, "node").selectExpr(
        "node AS employeenumber",
        "customers AS own_customers",
        f"{from_cents('cents')} AS own_amount",
        "team_size",
        "team_customers",
        f"{from_cents('team_cents')} AS team_amount",
    )
