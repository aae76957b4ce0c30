"""Customer cohort retention and duplicate account detection."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, calendar_months_between
from tallyhouse.operators.components import shared_token_roots
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.schemas import CUSTOMERS, ORDERS
from tallyhouse.sources.source import SourceDirectory

_MIN_PHONE_DIGITS = 7


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention as the share of each signup cohort that placed an order."""
    source = SourceDirectory(spark, source_dir)
    cohorts = source.current(CUSTOMERS, "create_timestamp").select(
        "customernumber",
        month_start(F.to_date("create_timestamp")).alias("cohort_month"),
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    activity = (
        source.current(ORDERS, "orderdate", "customernumber")
        .groupBy("customernumber", month_start("orderdate").alias("month"))
        .agg(F.count("*").alias("orders"))
        .join(cohorts, "customernumber")
        .filter("month >= cohort_month")
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("month_offset"),
        )
        .agg(
            F.count("*").alias("active_customers"), F.sum("orders").alias("order_count")
        )
    )
    return activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        "order_count",
        "active_customers / cohort_size AS retention",
    )


def customer_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts into connected components by matching phone, or name and postal code."""
    source = SourceDirectory(spark, source_dir)
    customers = source.current(CUSTOMERS, "customername", "phone", "postalcode")
    tokens = F.explode(
        F.array(_build_phone_match_key(), _build_name_match_key())
    ).alias("token")
    customer_tokens = customers.select(F.col("customernumber").alias("node"), tokens)
    roots = shared_token_roots(customer_tokens.filter("token IS NOT NULL")).toDF(
        "customernumber", "group_id"
    )
    group_sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    members = source.keys(CUSTOMERS).join(roots, "customernumber", "left")
    members = members.withColumn("group_id", F.coalesce("group_id", "customernumber"))
    return lookup(members, group_sizes, "group_id", "left").fillna(1, "group_size")


def _build_phone_match_key() -> Column:
    """Normalize the phone number to digits, or null if too short or an all-zero placeholder."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    return F.when(
        (F.length(digits) >= _MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )


def _build_name_match_key() -> Column:
    """Build a match key from the trimmed, ASCII-lowercased name and postal code.

    The length prefix makes the field boundary unambiguous. The colon prevents collisions with
    phone match keys.
    """
    name, postal_code = (
        F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)
        for column in ("customername", "postalcode")
    )
    return F.when(
        (name != "") & (postal_code != ""),
        F.concat_ws(":", F.length(name), name, postal_code),
    )
