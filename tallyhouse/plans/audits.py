"""Pre-load data quality checks on the source and post-load reconciliation of the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.compare import differing_columns
from tallyhouse.functions.money import AMOUNT_TYPE, to_cents, total
from tallyhouse.operators.lookup import detect_hot_keys, lookup
from tallyhouse.operators.sizing import estimate_num_tasks
from tallyhouse.operators.union import union_all
from tallyhouse.operators.versions import get_latest, get_latest_with_aggregates
from tallyhouse.plans import model
from tallyhouse.plans.control import CLOSED, scheduled
from tallyhouse.plans.loads import load_warehouse
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    PAYMENTS,
    SOURCE_TABLES,
    UPDATE_TIMESTAMP,
)
from tallyhouse.sources.source import SourceWindow, SourceDirectory

# Payments have no primary key, but check numbers should be unique per customer.
_PAYMENT_KEY = ("customernumber", "checknumber")


def stage_change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify staged customers as new, changed or unchanged, and list the changed columns."""
    source, batch = scheduled(spark, source_dir)
    attributes = CUSTOMERS.attributes
    staged = source.since(batch.day).versions(CUSTOMERS)
    # Few customers are staged, so filter prior versions to those keys before deduplicating.
    prior_versions = source.before(batch.day).versions(CUSTOMERS)
    prior_versions = lookup(
        prior_versions, source.since(batch.day).keys(CUSTOMERS), "customernumber"
    )
    old = get_latest(
        prior_versions, CUSTOMERS.key, [*attributes, UPDATE_TIMESTAMP]
    ).alias("old")
    new = get_latest_with_aggregates(
        staged, CUSTOMERS.key, attributes, staged_versions=F.count("*")
    ).alias("new")
    is_new = F.isnull(f"old.{UPDATE_TIMESTAMP}")
    changed_columns = differing_columns("old", "new", attributes)
    change_kind = (
        F.when(is_new, "new")
        .when(changed_columns.isNull(), "unchanged")
        .otherwise("changed")
    )
    return new.join(old, "customernumber", "left").select(
        "customernumber",
        change_kind.alias("change_kind"),
        F.when(~is_new, changed_columns).alias("changed_columns"),
        "staged_versions",
    )


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicates, null update timestamps, conflicts and orphans in each source table.

    A conflict is a set of differing rows with the same key and update timestamp. An orphan
    references a parent that has no timestamped version.
    """
    source = SourceDirectory(spark, source_dir)
    return union_all(
        run_concurrently(
            spark, lambda target: _quality_metrics(source, target), model.TARGETS
        )
    )


def _quality_metrics(source: SourceDirectory, target: model.Target) -> DataFrame:
    """Compute the data quality metrics for one source table.

    Aggregating in stages (by full row, by key and timestamp, then by key) avoids the row expansion
    caused by distinct counts.
    """
    key = target.source.key or _PAYMENT_KEY
    parents = {link.column: link.parent.source for link in target.links}
    if target.self_link:
        parents[target.self_link.column] = target.source
    df = raw = source.raw(target.source)
    for column, parent in parents.items():
        parent_keys = (
            source.keys(parent).toDF(column).withColumn(f"has_{column}", F.lit(True))
        )
        df = lookup(
            df,
            parent_keys,
            column,
            "left",
            detect_hot_keys(raw, column, *key, UPDATE_TIMESTAMP),
        )
    # Nearly every row is distinct, so partial aggregation before the shuffle only wastes memory.
    df = df.repartition(estimate_num_tasks(raw), *key, UPDATE_TIMESTAMP)
    orphan_conditions = [
        f"({column} IS NOT NULL AND has_{column} IS NULL)" for column in parents
    ]
    distinct_rows = df.groupBy(*target.source.columns).agg(
        F.count("*").alias("rows"),
        F.count_if(F.expr(" OR ".join(["false", *orphan_conditions]))).alias("orphans"),
    )
    sum_exprs = [F.sum(column).alias(column) for column in ("rows", "orphans")]
    per_timestamp = distinct_rows.groupBy(*key, UPDATE_TIMESTAMP).agg(
        *sum_exprs, F.count("*").alias("variants")
    )
    per_key = per_timestamp.groupBy(*key).agg(
        *sum_exprs,
        F.sum("variants").alias("variants"),
        F.sum(F.expr(f"if({UPDATE_TIMESTAMP} IS NULL, rows, 0)")).alias("unstamped"),
        F.count_if(F.expr(f"{UPDATE_TIMESTAMP} IS NOT NULL AND variants > 1")).alias(
            "conflicts"
        ),
    )
    return per_key.selectExpr(
        f"'{target.name}' AS table_name",
        "zeroifnull(sum(rows)) AS row_count",
        "count(*) AS key_count",
        "zeroifnull(sum(rows - variants)) AS repeated_rows",
        "zeroifnull(sum(unstamped)) AS unstamped_rows",
        "zeroifnull(sum(conflicts)) AS conflicts",
        "zeroifnull(sum(orphans)) AS orphan_rows",
    )


def duplicate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments that the append-only load records more than once, and the excess amount."""
    payments = (
        SourceDirectory(spark, source_dir)
        .versions(PAYMENTS)
        .dropna(subset=_PAYMENT_KEY)
    )
    payment_values = F.struct("paymentdate", "amount")
    payment_summary = get_latest_with_aggregates(
        payments,
        _PAYMENT_KEY,
        ["amount"],
        copies=F.count("*"),
        all_alike=F.min(payment_values) == F.max(payment_values),
        booked_amount=total(to_cents("amount")),
    )
    return payment_summary.filter("copies > 1").selectExpr(
        *_PAYMENT_KEY,
        "copies",
        "if(all_alike, 'resent', 'corrected') AS kind",
        "booked_amount",
        f"cast(zeroifnull(amount) AS {AMOUNT_TYPE}) AS newest_amount",
        f"cast(booked_amount - zeroifnull(amount) AS {AMOUNT_TYPE}) AS excess_amount",
    )


def missed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the versions outside every closed batch's extraction window, per table and day.

    The window runs from the batch date to the batch's first start time. If a batch is skipped or
    never closes, and the next one advances to a later date, versions in the gap are never
    extracted. The earliest `change_date` shows where a backfill has to start.
    """
    source, batch = scheduled(spark, source_dir)
    # One row per day covered by a closed batch, so this is small enough to broadcast.
    coverage = (
        source.batch_log()
        .groupBy("etl_batch_no", "etl_batch_date")
        .agg(
            F.min("etl_batch_start_time").alias("started"),
            F.bool_or(F.col("etl_batch_status") == CLOSED).alias("is_closed"),
        )
        .filter("is_closed AND etl_batch_date <= date(started)")
        .withColumn(
            "change_date", F.expr("explode(sequence(etl_batch_date, date(started)))")
        )
        .groupBy("change_date")
        .agg(F.max("started").alias("covered_until"))
    )
    changes = union_all(
        source.before(batch.day)
        .versions(table)
        .selectExpr(
            f"'{table.name}' AS table_name",
            UPDATE_TIMESTAMP,
            f"date({UPDATE_TIMESTAMP}) AS change_date",
        )
        for table in SOURCE_TABLES
    )
    return (
        changes.join(F.broadcast(coverage), "change_date", "left")
        .filter(f"covered_until IS NULL OR {UPDATE_TIMESTAMP} > covered_until")
        .groupBy("table_name", "change_date")
        .agg(
            F.count("*").alias("missed_rows"),
            F.min(UPDATE_TIMESTAMP).alias("first_update"),
            F.max(UPDATE_TIMESTAMP).alias("last_update"),
        )
    )


def reconcile(
    source: SourceWindow, warehouse: Warehouse, target: model.Target
) -> DataFrame:
    """Report the current source rows that are missing or stale in a warehouse table."""
    key = target.source.key
    attributes = target.source.attributes
    stored = warehouse.read(target.name).selectExpr(
        *(
            f"{target.stored_name(column)} AS {column}"
            for column in (*key, *attributes)
        ),
        "true AS is_stored",
    )
    joined = (
        source.current(target.source, *attributes)
        .alias("source")
        .join(stored.alias("stored"), list(key), "left")
    )
    is_stored = F.col("is_stored")
    stale_columns = differing_columns("source", "stored", attributes)
    findings = joined.select(
        F.lit(target.name).alias("table_name"),
        F.concat_ws("|", *key).alias("row_key"),
        F.when(is_stored, "stale").otherwise("missing").alias("finding"),
        F.when(is_stored, stale_columns).alias("stale_columns"),
    )
    return findings.filter("finding = 'missing' OR stale_columns IS NOT NULL")


def source_warehouse_reconciliation(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load customers, orders and products, then reconcile them against the source."""
    tables = ["customers", "orders", "productlines", "products"]
    source = SourceDirectory(spark, source_dir)
    warehouse = load_warehouse(spark, source_dir, out_dir, tables)
    targets = (model.CUSTOMERS, model.ORDERS, model.PRODUCTS)
    return union_all(reconcile(source, warehouse, target) for target in targets)
