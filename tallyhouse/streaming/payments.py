"""Streaming jobs that stage landed payment CSV records and aggregate source payments by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_lit
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.upsert import distinct_new_rows
from tallyhouse.plans.archive import QUARANTINE_COLUMNS, parse_records
from tallyhouse.session import cached, resolve_output_dir
from tallyhouse.sources.layout import DatePartitionedTable
from tallyhouse.sources.schemas import LANDING_RECORDS_DDL, PAYMENTS, UPDATE_TIMESTAMP
from tallyhouse.sources.source import SourceDirectory
from tallyhouse.sources.table import Table
from tallyhouse.streaming.feed import CATCH_UP_READER, FileStreamReader
from tallyhouse.streaming.totals import merge_into_totals


def stream_landing_to_stage(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    feed: FileStreamReader = CATCH_UP_READER,
) -> DataFrame:
    """Stage payment CSV records as they land, quarantining invalid ones instead of failing.

    Returns all records processed so far. Invalid ones have `is_bad` set and null payment columns.
    """
    root = f"{resolve_output_dir(spark, out_dir)}/streams/landed_payments"
    stage = Table(spark, f"{root}/stage")
    quarantine = Table(spark, f"{root}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df = batch_df.filter("reason IS NULL").select(
                "record_id", "batch_date", "fields.*"
            )
            invalid_df = batch_df.filter("reason IS NOT NULL").select(
                *QUARANTINE_COLUMNS, "batch_date"
            )
            for table, rows in ((stage, valid_df), (quarantine, invalid_df)):
                if not table.holds(batch_id):
                    table.append(rows, batch_no=batch_id)

    path = SourceDirectory(spark, source_dir).landing_records_path
    feed.run(
        parse_records(feed.files(spark, path, LANDING_RECORDS_DDL), PAYMENTS),
        process_batch,
        root,
    )
    valid_df = stage.read().selectExpr(
        "record_id", "batch_date", "false AS is_bad", *PAYMENTS.columns
    )
    invalid_df = quarantine.read().selectExpr(
        "record_id", "batch_date", "true AS is_bad"
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def stream_daily_payments(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    feed: FileStreamReader = CATCH_UP_READER,
) -> DataFrame:
    """Maintain daily payment totals per customer, deduplicating payments across micro-batches.

    A state table stores the distinct payments, one partition per micro-batch. Only the rows that a
    micro-batch adds to the state table are merged into the totals.
    """
    root = f"{resolve_output_dir(spark, out_dir)}/streams/daily_payments"
    state_table = Table(spark, f"{root}/ledger")
    totals = DatePartitionedTable(spark, f"{root}/totals", "summary_date")
    aggregates = [
        F.sum("payment_count").alias("payment_count"),
        F.expr(from_cents(f"sum({to_cents('payment_amount')})")).alias(
            "payment_amount"
        ),
        F.max("last_update").alias("last_update"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not state_table.holds(batch_id):
            state_table.append(
                _find_new_payments(batch_df, state_table),
                into=str(batch_id),
                batch_no=batch_id,
            )
        if not totals.holds(batch_id):
            increments = state_table.read([str(batch_id)]).selectExpr(
                "paymentdate AS summary_date",
                "customernumber",
                "1L AS payment_count",
                "amount AS payment_amount",
                f"{UPDATE_TIMESTAMP} AS last_update",
            )
            merge_into_totals(
                totals,
                increments,
                ["summary_date", "customernumber"],
                aggregates,
                batch_id,
            )

    payments = feed.versions(SourceDirectory(spark, source_dir), PAYMENTS)
    feed.run(
        payments.filter("paymentdate IS NOT NULL AND customernumber IS NOT NULL"),
        process_batch,
        root,
    )
    return totals.read()


def _find_new_payments(payments: DataFrame, state_table: Table) -> DataFrame:
    """Return the distinct payments that are not yet in the state table.

    Filtering on the earliest incoming update timestamp lets Spark skip older files.
    """
    min_timestamp = (
        payments.agg(F.min(UPDATE_TIMESTAMP)).first()[0] if state_table.exists else None
    )
    if min_timestamp is None:
        return payments.distinct()
    return distinct_new_rows(
        payments,
        state_table.read().filter(
            F.col(UPDATE_TIMESTAMP) >= timestamp_lit(min_timestamp)
        ),
    )
