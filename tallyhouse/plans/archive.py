"""Validate and stage archived CSV files, which are stored as one row per record.

Each record is validated independently, so even a single large file is processed in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import (
    DATE_PATTERN,
    split_record,
    cast_field_sql,
    unquote_field_sql,
)
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.union import union_all
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, SourceTable
from tallyhouse.sources.source import SourceDirectory
from tallyhouse.sources.table import Table, save

ARCHIVED_TABLES = (CUSTOMERS, ORDERS, PAYMENTS)
QUARANTINE_COLUMNS = ("record_id", "object_key", "record_no", "reason", "record_text")

_IS_DATA_RECORD = "record_no <> 1"


def parse_records(records: DataFrame, table: SourceTable) -> DataFrame:
    """Parse the data records of the `TABLE/DATE/TABLE.csv` files, adding three columns.

    `batch_date` is the DATE in the path. Valid records have their typed values in the `fields`
    struct. Invalid records have null `fields` and a rejection `reason`.
    """
    file_date = F.regexp_extract(
        "object_key", rf"^{table.name}/({DATE_PATTERN})/{table.name}\.csv\z", 1
    )
    data_records = (
        records.filter(F.col("object_key").startswith(f"{table.name}/"))
        .withColumn("batch_date", file_date.try_cast("date"))
        .filter(f"{_IS_DATA_RECORD} AND batch_date IS NOT NULL")
    )
    passthrough_columns = data_records.columns
    unquote_exprs = (
        f"{unquote_field_sql(f'get(parts, {i})')} AS {c}"
        for i, c in enumerate(table.columns)
    )
    cast_exprs = (
        f"{cast_field_sql(f'texts.{c}', dtype)} AS {c}"
        for c, dtype in table.types.items()
    )
    cast_error_cases = (
        f"WHEN texts.{c} IS NOT NULL AND typed.{c} IS NULL THEN '{c} is not a valid {dtype}'"
        for c, dtype in table.types.items()
        if dtype != "string"
    )
    expected_count = len(table.columns)
    reason_expr = (
        "CASE WHEN parts IS NULL THEN 'broken quoting'"
        f" WHEN size(parts) <> {expected_count} THEN size(parts) || ' fields instead of {expected_count}'"
        f" {' '.join(cast_error_cases)} END"
    )
    return (
        data_records.withColumn("parts", _evaluate_once(split_record("record_text")))
        .withColumn(
            "texts", _evaluate_once(F.expr(f"struct({', '.join(unquote_exprs)})"))
        )
        .withColumn("typed", _evaluate_once(F.expr(f"struct({', '.join(cast_exprs)})")))
        .withColumn("reason", F.expr(reason_expr))
        .selectExpr(
            *passthrough_columns, "reason", "if(reason IS NULL, typed, NULL) AS fields"
        )
    )


def _evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row via a generator, which Catalyst never inlines into filters."""
    return F.explode(F.array(expr))


def get_invalid_records(records: DataFrame, table: SourceTable) -> DataFrame:
    return (
        parse_records(records, table)
        .filter("reason IS NOT NULL")
        .select(*QUARANTINE_COLUMNS)
    )


def stage_archive(records: DataFrame, table: SourceTable, root: str) -> Table:
    """Stage a table's archived files, partitioned by batch date.

    A file with any invalid record is rejected in full and listed in the `rejected_files/TABLE`
    table with its first error.
    """
    invalid_by_file = get_invalid_records(records, table).groupBy("object_key")
    rejected_files = invalid_by_file.agg(
        F.count("*").alias("bad_count"),
        F.min("record_no").alias("first_bad_no"),
        F.min_by("reason", "record_no").alias("first_reason"),
    )
    rejected_files = save(rejected_files, f"{root}/rejected_files/{table.name}")
    accepted_records = lookup(
        records, rejected_files.select("object_key"), "object_key", "left_anti"
    )
    parsed_records = parse_records(accepted_records, table).select(
        "record_id", "batch_date", "fields.*"
    )
    staging_table = Table(records.sparkSession, f"{root}/archive_stage/{table.name}")
    staging_table.replace(parsed_records, into=F.col("batch_date"))
    return staging_table


def stage_landed_orders(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the archived order files, which use several date formats."""
    records = SourceDirectory(spark, source_dir).landing_records()
    return stage_archive(records, ORDERS, resolve_output_dir(spark, out_dir)).read()


def stage_landed_customers(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the archived customer files, whose fields contain quotes, commas and line breaks."""
    records = SourceDirectory(spark, source_dir).landing_records()
    return stage_archive(records, CUSTOMERS, resolve_output_dir(spark, out_dir)).read()


def landing_validation(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each archived file's validation status and write invalid records to `quarantine`.

    A file is ignored if staging would never pick it up, such as a second extract for the same date.
    """
    records = SourceDirectory(spark, source_dir).landing_records()
    quarantine = save(
        union_all(get_invalid_records(records, table) for table in ARCHIVED_TABLES),
        f"{resolve_output_dir(spark, out_dir)}/quarantine",
    )
    error_summary = quarantine.groupBy("object_key").agg(
        F.count("*").alias("bad_count"), F.min("record_no").alias("first_bad_no")
    )
    table_pattern = "|".join(table.name for table in ARCHIVED_TABLES)
    file_date = F.regexp_extract(
        "object_key", rf"^({table_pattern})/({DATE_PATTERN})/\1\.csv\z", 2
    )
    is_stageable = file_date.try_cast("date").isNotNull()
    status = (
        F.when(~is_stageable, "ignored")
        .when(F.isnull("bad_count"), "accepted")
        .otherwise("rejected")
    )
    record_counts = records.groupBy("object_key").agg(
        F.count_if(F.expr(_IS_DATA_RECORD)).alias("record_count")
    )
    return record_counts.join(error_summary, "object_key", "left").select(
        "object_key",
        status.alias("verdict"),
        "record_count",
        F.when(is_stageable, F.zeroifnull("bad_count")).alias("bad_count"),
        "first_bad_no",
    )
