"""Batch scheduling and run logging."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_lit
from tallyhouse.operators.batch import Batch
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.source import SourceWindow, SourceDirectory
from tallyhouse.sources.table import Table

# Batch log status codes.
OPEN = "O"
CLOSED = "C"


def scheduled(spark: SparkSession, source_dir: str) -> tuple[SourceDirectory, Batch]:
    """Return the source directory and the batch scheduled in its control table."""
    source = SourceDirectory(spark, source_dir)
    return source, Batch.scheduled(source.batch_control())


def plan_initial_loads(
    source: SourceWindow, batch: Batch
) -> list[tuple[SourceWindow, Batch]]:
    """Plan the loads for an empty warehouse: all prior history, then the increment for `batch`."""
    initial_batch = Batch.initial()
    if batch.number <= initial_batch.number:
        raise ValueError(
            f"batch numbers start after {initial_batch.number}, that of the initial load"
        )
    return [(source.before(batch.day), initial_batch), (source.since(batch.day), batch)]


class BatchControl:
    """Control table for the scheduled batch, stored with the warehouse rather than the source."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(spark, f"{root}/batch_control")

    def due(self) -> Batch:
        return Batch.scheduled(self.table.read())

    def schedule(self, batch: Batch) -> None:
        one_row = self.table.spark.range(1, numPartitions=1)
        self.table.replace(
            one_row.withColumns(batch.audit_columns()).drop("id"), batch.number
        )


class BatchLog:
    """Run log with one row per batch attempt. A row left open indicates an unfinished run."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(spark, f"{root}/batch_control_log")

    def read(self) -> DataFrame:
        return self.table.read()

    def adopt(self, external_log: DataFrame) -> None:
        """Initialize the log table from `external_log`, unless the table already exists."""
        if not self.table.exists:
            self.table.replace(external_log)

    def is_open(self, batch: Batch) -> bool:
        attempts = self.read().filter(f"etl_batch_no = {batch.number}")
        return not attempts.filter(f"etl_batch_status = '{OPEN}'").isEmpty()

    def open(self, batch: Batch, at: datetime) -> None:
        entry = {
            **batch.audit_columns(),
            "etl_batch_status": F.lit(OPEN),
            "etl_batch_start_time": timestamp_lit(at),
            "etl_batch_end_time": F.lit(None).cast("timestamp_ntz"),
        }
        one_row = self.table.spark.range(1, numPartitions=1)
        self.table.append(one_row.withColumns(entry).select(*entry))

    def close(self, batch: Batch, at: datetime) -> None:
        """Mark all attempts of the batch as closed, including earlier ones."""
        matches_batch = F.col("etl_batch_no") == batch.number
        closed_values = {
            "etl_batch_status": F.lit(CLOSED),
            "etl_batch_end_time": timestamp_lit(at),
        }
        updates = {
            c: F.when(matches_batch, value).otherwise(F.col(c))
            for c, value in closed_values.items()
        }
        self.table.replace(self.read().withColumns(updates))


def batch_open(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Log the start of the scheduled batch and return the full log.

    The start time `at` defaults to 12:00 on the day after the batch date.
    """
    batch_log, batch = _log_and_batch(spark, source_dir, out_dir)
    batch_log.open(batch, at or _next_day_at(batch, hour=12))
    return batch_log.read()


def batch_close(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Log the end of the scheduled batch and return the full log.

    The end time `at` defaults to 13:00 on the day after the batch date.
    """
    batch_log, batch = _log_and_batch(spark, source_dir, out_dir)
    batch_log.close(batch, at or _next_day_at(batch, hour=13))
    return batch_log.read()


def _log_and_batch(
    spark: SparkSession, source_dir: str, out_dir: str | None
) -> tuple[BatchLog, Batch]:
    source, batch = scheduled(spark, source_dir)
    batch_log = BatchLog(spark, resolve_output_dir(spark, out_dir))
    batch_log.adopt(source.batch_log())
    return batch_log, batch


def _next_day_at(batch: Batch, hour: int) -> datetime:
    return datetime.combine(batch.day + timedelta(days=1), time(hour))
