"""Read source directories as file streams and process them in micro-batches.

These jobs accept arbitrarily late data, so no watermark could evict their state. State is kept in
stored tables instead of the state store, so a micro-batch reads only the parts it affects.

If a run stops partway through a micro-batch, Spark replays it with the same batch ID. Each table
records the last batch ID it committed, so every micro-batch is applied exactly once.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.union import union_all
from tallyhouse.sources.schemas import UPDATE_TIMESTAMP, SourceTable
from tallyhouse.sources.source import SourceDirectory

# By default Spark ignores a file that arrives with a modification time over a week old.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStreamReader:
    """A file stream reader with a configurable micro-batch size and trigger.

    A micro-batch reads about `slice_bytes` per source, or `slice_files` files if that is set. A job
    stops once all available files are processed, unless `every` sets a processing-time trigger.
    """

    slice_bytes: int = 64 << 30
    slice_files: int | None = None
    every: str | None = None

    def files(self, spark: SparkSession, path: str, ddl: str) -> DataFrame:
        """Read a Parquet directory or a single Parquet file as a stream."""
        if self.slice_files:
            rate_limit = {"maxFilesPerTrigger": self.slice_files}
        else:
            rate_limit = {"maxBytesPerTrigger": self.slice_bytes}
        # Spark accepts a single file only if the path is a glob, so wrap its name in braces.
        glob_pattern = re.sub(r"[^/]+$", r"{\g<0>}", path)
        return (
            spark.readStream.schema(ddl)
            .options(**rate_limit, maxFileAge=_MAX_FILE_AGE)
            .parquet(glob_pattern)
        )

    def versions(self, source: SourceDirectory, table: SourceTable) -> DataFrame:
        """Stream the rows of a source table that have a non-null update timestamp."""
        return self.files(source.spark, source.path(table), table.ddl).filter(
            F.isnotnull(UPDATE_TIMESTAMP)
        )

    def bundle(
        self, source: SourceDirectory, tables: Iterable[SourceTable]
    ) -> DataFrame:
        """Union several tables into one stream, so that they share a checkpoint."""
        return union_all(
            pack_table_rows(self.versions(source, table), table) for table in tables
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        root: str,
    ) -> None:
        """Run `process_batch` on each micro-batch, resuming from the checkpoint under `root`."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=f"{root}/offsets")
        try:
            query.awaitTermination()
        finally:
            query.stop()


CATCH_UP_READER = FileStreamReader()


def pack_table_rows(rows: DataFrame, table: SourceTable) -> DataFrame:
    """Pack rows into one struct column named after the table, for a union with other tables."""
    return rows.selectExpr(f"struct({', '.join(table.columns)}) AS {table.name}")


def unpack_table_rows(rows: DataFrame, table: SourceTable) -> DataFrame:
    """Extract one table's rows from a micro-batch of `FileStreamReader.bundle`."""
    return rows.filter(F.isnotnull(table.name)).select(f"{table.name}.*")
