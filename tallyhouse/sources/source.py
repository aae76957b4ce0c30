"""Read row versions from the order system, filtered to a window of update timestamps."""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import timestamp_sql
from tallyhouse.operators.versions import get_latest
from tallyhouse.sources.schemas import (
    BATCH_CONTROL_DDL,
    BATCH_LOG_DDL,
    LANDING_RECORDS_DDL,
    UPDATE_TIMESTAMP,
    SourceTable,
)


@dataclass(frozen=True)
class SourceWindow(ABC):
    """Row versions with an update timestamp in [`start`, `end`), both bounds at midnight.

    Rows with a null update timestamp are always excluded, even if the window is unbounded.
    """

    spark: SparkSession
    _: KW_ONLY
    start: date | None = None
    end: date | None = None

    def since(self, day: date) -> Self:
        return replace(self, start=day)

    def before(self, day: date) -> Self:
        return replace(self, end=day)

    @abstractmethod
    def versions(self, table: SourceTable) -> DataFrame:
        """Return all versions in the window, including duplicates, with the declared columns."""

    @abstractmethod
    def batch_control(self) -> DataFrame:
        """Return the control table, which identifies the batch to run."""

    def current(self, table: SourceTable, *columns: str) -> DataFrame:
        """Return the latest version of each key, with the given columns (all by default)."""
        return get_latest(self.versions(table), table.key, columns or None)

    def keys(self, table: SourceTable) -> DataFrame:
        """Return the distinct keys that have a version in the window."""
        return self.versions(table).select(*table.key).distinct()


@dataclass(frozen=True)
class SourceDirectory(SourceWindow):
    """A Parquet copy of the order system: `src_TABLE.parquet` files plus the control tables."""

    folder: str

    def path(self, table: SourceTable) -> str:
        return f"{self.folder}/src_{table.name}.parquet"

    @property
    def landing_records_path(self) -> str:
        return f"{self.folder}/landing_records.parquet"

    def raw(self, table: SourceTable) -> DataFrame:
        """Read all rows of a table, ignoring the window and keeping null update timestamps."""
        return self._read(self.path(table), table.ddl)

    def versions(self, table: SourceTable) -> DataFrame:
        predicate = (
            f"{UPDATE_TIMESTAMP} >= {timestamp_sql(self.start)}"
            if self.start
            else f"{UPDATE_TIMESTAMP} IS NOT NULL"
        )
        if self.end:
            predicate += f" AND {UPDATE_TIMESTAMP} < {timestamp_sql(self.end)}"
        return self.raw(table).filter(predicate)

    def batch_control(self) -> DataFrame:
        return self._read(f"{self.folder}/batch_control.parquet", BATCH_CONTROL_DDL)

    def batch_log(self) -> DataFrame:
        return self._read(f"{self.folder}/batch_control_log.parquet", BATCH_LOG_DDL)

    def landing_records(self) -> DataFrame:
        """Read the archive of landed CSV files, one row per record."""
        return self._read(self.landing_records_path, LANDING_RECORDS_DDL)

    def _read(self, path: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(path)
