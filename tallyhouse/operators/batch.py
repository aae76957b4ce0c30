"""ETL batch metadata and the audit columns added to loaded rows."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import EPOCH, date_sql, timestamp_lit


def now() -> datetime:
    """Return the current UTC time as a naive datetime, like all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Batch:
    """A numbered load of the changes on or after `day`. All its rows share one `run_time`."""

    number: int
    day: date
    run_time: datetime = field(default_factory=now)

    @classmethod
    def initial(cls) -> Self:
        """Return the batch for the initial full load of an empty warehouse."""
        return cls(0, EPOCH)

    @classmethod
    def scheduled(cls, control: DataFrame) -> Self:
        """Return the highest-numbered batch in the control table."""
        row = control.orderBy(F.desc("etl_batch_no"), F.desc("etl_batch_date")).first()
        if row is None or row.etl_batch_no is None or row.etl_batch_date is None:
            raise ValueError("the control table names no batch to run")
        return cls(row.etl_batch_no, row.etl_batch_date)

    def on(self, day: date) -> Self:
        """Return the batch for `day`, assuming batch numbers increase by one per day."""
        return type(self)(self.number + (day - self.day).days, day)

    def time(self) -> Column:
        return timestamp_lit(self.run_time)

    def audit_columns(self, prefix: str = "") -> dict[str, Column]:
        return {
            f"{prefix}etl_batch_no": F.expr(f"{self.number}L"),
            f"{prefix}etl_batch_date": F.expr(date_sql(self.day)),
        }
