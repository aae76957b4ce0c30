"""Helpers for writing source directories from test rows. Omitted columns default to null."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.operators.batch import Batch
from tallyhouse.sources import schemas

BATCH = Batch(7, date(2024, 3, 15))

DDL = {
    **{table.name: table.ddl for table in schemas.SOURCE_TABLES},
    "batch_control": schemas.BATCH_CONTROL_DDL,
    "batch_control_log": schemas.BATCH_LOG_DDL,
    "landing_records": schemas.LANDING_RECORDS_DDL,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def day(offset: int = 0) -> date:
    """Return the date `offset` days after the batch date."""
    return BATCH.day + timedelta(days=offset)


def timestamp_at(offset: float = 0) -> datetime:
    """Return the timestamp `offset` days after midnight on the batch date."""
    return datetime.combine(BATCH.day, time.min) + timedelta(days=offset)


def version(offset: float | None, **columns) -> dict:
    """Build a source row whose update timestamp is `timestamp_at(offset)`, or null if `offset` is None."""
    return {
        **columns,
        schemas.UPDATE_TIMESTAMP: None if offset is None else timestamp_at(offset),
    }


def to_money(amount) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def create_arrow_table(ddl: str, rows) -> pa.Table:
    """Create an Arrow table from dicts, or from tuples with a value for every column."""
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, ddl.split(", "))
    ]
    columns = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    assert all(set(row) <= set(columns) for row in records)
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark, ddl: str, rows):
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def get_table_file_name(name: str) -> str:
    is_source = any(table.name == name for table in schemas.SOURCE_TABLES)
    return f"src_{name}.parquet" if is_source else f"{name}.parquet"


def write_source(source_dir: Path, **tables) -> str:
    """Write every table as Parquet. If omitted, `batch_control` holds `BATCH` and other tables are empty."""
    assert set(tables) <= set(DDL)
    tables.setdefault("batch_control", [(BATCH.number, BATCH.day)])
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in DDL.items():
        pq.write_table(
            create_arrow_table(ddl, tables.get(name, [])),
            source_dir / get_table_file_name(name),
        )
    return str(source_dir)


def append_source_files(source_dir: Path, **tables) -> str:
    """Add a Parquet file to each table's directory to simulate streaming input."""
    for name, ddl in DDL.items():
        table_dir = source_dir / get_table_file_name(name)
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            create_arrow_table(ddl, tables.get(name, [])),
            table_dir / f"{file_index:03d}.parquet",
        )
    return str(source_dir)
