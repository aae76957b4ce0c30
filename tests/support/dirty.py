"""Generate small random source tables of dirty data that still conforms to the schemas.

Small value pools produce duplicate keys, tied timestamps, orphaned foreign keys and sums that cancel out.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tallyhouse.sources import schemas
from tallyhouse.sources.layout import KEYS_PER_BLOCK
from tests.support.tables import BATCH, timestamp_at, day, to_money

EDGE_CASE_STRINGS = (
    *("", " ", "NULL", "\\N", "a", "A", " a ", "007", "#1", "é", "\uffee", "😀"),
    *(
        "a,b",
        '"',
        'say "hi"',
        "back\\",
        '\\"',
        "tab\t",
        "two\nlines",
        "cr\r\nlf",
        "cr\r",
        "\n",
    ),
)

# Synthetic corruptions: each turns the fields of a valid CSV record into those of an invalid one.
_CORRUPTIONS = (
    lambda fields: fields[:-1],
    lambda fields: [*fields, ""],
    lambda fields: ["12a", *fields[1:]],
    lambda fields: [" 12", *fields[1:]],
    lambda fields: ["+12", *fields[1:]],
    lambda fields: ["12\n", *fields[1:]],
    lambda fields: ["9223372036854775808", *fields[1:]],
    lambda fields: [*fields[:-2], "2023-02-29 10:00:00", fields[-1]],
    lambda fields: [*fields[:-2], "2023-02-28 24:00:00", fields[-1]],
    lambda fields: [*fields[:-2], "2023-02-28T10:00:00", fields[-1]],
    lambda fields: [*fields[:-2], "2023-02-28 10:00:00.1234567", fields[-1]],
    lambda fields: [*fields[:-1], "13/01/2023"],
)
_ROW_COUNTS = {
    "offices": 14,
    "employees": 50,
    "customers": 90,
    "payments": 120,
    "orders": 160,
    "productlines": 12,
    "products": 70,
    "orderdetails": 500,
}


def _build_value_pools() -> dict[str, list]:
    """Return candidate values keyed by column name, with fallbacks keyed by SQL type."""
    microsecond = timedelta(microseconds=1)
    timestamps = [
        timestamp_at(n) for n in (-70, -45.5, -45.25, -14, -7.5, -7, -1, 0, 0.5, 7, 20)
    ]
    employee_numbers = list(range(-1, 18))
    return {
        "string": list(EDGE_CASE_STRINGS),
        "int": [-3, 0, 1, 2, 7, 2_000_000],
        "date": [
            date(1969, 12, 31),
            *(day(n) for n in (-95, -61, -30, -15, -14, -1, 0, 1, 17)),
        ],
        "timestamp_ntz": [
            *timestamps,
            timestamp_at() - microsecond,
            timestamp_at(7) + microsecond,
            datetime(1969, 7, 1),
        ],
        "decimal(12,2)": [to_money(n) for n in (-20, 0, 0.01, 19.99, 20, 1500)],
        "officecode": ["1", "01", "1 ", "x", "X", "y", "z"],
        "productline": ["Cars", "cars", "Ships, big", 'The "Best"', "Vélos"],
        "productcode": [*(f"P{n}" for n in range(14)), "p1", "P1 ", "\uffee", "😀"],
        "employeenumber": employee_numbers,
        "reportsto": employee_numbers,
        "salesrepemployeenumber": employee_numbers,
        "customernumber": list(range(-2, 30)),
        "ordernumber": [
            block * KEYS_PER_BLOCK + n for block in range(-1, 6) for n in range(9)
        ],
        "status": ["Shipped", "Shipped", "Shipped", "shipped", "Cancelled", "Held"],
        "checknumber": ["1", "01", "A1", ""],
        "phone": [
            *("000-0000000", "123456", "12-34-56", "(555) 010 0001"),
            *(f"555-010-{n:04d}" for n in range(40)),
        ],
        "customername": ["Acme", " acme ", "ACME\t", "Émile", "émile", ""],
        "postalcode": ["A1", "a1 ", " ", "B2", "C3"],
    }


def generate_dirty_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    pools = _build_value_pools()

    def generate_row(table: schemas.SourceTable) -> dict:
        values = {
            column: rng.choice(pools.get(column) or pools[sql_type])
            for column, sql_type in table.types.items()
            if column in table.key or rng.random() > 0.12
        }
        if rng.random() < 0.5:
            values["create_timestamp"] = values.get(schemas.UPDATE_TIMESTAMP)
        if rng.random() < 0.6:
            values.pop("cancelleddate", None)
        return values

    tables = {}
    for table in schemas.SOURCE_TABLES:
        rows = [generate_row(table) for _ in range(_ROW_COUNTS[table.name])]
        # Ensure both loads receive at least one row from every table.
        rows[0][schemas.UPDATE_TIMESTAMP], rows[1][schemas.UPDATE_TIMESTAMP] = (
            timestamp_at(-70),
            timestamp_at(0),
        )
        for original in rng.sample(rows, len(rows) // 4):
            column = rng.choice([c for c in table.columns if c not in table.key])
            rows.append(
                rng.choice(
                    [original, original | {column: generate_row(table).get(column)}]
                )
            )
        tables[table.name] = rng.sample(rows, len(rows))
    log_rows = [
        (n, day(10 * (n - 7)), "OCc"[n % 3], timestamp_at(n), None)
        for n in (*range(1, 10), 4, 7, 7)
    ]
    return tables | {
        "batch_control": [(BATCH.number, BATCH.day), (BATCH.number - 1, day(5))],
        "batch_control_log": log_rows,
        "landing_records": _generate_landing_records(rng, tables),
    }


def _generate_landing_records(
    rng: random.Random, tables: dict[str, list]
) -> list[tuple]:
    records = []
    for table in (schemas.CUSTOMERS, schemas.ORDERS, schemas.PAYMENTS):
        name = table.name
        valid_records = [
            [_format_csv_value(rng, row.get(c)) for c in table.columns]
            for row in tables[name][:40]
        ]
        invalid_records = [
            _format_csv_record(rng, corrupt(rng.choice(valid_records)))
            for corrupt in _CORRUPTIONS
        ]
        empty_record = "," * (len(table.columns) - 1)
        invalid_records += [
            "",
            f'"1{empty_record}',
            f'1"{empty_record}',
            f'"1"2{empty_record}',
            ",".join(table.columns),
        ]
        valid_records = [
            *(_format_csv_record(rng, fields) for fields in valid_records),
            empty_record,
        ]
        files = {
            f"{name}/2022-12-01/{name}.csv": valid_records,
            f"{name}/2022-12-02/{name}.csv": valid_records[:5] + invalid_records,
            f"{name}/2022-12-02/{name}_2022-12-03.csv": valid_records[:5]
            + invalid_records,
            f"{name}/2022-12-03/{name}.csv": [],
            f"{name}/2022-12-04/{name}.csv": valid_records[:9],
            f"{name}/2022-02-30/{name}.csv": valid_records[:3],
            f"{name}/2022-12-04/offices.csv": valid_records[:3],
        }
        for file_key, file_records in files.items():
            records += [(file_key, 1, ",".join(table.columns))]
            records += [
                (file_key, 2 * i + 2, text) for i, text in enumerate(file_records)
            ]
    return [
        (record_id, *record)
        for record_id, record in enumerate(rng.sample(records, len(records)))
    ]


def _format_csv_value(rng: random.Random, value) -> str:
    if type(value) is date:
        return value.strftime(
            rng.choice(["%Y-%m-%d", "%m/%d/%Y", "%Y-%m-%d 23:59:59.5"])
        )
    return "" if value is None else str(value)


def _format_csv_record(rng: random.Random, fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix("\r\n")
