"""The eight source tables and the control tables. Schemas are declared once and never inferred."""

from dataclasses import dataclass

# The column that records when a version of a source row was written.
UPDATE_TIMESTAMP = "update_timestamp"

# The status of an order that has been shipped and not returned.
SHIPPED = "Shipped"

_MONEY_TYPE = "decimal(12,2)"
_TIMESTAMP_COLUMNS = {
    "create_timestamp": "timestamp_ntz",
    UPDATE_TIMESTAMP: "timestamp_ntz",
}


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A table in the order system. Each row is one version of the entity identified by `key`."""

    name: str
    key: tuple[str, ...]
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        """All columns except the key and the audit timestamps."""
        return [
            c for c in self.types if c not in self.key and c not in _TIMESTAMP_COLUMNS
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )


OFFICES = SourceTable(
    "offices",
    ("officecode",),
    {
        "officecode": "string",
        "city": "string",
        "phone": "string",
        "addressline1": "string",
        "addressline2": "string",
        "state": "string",
        "country": "string",
        "postalcode": "string",
        "territory": "string",
        **_TIMESTAMP_COLUMNS,
    },
)

EMPLOYEES = SourceTable(
    "employees",
    ("employeenumber",),
    {
        "employeenumber": "bigint",
        "lastname": "string",
        "firstname": "string",
        "extension": "string",
        "email": "string",
        "reportsto": "bigint",
        "jobtitle": "string",
        "officecode": "string",
        **_TIMESTAMP_COLUMNS,
    },
)

CUSTOMERS = SourceTable(
    "customers",
    ("customernumber",),
    {
        "customernumber": "bigint",
        "customername": "string",
        "contactlastname": "string",
        "contactfirstname": "string",
        "phone": "string",
        "addressline1": "string",
        "addressline2": "string",
        "city": "string",
        "state": "string",
        "postalcode": "string",
        "country": "string",
        "salesrepemployeenumber": "bigint",
        "creditlimit": _MONEY_TYPE,
        **_TIMESTAMP_COLUMNS,
    },
)

PAYMENTS = SourceTable(
    "payments",
    (),
    {
        "customernumber": "bigint",
        "checknumber": "string",
        "paymentdate": "date",
        "amount": _MONEY_TYPE,
        **_TIMESTAMP_COLUMNS,
    },
)

ORDERS = SourceTable(
    "orders",
    ("ordernumber",),
    {
        "ordernumber": "bigint",
        "orderdate": "date",
        "requireddate": "date",
        "shippeddate": "date",
        "status": "string",
        "customernumber": "bigint",
        **_TIMESTAMP_COLUMNS,
        "cancelleddate": "date",
    },
)

PRODUCTLINES = SourceTable(
    "productlines", ("productline",), {"productline": "string", **_TIMESTAMP_COLUMNS}
)

PRODUCTS = SourceTable(
    "products",
    ("productcode",),
    {
        "productcode": "string",
        "productname": "string",
        "productscale": "string",
        "productvendor": "string",
        "quantityinstock": "int",
        "buyprice": _MONEY_TYPE,
        "msrp": _MONEY_TYPE,
        "productline": "string",
        **_TIMESTAMP_COLUMNS,
    },
)

ORDERDETAILS = SourceTable(
    "orderdetails",
    ("ordernumber", "productcode"),
    {
        "ordernumber": "bigint",
        "productcode": "string",
        "quantityordered": "int",
        "priceeach": _MONEY_TYPE,
        "orderlinenumber": "int",
        **_TIMESTAMP_COLUMNS,
    },
)

SOURCE_TABLES = (
    OFFICES,
    EMPLOYEES,
    CUSTOMERS,
    PAYMENTS,
    ORDERS,
    PRODUCTLINES,
    PRODUCTS,
    ORDERDETAILS,
)

BATCH_CONTROL_DDL = "etl_batch_no bigint, etl_batch_date date"
BATCH_LOG_DDL = (
    f"{BATCH_CONTROL_DDL}, etl_batch_status string, "
    "etl_batch_start_time timestamp_ntz, etl_batch_end_time timestamp_ntz"
)
LANDING_RECORDS_DDL = (
    "record_id bigint, object_key string, record_no bigint, record_text string"
)
