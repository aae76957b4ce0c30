"""Definitions of the fourteen warehouse tables: their sources, dependencies and update rules."""

from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import UPDATE_TIMESTAMP, SourceTable


class ParentRequirement(Enum):
    """Controls when a staged row is skipped because its parent row is missing."""

    ALWAYS = auto()
    TO_INSERT = auto()
    NEVER = auto()


@dataclass(frozen=True)
class ForeignKey:
    """A reference from the staged `column` to `parent`, whose surrogate key is stored in `id_column`."""

    role: str
    column: str
    parent: "Target"
    id_column: str
    needed: ParentRequirement = ParentRequirement.ALWAYS


class SelfForeignKey(NamedTuple):
    """A self-referencing foreign key on `column`, resolved to a surrogate key in `id_column`."""

    column: str
    id_column: str


@dataclass(frozen=True, eq=False)
class Target:
    """A dimension or fact table that mirrors a source table.

    Rows are upserted if the source has a key, and appended otherwise. Source columns in `prefixed`
    and the create and update timestamps are stored as `src_NAME`. Target columns in `fixed` are
    insert-only. The table is range-partitioned on the numeric `blocked_by` column or partitioned
    by month on the `dated_by` column, if either is set.
    """

    source: SourceTable
    id_column: str | None = None
    prefixed: tuple[str, ...] = ()
    links: tuple[ForeignKey, ...] = ()
    fixed: tuple[str, ...] = ("src_create_timestamp",)
    self_link: SelfForeignKey | None = None
    blocked_by: str | None = None
    dated_by: str | None = None

    @property
    def name(self) -> str:
        return self.source.name

    @property
    def key(self) -> list[str]:
        return [self.stored_name(column) for column in self.source.key]

    def stored_name(self, column: str) -> str:
        is_prefixed = column in (*self.prefixed, "create_timestamp", UPDATE_TIMESTAMP)
        return f"src_{column}" if is_prefixed else column


@dataclass(frozen=True)
class HistorySpec:
    """A history table that tracks changes to one dimension column over time."""

    name: str
    dimension: Target
    tracked: str


OFFICES = Target(schemas.OFFICES, "dw_office_id")
EMPLOYEES = Target(
    schemas.EMPLOYEES,
    "dw_employee_id",
    links=(ForeignKey("office", "officecode", OFFICES, "dw_office_id"),),
    self_link=SelfForeignKey("reportsto", "dw_reporting_employee_id"),
)
CUSTOMERS = Target(
    schemas.CUSTOMERS,
    "dw_customer_id",
    prefixed=("customernumber",),
    links=(
        ForeignKey(
            "employee",
            "salesrepemployeenumber",
            EMPLOYEES,
            "dw_sales_employee_id",
            ParentRequirement.NEVER,
        ),
    ),
    fixed=("customername", "src_create_timestamp"),
)
PAYMENTS = Target(
    schemas.PAYMENTS,
    prefixed=("customernumber",),
    links=(ForeignKey("customer", "customernumber", CUSTOMERS, "dw_customer_id"),),
    dated_by="paymentdate",
)
ORDERS = Target(
    schemas.ORDERS,
    "dw_order_id",
    prefixed=("ordernumber", "customernumber"),
    links=(
        ForeignKey(
            "customer",
            "customernumber",
            CUSTOMERS,
            "dw_customer_id",
            ParentRequirement.TO_INSERT,
        ),
    ),
    fixed=("orderdate", "src_customernumber", "dw_customer_id", "src_create_timestamp"),
    blocked_by="ordernumber",
)
PRODUCTLINES = Target(schemas.PRODUCTLINES, "dw_product_line_id")
PRODUCTS = Target(
    schemas.PRODUCTS,
    "dw_product_id",
    prefixed=("productcode",),
    links=(
        ForeignKey("productline", "productline", PRODUCTLINES, "dw_product_line_id"),
    ),
)
ORDERDETAILS = Target(
    schemas.ORDERDETAILS,
    prefixed=("ordernumber", "productcode"),
    links=(
        ForeignKey("order", "ordernumber", ORDERS, "dw_order_id"),
        ForeignKey("product", "productcode", PRODUCTS, "dw_product_id"),
    ),
    fixed=(),
    blocked_by="ordernumber",
)
TARGETS = (
    OFFICES,
    EMPLOYEES,
    CUSTOMERS,
    PAYMENTS,
    ORDERS,
    PRODUCTLINES,
    PRODUCTS,
    ORDERDETAILS,
)

CUSTOMER_HISTORY = HistorySpec("customer_history", CUSTOMERS, "creditlimit")
PRODUCT_HISTORY = HistorySpec("product_history", PRODUCTS, "msrp")
HISTORIES = (CUSTOMER_HISTORY, PRODUCT_HISTORY)

# Maps each table to the upstream tables that its load reads, in topological order.
TABLE_DEPENDENCIES: dict[str, tuple[str, ...]] = {
    **{target.name: tuple(fk.parent.name for fk in target.links) for target in TARGETS},
    **{history.name: (history.dimension.name,) for history in HISTORIES},
    "daily_customer_summary": (
        "customers",
        "payments",
        "orders",
        "products",
        "orderdetails",
    ),
    "daily_product_summary": ("orders", "products", "orderdetails"),
    "monthly_customer_summary": ("daily_customer_summary",),
    "monthly_product_summary": ("daily_product_summary",),
}
ALL_TABLES = tuple(TABLE_DEPENDENCIES)
