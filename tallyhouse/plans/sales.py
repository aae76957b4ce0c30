"""Sales inputs for the summaries, read from the warehouse or directly from the source."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import EPOCH, date_sql, timestamp_sql
from tallyhouse.operators.lookup import detect_hot_keys, lookup
from tallyhouse.operators.sizing import estimate_num_tasks
from tallyhouse.operators.versions import get_latest
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    ORDERDETAILS,
    ORDERS,
    PAYMENTS,
    PRODUCTLINES,
    PRODUCTS,
    SHIPPED,
    UPDATE_TIMESTAMP,
)
from tallyhouse.sources.source import SourceWindow
from tallyhouse.sources.table import Table

ORDER_DATE_COLUMNS = ("orderdate", "cancelleddate", "shippeddate")

_ORDER_DATE_EXPRS = (
    "orderdate AS ordered_on",
    "cancelleddate AS cancelled_on",
    f"if(status = '{SHIPPED}', shippeddate, NULL) AS shipped_on",
)
_LINE_AMOUNT_COLUMNS = ("quantityordered", "priceeach")


@dataclass(frozen=True, kw_only=True)
class Sales(ABC):
    """Base class for reading order lines, payments and sign-ups.

    Rows with no matching customer, order or product are excluded. If `since` is set,
    implementations may also exclude rows that have no date on or after it.
    """

    since: date | None = None

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return one row per order line.

        Includes the keys `order_key`, `customer` and `product`; the dates `ordered_on`,
        `cancelled_on` and `shipped_on`; `quantityordered` and `priceeach`; and the product's
        current `buyprice` and `msrp`.
        """

    @abstractmethod
    def payments(self) -> DataFrame:
        """Return the `customer`, `paymentdate` and `amount` of each payment."""

    @abstractmethod
    def signups(self) -> DataFrame:
        """Return each `customer` with the account's `created` timestamp."""

    @property
    def _skips_history(self) -> bool:
        return self.since is not None and self.since > EPOCH

    def _recent(self, orders: DataFrame) -> DataFrame:
        if self.since is None:
            return orders
        return orders.filter(
            " OR ".join(
                f"{column} >= {date_sql(self.since)}" for column in ORDER_DATE_COLUMNS
            )
        )


@dataclass(frozen=True)
class SourceSales(Sales):
    """Sales data read from the latest source rows, identified by natural keys."""

    source: SourceWindow

    def lines(self) -> DataFrame:
        source = self.source
        products = source.current(PRODUCTS, "buyprice", "msrp", "productline")
        products = lookup(
            products, source.keys(PRODUCTLINES), "productline", "left_semi"
        )
        products = products.drop("productline")
        if self._skips_history:
            order_lines = lookup(self._recent_details(), products, "productcode")
        else:
            order_lines = self._all_details(products)
        return order_lines.withColumnsRenamed(
            {"ordernumber": "order_key", "productcode": "product"}
        )

    def payments(self) -> DataFrame:
        payments = self._of_known_customers(self.source.versions(PAYMENTS))
        return payments.selectExpr(
            "customernumber AS customer", "paymentdate", "amount"
        )

    def signups(self) -> DataFrame:
        versions = self.source.versions(CUSTOMERS)
        if self._skips_history:
            recent_versions = versions.filter(
                f"create_timestamp >= {timestamp_sql(self.since)}"
            )
            versions = versions.filter(
                _build_min_key_filter(recent_versions, "customernumber")
            )
        return get_latest(versions, CUSTOMERS.key, ["create_timestamp"]).toDF(
            "customer", "created"
        )

    def _all_details(self, products: DataFrame) -> DataFrame:
        """Return the latest version of every order line, joined to its product and order.

        Orders are joined last so that deduplication can reuse the same shuffle.
        """
        key_columns = ORDERDETAILS.key
        orders = self._current_orders(self.source.versions(ORDERS))
        versions = self.source.versions(ORDERDETAILS).select(
            *key_columns, *_LINE_AMOUNT_COLUMNS, UPDATE_TIMESTAMP
        )
        hot_orders, hot_products = (
            detect_hot_keys(versions, column, *key_columns, UPDATE_TIMESTAMP)
            for column in key_columns
        )
        order_lines = lookup(versions, products, "productcode", hot=hot_products)
        if not hot_orders.values:
            order_lines = order_lines.repartition(
                estimate_num_tasks(versions), "ordernumber"
            )
        return get_latest(
            lookup(order_lines, orders, "ordernumber", hot=hot_orders), key_columns
        )

    def _recent_details(self) -> DataFrame:
        """Return the latest version of each line in a recent order.

        Few lines belong to recent orders, so they are filtered before deduplication.
        """
        orders = self.source.versions(ORDERS)
        details = self.source.versions(ORDERDETAILS)
        min_key_filter = _build_min_key_filter(self._recent(orders), "ordernumber")
        orders = self._current_orders(orders.filter(min_key_filter))
        versions = lookup(details.filter(min_key_filter), orders, "ordernumber")
        return get_latest(
            versions, [*orders.columns, "productcode"], _LINE_AMOUNT_COLUMNS
        )

    def _current_orders(self, versions: DataFrame) -> DataFrame:
        orders = self._of_known_customers(
            self._recent(get_latest(versions, ORDERS.key))
        )
        return orders.selectExpr(
            "ordernumber", "customernumber AS customer", *_ORDER_DATE_EXPRS
        )

    def _of_known_customers(self, rows: DataFrame) -> DataFrame:
        return lookup(rows, self.source.keys(CUSTOMERS), "customernumber", "left_semi")


@dataclass(frozen=True)
class WarehouseSales(Sales):
    """Sales data read from warehouse tables, identified by surrogate keys."""

    table: Callable[[str], Table]

    def lines(self) -> DataFrame:
        orders = self._recent(self.table("orders").read())
        details_table = self.table("orderdetails")
        partitions = (
            details_table.blocks_near(orders, "src_ordernumber")
            if self._skips_history
            else None
        )
        order_lines = details_table.read(partitions).select(
            "dw_order_id", "dw_product_id", *_LINE_AMOUNT_COLUMNS
        )
        orders = orders.selectExpr(
            "dw_order_id", "dw_customer_id AS customer", *_ORDER_DATE_EXPRS
        )
        products = (
            self.table("products").read().select("dw_product_id", "buyprice", "msrp")
        )
        hot_products = (
            None
            if self._skips_history
            else detect_hot_keys(order_lines, "dw_product_id", "dw_order_id")
        )
        order_lines = lookup(
            lookup(order_lines, orders, "dw_order_id"),
            products,
            "dw_product_id",
            hot=hot_products,
        )
        return order_lines.withColumnsRenamed(
            {"dw_order_id": "order_key", "dw_product_id": "product"}
        )

    def payments(self) -> DataFrame:
        table = self.table("payments")
        payments = table.read_since(self.since) if self.since else table.read()
        return payments.selectExpr(
            "dw_customer_id AS customer", "paymentdate", "amount"
        )

    def signups(self) -> DataFrame:
        customers = self.table("customers").read()
        return customers.selectExpr(
            "dw_customer_id AS customer", "src_create_timestamp AS created"
        )


def _build_min_key_filter(recent_versions: DataFrame, key_column: str) -> Column:
    """Build a lower-bound filter that keeps all versions of every key in `recent_versions`.

    The predicate is pushed down to the Parquet scans. Because keys are assigned sequentially, most
    older files are skipped.
    """
    return F.col(key_column) >= recent_versions.agg(F.min(key_column)).scalar()
