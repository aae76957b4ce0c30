"""Recompute only the mart days and keys affected by the old or new versions of changed rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import in_dates_sql
from tallyhouse.operators.batch import Batch
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.rollup import DAY_COLUMN
from tallyhouse.operators.union import union_all
from tallyhouse.plans import model
from tallyhouse.plans.marts import CUSTOMER_ENTITY, Mart
from tallyhouse.plans.sales import ORDER_DATE_COLUMNS, WarehouseSales
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import materialize, temporary_shared_dir

type Changes = Mapping[model.Target, DataFrame]

_EXPLODE_ORDER_DATES = (
    f"explode(array({', '.join(ORDER_DATE_COLUMNS)})) AS {DAY_COLUMN}"
)


@dataclass(frozen=True)
class _FilteredSales(WarehouseSales):
    """Sales restricted to orders with any date in `days`, and to their lines matching `ids`."""

    days: list[date]
    ids: DataFrame

    def lines(self) -> DataFrame:
        return lookup(super().lines(), self.ids, self.ids.columns[0], "left_semi")

    def _recent(self, orders: DataFrame) -> DataFrame:
        return orders.filter(
            " OR ".join(
                in_dates_sql(column, self.days) for column in ORDER_DATE_COLUMNS
            )
        )


def recount(warehouse: Warehouse, changes: Changes, batch: Batch, mart: Mart) -> None:
    """Incrementally refresh a mart from `changes`, the batch's `old` and `new` rows per table."""
    if mart.monthly.holds(batch.number):
        return
    get_affected_days = (
        _get_affected_customer_days
        if mart.subject is CUSTOMER_ENTITY
        else _get_affected_product_days
    )
    with temporary_shared_dir(warehouse.spark) as temp_dir:
        affected_keys = (
            get_affected_days(warehouse, changes)
            .select(DAY_COLUMN, mart.id_column)
            .dropna()
            .distinct()
        )
        affected_keys = materialize(affected_keys, temp_dir)
        days = [day for (day,) in affected_keys.select(DAY_COLUMN).distinct().collect()]
        ids = affected_keys.selectExpr(
            f"{mart.id_column} AS {mart.subject.name}"
        ).distinct()
        sales = _FilteredSales(
            warehouse.table, days, ids, since=min(days, default=date.max)
        )
        daily_totals = mart.subject.days(sales).withColumnRenamed(
            mart.subject.name, mart.id_column
        )
        mart.correct(
            affected_keys,
            days,
            daily_totals.filter(in_dates_sql(DAY_COLUMN, days)),
            batch,
        )


def _explode_changed_versions(
    changes: Changes, target: model.Target, predicate: str = "true"
) -> DataFrame:
    return (
        changes[target]
        .filter(predicate)
        .selectExpr("inline(array_compact(array(old, new)))")
    )


def _with_surrogate_id(
    warehouse: Warehouse, rows: DataFrame, dimension: model.Target
) -> DataFrame:
    (natural_key,) = dimension.source.key
    ids = warehouse.read(dimension.name).select(*dimension.key, dimension.id_column)
    return lookup(rows, ids.toDF(natural_key, dimension.id_column), natural_key)


def _get_changed_detail_keys(warehouse: Warehouse, changes: Changes) -> DataFrame:
    """Return the customer and product keys of each changed detail, for each of its order's dates."""
    details = changes[model.ORDERDETAILS].select("new.ordernumber", "new.productcode")
    orders = warehouse.read_near(model.ORDERS, details).selectExpr(
        "src_ordernumber AS ordernumber",
        "src_customernumber AS customernumber",
        *ORDER_DATE_COLUMNS,
    )
    details = lookup(details, orders, "ordernumber")
    return details.selectExpr(_EXPLODE_ORDER_DATES, "customernumber", "productcode")


def _get_affected_customer_days(warehouse: Warehouse, changes: Changes) -> DataFrame:
    create_timestamp_changed = "NOT old.create_timestamp <=> new.create_timestamp"
    affected_dfs = [
        _get_changed_detail_keys(warehouse, changes),
        _explode_changed_versions(changes, model.ORDERS).selectExpr(
            _EXPLODE_ORDER_DATES, "customernumber"
        ),
        _explode_changed_versions(changes, model.PAYMENTS).selectExpr(
            f"paymentdate AS {DAY_COLUMN}", "customernumber"
        ),
        _explode_changed_versions(
            changes, model.CUSTOMERS, create_timestamp_changed
        ).selectExpr(f"date(create_timestamp) AS {DAY_COLUMN}", "customernumber"),
    ]
    return _with_surrogate_id(warehouse, union_all(affected_dfs), model.CUSTOMERS)


def _get_affected_product_days(warehouse: Warehouse, changes: Changes) -> DataFrame:
    orders = _explode_changed_versions(changes, model.ORDERS).selectExpr(
        _EXPLODE_ORDER_DATES, "ordernumber"
    )
    details = warehouse.read_near(model.ORDERDETAILS, orders).select(
        *model.ORDERDETAILS.key
    )
    ordered_products = details.toDF("ordernumber", "productcode").join(
        orders, "ordernumber"
    )
    affected_keys = union_all(
        [_get_changed_detail_keys(warehouse, changes), ordered_products]
    )
    return _with_surrogate_id(warehouse, affected_keys, model.PRODUCTS)
