"""Measure definitions and load logic for the customer and product summary tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import EPOCH, date_sql, month_start
from tallyhouse.functions.money import line_total_cents, to_cents
from tallyhouse.operators.batch import Batch
from tallyhouse.operators.rollup import (
    DAY_COLUMN,
    MONTH_COLUMN,
    Amount,
    Flag,
    Measure,
    Sum,
    upsert_months,
    with_audit_columns,
    summarize_days,
    summarize_months,
)
from tallyhouse.operators.union import union_all
from tallyhouse.plans import model
from tallyhouse.plans.sales import Sales
from tallyhouse.sources.layout import MonthPartitionedTable

CUSTOMER_MEASURES = (
    Sum("order_count", "order", "orders"),
    Flag("order_apd", ("order",)),
    Amount("order_amount", "order", "charged"),
    Amount("order_cost_amount", "order", "cost"),
    Amount("order_mrp_amount", "order", "listed"),
    Sum("products_ordered_qty", "order", "products"),
    Sum("products_items_qty", "order", "items"),
    Sum("cancelled_order_count", "cancel", "orders"),
    Amount("cancelled_order_amount", "cancel", "charged"),
    Flag("cancelled_order_apd", ("cancel",)),
    Sum("shipped_order_count", "ship", "orders"),
    Amount("shipped_order_amount", "ship", "charged"),
    Flag("shipped_order_apd", ("ship",)),
    Flag("payment_apd", ("pay",)),
    Amount("payment_amount", "pay", "paid"),
    Flag("new_customer_apd", ("sign_up",)),
    Flag("new_customer_paid_apd", ()),
)

# Despite their names, the cost amounts use the price charged and the quantity counts orders.
PRODUCT_MEASURES = (
    Flag("customer_apd", ("order", "cancel")),
    Amount("product_cost_amount", "order", "charged"),
    Amount("product_mrp_amount", "order", "listed"),
    Sum("cancelled_product_qty", "cancel", "orders"),
    Amount("cancelled_cost_amount", "cancel", "charged"),
    Amount("cancelled_mrp_amount", "cancel", "listed"),
    Flag("cancelled_order_apd", ("cancel",)),
)


def aggregate_order_totals(order_lines: DataFrame) -> DataFrame:
    """Aggregate order lines to one row per order, using a single shuffle by customer and day.

    For each customer and day, a product is listed in `new_products` and counted in `products` only
    on the first order that contains it. The daily distinct count can then be computed as a sum.
    """
    group_columns = [
        "customer",
        "ordered_on",
        "order_key",
        "cancelled_on",
        "shipped_on",
    ]
    measure_exprs = {
        "charged": line_total_cents(),
        "cost": line_total_cents("buyprice"),
        "listed": line_total_cents("msrp"),
        "items": "quantityordered",
    }
    line_totals = order_lines.selectExpr(
        *group_columns,
        "product",
        *(f"{expr} AS {name}" for name, expr in measure_exprs.items()),
    )
    is_first_occurrence = "row_number() OVER (PARTITION BY customer, ordered_on, product ORDER BY order_key) = 1"
    flagged_lines = line_totals.repartition("customer", "ordered_on").withColumn(
        "is_new", F.expr(is_first_occurrence)
    )
    return flagged_lines.groupBy(*group_columns).agg(
        F.count_if("is_new").alias("products"),
        F.expr("collect_list(if(is_new, product, NULL)) AS new_products"),
        *(F.expr(f"sum({name}) AS {name}") for name in measure_exprs),
    )


def customer_days(sales: Sales, totals: DataFrame | None = None) -> DataFrame:
    """Aggregate activity by customer and day.

    Pass `totals` to reuse an existing result of `aggregate_order_totals`.
    """
    totals = aggregate_order_totals(sales.lines()) if totals is None else totals
    orders = totals.selectExpr(
        "*",
        "1 AS orders",
        "stack(3, 'order', ordered_on, 'cancel', cancelled_on, 'ship', shipped_on)"
        f" AS (activity, {DAY_COLUMN})",
    )
    payments = sales.payments().selectExpr(
        f"paymentdate AS {DAY_COLUMN}",
        "customer",
        "'pay' AS activity",
        f"{to_cents('amount')} AS paid",
    )
    signups = sales.signups().selectExpr(
        f"date(created) AS {DAY_COLUMN}", "customer", "'sign_up' AS activity"
    )
    events = union_all([orders, payments, signups])
    return _aggregate_daily_since(sales.since, events, "customer", CUSTOMER_MEASURES)


def product_days(sales: Sales) -> DataFrame:
    """Aggregate activity by product and day.

    A product has at most one line per order, so its line count equals its order count.
    """
    events = sales.lines().selectExpr(
        f"stack(2, 'order', ordered_on, 'cancel', cancelled_on) AS (activity, {DAY_COLUMN})",
        "product",
        "1 AS orders",
        f"{line_total_cents()} AS charged",
        f"{line_total_cents('msrp')} AS listed",
    )
    return _aggregate_daily_since(sales.since, events, "product", PRODUCT_MEASURES)


def _aggregate_daily_since(
    since: date | None,
    events: DataFrame,
    entity_column: str,
    measures: Sequence[Measure],
) -> DataFrame:
    """Aggregate events by entity and day, starting at `since` if given.

    There is no end date, so future-dated events are included.
    """
    date_filter = (
        f"{DAY_COLUMN} >= {date_sql(since)}" if since else f"{DAY_COLUMN} IS NOT NULL"
    )
    return summarize_days(events.filter(date_filter), entity_column, measures)


@dataclass(frozen=True)
class SummaryEntity:
    """The entity that a summary is grouped by. `name` is also its key column in `Sales`."""

    name: str
    dimension: model.Target
    days: Callable[[Sales], DataFrame]
    measures: tuple[Measure, ...]
    created_column: str

    @property
    def measure_names(self) -> list[str]:
        return [measure.name for measure in self.measures]


CUSTOMER_ENTITY = SummaryEntity(
    "customer", model.CUSTOMERS, customer_days, CUSTOMER_MEASURES, "create_timestamp"
)
PRODUCT_ENTITY = SummaryEntity(
    "product", model.PRODUCTS, product_days, PRODUCT_MEASURES, "dw_create_timestamp"
)
SUMMARY_ENTITIES = (CUSTOMER_ENTITY, PRODUCT_ENTITY)


class Mart:
    """The daily and monthly summary tables for one entity, keyed by its surrogate key.

    By default, a batch appends its daily rows and adds them to the monthly totals. This is cheap,
    but future-dated activity is counted by every batch up to its date, and backdated activity is
    missed. With `recount_since`, daily and monthly rows from that date onward are overwritten
    instead, so each day is counted exactly once.
    """

    def __init__(self, spark: SparkSession, root: str, entity: SummaryEntity):
        self.subject = entity
        self.id_column = entity.dimension.id_column
        self.daily_name = f"daily_{entity.name}_summary"
        self.monthly_name = f"monthly_{entity.name}_summary"
        self.daily = MonthPartitionedTable(
            spark, f"{root}/warehouse/{self.daily_name}", DAY_COLUMN
        )
        self.monthly = MonthPartitionedTable(
            spark, f"{root}/warehouse/{self.monthly_name}", MONTH_COLUMN
        )

    @property
    def last_batch(self) -> Batch:
        """The last batch loaded into the daily table, or the initial batch if there is none."""
        batch_date = self.daily.notes.get("batch_date", str(EPOCH))
        return Batch(self.daily.batch_no or 0, date.fromisoformat(batch_date))

    def stamped(self, daily_df: DataFrame, batch: Batch) -> DataFrame:
        """Select the daily table's columns and add the batch's audit columns."""
        audit_columns = {
            self.subject.created_column: batch.time(),
            **batch.audit_columns(),
        }
        return daily_df.selectExpr(
            DAY_COLUMN, self.id_column, *self.subject.measure_names
        ).withColumns(audit_columns)

    def load_days(
        self, daily_df: DataFrame, batch: Batch, recount_since: date | None = None
    ) -> None:
        self.daily.notes["batch_date"] = str(batch.day)
        if recount_since:
            self.daily.replace_since(
                recount_since, self.stamped(daily_df, batch), batch.number
            )
        else:
            self.daily.append_dated(self.stamped(daily_df, batch), batch.number)

    def load_months(self, batch: Batch, recount_since: date | None = None) -> None:
        if not self.monthly.exists:
            recount_since = date.min
        start_month = (recount_since or batch.day).replace(day=1)
        if recount_since:
            monthly_df = with_audit_columns(
                self._months(self.daily.read_since(start_month), batch), batch
            )
        else:
            # A month with no existing row only has days from this batch, so the increment is its total.
            increments = self._months(self.daily.read_since(batch.day), batch)
            monthly_df = upsert_months(
                self.monthly.read_since(start_month), increments, self.id_column, batch
            )
        self.monthly.replace_since(start_month, monthly_df, batch.number)

    def correct(
        self,
        affected_keys: DataFrame,
        affected_dates: Sequence[date],
        recomputed_df: DataFrame,
        batch: Batch,
    ) -> None:
        """Replace the daily rows matching `affected_keys` and recompute their monthly rows.

        `affected_dates` must list every date in `affected_keys`. Other month partitions are neither
        read nor written.
        """
        join_keys = [DAY_COLUMN, self.id_column]
        if not self.daily.holds(batch.number):
            unchanged_df = self.daily.read_months(affected_dates).join(
                affected_keys, join_keys, "left_anti"
            )
            replacement_df = self.stamped(
                recomputed_df.join(affected_keys, join_keys, "left_semi"), batch
            )
            self.daily.notes["batch_date"] = str(batch.day)
            self.daily.replace_months(
                affected_dates, unchanged_df.unionByName(replacement_df), batch.number
            )
        join_keys = [MONTH_COLUMN, self.id_column]
        affected_keys = affected_keys.select(
            month_start(DAY_COLUMN).alias(MONTH_COLUMN), self.id_column
        )
        unchanged_df = self.monthly.read_months(affected_dates).join(
            affected_keys, join_keys, "left_anti"
        )
        replacement_df = self._months(
            self.daily.read_months(affected_dates), batch
        ).join(affected_keys, join_keys, "left_semi")
        replacement_df = unchanged_df.unionByName(
            with_audit_columns(replacement_df, batch)
        )
        self.monthly.replace_months(affected_dates, replacement_df, batch.number)

    def _months(self, daily_df: DataFrame, batch: Batch) -> DataFrame:
        """Roll up daily rows by month as of `batch`.

        The daily table may be ahead, so rows appended by later batches are left for their own merges.
        """
        daily_df = daily_df.filter(
            f"etl_batch_no <= {batch.number} OR {DAY_COLUMN} < etl_batch_date"
        )
        return summarize_months(daily_df, self.id_column, self.subject.measures)
