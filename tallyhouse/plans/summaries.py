"""Build, rebuild and restate daily and monthly summaries directly from the latest source rows."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import EPOCH, date_sql, month_start
from tallyhouse.functions.money import AMOUNT_TYPE, from_cents, to_cents, total
from tallyhouse.operators.batch import Batch
from tallyhouse.operators.rollup import DAY_COLUMN, MONTH_COLUMN
from tallyhouse.operators.upsert import UPDATED_AT
from tallyhouse.plans.control import scheduled
from tallyhouse.plans.keys import SurrogateKeyRegistry
from tallyhouse.plans.marts import (
    CUSTOMER_ENTITY,
    PRODUCT_ENTITY,
    Mart,
    SummaryEntity,
    customer_days,
    aggregate_order_totals,
    product_days,
)
from tallyhouse.plans.sales import SourceSales, WarehouseSales
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import materialize, resolve_output_dir
from tallyhouse.sources.source import SourceWindow, SourceDirectory
from tallyhouse.sources.table import save

# Measures compared to decide whether a daily customer row needs restating.
_RESTATED_MEASURES = (
    "order_count",
    "order_amount",
    "cancelled_order_amount",
    "shipped_order_amount",
    "payment_amount",
)
# Metadata key marking a daily table that started after the initial batch and needs a backfill.
_MISSING_DAYS_BEFORE_KEY = "lacks_days_before"


class SourceMart(Mart):
    """The warehouse's summary tables, loaded from the source without other warehouse tables."""

    def __init__(self, source: SourceWindow, root: str, entity: SummaryEntity):
        super().__init__(source.spark, root, entity)
        self._source = source
        self._ids = SurrogateKeyRegistry(source.spark, root, entity.dimension)
        (self._key,) = entity.dimension.source.key

    @cached_property
    def ids(self) -> DataFrame:
        """The natural-to-surrogate key mapping, after assigning ids to any new source keys."""
        self._ids.reserve(self._source)
        return self._ids.read()

    def count_days(
        self, since: date | None = None, before: date | None = None
    ) -> DataFrame:
        """Compute daily rows by surrogate key from `since` onward.

        If `before` is set, only source versions timestamped before that date are used.
        """
        source = self._source.before(before) if before else self._source
        return self.by_id(self.subject.days(SourceSales(source, since=since)))

    def take_days(self, batch: Batch) -> None:
        if not self.daily.exists:
            self.daily.notes[_MISSING_DAYS_BEFORE_KEY] = str(batch.day)
        if not self.daily.holds(batch.number):
            self.load_days(self.count_days(since=batch.day), batch)

    def take_history(self, batch: Batch) -> None:
        """Backfill the initial batch's daily rows, even if later batches were loaded first."""
        if not self.daily.exists:
            self.load_days(self.count_days(EPOCH, batch.day), Batch.initial())
        elif first_batch_date := self.daily.notes.pop(_MISSING_DAYS_BEFORE_KEY, None):
            backfill_df = self.count_days(EPOCH, date.fromisoformat(first_batch_date))
            self.daily.append_dated(self.stamped(backfill_df, Batch.initial()))

    def take_days_and_months(self, batch: Batch) -> None:
        """Load both tables through `batch`, merging any batches that the monthly table missed."""
        unmerged_batches = self._unmerged_batches(batch)
        self.take_history(batch)
        if not self.monthly.exists:
            self.load_months(Batch.initial())
        self.take_days(batch)
        for pending_batch in (*unmerged_batches, batch):
            if not self.monthly.holds(pending_batch.number):
                self.load_months(pending_batch)

    def rebuild(self, daily_df: DataFrame) -> DataFrame:
        """Overwrite both tables as of the last batch and return the monthly rows by natural key."""
        batch = self.last_batch
        self.daily.notes.pop(_MISSING_DAYS_BEFORE_KEY, None)
        self.load_days(daily_df, batch, recount_since=date.min)
        self.load_months(batch, recount_since=date.min)
        return self.by_natural_key(
            self.monthly.read().drop(*batch.audit_columns(), UPDATED_AT)
        )

    def by_id(self, daily_df: DataFrame) -> DataFrame:
        return daily_df.withColumnRenamed(self.subject.name, self._key).join(
            self.ids, self._key
        )

    def by_natural_key(self, df: DataFrame) -> DataFrame:
        """Replace the surrogate key column with the natural key."""
        columns = [
            self._key if column == self.id_column else column for column in df.columns
        ]
        return df.join(self.ids, self.id_column).selectExpr(*columns)

    def _unmerged_batches(self, before: Batch) -> list[Batch]:
        last_merged_batch_no = self.monthly.batch_no or 0
        if self.last_batch.number <= last_merged_batch_no:
            return []
        batches_df = (
            self.daily.read().select("etl_batch_no", "etl_batch_date").distinct()
        )
        batches_df = batches_df.filter(
            F.col("etl_batch_no").between(last_merged_batch_no + 1, before.number - 1)
        )
        return [Batch(*row) for row in sorted(batches_df.collect())]


def _build_daily_summary(
    spark: SparkSession, source_dir: str, out_dir: str | None, entity: SummaryEntity
) -> DataFrame:
    source, batch = scheduled(spark, source_dir)
    mart = SourceMart(source, resolve_output_dir(spark, out_dir), entity)
    mart.take_days(batch)
    appended_df = mart.daily.read_since(batch.day).filter(
        f"etl_batch_no = {batch.number}"
    )
    return mart.by_natural_key(
        appended_df.selectExpr(DAY_COLUMN, mart.id_column, *entity.measure_names)
    )


def _build_monthly_summary(
    spark: SparkSession, source_dir: str, out_dir: str | None, entity: SummaryEntity
) -> DataFrame:
    source, batch = scheduled(spark, source_dir)
    mart = SourceMart(source, resolve_output_dir(spark, out_dir), entity)
    mart.take_days_and_months(batch)
    monthly_df = mart.monthly.read().withColumn("updated", F.isnotnull(UPDATED_AT))
    return mart.by_natural_key(monthly_df.drop("etl_batch_date", UPDATED_AT))


def daily_customer_summary(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each customer's orders, cancellations, shipments, payments and sign-up per day.

    Covers dates from the batch date onward. Returns the rows appended by the batch.
    """
    return _build_daily_summary(spark, source_dir, out_dir, CUSTOMER_ENTITY)


def daily_product_summary(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each product's ordered and cancelled amounts per day, from the batch date onward."""
    return _build_daily_summary(spark, source_dir, out_dir, PRODUCT_ENTITY)


def monthly_customer_summary(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the scheduled batch into the monthly customer summary, backfilling a new mart first."""
    return _build_monthly_summary(spark, source_dir, out_dir, CUSTOMER_ENTITY)


def monthly_product_summary(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the scheduled batch into the monthly product summary, backfilling a new mart first."""
    return _build_monthly_summary(spark, source_dir, out_dir, PRODUCT_ENTITY)


def monthly_customer_rebuild(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild both customer summaries from the full history, counting each day exactly once.

    The result also includes monthly `distinct_products`, which is not additive across days.
    """
    source = SourceDirectory(spark, source_dir)
    sales = SourceSales(source)
    mart = SourceMart(source, resolve_output_dir(spark, out_dir), CUSTOMER_ENTITY)
    totals = materialize(aggregate_order_totals(sales.lines()))
    monthly_df = mart.rebuild(mart.by_id(customer_days(sales, totals)))
    products = totals.withColumn("product", F.explode("new_products"))
    distinct_product_counts = products.groupBy(
        month_start("ordered_on").alias(MONTH_COLUMN),
        F.col("customer").alias("customernumber"),
    ).agg(F.count_distinct("product").alias("distinct_products"))
    return monthly_df.join(
        distinct_product_counts, [MONTH_COLUMN, "customernumber"], "left"
    ).fillna(0, "distinct_products")


def monthly_product_rebuild(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild both product summaries from the full history, correcting any drift.

    Uses the warehouse's order details when available, because the source may reference products
    that the warehouse never loaded.
    """
    root = resolve_output_dir(spark, out_dir)
    mart = SourceMart(SourceDirectory(spark, source_dir), root, PRODUCT_ENTITY)
    warehouse = Warehouse(spark, root)
    if not warehouse.table("orderdetails").exists:
        return mart.rebuild(mart.count_days())
    daily_df = product_days(WarehouseSales(warehouse.table))
    return mart.rebuild(daily_df.withColumnRenamed(PRODUCT_ENTITY.name, mart.id_column))


def compute_restatement(
    existing_df: DataFrame,
    recomputed_df: DataFrame,
    key_columns: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return the keys where `existing_df` and `recomputed_df` differ, with their `change_kind`.

    The `old` struct holds the existing `measures`, summed if several batches wrote the key. The
    `new` struct holds the full recomputed row.
    """
    column_types = dict(existing_df.dtypes)
    sum_exprs = ", ".join(
        f"cast(sum({c}) AS {column_types[c]}) AS {c}" for c in measures
    )
    old_df = existing_df.groupBy(*key_columns).agg(
        F.expr(f"struct({sum_exprs}) AS old")
    )
    new_df = recomputed_df.selectExpr(*key_columns, "struct(*) AS new")
    measures_match = " AND ".join(f"old.{c} <=> new.{c}" for c in measures)
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(~F.expr(measures_match), "changed")
    )
    changes = old_df.join(new_df, list(key_columns), "full").withColumn(
        "change_kind", change_kind
    )
    return changes.filter("change_kind IS NOT NULL")


def daily_summary_restatement(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate daily customer rows before the batch date to reflect late-arriving source data.

    If the daily table does not exist, it is first built from the source as of just before the batch
    date. The corrections are saved to the `restatement` table and returned.
    """
    source, batch = scheduled(spark, source_dir)
    root = resolve_output_dir(spark, out_dir)
    mart = SourceMart(source, root, CUSTOMER_ENTITY)
    is_before_batch = ~mart.daily.is_since(batch.day)
    join_keys = [DAY_COLUMN, mart.id_column]
    if not mart.daily.exists:
        mart.load_days(
            mart.count_days(before=batch.day).filter(is_before_batch), Batch.initial()
        )
    mart.take_history(batch)
    recomputed_df = mart.stamped(mart.count_days().filter(is_before_batch), batch)
    changes = compute_restatement(
        mart.daily.read().filter(is_before_batch),
        recomputed_df,
        join_keys,
        _RESTATED_MEASURES,
    )
    changes = save(changes, f"{root}/restatement")
    if earliest_date := changes.agg(F.min(DAY_COLUMN)).first()[0]:
        unchanged_df = mart.daily.read_since(earliest_date).join(
            changes, join_keys, "left_anti"
        )
        corrected_df = changes.filter("new IS NOT NULL").select("new.*")
        mart.daily.replace_since(earliest_date, unchanged_df.unionByName(corrected_df))
    report = changes.selectExpr(
        *join_keys,
        "change_kind",
        *(f"new.{measure}" for measure in _RESTATED_MEASURES),
        "old.order_amount AS old_order_amount",
        "old.payment_amount AS old_payment_amount",
    )
    return mart.by_natural_key(report)


def monthly_product_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find monthly product totals where additive merging has drifted from a full recomputation.

    Merging counts future-dated activity repeatedly and misses backdated activity. Both totals are
    computed in a single aggregation over the initial batch's daily rows and the current ones.
    """
    source, batch = scheduled(spark, source_dir)
    initial_df = product_days(SourceSales(source.before(batch.day), since=EPOCH))
    current_df = product_days(SourceSales(source))
    daily_df = initial_df.selectExpr("*", "true AS is_first").union(
        current_df.selectExpr("*", "false")
    )

    def sum_merged(measure: str) -> Column:
        initial_total, increment = (
            f"if(any({condition}), sum({to_cents(measure)}) FILTER (WHERE {condition}), 0)"
            for condition in ("is_first", f"{DAY_COLUMN} >= {date_sql(batch.day)}")
        )
        return F.expr(from_cents(f"coalesce({initial_total} + {increment}, 0)"))

    def sum_recomputed(measure: str) -> Column:
        return total(f"if(is_first, 0, {to_cents(measure)})")

    monthly_df = daily_df.groupBy(
        month_start(DAY_COLUMN).alias(MONTH_COLUMN),
        F.col("product").alias("productcode"),
    ).agg(
        sum_merged("product_cost_amount").alias("merged_amount"),
        sum_recomputed("product_cost_amount").alias("recounted_amount"),
        sum_merged("cancelled_cost_amount").alias("merged_cancelled"),
        sum_recomputed("cancelled_cost_amount").alias("recounted_cancelled"),
    )
    return monthly_df.filter(
        "merged_amount <> recounted_amount OR merged_cancelled <> recounted_cancelled"
    ).withColumn("drift", F.expr("merged_amount - recounted_amount").cast(AMOUNT_TYPE))
