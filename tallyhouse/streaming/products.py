"""Streaming product price history and monthly sales, corrected for late-arriving versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import from_cents, to_cents, total
from tallyhouse.operators.history import build_daily_history
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.versions import get_latest, get_latest_per_day
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.layout import BlockedTable, DatePartitionedTable
from tallyhouse.sources.schemas import ORDERDETAILS, ORDERS, PRODUCTS, UPDATE_TIMESTAMP
from tallyhouse.sources.source import SourceDirectory
from tallyhouse.streaming.feed import CATCH_UP_READER, FileStreamReader
from tallyhouse.streaming.totals import merge_into_totals

# The date a history row is superseded. Versions dated after it cannot affect the row.
_SUPERSEDED_ON = f"coalesce(date_add(effective_to_date, 1), DATE '{date.max}')"
# Blocking on this hash assigns products to buckets.
_PRODUCT_HASH = "shiftrightunsigned(xxhash64(productcode), 24)"


def stream_product_price_history(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    feed: FileStreamReader = CATCH_UP_READER,
) -> DataFrame:
    """Maintain the effective-dated history of list prices, treating null as a regular value.

    A late-arriving version can split, shift or remove history rows, or turn a previously unchanged
    price into a change. A ledger therefore stores each product's daily versions, and each
    micro-batch rebuilds the history of the products it contains. The ledger is bucketed by
    product, so only the affected buckets are read.
    """
    root = f"{resolve_output_dir(spark, out_dir)}/streams/price_history"
    ledger = BlockedTable(spark, f"{root}/ledger", _PRODUCT_HASH)
    history = DatePartitionedTable(spark, f"{root}/history", _SUPERSEDED_ON)

    def process_micro_batch(versions: DataFrame, micro_batch_id: int) -> None:
        if history.holds(micro_batch_id):
            return
        buckets = ledger.blocks_of(versions, _PRODUCT_HASH)
        if not ledger.holds(micro_batch_id):
            daily_versions = get_latest_per_day(versions, PRODUCTS.key).withColumn(
                "slice_no", F.lit(micro_batch_id)
            )
            ledger.append_blocks(buckets, daily_versions, micro_batch_id)
        stored_versions = ledger.read(buckets)
        new_versions = stored_versions.filter(F.col("slice_no") == micro_batch_id)
        if not history.exists:
            history.append_dated(_build_price_history(new_versions), micro_batch_id)
        elif earliest_date := new_versions.agg(F.min("day")).first()[0]:
            affected_products = new_versions.select("productcode").distinct()
            daily_versions = get_latest_per_day(
                lookup(stored_versions, affected_products, "productcode"), PRODUCTS.key
            )
            rebuilt = _build_price_history(daily_versions).filter(
                history.is_since(earliest_date)
            )
            unaffected = history.read_since(earliest_date).join(
                affected_products, "productcode", "left_anti"
            )
            history.replace_since(
                earliest_date, rebuilt.unionByName(unaffected), micro_batch_id
            )

    feed.run(
        feed.versions(SourceDirectory(spark, source_dir), PRODUCTS),
        process_micro_batch,
        root,
    )
    return history.read()


def _build_price_history(daily_versions: DataFrame) -> DataFrame:
    return build_daily_history(
        daily_versions, "productcode", "msrp", null_is_value=True
    )


def stream_monthly_product_sales(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    feed: FileStreamReader = CATCH_UP_READER,
) -> DataFrame:
    """Maintain monthly totals per product from streaming order details joined to static orders.

    A ledger stores each detail's latest version and the version it replaced. Each micro-batch
    updates the totals by adding the new values and retracting the replaced ones.
    """
    source = SourceDirectory(spark, source_dir)
    root = f"{resolve_output_dir(spark, out_dir)}/streams/product_sales"
    order_months = BlockedTable(spark, f"{root}/months")
    ledger = BlockedTable(spark, f"{root}/ledger", like=order_months)
    totals = DatePartitionedTable(spark, f"{root}/totals", "order_month")
    if not order_months.exists:
        orders = source.current(ORDERS, "orderdate").filter("orderdate IS NOT NULL")
        orders = orders.select(
            "ordernumber", month_start("orderdate").alias("order_month")
        )
        order_months.replace_blocks(
            order_months.blocks_of(source.versions(ORDERS)), orders
        )
    agg_exprs = [
        F.sum("line_count").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        total(to_cents("order_amount")).alias("order_amount"),
    ]

    def process_micro_batch(versions: DataFrame, micro_batch_id: int) -> None:
        blocks = ledger.blocks_of(versions)
        if not ledger.holds(micro_batch_id):
            stored = ledger.read(blocks) if ledger.exists else None
            ledger.replace_blocks(
                blocks,
                _merge_into_ledger(stored, versions, micro_batch_id),
                micro_batch_id,
            )
        if not totals.holds(micro_batch_id):
            changed_details = ledger.read(blocks).filter(
                F.col("slice_no") == micro_batch_id
            )
            deltas = lookup(
                changed_details, order_months.read(blocks), "ordernumber"
            ).selectExpr(
                "order_month",
                "productcode",
                "bigint(replaced IS NULL) AS line_count",
                "coalesce(version.quantityordered, 0L) - coalesce(replaced.quantityordered, 0L)"
                " AS quantity",
                from_cents(
                    f"{_build_line_cents_expr('version')} - {_build_line_cents_expr('replaced')}"
                )
                + " AS order_amount",
            )
            merge_into_totals(
                totals,
                deltas,
                ["order_month", "productcode"],
                agg_exprs,
                micro_batch_id,
            )

    feed.run(feed.versions(source, ORDERDETAILS), process_micro_batch, root)
    return totals.read()


def _build_line_cents_expr(version_column: str) -> str:
    return f"zeroifnull({version_column}.quantityordered * {to_cents(f'{version_column}.priceeach')})"


def _merge_into_ledger(
    stored: DataFrame | None, versions: DataFrame, micro_batch_id: int
) -> DataFrame:
    """Return the ledger with a micro-batch upserted. Version structs compare by timestamp first."""
    key = list(ORDERDETAILS.key)
    fields = [UPDATE_TIMESTAMP, "quantityordered", "priceeach"]
    incoming = get_latest(versions, key, fields).select(
        *key, F.struct(*fields).alias("offer")
    )
    if stored is None:
        placeholder_columns = [
            "offer AS version",
            "offer AS replaced",
            "0L AS slice_no",
        ]
        stored = incoming.limit(0).selectExpr(*key, *placeholder_columns)
    is_newer = "version IS NULL OR offer > version"
    return stored.join(incoming, key, "full").selectExpr(
        *key,
        f"if({is_newer}, offer, version) AS version",
        f"if({is_newer}, version, replaced) AS replaced",
        f"if({is_newer}, {micro_batch_id}, slice_no) AS slice_no",
    )
