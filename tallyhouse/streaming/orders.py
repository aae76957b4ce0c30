"""Streaming jobs for orders and order details, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.upsert import distinct_new_rows
from tallyhouse.operators.versions import get_latest_with_aggregates
from tallyhouse.session import resolve_output_dir, run_concurrently
from tallyhouse.sources.layout import BlockedTable
from tallyhouse.sources.schemas import (
    ORDERDETAILS,
    ORDERS,
    UPDATE_TIMESTAMP,
    SourceTable,
)
from tallyhouse.sources.source import SourceDirectory
from tallyhouse.sources.table import Table
from tallyhouse.streaming.feed import (
    CATCH_UP_READER,
    FileStreamReader,
    unpack_table_rows,
)

_JOIN_WINDOW_HOURS = 7 * 24


def stream_orders_upsert(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    feed: FileStreamReader = CATCH_UP_READER,
) -> DataFrame:
    """Upsert the latest version of each order, tracking its earliest update timestamp.

    A late-arriving older version never overwrites a newer one.
    """
    root = f"{resolve_output_dir(spark, out_dir)}/streams/orders"
    table = BlockedTable(spark, f"{root}/orders")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            return
        blocks = table.blocks_of(batch_df)
        candidates = batch_df.withColumn("first_update", F.col(UPDATE_TIMESTAMP))
        if table.exists:
            candidates = candidates.unionByName(table.read(blocks))
        columns = ORDERS.columns[1:]
        orders = get_latest_with_aggregates(
            candidates, ORDERS.key, columns, first_update=F.min("first_update")
        )
        table.replace_blocks(blocks, orders, batch_id)

    feed.run(
        feed.versions(SourceDirectory(spark, source_dir), ORDERS), process_batch, root
    )
    return table.read()


def stream_order_details_join(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    feed: FileStreamReader = CATCH_UP_READER,
) -> DataFrame:
    """Join each order detail insert to the inserts of its order made within a week of it.

    An insert is a version whose update timestamp equals its create timestamp. Both sides are stored
    as state, so either can arrive first: a match is appended by the micro-batch that completes it.
    """
    root = f"{resolve_output_dir(spark, out_dir)}/streams/order_lines"
    orders_state = BlockedTable(spark, f"{root}/orders")
    state_tables = {
        ORDERS: orders_state,
        ORDERDETAILS: BlockedTable(spark, f"{root}/orderdetails", like=orders_state),
    }
    output_table = Table(spark, f"{root}/pairs")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output_table.holds(batch_id):
            return
        blocks = orders_state.blocks_of(
            batch_df, "coalesce(orders.ordernumber, orderdetails.ordernumber)"
        )

        def update_state(source_table: SourceTable) -> DataFrame:
            state_table = state_tables[source_table]
            if not state_table.holds(batch_id):
                inserts = unpack_table_rows(batch_df, source_table).filter(
                    f"{UPDATE_TIMESTAMP} = create_timestamp"
                )
                new_rows = (
                    distinct_new_rows(inserts, state_table.read(blocks))
                    if state_table.exists
                    else inserts.distinct()
                )
                new_rows = new_rows.selectExpr("*", f"{batch_id}L AS slice_no")
                state_table.append_blocks(blocks, new_rows, batch_id)
            return state_table.read(blocks)

        orders, details = run_concurrently(spark, update_state, state_tables)
        is_new = F.col("slice_no") == batch_id
        joined = _join_within_window(orders, details.filter(is_new))
        if output_table.exists:
            joined = joined.union(
                _join_within_window(orders.filter(is_new), details.filter(~is_new))
            )
        output_table.append(joined, batch_no=batch_id)

    feed.run(
        feed.bundle(SourceDirectory(spark, source_dir), state_tables),
        process_batch,
        root,
    )
    return output_table.read()


def _join_within_window(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Join details to their orders where the timestamps are within the join window.

    The join key includes a two-week time bucket, so rows far apart in time are never compared.
    """
    interval = f"INTERVAL {_JOIN_WINDOW_HOURS} HOURS"

    def to_bucket(timestamp_expr: str) -> str:
        return (
            f"floor(unix_date(date({timestamp_expr})) / {2 * _JOIN_WINDOW_HOURS // 24})"
        )

    first_bucket = to_bucket(f"{UPDATE_TIMESTAMP} - {interval}")
    last_bucket = to_bucket(f"{UPDATE_TIMESTAMP} + {interval}")
    orders = orders.selectExpr(
        "ordernumber",
        "orderdate",
        "customernumber",
        f"{UPDATE_TIMESTAMP} AS order_time",
        f"explode(sequence({first_bucket}, {last_bucket})) AS fortnight",
    )
    details = details.selectExpr(
        "*",
        f"{UPDATE_TIMESTAMP} AS detail_time",
        f"{to_bucket(UPDATE_TIMESTAMP)} AS fortnight",
    )
    return (
        details.join(orders, ["ordernumber", "fortnight"])
        .filter(
            f"detail_time BETWEEN order_time - {interval} AND order_time + {interval}"
        )
        .select(
            "ordernumber",
            "productcode",
            "orderdate",
            "customernumber",
            "quantityordered",
            "priceeach",
            "order_time",
            "detail_time",
        )
    )
