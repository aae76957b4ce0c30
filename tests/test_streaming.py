"""Tests for streaming jobs with out-of-order micro-batches and crash recovery."""

import os

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.plans.control import BatchLog
from tallyhouse.plans.model import TARGETS
from tallyhouse.plans.sales import WarehouseSales
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.streaming.feed import FileStreamReader
from tallyhouse.streaming.warehouse import stream_warehouse_load
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.dirty import generate_dirty_tables
from tests.support.faults import crash_at
from tests.support.tables import (
    timestamp_at,
    day,
    append_source_files,
    to_money,
    version,
)

SINGLE_FILE_READER = FileStreamReader(slice_files=1)


@pytest.mark.parametrize(
    ("name", "written_last"),
    [
        ("stream_landing_to_stage", "quarantine"),
        ("stream_orders_upsert", "orders"),
        ("stream_product_price_history", "history"),
        ("stream_daily_payments", "totals"),
        ("stream_order_details_join", "pairs"),
        ("stream_monthly_product_sales", "totals"),
    ],
)
def test_results_are_unaffected_by_micro_batching_and_crashes(
    spark, tmp_path, root, name, written_last
):
    tables = generate_dirty_tables(seed=2)
    job = JOBS[name]
    batches = [{table: rows[n::3] for table, rows in tables.items()} for n in range(3)]
    if name == "stream_monthly_product_sales":
        batches = [batch | {"orders": tables["orders"]} for batch in batches]
    source_dir = append_source_files(tmp_path, **batches[0])
    assert_matches_sql(
        job(spark, source_dir, root, SINGLE_FILE_READER), name, source_dir
    )
    for batch in (batches[1], {}, batches[2]):
        append_source_files(tmp_path, **batch)
    with crash_at(written_last):
        job(spark, source_dir, root, SINGLE_FILE_READER)
    assert (
        assert_matches_sql(
            job(spark, source_dir, root, SINGLE_FILE_READER), name, source_dir
        )
        > 0
    )


def test_ingests_new_file_with_old_modification_time(spark, tmp_path, root):
    job = JOBS["stream_orders_upsert"]
    job(spark, append_source_files(tmp_path, orders=[version(0, ordernumber=1)]), root)
    source_dir = append_source_files(tmp_path, orders=[version(0, ordernumber=2)])
    os.utime(max(tmp_path.glob("src_orders.parquet/*")), (1000, 1000))
    assert to_multiset(job(spark, source_dir, root), "ordernumber") == to_multiset(
        [(1,), (2,)]
    )


def test_late_arriving_prices_split_and_merge_history_intervals(spark, tmp_path, root):
    def load_price_history(*prices):
        products = [
            version(offset, productcode="P", msrp=to_money(price))
            for offset, price in prices
        ]
        source_dir = append_source_files(tmp_path, products=products)
        history_df = JOBS["stream_product_price_history"](spark, source_dir, root)
        return to_multiset(
            history_df, "effective_from_date", "effective_to_date", "msrp"
        )

    assert load_price_history((0, 5), (4, 5)) == to_multiset([(day(0), None, 5)])
    assert load_price_history((2, 7)) == to_multiset(
        [(day(0), day(1), 5), (day(2), day(3), 7), (day(4), None, 5)]
    )
    assert load_price_history((2.5, 5)) == to_multiset([(day(0), None, 5)])


def test_streaming_load_waits_for_parent_rows_and_aggregates_each_day_once(
    spark, tmp_path, root
):
    def make_order(offset, **columns):
        return version(
            offset, ordernumber=1, customernumber=1, orderdate=day(0), **columns
        )

    def make_order_detail(offset, quantity):
        line_item = {"ordernumber": 1, "productcode": "P", "priceeach": to_money(2)}
        return version(offset, quantityordered=quantity, **line_item)

    append_source_files(
        tmp_path,
        batch_control_log=[(40, day(-1), "C", timestamp_at(), timestamp_at())],
        orders=[make_order(1, status="Cancelled", cancelleddate=day(-60))],
        orderdetails=[make_order_detail(1, 3)],
        payments=[version(1, customernumber=1, paymentdate=day(9), amount=to_money(4))],
    )
    source_dir = append_source_files(
        tmp_path,
        customers=[version(2, customernumber=1, city="Bergen")],
        productlines=[version(0, productline="L")],
        products=[version(0, productcode="P", productline="L")],
    )
    stream_warehouse_load(spark, source_dir, root, SINGLE_FILE_READER)
    warehouse_dir = f"{root}/streams/warehouse"
    amount_columns = ("order_amount", "cancelled_order_amount")
    daily_df = Warehouse(spark, warehouse_dir).read("daily_customer_summary")
    expected = [(day(-60), 0, 6), (day(0), 6, 0), (day(9), 0, 0)]
    assert to_multiset(daily_df, "summary_date", *amount_columns) == to_multiset(
        expected
    )

    stale_customer = version(1, customernumber=1, city="Oslo")
    append_source_files(
        tmp_path,
        customers=[stale_customer],
        orders=[make_order(3)],
        orderdetails=[make_order_detail(3, 5)],
    )
    with crash_at("daily_customer_summary"):
        stream_warehouse_load(spark, source_dir, root, SINGLE_FILE_READER)
    counts_df = stream_warehouse_load(spark, source_dir, root, SINGLE_FILE_READER)
    assert ("payments", 1, 0) in to_multiset(counts_df)
    warehouse = Warehouse(spark, warehouse_dir)
    assert to_multiset(warehouse.read("customers"), "city") == to_multiset(
        [("Bergen",)]
    )
    monthly_df = warehouse.read("monthly_customer_summary")
    assert to_multiset(monthly_df, *amount_columns, "payment_amount") == to_multiset(
        [(10, 0, 4)]
    )
    log = to_multiset(
        BatchLog(spark, warehouse_dir).read(),
        "etl_batch_no",
        "etl_batch_date",
        "etl_batch_status",
    )
    assert log == to_multiset((40 + n, day(n or -1), "C") for n in (0, 1, 2, 3, 3))


def test_tie_breaking_and_late_employee_lookup_ignore_arrival_order(
    spark, tmp_path, root
):
    def make_customer(customer_number, city):
        return version(
            2, customernumber=customer_number, city=city, salesrepemployeenumber=5
        )

    append_source_files(
        tmp_path,
        customers=[make_customer(1, "Z"), make_customer(2, "A"), make_customer(3, "M")],
    )
    source_dir = append_source_files(
        tmp_path,
        customers=[make_customer(1, "A"), make_customer(2, "Z")],
        offices=[version(0, officecode="1")],
        employees=[version(1, employeenumber=5, officecode="1")],
    )
    stream_warehouse_load(spark, source_dir, root, SINGLE_FILE_READER)
    warehouse = Warehouse(spark, f"{root}/streams/warehouse")
    employee_id = warehouse.read("employees").first().dw_employee_id
    expected = [(city, employee_id) for city in "ZZM"]
    assert to_multiset(
        warehouse.read("customers"), "city", "dw_sales_employee_id"
    ) == to_multiset(expected)


def test_three_micro_batches_match_single_batch_tables_and_summaries(spark, tmp_path):
    tables = generate_dirty_tables(seed=1)
    # Use constant prices so the totals don't depend on when each day is aggregated.
    tables["products"] = [
        row | {"buyprice": to_money(1), "msrp": to_money(2)}
        for row in tables["products"]
    ]

    def load_warehouse(num_batches):
        for n in range(num_batches):
            source_dir = append_source_files(
                tmp_path / str(num_batches),
                **{t: rows[n::num_batches] for t, rows in tables.items()},
            )
        counts = to_multiset(
            stream_warehouse_load(
                spark, source_dir, f"{source_dir}/root", SINGLE_FILE_READER
            ),
            "row_count",
        )
        assert counts.total() == 14 and (0,) not in counts
        return Warehouse(spark, f"{source_dir}/root/streams/warehouse")

    single_batch, multi_batch = run_concurrently(spark, load_warehouse, [1, 3])
    for target in TARGETS:
        columns = [*map(target.stored_name, target.source.columns)]
        columns += [f"{fk.id_column} IS NULL" for fk in target.links]
        assert to_multiset(multi_batch.read(target.name), *columns) == to_multiset(
            single_batch.read(target.name), *columns
        )
    for mart, expected_mart in zip(multi_batch.marts, single_batch.marts):
        daily_df = mart.subject.days(WarehouseSales(multi_batch.table))
        daily_df = daily_df.withColumnRenamed(mart.subject.name, mart.id_column)
        assert to_multiset(mart.daily.read(), *daily_df.columns) == to_multiset(
            daily_df
        )
        columns = ["start_of_the_month_date", *mart.subject.measure_names]
        assert to_multiset(mart.monthly.read(), *columns) == to_multiset(
            expected_mart.monthly.read(), *columns
        )
