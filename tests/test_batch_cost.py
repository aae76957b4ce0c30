"""Batches and micro-batches read and rewrite only the files they affect."""

from datetime import timedelta
from pyspark.sql import functions as F

from tallyhouse.operators.batch import Batch
from tallyhouse.plans.control import scheduled
from tallyhouse.plans.model import ALL_TABLES
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import layout
from tallyhouse.sources.schemas import SOURCE_TABLES
from tallyhouse.sources.table import Table
from tallyhouse.streaming.products import stream_product_price_history
from tallyhouse.streaming.warehouse import stream_warehouse_load
from tests.support.compare import to_multiset, normalize_stored_rows
from tests.support.tables import day, append_source_files, to_money, version

FACT_TABLES = ("orders", "orderdetails")


def files(table):
    return set(table.read().inputFiles())


def spy_on_file_reads(monkeypatch, table_name):
    """Patch `Table.read` and return a set that collects the files read from the given table."""
    read_files, original_read = set(), Table.read

    def read_spy(table, partitions=None):
        df = original_read(table, partitions)
        if table.path.endswith(f"/{table_name}"):
            read_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", read_spy)
    return read_files


def test_daily_batch_rewrites_few_partitions_and_prunes_earlier_months(
    spark, samples, root, monkeypatch
):
    source, batch = scheduled(spark, str(samples / "sf0.01"))
    daily_changes = source.since(batch.day).before(batch.day + timedelta(days=1))

    def load(warehouse, changes, batch, tables=ALL_TABLES):
        warehouse.load(
            batch, {t.name: changes.versions(t) for t in SOURCE_TABLES}, tables
        )

    warehouse = Warehouse(spark, root)
    load(warehouse, source.before(batch.day), Batch.initial())
    files_before = {name: files(warehouse.table(name)) for name in FACT_TABLES}
    date_columns = {"daily_customer_summary": "summary_date", "payments": "paymentdate"}
    read_files = {
        column: spy_on_file_reads(monkeypatch, name)
        for name, column in date_columns.items()
    }
    load(warehouse, daily_changes, batch)
    for column, paths in read_files.items():
        assert spark.read.parquet(*paths).agg(F.min(column)).first()[
            0
        ] == batch.day.replace(day=1)
    for name in FACT_TABLES:
        assert (
            len(files_before[name] & files(warehouse.table(name)))
            > len(files_before[name]) / 2
        )

    monkeypatch.setattr(layout, "LEAST_NUMBERS_PER_BLOCK", layout.KEYS_PER_BLOCK)
    baseline = Warehouse(spark, f"{root}/wide")
    tables = ALL_TABLES[:8]
    load(baseline, source.before(batch.day), Batch.initial(), tables)
    load(baseline, daily_changes, batch, tables)
    assert len(baseline.table("orders").partitions) == 1
    assert all(
        normalize_stored_rows(baseline.read(name))
        == normalize_stored_rows(warehouse.read(name))
        for name in FACT_TABLES
    )


def test_late_price_update_reads_only_its_ledger_bucket(
    spark, tmp_path, root, monkeypatch
):
    for day_offset in range(3):
        products = [
            version(day_offset, productcode=f"P{n}", msrp=to_money(day_offset))
            for n in range(300)
        ]
        stream_product_price_history(
            spark, append_source_files(tmp_path, products=products), root
        )
    read_files = spy_on_file_reads(monkeypatch, "ledger")
    source = append_source_files(
        tmp_path, products=[version(-1, productcode="P7", msrp=to_money(9))]
    )
    assert stream_product_price_history(spark, source, root).count() == 901
    assert 0 < spark.read.parquet(*read_files).count() < 150


def test_small_micro_batch_recomputes_only_affected_days_and_keys(
    spark, tmp_path, root
):
    def make_payment(customer_number, day_offset):
        return version(
            1,
            customernumber=customer_number,
            paymentdate=day(day_offset),
            amount=to_money(1),
        )

    customers = [version(0, customernumber=number) for number in (1, 2)]
    payments = [
        make_payment(number, day_offset)
        for number in (1, 2, 99)
        for day_offset in (-700, -699, -300, 0)
    ]
    stream_warehouse_load(
        spark,
        append_source_files(tmp_path, customers=customers, payments=payments),
        root,
    )
    names = (
        "warehouse/daily_customer_summary",
        "warehouse/monthly_customer_summary",
        "parked/payments",
    )
    paths = [f"{root}/streams/warehouse/{name}" for name in names]
    files_before = [files(Table(spark, path)) for path in paths]
    stream_warehouse_load(
        spark, append_source_files(tmp_path, payments=[make_payment(1, -700)]), root
    )
    daily, monthly, pending = (Table(spark, path) for path in paths)
    assert [
        len(old_files - files(table))
        for old_files, table in zip(files_before, (daily, monthly, pending))
    ] == [1, 1, 0]
    assert to_multiset(daily.read(), "etl_batch_no", "payment_amount") == to_multiset(
        [(1, 1)] * 7 + [(2, 2)]
    )
    assert to_multiset(
        monthly.read().filter("etl_batch_no = 2"), "payment_amount"
    ) == to_multiset([(3,)])
    assert pending.read().count() == 4
