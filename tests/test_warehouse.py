"""Tests for individual warehouse load rules and surrogate key integrity."""

from datetime import timedelta

import pytest

from tallyhouse.operators.batch import Batch
from tallyhouse.plans import backfill, loads, model
from tallyhouse.plans.control import plan_initial_loads, scheduled
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.schemas import CUSTOMERS, ORDERS
from tallyhouse.sources.source import SourceDirectory
from tallyhouse.sources.table import BatchOrderError
from tests.support.compare import to_multiset
from tests.support.tables import DDL, timestamp_at, day, create_df, to_money, version


@pytest.fixture
def load(spark, root):
    """Load the given source and derived tables as one daily batch and return the warehouse."""

    def load_batch(batch_no, *derived_tables, **tables):
        warehouse = Warehouse(spark, root)
        staged = {
            name: create_df(spark, DDL[name], rows) for name, rows in tables.items()
        }
        warehouse.load(
            Batch(batch_no, day(batch_no), timestamp_at(batch_no + 0.5)),
            staged,
            [*tables, *derived_tables],
        )
        return warehouse

    return load_batch


def test_customer_upsert_applies_nulls_but_preserves_name_and_create_timestamp(load):
    original = version(
        1,
        customernumber=1,
        customername="Old",
        city="Oslo",
        create_timestamp=timestamp_at(1),
    )
    load(1, customers=[original])
    updated = version(
        2, customernumber=1, customername="New", create_timestamp=timestamp_at(2)
    )
    (row,) = load(2, customers=[updated]).read("customers").collect()
    assert (row.customername, row.city, row.src_create_timestamp) == (
        "Old",
        None,
        timestamp_at(1),
    )
    assert (row.src_update_timestamp, row.dw_update_timestamp) == (
        timestamp_at(2),
        timestamp_at(2.5),
    )


def test_order_requires_existing_customer_on_insert_but_not_on_update(load):
    orders = [
        version(1, ordernumber=n, customernumber=n, orderdate=day()) for n in (1, 2)
    ]
    load(1, customers=[version(1, customernumber=1)], orders=orders)
    updated = version(
        2, ordernumber=1, customernumber=9, orderdate=day(9), status="Shipped"
    )
    (row,) = load(2, customers=[], orders=[updated]).read("orders").collect()
    assert (row.src_customernumber, row.orderdate, row.status) == (1, day(), "Shipped")


def test_product_with_unknown_product_line_does_not_fall_back_to_older_version(load):
    products = [
        version(n, productcode="P", productline=line) for n, line in enumerate("Aa")
    ]
    warehouse = load(1, productlines=[version(1, productline="A")], products=products)
    assert warehouse.read("products").isEmpty()


def test_manager_key_is_resolved_on_late_arrival_and_preserved_on_null_update(load):
    def make_employee(offset, employee_number, manager_number):
        return version(
            offset,
            employeenumber=employee_number,
            reportsto=manager_number,
            officecode="1",
        )

    offices = [version(1, officecode="1")]
    load(1, offices=offices, employees=[make_employee(1, 1, 3), make_employee(1, 2, 1)])
    warehouse = load(
        2, offices=[], employees=[make_employee(2, 2, None), make_employee(2, 3, 3)]
    )
    rows = {row.employeenumber: row for row in warehouse.read("employees").collect()}
    number_by_id = {row.dw_employee_id: number for number, row in rows.items()}
    assert {n: number_by_id[r.dw_reporting_employee_id] for n, r in rows.items()} == {
        1: 3,
        2: 1,
        3: 3,
    }
    assert (rows[1].etl_batch_no, rows[1].dw_update_timestamp) == (1, None)


def test_scd2_history_ignores_nulls_and_expires_rows_the_day_before_a_change(load):
    for batch_no, credit_limit in (
        (1, to_money(10)),
        (3, None),
        (5, to_money(10)),
        (7, to_money(20)),
        (9, to_money(5)),
    ):
        customers = [version(batch_no, customernumber=1, creditlimit=credit_limit)]
        history_df = load(batch_no, "customer_history", customers=customers).read(
            "customer_history"
        )
    columns = (
        "creditlimit",
        "effective_from_date",
        "effective_to_date",
        "dw_update_timestamp",
    )
    assert to_multiset(history_df, *columns) == to_multiset(
        [
            (10, day(1), day(6), timestamp_at(7.5)),
            (20, day(7), day(8), timestamp_at(9.5)),
            (5, day(9), None, None),
        ]
    )


def test_rerunning_a_load_is_idempotent(load):
    tables = {
        name: [version(1, customernumber=1)] * 2 for name in ("customers", "payments")
    }
    load(1, **tables)
    warehouse = load(1, **tables)
    assert (
        warehouse.read("customers").count(),
        warehouse.read("payments").count(),
    ) == (1, 2)


def test_rejects_out_of_order_batches(load):
    load(2, offices=[], productlines=[])
    with pytest.raises(BatchOrderError, match="past batch 1"):
        load(1, offices=[], productlines=[])
    load(3, offices=[])
    with pytest.raises(BatchOrderError, match="finish batch 3"):
        load(4, offices=[], productlines=[])


def test_rejects_loading_child_table_before_parent(load):
    load(1, customers=[], payments=[])
    with pytest.raises(BatchOrderError, match="customers"):
        load(2, payments=[])


def test_rejects_employees_after_customers_were_loaded_without_them(
    spark, dirty_dir, root
):
    loads.load_payments(spark, dirty_dir, root)
    with pytest.raises(BatchOrderError, match="customers was loaded without employees"):
        loads.load_customers(spark, dirty_dir, root)


def test_skips_rows_with_null_natural_key(load):
    assert load(1, customers=[version(1, city="Oslo")]).read("customers").isEmpty()


def test_daily_incremental_loads_match_backfill_results(spark, dirty_dir, root):
    source = SourceDirectory(spark, dirty_dir)
    warehouse = Warehouse(spark, root)
    tables = (CUSTOMERS, ORDERS)
    update_date_expr = "date(update_timestamp)"
    batch_dates = sorted(
        {
            batch_date
            for table in tables
            for (batch_date,) in to_multiset(source.versions(table), update_date_expr)
        }
    )
    for batch_no, batch_date in enumerate(batch_dates):
        changes = source.since(batch_date).before(batch_date + timedelta(days=1))
        staged = {table.name: changes.versions(table) for table in tables}
        warehouse.load(
            Batch(batch_no, batch_date), staged, [*staged, "customer_history"]
        )

    column_mapping = {
        "src_ordernumber": "ordernumber",
        "src_customernumber": "customernumber",
    }
    orders_df = backfill.orders_daily_catch_up(spark, dirty_dir).drop(
        "inserted_on", "update_count"
    )
    assert to_multiset(
        warehouse.read("orders").withColumnsRenamed(column_mapping), *orders_df.columns
    ) == to_multiset(orders_df)
    history_df = backfill.customer_history_backfill(spark, dirty_dir)
    customer_keys_df = warehouse.read("customers").select(
        "dw_customer_id", "src_customernumber"
    )
    stored_df = warehouse.read("customer_history").join(
        customer_keys_df, "dw_customer_id"
    )
    assert to_multiset(
        stored_df.withColumnsRenamed(column_mapping), *history_df.columns
    ) == to_multiset(history_df)


@pytest.fixture(scope="module")
def two_loads(spark, dirty_dir, tmp_path_factory):
    """Return snapshots of every dimension and fact table after the first and second loads."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    snapshots = []
    for changes, batch in plan_initial_loads(*scheduled(spark, dirty_dir)):
        staged = {
            target.name: changes.versions(target.source) for target in model.TARGETS
        }
        warehouse.load(batch, staged, list(staged))
        snapshots.append(
            {target: warehouse.read(target.name).collect() for target in model.TARGETS}
        )
    return snapshots


def ids(snapshot, target):
    return {row[target.key[0]]: row[target.id_column] for row in snapshot[target]}


@pytest.mark.parametrize(
    "target", [t for t in model.TARGETS if t.id_column], ids=lambda t: t.name
)
def test_surrogate_keys_are_unique_and_stable(two_loads, target):
    before, after = (ids(snapshot, target) for snapshot in two_loads)
    assert before and before.items() <= after.items()
    assert len(set(after.values()) - {None}) == len(two_loads[1][target])


@pytest.mark.parametrize(
    "target", [t for t in model.TARGETS if t.links], ids=lambda t: t.name
)
def test_foreign_keys_reference_matching_parent_rows(two_loads, target):
    snapshot = two_loads[1]
    for fk in target.links:
        parent_ids = ids(snapshot, fk.parent)
        resolved_rows = [
            row for row in snapshot[target] if row[fk.id_column] is not None
        ]
        assert resolved_rows and (
            resolved_rows == snapshot[target]
            or fk.needed is model.ParentRequirement.NEVER
        )
        for row in resolved_rows:
            assert row[fk.id_column] == parent_ids[row[target.stored_name(fk.column)]]
