"""End-to-end batch tests: crash recovery, optional rules and the CLI."""

import shutil

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.model import ALL_TABLES
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.table import Table
from tests.support.compare import assert_matches_sql, to_multiset, normalize_stored_rows
from tests.support.tables import day, to_money, version, write_source


def snapshot_warehouse(spark, root):
    warehouse = Warehouse(spark, root)
    return {name: normalize_stored_rows(warehouse.read(name)) for name in ALL_TABLES}


def test_optional_rules_count_each_day_once_and_record_nulls(spark, tmp_path, root):
    customers = [
        version(-5, customernumber=1, creditlimit=to_money(9)),
        version(0, customernumber=1),
    ]
    post_dated = version(-5, customernumber=1, paymentdate=day(2), amount=to_money(1))
    back_dated = version(0, customernumber=1, paymentdate=day(-20), amount=to_money(10))
    source = write_source(
        tmp_path, customers=customers, payments=[post_dated, back_dated]
    )
    rule_args = ["--recount-days", "30", "--null-is-value", "--empty-text", "blank"]
    main(["run", "--root", root, "--source", source, *rule_args])
    warehouse = Warehouse(spark, root)
    for summary in ("daily_customer_summary", "monthly_customer_summary"):
        assert to_multiset(warehouse.read(summary), "payment_amount") == to_multiset(
            [(1,), (10,)]
        )
    assert to_multiset(
        warehouse.read("customer_history"), "creditlimit"
    ) == to_multiset([(9,), (None,)])
    assert to_multiset(warehouse.read("customers"), "city") == to_multiset([("",)])


def test_job_command_saves_full_result(spark, dirty_dir, root):
    main(["job", "duplicate_payments", "--source", dirty_dir, "--save", root])
    assert_matches_sql(spark.read.parquet(root), "duplicate_payments", dirty_dir)


@pytest.mark.parametrize("arguments", [["run"], ["load"], ["load", "--batch-no", "1"]])
def test_cli_rejects_missing_required_options(spark, root, arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--root", root])
