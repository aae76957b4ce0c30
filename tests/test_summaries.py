"""Tests for the tables written by the summary and backfill jobs."""

from datetime import date

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.plans import summaries
from tallyhouse.plans.backfill import late_dimension_retry
from tallyhouse.plans.marts import CUSTOMER_ENTITY
from tallyhouse.sources.source import SourceDirectory
from tallyhouse.sources.table import Table
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    connect_duckdb,
)
from tests.support.tables import BATCH, day, to_money, version, write_source


def make_payment(update_offset, payment_offset, amount):
    return version(
        update_offset,
        customernumber=1,
        paymentdate=day(payment_offset),
        amount=to_money(amount),
    )


def test_rerunning_a_batch_is_idempotent(spark, dirty_dir, root):
    for _ in range(2):
        monthly_df = summaries.monthly_product_summary(spark, dirty_dir, root)
        assert_matches_sql(monthly_df, "monthly_product_summary", dirty_dir)
    daily_df = summaries.daily_product_summary(spark, dirty_dir, root)
    assert_matches_sql(daily_df, "daily_product_summary", dirty_dir)


@pytest.mark.parametrize("subject", ["customer", "product"])
def test_monthly_job_preserves_history_after_daily_job(spark, dirty_dir, root, subject):
    for name in (
        f"{grain}_{subject}_summary" for grain in ("daily", "monthly", "monthly")
    ):
        assert_matches_sql(JOBS[name](spark, dirty_dir, root), name, dirty_dir)


def test_monthly_job_catches_up_on_multiple_daily_batches(spark, tmp_path, root):
    for batch_no in (1, 2):
        source_dir = write_source(
            tmp_path / str(batch_no),
            customers=[version(-30, customernumber=1)],
            payments=[make_payment(n, n, 10**n) for n in range(batch_no + 1)],
            batch_control=[(batch_no, day(batch_no))],
        )
        summaries.daily_customer_summary(spark, source_dir, root)
    monthly_df = summaries.monthly_customer_summary(spark, source_dir, root)
    assert to_multiset(monthly_df, "payment_amount") == to_multiset([(111,)])


def test_dimension_reuses_surrogate_keys_reserved_by_summary(spark, dirty_dir, root):
    summaries.daily_customer_summary(spark, dirty_dir, root)
    reserved_ids = to_multiset(Table(spark, f"{root}/reserved_ids/customers").read())
    customers_df = JOBS["load_customers"](spark, dirty_dir, root)
    assert (
        to_multiset(customers_df, "src_customernumber", "dw_customer_id")
        == reserved_ids
    )


def test_rebuild_corrects_double_counting_and_missing_days(spark, tmp_path, root):
    post_dated = make_payment(-5, 2, 1)
    back_dated = make_payment(0, -20, 10)
    customers = [version(-30, customernumber=1)]
    source_dir = write_source(
        tmp_path, customers=customers, payments=[post_dated, back_dated]
    )
    columns = "start_of_the_month_date", "payment_amount"
    merged_df = summaries.monthly_customer_summary(spark, source_dir, root)
    # The post-dated payment is in the initial monthly total and both batches' daily rows.
    assert to_multiset(merged_df, *columns) == to_multiset([(date(2024, 3, 1), 3)])
    summaries.monthly_customer_rebuild(spark, source_dir, root)
    mart = summaries.SourceMart(
        SourceDirectory(spark, source_dir), root, CUSTOMER_ENTITY
    )
    expected = [(date(2024, 3, 1), 1), (date(2024, 2, 1), 10)]
    assert to_multiset(mart.monthly.read(), *columns) == to_multiset(expected)
    assert to_multiset(mart.daily.read(), "summary_date") == to_multiset(
        [(day(2),), (day(-20),)]
    )


def test_monthly_totals_accumulate_across_batches(spark, tmp_path, root):
    customers = [version(-30, customernumber=1)]
    offsets = [0, 10, 20, 21]
    for batch_no, offset in enumerate(offsets, 1):
        source_dir = write_source(
            tmp_path / str(batch_no),
            customers=customers,
            payments=[make_payment(n, n, 1) for n in (-20, *offsets[:batch_no])],
            batch_control=[(batch_no, day(offset))],
        )
        monthly_df = summaries.monthly_customer_summary(spark, source_dir, root)
    columns = (
        "month(start_of_the_month_date)",
        "payment_apd",
        "payment_apm",
        "etl_batch_no",
    )
    assert to_multiset(monthly_df, *columns) == to_multiset(
        [(2, 1, 1, 0), (3, 2, 1, 2), (4, 2, 1, 4)]
    )


def test_restatement_rewrites_only_changed_daily_rows(spark, dirty_dir, root):
    changes_df = summaries.daily_summary_restatement(spark, dirty_dir, root)
    mart = summaries.SourceMart(
        SourceDirectory(spark, dirty_dir), root, CUSTOMER_ENTITY
    )
    stored_df = mart.by_natural_key(mart.daily.read())
    key_columns = ["summary_date", "customernumber"]
    rewritten_keys = to_multiset(
        stored_df.filter(f"etl_batch_no = {BATCH.number}"), *key_columns
    )
    assert rewritten_keys == to_multiset(
        changes_df.filter("change_kind <> 'removed'"), *key_columns
    )
    columns = [
        *key_columns,
        "order_count",
        "order_amount",
        "shipped_order_amount",
        "payment_amount",
    ]
    expected = connect_duckdb(dirty_dir, "customer_days").execute(
        f"SELECT {', '.join(columns)} FROM customer_days"
        " WHERE vantage = 'now' AND summary_date < ?",
        [BATCH.day],
    )
    assert_rows_equal(
        to_multiset(stored_df, *columns), to_multiset(expected.fetchall())
    )
    assert summaries.daily_summary_restatement(spark, dirty_dir, root).isEmpty()


def test_every_source_order_detail_is_loaded_or_pending_retry(spark, dirty_dir, root):
    retries_df = late_dimension_retry(spark, dirty_dir, root)
    table = Table(spark, f"{root}/backfill/orderdetails")
    key_columns = ["ordernumber", "productcode"]
    source_keys = connect_duckdb(dirty_dir, "current_orderdetails").execute(
        "SELECT ordernumber, productcode FROM current_orderdetails"
    )
    assert to_multiset(table.read(), *key_columns) == to_multiset(
        source_keys.fetchall()
    )
    assert to_multiset(table.read(["parked"]), *key_columns) == to_multiset(
        retries_df.filter("loaded_on IS NULL"), *key_columns
    )
