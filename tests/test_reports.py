"""Tests for report edge cases that randomly generated data rarely covers."""

from tallyhouse.plans.audits import missed_changes
from tallyhouse.reports.finance import credit_limit_breaches
from tests.support.compare import to_multiset
from tests.support.tables import timestamp_at, day, to_money, version, write_source


def test_balance_starts_at_zero_and_includes_activity_before_first_credit_limit(
    spark, tmp_path
):
    customers = [version(0, customernumber=n, creditlimit=to_money(-1)) for n in (1, 2)]
    null_amount_payments = [
        version(0, customernumber=n, paymentdate=day(1)) for n in (1, 2)
    ]
    early_refund = version(
        0, customernumber=2, paymentdate=day(-1), amount=to_money(-5)
    )
    source = write_source(
        tmp_path, customers=customers, payments=[*null_amount_payments, early_refund]
    )
    expected = [(1, day(1), 0, -1, 1), (2, day(1), 5, -1, 6)]
    assert to_multiset(credit_limit_breaches(spark, source)) == to_multiset(expected)


def test_reports_missed_changes_between_batch_start_and_next_closed_batch_date(
    spark, tmp_path
):
    batch_log = [
        (n, day(n - 5), status, timestamp_at(n - 3.75), None)
        for n, status in enumerate("COC")
    ]
    offices = [
        version(day_offset, officecode="1") for day_offset in (-4.5, -3.75, -3.5, -3)
    ]
    source = write_source(tmp_path, offices=offices, batch_control_log=batch_log)
    assert to_multiset(missed_changes(spark, source)) == to_multiset(
        [("offices", day(-4), 1, timestamp_at(-3.5), timestamp_at(-3.5))]
    )
