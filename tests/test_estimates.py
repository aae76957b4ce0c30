"""Sketch-based estimates stay within their documented error bounds."""

import pytest

from tallyhouse.reports import estimates
from tests.support.compare import to_multiset, fetch_sql_rows
from tests.support.tables import day, to_money, version, write_source


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write enough orders for one product and month to make every sketch approximate."""
    order_numbers = range(40_000)
    orders = [
        version(
            0,
            ordernumber=n,
            customernumber=n // 2 if n % 3 else n % 93,
            orderdate=day(n % 9),
        )
        for n in order_numbers
    ]
    line_fields = {"productcode": "P", "priceeach": to_money(1)}
    details = [
        version(0, ordernumber=n, quantityordered=n * 7919 % 9973, **line_fields)
        for n in order_numbers
    ]
    return write_source(
        tmp_path_factory.mktemp("crowded"), orders=orders, orderdetails=details
    )


@pytest.fixture(params=["dirty_dir", "crowded_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_buyer_counts_are_within_tolerance_and_line_counts_are_exact(spark, source_dir):
    exact = {
        row[:3]: row[3] for row in fetch_sql_rows("exact_product_buyers", source_dir)
    }
    estimated = estimates.approx_monthly_product_buyers(spark, source_dir).collect()
    assert to_multiset(row[:3] for row in estimated) == to_multiset(exact)
    for row in estimated:
        assert row.buyers == pytest.approx(exact[row[:3]], rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    values_by_month = dict(fetch_sql_rows("monthly_order_values", source_dir))
    estimated = estimates.approx_order_value_quantiles(spark, source_dir).collect()
    assert to_multiset(row[:2] for row in estimated) == to_multiset(
        (m, pct) for m in values_by_month for pct in (50, 90, 99)
    )
    for month, percentile, count, value in estimated:
        values, rank, tolerance = (
            values_by_month[month],
            count * percentile / 100,
            count * 0.001 + 1,
        )
        assert count == len(values) and value in values
        assert sum(v < value for v in values) <= rank + tolerance
        assert sum(v <= value for v in values) >= rank - tolerance


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, source_dir):
    exact = {
        row[:3]: row[3:] for row in fetch_sql_rows("lookup_value_counts", source_dir)
    }
    estimated = {
        row[:3]: row for row in estimates.approx_hot_keys(spark, source_dir).collect()
    }
    frequent_keys = {
        key for key, (count, total) in exact.items() if count >= total / 100
    }
    assert frequent_keys and frequent_keys <= set(estimated)
    for key, row in estimated.items():
        count, total = exact[key]
        assert row.total_rows == total and count >= total / 200
        assert abs(row.estimated_rows - count) <= total / 1000
