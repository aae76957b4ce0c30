"""Tests for shuffle counts, storage compression and skew handling on large tables."""

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import lookup as lookups
from tallyhouse.plans import audits, backfill, integrity, loads, sales, summaries
from tallyhouse.plans.marts import aggregate_order_totals
from tallyhouse.sources.schemas import ORDERDETAILS
from tallyhouse.sources.source import SourceDirectory
from tallyhouse.sources.table import Table, save
from tallyhouse.streaming import warehouse as streamed
from tests.support.compare import assert_matches_sql, to_multiset, get_executed_plan
from tests.support.tables import day, to_money, version, write_source

NUMBERS = range(0, 12_000, 5)


@pytest.fixture(scope="module")
def best_seller_dir(tmp_path_factory):
    """Write source data skewed on product P0.

    Each order has two versions of a P0 line and one other product. Two details are orphans.
    """

    def make_detail(day_offset, order_number, product_index, quantity):
        key = {"ordernumber": order_number, "productcode": f"P{product_index}"}
        return version(
            day_offset, **key, quantityordered=quantity, priceeach=to_money(2)
        )

    details = [make_detail(-5, 1, 0, 1), make_detail(-5, 0, 999, 1)]
    for n in NUMBERS:
        details += [
            make_detail(-5, n, 0, 9),
            make_detail(-4, n, 0, 2),
            make_detail(-5, n, n % 97 + 1, 3),
        ]
    return write_source(
        tmp_path_factory.mktemp("best_seller"),
        customers=[version(-9, customernumber=n) for n in range(7)],
        productlines=[version(-9, productline="L")],
        products=[version(-9, productcode=f"P{n}", productline="L") for n in range(98)],
        orders=[
            version(-6, ordernumber=n, customernumber=n % 7, orderdate=day(-6 - n % 31))
            for n in NUMBERS
        ],
        orderdetails=details,
    )


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_tables_use_zstd_compression(spark, root):
    save(spark.range(9, numPartitions=1), root)
    (file,) = Path(root).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def get_shuffle_partitionings(rows):
    """Return the partitioning of each shuffle in the executed plan of `rows`."""
    plan = get_executed_plan(rows).partition("== Initial Plan ==")[0]
    return re.findall(r"\bExchange (.*)", plan)


def test_order_totals_shuffle_each_line_once(spark):
    lines_df = spark.range(12, numPartitions=3).selectExpr(
        "id div 3 AS order_key",
        "id % 4 AS product",
        *(
            f"date'2024-01-01' AS {name}_on"
            for name in ("ordered", "cancelled", "shipped")
        ),
        *(
            f"1 AS {c}"
            for c in ("customer", "quantityordered", "priceeach", "buyprice", "msrp")
        ),
    )
    totals_df = aggregate_order_totals(lines_df)
    assert len(
        get_shuffle_partitionings(totals_df)
    ) == 1 and "Expand" not in get_executed_plan(totals_df)
    expected = [(0, 3, 300), (1, 1, 300), (2, 0, 300), (3, 0, 300)]
    assert to_multiset(totals_df, "order_key", "products", "charged") == to_multiset(
        expected
    )


def spy_on_product_lookups(monkeypatch, module):
    """Patch `module.lookup` and return a list that collects the results of product code joins."""
    results = []

    def lookup_spy(rows, parents, key, *args, **kwargs):
        joined_df = lookups.lookup(rows, parents, key, *args, **kwargs)
        if key == "productcode":
            results.append(joined_df)
        return joined_df

    monkeypatch.setattr(module, "lookup", lookup_spy)
    return results


def test_micro_batch_checks_for_orphans_once(spark, best_seller_dir, root, monkeypatch):
    joined_dfs = spy_on_product_lookups(monkeypatch, streamed)
    counts_df = streamed.stream_warehouse_load(spark, best_seller_dir, root)
    assert len(joined_dfs) == 1
    assert counts_df.filter("table_name = 'orderdetails'").first().row_count == 2 * len(
        NUMBERS
    )
    pending_df = Table(spark, f"{root}/streams/warehouse/parked/orderdetails").read()
    assert to_multiset(pending_df, *ORDERDETAILS.key) == to_multiset(
        [(1, "P0"), (0, "P999")]
    )


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_SHARE", 100, raising=False)


def largest_task_share(rows):
    partition_sizes = to_multiset(rows, "spark_partition_id()")
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("small_shares")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_plain_join(spark, how):
    skewed_df = spark.range(2000).selectExpr(
        "nullif(if(id < 1800, id % 3, id), 2) AS k", "id"
    )
    parent_df = spark.range(1, 1900).selectExpr("id AS k", "-id AS value")
    hot_keys = lookups.detect_hot_keys(skewed_df, "k", "id")
    assert sorted(hot_keys.values) == [0, 1]
    assert to_multiset(
        lookups.lookup(skewed_df, parent_df, "k", how, hot_keys)
    ) == to_multiset(skewed_df.join(parent_df, "k", how))


@pytest.mark.usefixtures("small_shares")
def test_quality_report_mitigates_product_skew(spark, best_seller_dir, monkeypatch):
    joined_dfs = spy_on_product_lookups(monkeypatch, audits)
    report_df = audits.source_quality_report(spark, best_seller_dir)
    assert max(map(largest_task_share, joined_dfs)) < 0.35
    assert_matches_sql(report_df, "source_quality_report", best_seller_dir)


def test_integrity_check_passes_and_details_are_sorted_by_order(
    spark, best_seller_dir, root
):
    report_df = integrity.warehouse_integrity_check(spark, best_seller_dir, root)
    assert set(to_multiset(report_df, "violations")) == {(0,)}
    files = Path(root, "warehouse/orderdetails").rglob("*.parquet")
    order_numbers_per_file = [
        pq.ParquetFile(file).read()["src_ordernumber"].to_pylist() for file in files
    ]
    assert order_numbers_per_file and all(
        numbers == sorted(numbers) for numbers in order_numbers_per_file
    )


def test_initial_load_shuffles_details_once_per_parent(
    spark, best_seller_dir, root, monkeypatch
):
    shuffles, original_replace = [], Table.replace

    def replace_spy(table, rows, *args, **kwargs):
        if table.path.endswith("/orderdetails"):
            shuffles.extend(get_shuffle_partitionings(rows))
        original_replace(table, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_spy)
    details_df = loads.load_orderdetails(spark, best_seller_dir, root)
    # The third shuffle is on the products side of the join.
    assert len(shuffles) == 3
    expected = [
        row for n in NUMBERS for row in ((n, "P0", 2), (n, f"P{n % 97 + 1}", 3))
    ]
    assert to_multiset(
        details_df, "src_ordernumber", "src_productcode", "quantityordered"
    ) == to_multiset(expected)
    orders_df = Table(spark, f"{root}/warehouse/orders").read()
    id_columns = ("dw_order_id", "src_ordernumber")
    assert set(to_multiset(details_df, *id_columns)) == set(
        to_multiset(orders_df, *id_columns)
    )


def test_upsert_shuffles_incoming_details_once(spark, tmp_path, root, monkeypatch):
    source = write_source(
        tmp_path / "source",
        customers=[version(-9, customernumber=1)],
        productlines=[version(-9, productline="L")],
        products=[version(-9, productcode=code, productline="L") for code in "ABC"],
        orders=[version(-6, ordernumber=1, customernumber=1)],
        orderdetails=[
            version(
                day_offset, ordernumber=1, productcode=code, quantityordered=day_offset
            )
            for day_offset, code in ((-5, "A"), (-5, "B"), (1, "B"), (1, "C"))
        ],
    )
    plans, original_replace = [], Table.replace

    def replace_spy(table, rows, *args, **kwargs):
        if table.path.endswith("/orderdetails"):
            plans.append(get_executed_plan(rows))
        original_replace(table, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_spy)
    details_df = loads.load_orderdetails(spark, source, root)
    assert re.search(r"ReusedExchange .*quantityordered", plans[-1])
    expected = [("A", -5, False), ("B", 1, True), ("C", 1, False)]
    assert to_multiset(
        details_df, "src_productcode", "quantityordered", "updated"
    ) == to_multiset(expected)


def test_source_sales_deduplication_reuses_order_join_partitioning(
    spark, best_seller_dir
):
    lines_df = sales.SourceSales(SourceDirectory(spark, best_seller_dir)).lines()
    assert not [
        shuffle
        for shuffle in get_shuffle_partitionings(lines_df)
        if "ordernumber" in shuffle and "productcode" in shuffle
    ]
    assert to_multiset(lines_df, "quantityordered") == {
        (2,): len(NUMBERS),
        (3,): len(NUMBERS),
    }


@pytest.mark.usefixtures("small_shares")
def test_monthly_summary_mitigates_product_skew(
    spark, best_seller_dir, root, monkeypatch
):
    joined_dfs = spy_on_product_lookups(monkeypatch, sales)
    monthly_df = summaries.monthly_customer_summary(spark, best_seller_dir, root)
    assert largest_task_share(joined_dfs[0]) < 0.35
    assert_matches_sql(monthly_df, "monthly_customer_summary", best_seller_dir)


@pytest.mark.usefixtures("small_shares")
def test_monthly_rebuild_mitigates_product_skew(
    spark, best_seller_dir, root, monkeypatch
):
    joined_dfs = spy_on_product_lookups(monkeypatch, sales)
    monthly_df = summaries.monthly_customer_rebuild(spark, best_seller_dir, root)
    assert max(map(largest_task_share, joined_dfs)) < 0.35
    assert_matches_sql(monthly_df, "monthly_customer_rebuild", best_seller_dir)


@pytest.mark.usefixtures("small_shares")
def test_late_dimension_retry_mitigates_product_skew(
    spark, best_seller_dir, root, monkeypatch
):
    joined_dfs = spy_on_product_lookups(monkeypatch, backfill)
    retry_df = backfill.late_dimension_retry(spark, best_seller_dir, root)
    assert max(map(largest_task_share, joined_dfs)) < 0.35
    assert assert_matches_sql(retry_df, "late_dimension_retry", best_seller_dir) == 2
