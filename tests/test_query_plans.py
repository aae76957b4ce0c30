"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.upsert import filter_new_keys
from tallyhouse.operators.versions import get_latest
from tallyhouse.plans.sales import SourceSales
from tallyhouse.sources.schemas import ORDERS
from tallyhouse.sources.source import SourceDirectory
from tests.support.compare import get_executed_plan
from tests.support.tables import day


@pytest.fixture
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def hot_rows(spark):
    """Return skewed row versions, a third of which have key 0."""
    df = spark.range(60_000, numPartitions=8)
    key_expr = "nullif(if(id % 3 = 0, 0, id), 1) AS k"
    return df.selectExpr(key_expr, "xxhash64(id) AS update_timestamp")


@pytest.mark.usefixtures("nothing_is_small")
def test_lookup_uses_skew_join_between_aggregations(hot_rows):
    parent_df = get_latest(hot_rows, ["k"]).toDF("k", "parent_stamp")
    joined_df = (
        lookup(hot_rows, parent_df, "k")
        .groupBy("k")
        .max("update_timestamp", "parent_stamp")
    )
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_key_versions_are_partially_deduplicated_before_shuffle(spark, hot_rows):
    plan = get_executed_plan(
        filter_new_keys(get_latest(hot_rows, ["k"]), spark.range(9).toDF("k"), ["k"])
    )
    pre_dedup_match = re.search(
        r"WindowGroupLimit[^\n]*Partial(.*?)Range", plan, re.DOTALL
    )
    assert "Exchange" not in pre_dedup_match[1]


def test_scan_pushes_down_timestamp_filter_and_prunes_columns(
    spark, dirty_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        SourceDirectory(spark, dirty_dir).since(day()).current(ORDERS, "orderdate")
    )
    assert "GreaterThanOrEqual(update_timestamp,2024-03-15T00:00)" in plan
    assert (
        "struct<ordernumber:bigint,orderdate:date,update_timestamp:timestamp_ntz>"
        in plan
    )


def test_recent_sales_push_order_number_filter_to_details_scan(
    spark, dirty_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        SourceSales(SourceDirectory(spark, dirty_dir), since=day()).lines()
    )
    assert re.search(
        r"DataFilters: [^\n]*ordernumber#\d+L >= [^\n]*src_orderdetails", plan
    )
