"""Test the reusable operators on handwritten cases and against brute force on random data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

from tallyhouse.operators.baskets import frequent_pairs
from tallyhouse.operators.batch import Batch
from tallyhouse.operators.components import shared_token_roots
from tallyhouse.operators.hierarchy import find_ancestors, subtree_totals
from tallyhouse.operators.history import (
    merge_history,
    join_as_of,
    build_daily_history,
    init_history,
    build_timestamped_history,
)
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranges import Ranges, number_rows
from tallyhouse.operators.rollup import Amount, Flag, summarize_days
from tallyhouse.operators.upsert import distinct_new_rows, with_surrogate_ids
from tallyhouse.operators.versions import get_latest, get_latest_with_aggregates
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import BATCH_CONTROL_DDL
from tests.support.compare import to_multiset
from tests.support.tables import timestamp_at, day, create_df, to_money


def nulls_lowest(row):
    return [(value is not None, value) for value in row]


def test_get_latest_orders_by_timestamp_then_columns_with_nulls_lowest(spark):
    rows = [
        (1, "z", 9, timestamp_at(0)),
        (1, "a", 1, timestamp_at(1)),
        (2, None, 9, timestamp_at(0)),
        (2, "", 1, timestamp_at(0)),
        (3, "a", None, timestamp_at(0)),
        (3, "a", -1, timestamp_at(0)),
        (3, "B", 5, timestamp_at(0)),
    ]
    versions_df = create_df(
        spark, "k int, name string, n int, update_timestamp timestamp_ntz", rows * 2
    )
    expected = to_multiset([(1, 1), (2, 1), (3, -1)])
    assert to_multiset(get_latest(versions_df, ["k"], ["n"])) == expected
    assert (
        to_multiset(get_latest_with_aggregates(versions_df, ["k"], ["n"])) == expected
    )


def test_lookup_does_not_match_null_keys(spark):
    df = create_df(spark, "k int", [(1,), (2,), (None,)])
    parent_df = create_df(spark, "k int, name string", [(1, "one"), (None, "nobody")])
    assert to_multiset(lookup(df, parent_df, "k")) == to_multiset([(1, "one")])
    assert to_multiset(lookup(df, parent_df, "k", "left")) == to_multiset(
        [(1, "one"), (2, None), (None, None)]
    )


def test_distinct_new_rows_uses_null_safe_equality(spark):
    df = create_df(spark, "a int, b int", [(1, None), (2, None), (2, None)])
    assert to_multiset(
        distinct_new_rows(df, create_df(spark, "a int, b int", [(1, None)]))
    ) == to_multiset([(2, None)])


def test_surrogate_ids_are_unique_across_loads_and_independent_of_partitioning(spark):
    def generate_ids(num_partitions, prior_load_count):
        keys_df = spark.range(150_000, numPartitions=num_partitions).toDF("k")
        return with_surrogate_ids(keys_df, ["k"], "id", prior_load_count)

    assert generate_ids(1, 0).exceptAll(generate_ids(7, 0)).isEmpty()
    combined_df = generate_ids(3, 0).union(generate_ids(3, 1))
    assert to_multiset(combined_df, "count(DISTINCT id)", "min(id) > 0") == to_multiset(
        [(300_000, True)]
    )


@pytest.mark.parametrize("range_size", [1, 20, 10_000])
def test_rows_are_numbered_in_order_across_ranges(spark, range_size):
    texts = (None, "", "B", "a", "é", "\uffee", "😀")
    rows = [(text, n) for text in texts for n in range(-20, 20)]
    df = create_df(spark, "text string, n int", rows).repartition(5)
    ranges = Ranges.over(df, ["text", "n"], range_size)
    assert bool(ranges.cuts) == (range_size < len(rows))
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(sorted(rows, key=nulls_lowest), 101)
    ]
    assert to_multiset(number_rows(df, ranges, "id", after=100)) == to_multiset(
        expected
    )


def test_scheduled_batch_picks_highest_number_and_raises_when_empty(spark):
    batch = Batch.scheduled(
        create_df(spark, BATCH_CONTROL_DDL, [(2, day(9)), (3, day(1))])
    )
    assert (batch.number, batch.day) == (3, day(1))
    with pytest.raises(ValueError, match="no batch"):
        Batch.scheduled(create_df(spark, BATCH_CONTROL_DDL, []))


def test_negative_or_null_sums_are_kept_only_on_single_activity_days(spark):
    events = [
        (1, "buy", -5),
        (2, "buy", None),
        (3, "buy", -5),
        (3, "pay", None),
        (4, "pay", 7),
    ]
    ddl = "summary_date date, who int, activity string, cents int"
    events = create_df(spark, ddl, [(day(), *event) for event in events])
    measures = [Amount("spent", "buy", "cents"), Amount("paid", "pay", "cents")]
    daily_df = summarize_days(events, "who", [*measures, Flag("pay_apd", ("pay",))])
    assert to_multiset(daily_df, "who", "spent", "paid", "pay_apd") == to_multiset(
        [
            (1, to_money(-0.05), 0, 0),
            (2, None, 0, 0),
            (3, 0, 0, 1),
            (4, 0, to_money(0.07), 1),
        ]
    )


@pytest.mark.parametrize("null_is_value", [False, True])
def test_single_pass_history_matches_incremental_merges(spark, null_is_value):
    rng = random.Random(3)
    rows = [(k, day(n), rng.choice([None, 1, 2])) for k in range(60) for n in range(5)]
    daily_df = create_df(spark, "k int, day date, v int", rng.sample(rows, 230))
    history_df = init_history(daily_df.select("k", "v").limit(0), Batch.initial())
    for n in range(5):
        active_df = history_df.filter("dw_active_record_ind = 1")
        batch = Batch(n + 1, day(n))
        incoming_df = daily_df.filter(daily_df.day == batch.day)
        merged_df = merge_history(
            active_df, incoming_df, "k", "v", batch, null_is_value=null_is_value
        )
        history_df = materialize(
            history_df.filter("dw_active_record_ind = 0").union(merged_df)
        )
    single_pass_df = build_daily_history(
        daily_df, "k", "v", null_is_value=null_is_value
    )
    assert to_multiset(single_pass_df) == to_multiset(
        history_df, *single_pass_df.columns
    )


@pytest.mark.parametrize("range_size", [1, 3, 40])
def test_timestamped_history_is_contiguous_when_key_spans_ranges(spark, range_size):
    rng = random.Random(range_size)
    version_counts = {1: 200, 2: 1, 3: 9, 4: 30}
    rows = [
        (k, rng.choice([None, 1, 1, 1]), timestamp_at(n))
        for k in version_counts
        for n in range(version_counts[k])
    ]
    changes = [next(run) for _, run in groupby(rows, key=lambda row: row[:2])]
    expected = []
    for key in version_counts:
        key_changes = [row for row in changes if row[0] == key]
        end_times = [*(row[2] for row in key_changes[1:]), None]
        for version_number, ((_, value, start), end) in enumerate(
            zip(key_changes, end_times, strict=True), 1
        ):
            expected.append((key, version_number, start, end, value, end is None))
    versions_df = create_df(
        spark, "k int, v int, update_timestamp timestamp_ntz", rows + rows[:50]
    )
    assert to_multiset(
        build_timestamped_history(versions_df, "k", ["v"], range_size)
    ) == to_multiset(expected)


def test_as_of_join_uses_end_of_day_value_even_if_null(spark):
    daily_df = create_df(
        spark, "k int, day date, price int", [(1, day(0), 5), (1, day(2), None)]
    )
    facts_df = create_df(
        spark, "k int, day date", [(1, day(n)) for n in (-1, 0, 1, 3)] + [(2, day(9))]
    )
    matched = [(1, day(0), 5), (1, day(1), 5), (1, day(3), None)]
    assert to_multiset(join_as_of(facts_df, daily_df, "k")) == to_multiset(matched)
    unmatched = [(1, day(-1), None), (2, day(9), None)]
    assert to_multiset(
        join_as_of(facts_df, daily_df, "k", keep_early=True)
    ) == to_multiset(matched + unmatched)


@pytest.mark.parametrize(("support", "tile_size"), [(1, 256), (2, 4), (3, 4), (3, 256)])
def test_frequent_pairs_match_brute_force_counts(spark, support, tile_size):
    rng = random.Random(support)
    items = [f"i{n}" for n in range(40)]
    baskets = [
        sorted(rng.sample(items, size)) for size in (38, 30, 30, 25, *[1, 2, 5] * 10)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= support
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items = create_df(spark, "basket int, item string", basket_items)
    assert to_multiset(frequent_pairs(basket_items, support, tile_size)) == to_multiset(
        expected
    )


def test_connected_components_handle_long_chains_and_high_degree_tokens(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        (node, f"link {n + step}") for n, node in enumerate(chain) for step in (0, 1)
    ]
    edges += [(node, "crowd") for node in range(300, 400)]
    edges += [(rng.randrange(380, 600), f"t{rng.randrange(150)}") for _ in range(220)]
    nodes_by_token = defaultdict(set)
    for node, token in edges:
        nodes_by_token[token].add(node)
    component_by_node = {node: {node} for node, _ in edges}
    for nodes in nodes_by_token.values():
        merged = set().union(*(component_by_node[node] for node in nodes))
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert to_multiset(
        shared_token_roots(create_df(spark, "node int, token string", edges))
    ) == to_multiset(expected)


def test_find_ancestors_matches_brute_force_traversal(spark):
    rng = random.Random(7)
    parents = {node: node + 1 for node in range(70)} | {70: None}
    parents |= {node: 100 + (node + 1) % 13 for node in range(100, 113)} | {
        120: 120,
        121: 120,
    }
    random_graph_nodes = range(200, 260)
    parents |= {
        node: rng.choice([None, 3, 105, 999, *random_graph_nodes])
        for node in random_graph_nodes
    }
    expected = []
    for node in parents:
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        stop_reason = (
            "top" if parent is None else "ring" if parent in path else "unknown"
        )
        expected += [
            (node, ancestor, depth, ancestor == path[-1], stop_reason)
            for depth, ancestor in enumerate(path)
        ]
    assert to_multiset(
        find_ancestors(create_df(spark, "node int, parent int", parents.items()))
    ) == to_multiset(expected)


def test_subtree_totals_handle_long_chain_and_large_cycle(spark):
    size = 50_000
    parent_expr = (
        f"if(id < {size}, nullif(id - 1, -1), {size} + (id + 1) % {size}) AS parent"
    )
    totals_df = subtree_totals(
        spark.range(2 * size).selectExpr("id AS node", parent_expr, "1 AS members")
    )
    is_correct = f"members = if(node < {size}, {size} - node, {size})"
    assert to_multiset(totals_df, is_correct) == to_multiset([(True,)] * 2 * size)
