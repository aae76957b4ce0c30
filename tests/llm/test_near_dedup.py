import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import jobs, near_dedup
from tallyhouse.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    signatures,
)
from tallyhouse.llm.similarity import Sets
from tallyhouse.llm.tables import BROADCAST_LIMIT_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    meets_jaccard_threshold,
    apply_random_edits,
    create_df,
    generate_text,
    extract_shingles,
    with_extra_columns,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal, to_multiset


def brute_force_near_dedup(rows, width=5):
    shingles = {doc_id: extract_shingles(text, width) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        if meets_jaccard_threshold(shingles[left_id], shingles[right_id]):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc: min_root if root == max_root else root
                for doc, root in roots.items()
            }
    return [(doc, len(shingles[doc]), root, doc == root) for doc, root in roots.items()]


def generate_near_duplicate_chains(rng):
    """Generate chains of edited texts with many pairs just above or below the Jaccard threshold."""
    texts = [generate_text(rng, size) for size in (30, 60, 100, 100, 200, 3000)]
    for _ in range(160):
        parent = rng.choice(texts)
        texts.append(
            apply_random_edits(rng, parent, rng.randint(0, 1 + parent.count(" ") // 40))
        )
    rng.shuffle(texts)
    return list(enumerate(texts + EDGE_CASE_TEXTS, -20))


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    groups = jobs.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups, "near_duplicate_groups", sample_dir)
    assert not groups.filter("NOT kept").isEmpty()


def test_near_duplicate_chains_match_brute_force_without_broadcasts(spark, configure):
    configure({BROADCAST_LIMIT_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = generate_near_duplicate_chains(random.Random(1))
    assert_rows_equal(
        to_multiset(find_near_duplicates(create_df(spark, rows))),
        to_multiset(brute_force_near_dedup(rows)),
    )


def test_finds_pairs_that_do_not_match_bucket_representative(spark, monkeypatch):
    def constant_signatures(sets, bins):
        return np.zeros((np.count_nonzero(sets.sizes), bins), np.uint64)

    monkeypatch.setattr(near_dedup, "signatures", constant_signatures)
    rows = generate_near_duplicate_chains(random.Random(2))
    assert_rows_equal(
        to_multiset(find_near_duplicates(create_df(spark, rows), bands=1)),
        to_multiset(brute_force_near_dedup(rows)),
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_densified_signatures_estimate_jaccard_similarity(size):
    members = np.random.default_rng(size).integers(1 << 62, size=(400, size * 10 // 9))
    row_indices = np.repeat(np.arange(400), size)
    left, right = (
        signatures(Sets(row_indices, subset.ravel(), 400), 160)
        for subset in (members[:, :size], members[:, -size:])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert (left == right).reshape(400, 32, 5).all(axis=2).any(axis=1).all()


EDGE_CASE_ROWS = [
    *[(1, "one two"), (1, "one two"), (1, "ONE  two"), (1, "other"), (2, "one\ntwo")],
    *[(None, "one two"), (3, None), (4, None), (5, " ")],
]


def test_handles_edge_case_rows(spark):
    actual = find_near_duplicates(
        with_extra_columns(create_df(spark, EDGE_CASE_ROWS), "key", "size", "kept")
    )
    expected = [(1, 1, 1, True)] * 4 + [(2, 1, 1, False), (None, 1, None, True)]
    assert to_multiset(actual) == to_multiset(
        expected + [(n, 0, n, True) for n in (3, 4, 5)]
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs = with_extra_columns(create_df(spark, EDGE_CASE_ROWS), "key", "root", "count")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", "key") == to_multiset(
        (n, "key") for n in (1, 1, None, 3, 4, 5)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(create_df(spark, [])).collect() == []
