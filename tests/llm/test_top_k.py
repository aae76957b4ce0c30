import random

import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm import jobs
from tallyhouse.llm.top_k import quantize, top_k
from tests.llm.corpus import create_df, with_extra_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal, to_multiset

VECTORS_DDL = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_sample_nearest_vectors_match_sql(spark, sample_dir):
    assert assert_matches_sql(
        jobs.nearest_vectors(spark, sample_dir), "nearest_vectors", sample_dir
    )


@pytest.mark.parametrize(
    ("spread", "k", "block_size"), [(1, 7, 100), (300, 1, 15), (1 << 28, 3, 100)]
)
def test_ties_duplicates_and_large_scores_match_brute_force(
    spark, spread, k, block_size
):
    rng = random.Random(spread)
    rows = [
        (i, [rng.randint(-spread, spread) for _ in range(5)]) for i in range(-50, 550)
    ]
    rows = [(i, [spread] * 5 if i % 3 == 0 else vector) for i, vector in rows]
    queries = [*rows[::20], (999, [0] * 5)]
    actual = top_k(
        create_df(spark, queries, VECTORS_DDL),
        create_df(spark, rows, VECTORS_DDL),
        k,
        block_size,
    )
    assert_rows_equal(
        to_multiset(actual), to_multiset(brute_force_top_k(queries, rows, k))
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (1, [1.0, -0.001]),
        (2, [-1.0]),
        (2, [-1.0]),
        (3, []),
        (None, [1.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors = create_df(
        spark, [*rows, (9, [1e9, 1.0])], "vec_id bigint, embedding array<float>"
    )
    vectors = with_extra_columns(
        vectors.withColumn("vector", quantize("embedding")), "norm", "score"
    )
    valid_rows = [
        (1, [256, -1]),
        (3, []),
        (9, [256 * 10**9, 256]),
        (2, [-256]),
        (2, [-256]),
    ]
    assert to_multiset(top_k(vectors, vectors, 5)) == to_multiset(
        brute_force_top_k(valid_rows[:4], valid_rows, 5)
    )


@pytest.mark.parametrize("k", [1, 50])
def test_includes_large_norm_vectors_when_scores_fit_int64(spark, k):
    rows = [(i, [2**63 - 1 - i // 2, 0]) for i in range(20)]
    rows += [
        (20, [-(2**63), 0]),
        (21, [2**62, -(2**62)]),
        (22, [3, 4]),
        (23, [0, 0, 2**40]),
    ]
    queries = [(30, [1, 0]), (31, [1, 3]), (32, [0, 0]), rows[-1]]
    actual = top_k(
        create_df(spark, queries, VECTORS_DDL), create_df(spark, rows, VECTORS_DDL), k
    )
    assert_rows_equal(
        to_multiset(actual), to_multiset(brute_force_top_k(queries, rows, k))
    )


def test_raises_on_int64_overflow(spark):
    vectors = create_df(spark, [(1, [2**32]), (2, [2**31])], VECTORS_DDL)
    with pytest.raises(PySparkException, match="overflows 64 bits"):
        top_k(vectors, vectors, 1)
    embeddings = create_df(spark, [([3e38, 1.0],)], "embedding array<float>")
    with pytest.raises(PySparkException, match="overflows 64 bits"):
        embeddings.select(quantize("embedding")).collect()


def test_empty_tables(spark):
    vectors = create_df(spark, [(1, [1])], VECTORS_DDL)
    for queries, candidates in (
        (vectors, vectors),
        (vectors, vectors.limit(0)),
        (vectors.limit(0), vectors),
    ):
        assert top_k(queries, candidates, 2).collect() == []
