"""Exact inner-product search by distributed histogram selection.

Each task scores its vectors against a block of queries, but emits only a histogram over the
interval known to contain each query's k-th highest score. The merged histogram identifies the bin
that becomes the next, narrower interval. Once few scores lie in or above the interval, or it is a
single value, a final scan selects just those candidates. The full set of scores is never shuffled
or sorted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import element_indices
from tallyhouse.llm.tables import scratch_tables
from tallyhouse.session import resolve_output_dir

QUERIES_PER_BLOCK = 4096

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_BINS = 256
_SCORES_PER_CHUNK = 1 << 20
# Stop narrowing once at most `_SLACK * k` candidates are left to rank.
_SLACK = 4
_LONG = np.iinfo(np.int64)
# An inner product is bounded by the product of the norms. This factor allows for rounding error.
_ROUNDING_MARGIN = 1 + 1e-9


@dataclass
class _Block:
    """A block of queries, each with an interval [`low`, `high`] bounding its k-th highest score."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def bin_width(self) -> np.ndarray:
        return _score_gap(self.low, self.high) // _BINS + 1

    def only(self, indices: np.ndarray) -> "_Block":
        columns = self.ids, self.vectors, self.norms, self.low, self.high
        return _Block(*(column[indices] for column in columns))


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize components to `floor(scale * x)`, or null if not finite. Fail on int64 overflow."""

    def quantize_component(component: Column) -> Column:
        component = component.cast("double")
        scaled = scale * component
        is_finite = F.abs(component) < float("inf")
        fits_int64 = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        error_message = F.format_string(
            "the component %s overflows 64 bits once scaled", component
        )
        return F.when(fits_int64, F.floor(scaled)).when(
            is_finite, F.raise_error(error_message)
        )

    return F.transform(embedding, quantize_component)


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, block_size: int = QUERIES_PER_BLOCK
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, or all if there are fewer.

    Both inputs need a `vec_id` and an integer `vector`. A query never matches its own id. Returns
    `query_id`, a 1-based `rank`, `vec_id` and `score`, with ties broken by the smaller id. Queries
    are hash-partitioned into blocks of about `block_size`, sent to the tasks one block at a time.

    Rows with a null id, vector or component are dropped. The search fails if a score overflows
    int64. Shorter vectors are zero-padded. Duplicate vectors are ranked separately, while queries
    are deduplicated. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = vectors.sparkSession
    output_dir = resolve_output_dir(spark)
    with scratch_tables(spark) as store:
        vectors, queries = store(_filter_valid_vectors(vectors)), store(
            _filter_valid_vectors(queries).distinct()
        )
        (max_norm,) = vectors.agg(F.max("norm")).first()
        num_blocks = ceil(queries.count() / block_size)
        if max_norm is None or not num_blocks:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        for block_index in range(num_blocks):
            block_queries = queries.filter(
                f"pmod(xxhash64(vec_id, vector), {num_blocks}) = {block_index}"
            ).toArrow()
            if len(block_queries):
                block = _init_query_block(block_queries, max_norm)
                _narrow_intervals(block, vectors, k)
                _rank_candidates(block, vectors, k).write.mode("append").parquet(
                    output_dir
                )
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_dir)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return df.withColumn("norm", norm).filter("vec_id IS NOT NULL AND norm IS NOT NULL")


def _init_query_block(queries: pa.Table, max_norm: float) -> _Block:
    norms = queries["norm"].to_numpy()
    vectors = _to_matrix(queries["vector"].combine_chunks())
    score_bound = np.ceil(norms * max_norm * _ROUNDING_MARGIN)
    fits_int64 = score_bound < 2.0**63
    score_bound = np.where(fits_int64, score_bound, 0).astype(np.int64)
    low = np.where(fits_int64, -score_bound, _LONG.min)
    high = np.where(fits_int64, score_bound, _LONG.max)
    return _Block(queries["vec_id"].to_numpy(), vectors, norms, low, high)


def _score_gap(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return `high - low` as uint64, since the difference may need all 64 bits."""
    return (high - low).view(np.uint64)


def _narrow_intervals(block: _Block, vectors: DataFrame, k: int) -> None:
    """Narrow the block's intervals in place, scanning `vectors` at most once per eight bits."""
    pending = np.arange(len(block.ids))
    descending_bins = Window.partitionBy("query").orderBy(F.desc("bin"))
    while len(pending):
        pending_block = block.only(pending)
        counts = vectors.mapInArrow(
            partial(_build_histograms, pending_block, k), "query long, bin long, n long"
        )
        counts = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))
        eligible_bins = counts.withColumn("n", F.sum("n").over(descending_bins)).filter(
            F.col("n") >= k
        )
        kth_bins = (
            eligible_bins.groupBy("query").agg(F.max("bin"), F.min("n")).toArrow()
        )
        rows, bins, candidate_counts = (
            column.to_numpy() for column in kth_bins.columns
        )
        indices = pending[rows]
        width = pending_block.bin_width[rows]
        block.low[indices] += bins * width.astype(np.int64)
        span = np.minimum(
            _score_gap(block.low[indices], block.high[indices]), width - 1
        )
        block.high[indices] = block.low[indices] + span.astype(np.int64)
        pending = indices[(candidate_counts > _SLACK * k) & (width > 1)]


def _rank_candidates(block: _Block, vectors: DataFrame, k: int) -> DataFrame:
    schema = "query long, query_id long, vec_id long, score long"
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    candidates = vectors.mapInArrow(
        partial(_select_candidates, block, k), schema
    ).withColumn("rank", rank)
    return candidates.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[element_indices(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _score_batches(
    block: _Block, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sorted vector ids, their scores per query, and a candidate mask for each chunk.

    The mask selects scores at or above the query's lower bound, excluding self-matches.
    """
    chunk_size = max(_SCORES_PER_CHUNK // len(block.ids), 1)
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            chunk = batch.slice(offset, chunk_size).sort_by("vec_id")
            ids = chunk["vec_id"].to_numpy()
            vectors = _to_matrix(chunk["vector"])
            num_dims = min(vectors.shape[1], block.vectors.shape[1])
            queries = block.vectors[:, :num_dims]
            vectors = vectors[:, :num_dims]
            norms = chunk["norm"].to_numpy() * _ROUNDING_MARGIN
            is_not_self = block.ids[:, None] != ids
            if block.norms.max() * norms.max() < 2.0**53:
                # Floating-point matmul is much faster, and is exact for integers this small.
                scores = (queries.astype(float) @ vectors.T.astype(float)).astype(
                    np.int64
                )
            else:
                # Integers wrap around, so an in-range score is correct even if its terms overflow.
                scores = queries @ vectors.T
                may_overflow = is_not_self & (np.outer(block.norms, norms) >= 2.0**63)
                for row in np.flatnonzero(may_overflow.any(axis=1)):
                    mask = may_overflow[row]
                    _check_overflow(
                        block.ids[row], queries[row], ids[mask], vectors[mask]
                    )
            yield ids, scores, is_not_self & (scores >= block.low[:, None])


def _check_overflow(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> None:
    for vec_id, score in zip(ids, vectors.astype(object) @ query.astype(object)):
        if not _LONG.min <= score <= _LONG.max:
            raise OverflowError(
                f"the score of {vec_id} for query {query_id} overflows 64 bits"
            )


def _build_histograms(
    block: _Block, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's scores per query and bin, with an overflow bin above the interval."""
    counts = np.zeros((len(block.ids), _BINS + 2), np.int64)
    row_offsets = np.arange(len(counts))[:, None] * counts.shape[1]
    for _, scores, is_candidate in _score_batches(block, batches):
        bins = _score_gap(block.low[:, None], scores) // block.bin_width[:, None]
        bins = np.where(is_candidate, np.minimum(bins, _BINS).astype(np.int64), -1)
        np.add.at(counts.ravel(), (row_offsets + bins + 1).ravel(), 1)
    counts = counts[:, 1:]
    # The global k-th score is at least this partition's k-th score, so lower bins can be pruned.
    counts_above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    query_indices, bins = np.nonzero((counts > 0) & (counts_above < k))
    yield pa.record_batch(
        {"query": query_indices, "bin": bins, "n": counts[query_indices, bins]}
    )


def _select_candidates(
    block: _Block, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top scores in or above each query's interval, at most `k` even if tied."""
    best = np.zeros((3, 0), np.int64)
    for ids, scores, is_candidate in _score_batches(block, batches):
        is_tied = is_candidate & (scores == block.low[:, None])
        is_selected = is_candidate & (~is_tied | (np.cumsum(is_tied, axis=1) <= k))
        query_indices, columns = np.nonzero(is_selected)
        # Bitwise NOT reverses the sort order and, unlike negation, can't overflow.
        best = np.hstack(
            [best, [ids[columns], ~scores[query_indices, columns], query_indices]]
        )
        best = best[:, np.lexsort(best)]
        best = best[:, np.arange(best.shape[1]) - np.searchsorted(best[2], best[2]) < k]
    ids, inverted_scores, query_indices = best
    columns = {
        "query": query_indices,
        "query_id": block.ids[query_indices],
        "vec_id": ids,
        "score": ~inverted_scores,
    }
    yield pa.record_batch(columns)
