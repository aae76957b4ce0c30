"""Jaccard similarity on sets of hashes: set construction, candidate pruning and exact verification."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    apply_in_chunks,
    to_list_array,
    mix64,
)
from tallyhouse.llm.words import Words
from tallyhouse.operators.lookup import lookup


def to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction so that pairs exactly on the boundary compare consistently."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and up to 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


class Sets:
    """A batch of `num_rows` sets, with `values` deduplicated and sorted ascending within each row."""

    def __init__(self, rows: np.ndarray, values: np.ndarray, num_rows: int):
        order = np.argsort(values)
        # Downcast the row indices: a stable sort of narrow integer types runs in linear time.
        order = order[
            np.argsort(rows.astype(np.min_scalar_type(num_rows))[order], kind="stable")
        ]
        rows, values = rows[order], values[order]
        is_new = np.ones(len(values), bool)
        is_new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
        self.rows = rows[is_new]
        self.values = values[is_new]
        self._is_new = is_new
        self.sizes = np.bincount(self.rows, minlength=num_rows)
        self.bounds = counts_to_offsets(self.sizes)

    def repeats(self) -> np.ndarray:
        """Return each value's occurrence count within its row before deduplication."""
        return np.diff(np.flatnonzero(self._is_new), append=len(self._is_new))

    def digests(self) -> np.ndarray:
        """Return one hash per set."""
        prefix_sums = np.cumulative_sum(mix64(self.values), include_initial=True)
        return np.diff(prefix_sums[self.bounds]).view(np.int64)

    def bitmaps(self, num_longs: int) -> pa.ListArray:
        """Build an XOR bitmap of `64 * num_longs` bits per set, toggling one bit per element.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
        difference (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with
        Bitwise Operations", 2017).
        """
        bits = mix64(self.values) % (64 * num_longs)
        bitmaps = np.zeros(len(self.sizes) * num_longs, np.uint64)
        np.bitwise_xor.at(
            bitmaps,
            self.rows * num_longs + (bits >> 6).view(np.int64),
            1 << (bits & 63),
        )
        return to_list_array(
            np.full(len(self.sizes), num_longs), bitmaps.view(np.int64)
        )


def shingle_sets(words: Words, width: int) -> Sets:
    text_indices, starts, stops = words.shingles(width)
    return Sets(text_indices, words.phrase_hashes(starts, stops), len(words.counts))


def hamming_distance_sql(num_longs: int) -> str:
    """Build a SQL expression for the Hamming distance between `a.bitmap` and `b.bitmap`."""
    return " + ".join(
        f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(num_longs)
    )


def may_match_sql(threshold: Fraction, num_longs: int) -> str:
    """Build a SQL predicate for the length and bitmap filters, which have no false negatives.

    Both `a` and `b` must have `size` and `bitmap` fields.
    """
    numer, denom = threshold.as_integer_ratio()
    return (
        f"{denom}L * least(a.size, b.size) >= {numer}L * greatest(a.size, b.size) "
        f"AND {denom + numer}L * ({hamming_distance_sql(num_longs)}) <= {denom - numer}L * (a.size + b.size)"
    )


def confirmed(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the (`earlier`, `later`) pairs whose full shingle sets meet the Jaccard threshold.

    `texts` must contain exactly one row with the `text` of each `member` referenced by `pairs`.
    """
    for side in ("earlier", "later"):
        pairs = lookup(
            pairs, texts.selectExpr(f"member AS {side}", f"text AS {side}_text"), side
        )
    check_similarity = partial(_are_similar, width, threshold)
    is_similar = apply_in_chunks(
        check_similarity, "boolean", "earlier_text", "later_text"
    ).alias("is_similar")
    return (
        pairs.select("earlier", "later", is_similar)
        .filter("is_similar")
        .drop("is_similar")
    )


def _are_similar(
    width: int, threshold: Fraction, left: pa.Array, right: pa.Array
) -> pa.Array:
    num_pairs = len(left)
    sets = shingle_sets(Words(pa.concat_arrays([left, right])), width)
    union_sizes = Sets(sets.rows % num_pairs, sets.values, num_pairs).sizes
    intersection_sizes = sets.sizes[:num_pairs] + sets.sizes[num_pairs:] - union_sizes
    return pa.array(
        threshold.denominator * intersection_sizes >= threshold.numerator * union_sizes
    )
