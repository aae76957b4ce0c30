"""Global word ordering by ascending frequency, backed by a fixed-size table.

Words are counted in hash buckets. Collisions can only overestimate a word's frequency, and the
ordering is consistent across tasks, which is all that prefix filtering requires.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import limit_arrow_batch_size, to_list_array, chunk_slices
from tallyhouse.llm.words import Words

_BLOCKS = 512
_BLOCK_SIZE = 8192
_BUCKETS = _BLOCKS * _BLOCK_SIZE
_LEVELS_PER_DOUBLING = 4


def build_rarity_table(texts: DataFrame) -> np.ndarray:
    """Build a table of log-scaled word counts across `texts`, with one byte per hash bucket."""
    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "block bigint, buckets array<smallint>, counts array<bigint>"
    )
    blocks = partial_counts.groupBy("block").applyInArrow(
        _merge_counts, "block bigint, levels binary"
    )
    table = np.zeros((_BLOCKS, _BLOCK_SIZE), np.uint8)
    for block, levels in blocks.collect():
        table[block] = np.frombuffer(levels, np.uint8)
    return table.ravel()


def rarity_sort_keys(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map word hashes to keys that identify each word and sort rarer words first."""
    return (
        table[(hashes % _BUCKETS).view(np.int64)].astype(np.uint64) << 56 | hashes >> 8
    )


def occurs_once(sort_keys: np.ndarray) -> np.ndarray:
    return sort_keys >> 56 == 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_BUCKETS, np.int64)
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            np.add.at(
                counts,
                (Words(batch["text"][chunk]).hashes % _BUCKETS).view(np.int64),
                1,
            )
    used_buckets = np.flatnonzero(counts)
    blocks, sizes = np.unique(used_buckets // _BLOCK_SIZE, return_counts=True)
    buckets = to_list_array(sizes, (used_buckets % _BLOCK_SIZE).astype(np.int16))
    columns = {
        "block": blocks,
        "buckets": buckets,
        "counts": to_list_array(sizes, counts[used_buckets]),
    }
    yield pa.record_batch(columns)


def _merge_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_BLOCK_SIZE, np.int64)
    for batch in batches:
        np.add.at(
            totals,
            *(batch[name].flatten().to_numpy() for name in ("buckets", "counts"))
        )
    levels = (_LEVELS_PER_DOUBLING * np.log2(np.maximum(totals, 1))).astype(np.uint8)
    yield pa.record_batch({"block": [key[0].as_py()], "levels": [levels.tobytes()]})
