"""Detect and remove benchmark contamination in training documents.

Benchmark word n-grams (windows) are broadcast as a hash index. Tasks scan the documents with a
rolling hash and verify each hash match against the actual words, so documents are never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    apply_in_chunks,
    to_list_array,
    element_indices,
    to_struct_array,
)
from tallyhouse.llm.similarity import Sets
from tallyhouse.llm.tables import temp_column_name, stored, flatten_struct
from tallyhouse.llm.words import ALPHANUMERIC, Words

WINDOW_WORDS = 10
INDEX_BYTES = 64 << 20

_PREFILTER_BITS = 22
_WINDOWS_SCHEMA = "array<struct<hash: bigint, width: bigint, phrase: binary>>"
_LEAKS_SCHEMA = """struct<n_words: bigint, n_hit: bigint, item_ids: array<bigint>,
    spans: array<struct<start: bigint, stop: bigint>>>"""


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Flag the words in each `text` that are covered by a window from the benchmark `items`.

    `items` has an integer `item_id` and a `text`. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. A window is `width` consecutive words of an item, or
    the whole item if it is shorter. An index over `index_bytes` requires multiple scans of `docs`.

    Returns every row with `n_words`, `n_hit`, the matching `item_ids` in ascending order, and the
    `spans` of consecutive matched words as zero-based code point offsets (`stop` is exclusive).
    Existing columns with these names are overwritten. Null texts have no words, and duplicate rows
    are scanned independently. Each item is listed once, even if repeated; an item with a null id
    still flags words but is omitted from `item_ids`.
    """
    leaks_col = temp_column_name()
    return flatten_struct(
        _scan_documents(docs, items, width, index_bytes, leaks_col), F.col(leaks_col)
    ).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows for which `find_leaks` finds no matches, unchanged."""
    leaks_col = temp_column_name()
    return (
        _scan_documents(docs, items, width, index_bytes, leaks_col)
        .filter(f"{leaks_col}.n_hit = 0")
        .drop(leaks_col)
    )


def remove_spans(leaks: DataFrame) -> DataFrame:
    """Remove the `spans` reported by `find_leaks` from each `text`. Null texts stay null."""
    return leaks.withColumn(
        "text", apply_in_chunks(_remove_spans_batch, "string", "text", "spans")
    )


def _scan_documents(
    docs: DataFrame, items: DataFrame, width: int, index_bytes: int, output_col: str
) -> DataFrame:
    docs = docs.withColumn(output_col, F.lit(None).cast(_LEAKS_SCHEMA))
    for scan_no, index in enumerate(_broadcast_indexes(items, width, index_bytes)):
        # Materialize between scans so that a task holds only one index partition at a time.
        docs = stored(docs) if scan_no else docs
        docs = docs.withColumn(
            output_col,
            apply_in_chunks(
                partial(_scan_batch, index), _LEAKS_SCHEMA, "text", output_col
            ),
        )
    return docs


def _broadcast_indexes(
    items: DataFrame, width: int, index_bytes: int
) -> Iterator[Broadcast]:
    """Hash-partition the distinct windows into broadcast indexes sized by `index_bytes`."""
    windows = apply_in_chunks(
        partial(_extract_windows, width), _WINDOWS_SCHEMA, "text"
    ).alias("windows")
    windows = items.select(F.col("item_id").cast("bigint"), windows)
    windows = windows.selectExpr("item_id", "inline(windows)").groupBy(
        "hash", "width", "phrase"
    )
    windows = stored(windows.agg(F.collect_set("item_id").alias("item_ids")))
    (total_bytes,) = windows.selectExpr(
        "sum(24L + length(phrase) + 8L * size(item_ids))"
    ).first()
    n_partitions = ceil((total_bytes or 1) / index_bytes)
    for partition in range(n_partitions):
        table = (
            windows.filter(f"pmod(hash, {n_partitions}) = {partition}")
            .toArrow()
            .sort_by("hash")
        )
        index = {name: table[name].combine_chunks() for name in ("phrase", "item_ids")}
        index |= {
            "hash": table["hash"].to_numpy(),
            "widths": table["width"].unique().to_pylist(),
        }
        index["screen"] = np.zeros(1 << _PREFILTER_BITS, bool)
        index["screen"][index["hash"] >> (64 - _PREFILTER_BITS)] = True
        yield items.sparkSession.sparkContext.broadcast(index)


def _extract_windows(width: int, texts: pa.Array) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)
    item_indices, starts, stops = words.shingles(width)
    windows = to_struct_array(
        hash=words.phrase_hashes(starts, stops).view(np.int64),
        width=stops - starts,
        phrase=words.phrases(starts, stops),
    )
    return to_list_array(np.bincount(item_indices, minlength=len(texts)), windows)


def _scan_batch(index: Broadcast, texts: pa.Array, before: pa.StructArray) -> pa.Array:
    """Match `texts` against one index partition and merge with the earlier results in `before`."""
    words = Words(texts, ALPHANUMERIC)
    starts, stops = _word_offsets(words)
    # Difference array: +1 at the first word of each match and -1 after its last word.
    deltas = np.zeros(len(words.starts) + 1, np.int64)
    spans, item_ids = (pc.struct_field(before, name) for name in ("spans", "item_ids"))
    base = pc.list_parent_indices(spans).to_numpy() << 32
    deltas[
        np.searchsorted(starts, base + spans.flatten().field("start").to_numpy())
    ] += 1
    deltas[
        np.searchsorted(starts, base + spans.flatten().field("stop").to_numpy())
    ] -= 1
    doc_indices = [pc.list_parent_indices(item_ids).to_numpy()]
    matched_ids = [item_ids.flatten().to_numpy()]
    for width in index.value["widths"]:
        first_words, window_indices = _find_occurrences(words, width, index.value)
        deltas[first_words] += 1
        deltas[first_words + width] -= 1
        matches = Sets(words.owners[first_words], window_indices, len(texts))
        item_ids = index.value["item_ids"].take(matches.values)
        doc_indices.append(matches.rows[pc.list_parent_indices(item_ids).to_numpy()])
        matched_ids.append(item_ids.flatten().to_numpy())
    matches = Sets(np.concatenate(doc_indices), np.concatenate(matched_ids), len(texts))

    hits = np.flatnonzero(np.cumsum(deltas))
    is_span_start = np.ones(len(hits), bool)
    is_span_start[1:] = (np.diff(hits) > 1) | (np.diff(words.owners[hits]) > 0)
    first_words = hits[is_span_start]
    last_words = hits[np.roll(is_span_start, -1)]
    spans = to_struct_array(
        start=starts[first_words] & 0xFFFFFFFF, stop=stops[last_words] & 0xFFFFFFFF
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(words.owners[hits], minlength=len(texts)),
        item_ids=to_list_array(matches.sizes, matches.values),
        spans=to_list_array(
            np.bincount(words.owners[first_words], minlength=len(texts)), spans
        ),
    )


def _word_offsets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word starts and stops, each packed as `text_index << 32 | code_point_offset`."""
    is_char_start = np.frombuffer(words.data, np.int8) >= -64
    char_offsets = np.cumulative_sum(
        is_char_start, dtype=np.int32, include_initial=True
    )
    base = (words.owners << 32) - char_offsets[words.offsets][words.owners]
    return base + char_offsets[words.starts], base + char_offsets[words.ends]


def _find_occurrences(
    words: Words, width: int, index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-word index and window index of each verified match of `width` words."""
    hashes = words.phrase_hashes(slice(None, -width), slice(width, None)).view(np.int64)
    starts = np.flatnonzero(index["screen"][hashes >> (64 - _PREFILTER_BITS)])
    starts = starts[words.owners[starts] == words.owners[starts + width - 1]]
    low, high = (
        np.searchsorted(index["hash"], hashes[starts], side)
        for side in ("left", "right")
    )
    rows, offsets = element_indices(high - low)
    starts, window_indices = starts[rows], low[rows] + offsets
    is_match = pc.equal(
        words.phrases(starts, starts + width), index["phrase"].take(window_indices)
    )
    is_match = is_match.to_numpy(zero_copy_only=False)
    return starts[is_match], window_indices[is_match]


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: str, spans: list[dict]) -> str:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(text),
        ]
        return "".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [strip_spans(text, spans) if spans else text for text, spans in rows],
        pa.string(),
    )
