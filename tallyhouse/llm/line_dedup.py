"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Uses an exact set-similarity join based on Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). With each line's words sorted rarest first, two similar lines must
share a word in their prefixes. Lines are joined on those words, and candidate pairs that pass the
length, positional and bitmap filters are verified against their full word sets.

One earlier match is enough to remove a line, so duplicate groups are never expanded into all pairs.
Identical word sets are deduplicated first. Near duplicates are then compared with the closest
leaders (the first few lines) of their bucket. Lines that match need no further search, but remain
available as matches for other lines.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    apply_in_chunks,
    to_list_array,
    mix64,
    element_indices,
    to_struct_array,
)
from tallyhouse.llm.rarity import rarity_sort_keys, occurs_once, build_rarity_table
from tallyhouse.llm.similarity import (
    Sets,
    to_fraction,
    confirmed,
    hamming_distance_sql,
    may_match_sql,
)
from tallyhouse.llm.tables import (
    Store,
    broadcast_if_small,
    top_n_per_group,
    temp_column_name,
    keyed_texts,
    scratch_tables,
    stored,
    join_on_document_key,
    flatten_struct,
)
from tallyhouse.llm.words import Words
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.union import union_all

_BITMAP_LONGS = 2
# When more than _LARGE_BUCKET_SIZE lines share an anchor (a blocking key), they are compared with
# the first _MAX_LEADERS of them before the join. Neither setting affects the result.
_LARGE_BUCKET_SIZE = 8
_MAX_LEADERS = 48
_SKETCHES_SCHEMA = """array<struct<
    line_no: bigint, size: bigint, digest: bigint, bitmap: array<bigint>,
    skipped: bigint, prefix: array<bigint>, anchors: array<bigint>>>"""
_CLEANED_SCHEMA = "struct<text: string, n_lines: bigint, removed_lines: array<int>>"


def dedup_lines(docs: DataFrame, threshold: float = 0.8, passes: int = 3) -> DataFrame:
    """Remove lines from each `text` that match an earlier line, even one that was itself removed.

    Lines are split on line feeds and ordered by `doc_id` (nulls first), then position. Two lines
    match if the Jaccard similarity of their word sets is at least `threshold`. Words are split on
    ASCII whitespace and compared by 64-bit hash after lowercasing A-Z. The join runs in `passes`
    over disjoint sets of words, which reduces peak disk usage without affecting the result.

    Returns every row with `n_lines` (the original number of non-blank lines) and `removed_lines`
    (zero-based positions). Existing columns with these names are overwritten; others are preserved.
    Blank lines are kept, so null and empty texts are unchanged. Rows with the same id and text are
    treated as one document and get the same result. Different texts with one id are ordered by hash.
    """
    ratio = to_fraction(threshold)
    texts = keyed_texts(docs)
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_distinct_lines(texts, ratio))
        known_duplicates = _verify_pairs(
            store(_pairs_with_leaders(lines, ratio, store)), texts, ratio, store
        )
        pairs = _remaining_pairs(lines, known_duplicates, ratio, passes, store)
        duplicates = broadcast_if_small(
            known_duplicates.union(_verify_pairs(pairs, texts, ratio, store))
        )
        kept_lines = (
            lines.join(duplicates, "place", "left_anti")
            .select("place.*")
            .groupBy("key")
        )
        kept_lines = stored(
            kept_lines.agg(F.collect_list("line_no").cast("array<int>").alias("lines"))
        )
    temp_col = temp_column_name()
    docs = join_on_document_key(
        docs, broadcast_if_small(kept_lines, "64 + 4L * size(lines)"), temp_col
    )
    return flatten_struct(
        docs,
        apply_in_chunks(_filter_lines, _CLEANED_SCHEMA, "text", f"{temp_col}.lines"),
    ).drop(temp_col)


def _distinct_lines(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one sketch per distinct word set, with the position (`place`) of its first line."""
    rarity = texts.sparkSession.sparkContext.broadcast(build_rarity_table(texts))
    sketches = apply_in_chunks(
        partial(_sketch_lines, rarity, threshold), _SKETCHES_SCHEMA, "text"
    )
    lines = texts.select("key", sketches.alias("lines")).selectExpr(
        "key", "inline(lines)"
    )
    lines = lines.withColumn("place", F.struct("key", "line_no")).drop("key", "line_no")
    return top_n_per_group(lines, ["digest", "size"], "place").drop("digest")


def _sketch_lines(rarity: Broadcast, threshold: Fraction, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    newline_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    word_counts = np.diff(np.searchsorted(words.starts, newline_offsets))
    lines = np.flatnonzero(word_counts)
    first_lines = np.searchsorted(newline_offsets, words.offsets - 1)
    lines_per_text = np.diff(np.searchsorted(lines, first_lines))
    line_indices = np.repeat(np.arange(len(lines)), word_counts[lines])
    sets = Sets(line_indices, rarity_sort_keys(words.hashes, rarity.value), len(lines))

    numerator, denominator = threshold.as_integer_ratio()
    prefix_sizes = sets.sizes * (denominator - numerator) // denominator + 1
    rows, offsets = element_indices(prefix_sizes)
    prefixes = sets.values[sets.bounds[rows] + offsets]
    # Words that occur only once in the corpus sort first and cannot match another line.
    is_singleton = occurs_once(prefixes)
    n_skipped = np.bincount(rows[is_singleton], minlength=len(lines))

    # Near duplicates differ in rare words but tend to share the words around the prefix boundary.
    boundary_offsets = np.minimum(
        prefix_sizes[:, None] + np.arange(-1, 2), sets.sizes[:, None] - 1
    )
    boundary_words = sets.values[sets.bounds[:-1, None] + boundary_offsets]
    anchors = mix64(boundary_words[:, :-1]) + boundary_words[:, 1:]
    sketches = to_struct_array(
        line_no=lines - np.repeat(first_lines[:-1], lines_per_text),
        size=sets.sizes,
        digest=sets.digests(),
        bitmap=sets.bitmaps(_BITMAP_LONGS),
        skipped=n_skipped,
        prefix=to_list_array(
            prefix_sizes - n_skipped, prefixes[~is_singleton].view(np.int64)
        ),
        anchors=to_list_array(np.full(len(lines), 2), anchors.ravel().view(np.int64)),
    )
    return to_list_array(lines_per_text, sketches)


def _pairs_with_leaders(
    lines: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Pair each line in a large anchor bucket with the two closest leaders that may match it."""
    # Comparing `place` structs in array functions is slow, so look up leaders by a hash (`tag`).
    member_sql = "struct(place, size, bitmap, xxhash64(place) AS tag) AS b"
    members = lines.selectExpr("explode(anchors) AS anchor", member_sql)
    large_buckets = (
        members.groupBy("anchor")
        .count()
        .filter(f"count > {_LARGE_BUCKET_SIZE}")
        .select("anchor")
    )
    members = store(
        members.join(broadcast_if_small(store(large_buckets)), "anchor", "left_semi")
    )
    leaders = top_n_per_group(members, ["anchor"], "b.place", _MAX_LEADERS).groupBy(
        "anchor"
    )
    leaders = leaders.agg(F.sort_array(F.collect_list("b")).alias("leaders"))
    earlier_sql = "slice(leaders, 1, pmod(array_position(leaders.tag, b.tag) - 1, size(leaders) + 1))"
    sort_key_sql = f"({hamming_distance_sql(_BITMAP_LONGS)}) * {_MAX_LEADERS} + i"
    score_sql = (
        f"(a, i) -> if({may_match_sql(threshold, _BITMAP_LONGS)}, {sort_key_sql}, NULL)"
    )
    closest_sql = (
        f"slice(sort_array(array_compact(transform({earlier_sql}, {score_sql}))), 1, 2)"
    )
    positions_sql = f"explode(transform({closest_sql}, distance -> leaders[distance % {_MAX_LEADERS}].place))"
    pairs = lookup(members, leaders, "anchor").selectExpr(
        f"{positions_sql} AS earlier", "b.place AS later"
    )
    return pairs.filter("earlier < later").distinct()


def _remaining_pairs(
    lines: DataFrame,
    known_duplicates: DataFrame,
    threshold: Fraction,
    passes: int,
    store: Store,
) -> DataFrame:
    """Return candidate pairs whose later line is not already a known duplicate.

    Known duplicates are never joined with each other.
    """
    duplicate_flags = broadcast_if_small(
        known_duplicates.withColumn("is_settled", F.lit(True))
    )
    entries = _prefix_entries(lines.join(duplicate_flags, "place", "left"))
    unresolved = entries.filter("is_settled IS NULL")
    pairs = []
    for pass_no in range(passes):
        pass_filter = f"pmod(word, {passes}) = {pass_no}"
        pairs.append(
            store(
                _prefix_pairs(
                    unresolved.filter(pass_filter),
                    entries.filter(pass_filter),
                    threshold,
                )
            )
        )
    duplicate_entries = _prefix_entries(store(lines.join(duplicate_flags, "place")))
    words = broadcast_if_small(duplicate_entries.select("word").distinct())
    pairs.append(
        store(
            _prefix_pairs(
                duplicate_entries, lookup(unresolved, words, "word"), threshold
            )
        )
    )
    return union_all(pairs)


def _prefix_entries(lines: DataFrame) -> DataFrame:
    """Explode prefixes into one row per `word`; `onward` counts it and the set's remaining words.

    These rows dominate shuffle and sort volume, and a flat schema makes them much smaller.
    """
    bitmap_cols = (f"bitmap[{i}] AS bits{i}" for i in range(_BITMAP_LONGS))
    columns = ["place.key.*", "place.line_no", "size", *bitmap_cols, "is_settled"]
    lines = lines.selectExpr(*columns, "size - skipped AS onward", "prefix")
    entries = lines.selectExpr("*", "posexplode(prefix) AS (step, word)")
    return entries.withColumn("onward", F.expr("onward - step")).drop("prefix", "step")


def _entry_struct_sql(side: str) -> str:
    """Build the SQL struct for one side of the join, restoring its nested `place` and `bitmap`."""
    position_sql = (
        f"struct(struct({side}.doc_id, {side}.digest) AS key, {side}.line_no) AS place"
    )
    bitmap_sql = (
        f"array({', '.join(f'{side}.bits{i}' for i in range(_BITMAP_LONGS))}) AS bitmap"
    )
    return f"struct({position_sql}, {bitmap_sql}, {side}.size, {side}.onward, {side}.is_settled) AS {side}"


def _prefix_pairs(
    larger: DataFrame, smaller: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join prefix entries on `word` and return the candidate pairs that pass the filters.

    The smaller set `b` must share a larger fraction of its words, so it uses a shorter prefix.
    Adaptive query execution handles the skew caused by frequent words.
    """
    numerator, denominator = threshold.as_integer_ratio()
    smaller = smaller.filter(
        f"{denominator + numerator} * onward >= {2 * numerator} * size"
    )
    conditions = [
        "b.size <= a.size",
        # Positional filter: if this is the first shared word, only it and later words can overlap.
        f"{denominator + numerator} * least(a.onward, b.onward) >= {numerator} * (a.size + b.size)",
        may_match_sql(threshold, _BITMAP_LONGS),
        "(b.size < a.size OR b.place < a.place)",
        "if(b.place < a.place, a.is_settled, b.is_settled) IS NULL",
    ]
    pairs = larger.alias("a").join(smaller.alias("b"), "word")
    # The optimizer simplifies these structs away and pushes the predicates into the join.
    pairs = pairs.selectExpr(_entry_struct_sql("a"), _entry_struct_sql("b")).filter(
        " AND ".join(conditions)
    )
    pair_cols = [
        "least(a.place, b.place) AS earlier",
        "greatest(a.place, b.place) AS later",
    ]
    return pairs.selectExpr(*pair_cols).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Verify candidate pairs and return the position (`place`) of the later line in each match."""
    positions = pairs.selectExpr("inline(array(earlier, later))")
    line_numbers = store(
        positions.groupBy("key").agg(F.collect_set("line_no").alias("numbers"))
    )
    candidates = texts.join(
        broadcast_if_small(line_numbers, "64 + 8L * size(numbers)"), "key"
    )
    select_lines_sql = (
        "lines -> transform(numbers, n -> struct(n AS line_no, lines[n] AS text))"
    )
    candidates = candidates.selectExpr(
        "key", rf"inline(transform(array(split(text, '\n')), {select_lines_sql})[0])"
    )
    members = store(
        candidates.selectExpr("struct(key, line_no) AS member", "text").distinct()
    )
    matches = confirmed(pairs.distinct(), members, 1, threshold)
    return store(matches.selectExpr("later AS place").distinct())


def _filter_lines(texts: pa.Array, kept_lines: pa.Array) -> pa.Array:
    cleaned_texts = []
    line_counts = []
    removed_lines = []
    for text, kept_indices in zip(
        texts.cast(pa.binary()).to_pylist(), kept_lines.to_pylist()
    ):
        lines = (text or b"").split(b"\n")
        nonblank_indices = {
            line_no for line_no, line in enumerate(lines) if line.strip()
        }
        removed_indices = nonblank_indices.difference(kept_indices or ())
        remaining = (
            line for line_no, line in enumerate(lines) if line_no not in removed_indices
        )
        cleaned_texts.append(b"\n".join(remaining) if removed_indices else text)
        line_counts.append(len(nonblank_indices))
        removed_lines.append(sorted(removed_indices))
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_lines=line_counts,
        removed_lines=pa.array(removed_lines, pa.list_(pa.int32())),
    )
