"""Near-duplicate document clustering with one-permutation MinHash and LSH.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash. Empty bins
are filled from other bins using a fixed random probe sequence per bin (Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing", 2017). Documents whose signatures match on an
entire band share an LSH bucket.

Candidate pairs form a star in each bucket: every member is compared with the first, so n near
duplicates need n comparisons. If a bucket still spans multiple connected components, members outside
its largest component are compared with the rest. This preserves connectivity within each bucket,
and every edge is verified.
"""

from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import apply_in_chunks, to_list_array, mix64, to_struct_array
from tallyhouse.llm.similarity import (
    Sets,
    to_fraction,
    confirmed,
    may_match_sql,
    shingle_sets,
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
)
from tallyhouse.llm.words import Words
from tallyhouse.operators.components import component_roots
from tallyhouse.operators.lookup import lookup

_BITMAP_LONGS = 16
_SKETCH_SCHEMA = "struct<size: bigint, digest: bigint, bitmap: array<bigint>, buckets: array<bigint>>"
_EMPTY = np.iinfo(np.uint64).max


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_size: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Each document is represented by its distinct shingles of `width` words, or by a single shingle
    if it has fewer words. Text is split on ASCII whitespace, and A-Z are lowercased. Two documents
    match if their Jaccard similarity is at least `threshold`. `component_id` is the minimum id in
    the connected component, and the document with that id is marked `kept`. LSH misses a pair with
    similarity s with probability about (1 - s ** band_size) ** bands, or three in a million at
    s = 0.8 with the defaults.

    Texts that are null or contain no words never match. Rows with a null id never match either, and
    are kept with a null component. Rows with the same id and text get the same result, while
    different texts with the same id are separate documents. Other columns are ignored.
    """
    clusters = _cluster_documents(docs, width, to_fraction(threshold), bands, band_size)
    return clusters.selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "root.doc_id AS component_id",
        "key.doc_id <=> root.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_size: int = 5,
) -> DataFrame:
    """Return exactly one row per cluster found by `find_near_duplicates`, preserving all columns."""
    clusters = _cluster_documents(docs, width, to_fraction(threshold), bands, band_size)
    duplicate_keys = clusters.groupBy("key", F.expr("key = root AS is_root")).count()
    duplicate_keys = stored(
        duplicate_keys.filter("NOT is_root OR count > 1").drop("count")
    )
    temp_col = temp_column_name()
    unique_docs = join_on_document_key(
        docs, broadcast_if_small(duplicate_keys), temp_col, "left_anti"
    )
    duplicate_roots = duplicate_keys.filter("is_root")
    if duplicate_roots.isEmpty():
        return unique_docs
    root_copies = join_on_document_key(
        docs, broadcast_if_small(duplicate_roots), temp_col, "inner"
    )
    return unique_docs.union(root_copies.dropDuplicates([temp_col]).drop(temp_col))


def signatures(sets: Sets, num_bins: int) -> np.ndarray:
    """Compute the densified one-permutation MinHash signature of each non-empty set."""
    hashes = mix64(sets.values)
    min_hashes = np.full(len(sets.sizes) * num_bins, _EMPTY, np.uint64)
    np.minimum.at(
        min_hashes,
        sets.rows * num_bins + (hashes % num_bins).view(np.int64),
        hashes >> 1,
    )
    min_hashes = min_hashes.reshape(-1, num_bins)[sets.sizes > 0]
    densified = min_hashes.copy()
    rows, columns = np.nonzero(min_hashes == _EMPTY)
    attempts = count(1)
    while len(rows):
        probe_bins = (
            mix64(np.arange(num_bins) + next(attempts) * num_bins) % num_bins
        ).view(np.int64)
        densified[rows, columns] = probed_hashes = min_hashes[rows, probe_bins[columns]]
        rows = rows[probed_hashes == _EMPTY]
        columns = columns[probed_hashes == _EMPTY]
    return densified


def _cluster_documents(
    docs: DataFrame, width: int, threshold: Fraction, bands: int, band_size: int
) -> DataFrame:
    """Return each row's `key`, its shingle set `size`, and its cluster's minimum key as `root`."""
    texts = keyed_texts(docs)
    sketch = apply_in_chunks(
        partial(_sketch_documents, width, bands, band_size), _SKETCH_SCHEMA, "text"
    )
    with scratch_tables(docs.sparkSession) as store:
        df = texts.select("key", sketch.alias("sketch")).select("key", "sketch.*")
        is_eligible = F.expr("size > 0 AND key.doc_id IS NOT NULL")
        df = store(df.withColumn("digest", F.when(is_eligible, F.col("digest"))))
        sketches = store(
            top_n_per_group(df.filter("digest IS NOT NULL"), ["digest"], "key")
        )
        verify = partial(
            _verify_pairs, texts=texts, width=width, threshold=threshold, store=store
        )

        members = store(_bucket_members(sketches))
        roots = component_roots(
            verify(store(_star_candidate_pairs(members, sketches, threshold))),
            "earlier",
            "later",
        )
        cross_pairs = store(
            _cross_group_pairs(
                store(_cross_group_members(members, roots, sketches)), threshold
            )
        )
        if not cross_pairs.isEmpty():
            roots = component_roots(roots.union(verify(cross_pairs)), "node", "root")

        df = lookup(df, sketches.selectExpr("digest", "key AS node"), "digest", "left")
        df = lookup(df, roots, "node", "left")
        return stored(df.selectExpr("key", "size", "coalesce(root, node, key) AS root"))


def _sketch_documents(
    width: int, bands: int, band_size: int, texts: pa.Array
) -> pa.Array:
    sets = shingle_sets(Words(texts), width)
    num_bins = bands * band_size
    salted_hashes = mix64(signatures(sets, num_bins) + mix64(np.arange(num_bins)))
    buckets = salted_hashes.reshape(-1, band_size).sum(axis=1).view(np.int64)
    return to_struct_array(
        size=sets.sizes,
        digest=sets.digests(),
        bitmap=sets.bitmaps(_BITMAP_LONGS),
        buckets=to_list_array(bands * (sets.sizes > 0), buckets),
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Pair each `key` in a `bucket` with its `centre` (minimum key), excluding the centre itself."""
    entries = sketches.selectExpr("explode(buckets) AS bucket", "key")
    centres = entries.groupBy("bucket").agg(
        F.min("key").alias("centre"), F.count("*").alias("n")
    )
    return lookup(entries, centres.filter("n > 1").drop("n"), "bucket").filter(
        "key <> centre"
    )


def _star_candidate_pairs(
    members: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = members.selectExpr("centre AS earlier", "key AS later").distinct()
    for join_key, alias in (("earlier", "a"), ("later", "b")):
        aliased_sketches = sketches.selectExpr(
            f"key AS {join_key}", f"struct(size, bitmap) AS {alias}"
        )
        pairs = lookup(pairs, aliased_sketches, join_key)
    return pairs.filter(may_match_sql(threshold, _BITMAP_LONGS)).select(
        "earlier", "later"
    )


def _cross_group_members(
    members: DataFrame, roots: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row includes the member's `root` and, as `main`, the most common root in its bucket.
    """
    members = lookup(members, roots.withColumnRenamed("node", "key"), "key", "left")
    members = members.selectExpr("bucket", "key", "coalesce(root, key) AS root")
    root_counts = members.groupBy("bucket", "root").count().groupBy("bucket")
    buckets = root_counts.agg(
        F.expr("max(struct(count, root)).root AS main"), F.count("*").alias("n")
    )
    members = lookup(members, buckets.filter("n > 1").drop("n"), "bucket")
    return lookup(members, sketches.select("key", "size", "bitmap"), "key")


def _cross_group_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs that could merge two components. Relies on AQE to split skewed buckets."""
    cross_group_sql = "a.bucket = b.bucket AND (b.root = b.main OR a.root < b.root)"
    join_condition = F.expr(
        f"{may_match_sql(threshold, _BITMAP_LONGS)} AND {cross_group_sql}"
    )
    pairs = (
        members.filter("root <> main")
        .alias("a")
        .join(members.alias("b"), join_condition)
    )
    pair_exprs = ["least(a.key, b.key) AS earlier", "greatest(a.key, b.key) AS later"]
    return pairs.selectExpr(*pair_exprs).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction, store: Store
) -> DataFrame:
    candidate_keys = broadcast_if_small(
        pairs.selectExpr("explode(array(earlier, later)) AS key")
    )
    candidate_texts = texts.join(candidate_keys, "key", "left_semi").withColumnRenamed(
        "key", "member"
    )
    return confirmed(pairs, store(candidate_texts.distinct()), width, threshold)
