import random

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import drop_contaminated, find_leaks, remove_spans
from tallyhouse.llm.words import ALPHANUMERIC, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_extra_columns,
    extract_words,
)
from tests.support.compare import assert_matches_sql, to_multiset

ITEMS_DDL = "item_id bigint, text string"


def brute_force_contamination(text, items, width):
    words = extract_words(text, ALPHANUMERIC)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = extract_words(item, ALPHANUMERIC)
        size = min(len(item), width)
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if item]
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            matched_positions.update(range(start, start + size))
            matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    leaks = jobs.benchmark_leaks(spark, sample_dir)
    assert_matches_sql(leaks, "benchmark_leaks", sample_dir)
    assert not leaks.filter("contaminated").isEmpty()


@pytest.mark.parametrize("index_bytes", [1 << 20, 2000])
def test_ngrams_of_all_widths_match_brute_force_in_single_or_multiple_scans(
    spark, index_bytes
):
    rng = random.Random(1)
    items = [(n, generate_text(rng, n % 9 + 2, 6)) for n in range(30)] + list(
        enumerate(EDGE_CASE_TEXTS, 40)
    )
    items += [items[3], (None, "w1, w2")]
    rows = [(n, generate_text(rng, n, 6).replace("3 ", "3-")) for n in range(60)]
    rows += [
        *((None, text) for text in EDGE_CASE_TEXTS),
        rows[30],
        (99, generate_text(rng, 20_000, 6)),
    ]
    leaks = find_leaks(
        create_df(spark, rows), create_df(spark, items, ITEMS_DDL), 4, index_bytes
    ).collect()
    assert to_multiset(row[:2] for row in leaks) == to_multiset(rows)
    for row in leaks:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            row.text, items, 4
        )


def test_removes_contaminated_spans_or_documents(spark):
    items = create_df(spark, [(7, "Où est la gare?"), (8, "the end")], ITEMS_DDL)
    rows = [
        (1, "漢字 — OÙ? Où, est LA gare. Ici. The\nend"),
        (2, "où est la the"),
        (3, "end"),
        (4, None),
    ]
    docs = with_extra_columns(create_df(spark, rows, parts=1), "spans", "n_hit", "hash")
    cleaned = remove_spans(find_leaks(docs, items))
    assert to_multiset(cleaned, "doc_id", "text") == to_multiset(
        [(1, "漢字 — OÙ? . Ici. "), *rows[1:]]
    )
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        docs.filter("doc_id > 1")
    )


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    def colliding_hashes(words, first, stop):
        return np.zeros(len(words.starts) + 1, np.uint64)[first]

    monkeypatch.setattr(Words, "phrase_hashes", colliding_hashes)
    items = create_df(spark, [(1, "b c"), (2, "x y")], ITEMS_DDL)
    row = find_leaks(create_df(spark, [(1, "a b c d")]), items).first()
    assert (row.n_hit, row.item_ids) == (2, [1])


def test_empty_tables(spark):
    docs = create_df(spark, [(1, "a b")])
    items = create_df(spark, [(1, "a b")], ITEMS_DDL)
    assert to_multiset(
        find_leaks(docs, items.limit(0)), "n_words", "n_hit"
    ) == to_multiset([(2, 0)])
    assert find_leaks(docs.limit(0), items).collect() == []
