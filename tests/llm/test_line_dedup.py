import random
from pathlib import Path

import pytest

from tallyhouse.llm import jobs, line_dedup
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.tables import BROADCAST_LIMIT_CONF
from tallyhouse.session import get_shared_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    meets_jaccard_threshold,
    apply_random_edits,
    create_df,
    generate_text,
    with_extra_columns,
    extract_words,
)
from tests.support.compare import assert_rows_equal, to_multiset


def brute_force_line_dedup(rows, threshold="0.8"):
    seen_word_sets = []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            words = set(extract_words(line))
            candidates = (
                other
                for other in seen_word_sets
                if 2 * len(words & other) >= len(words)
            )
            if not any(
                meets_jaccard_threshold(words, other, threshold) for other in candidates
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        yield doc_id, "\n".join(retained_lines)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = list(
        to_multiset(jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    actual = to_multiset(jobs.deduplicated_lines(spark, sample_dir), "doc_id", "text")
    assert actual != to_multiset(rows)
    assert_rows_equal(actual, to_multiset(brute_force_line_dedup(rows)))


@pytest.mark.parametrize(("threshold", "passes"), [("0.8", 1), ("0.5", 2)])
def test_high_overlap_lines_match_brute_force_without_broadcasts(
    spark, configure, threshold, passes
):
    configure({BROADCAST_LIMIT_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    lines = [generate_text(rng, rng.randrange(16), vocabulary=18) for _ in range(600)]
    lines += [
        apply_random_edits(rng, base, n)
        for base in (generate_text(rng, 400), generate_text(rng, 50))
        for n in range(50)
    ]
    rng.shuffle(lines)
    rows = [(50 - i, "\n".join(lines[i::100])) for i in range(100)]
    actual = dedup_lines(create_df(spark, rows), float(threshold), passes)
    assert_rows_equal(
        to_multiset(actual, "doc_id", "text"),
        to_multiset(brute_force_line_dedup(rows, threshold)),
    )


def test_handles_edge_case_rows(spark):
    cases = [
        ((None, "a b c d e\nfirst"), "a b c d e\nfirst"),
        ((1, "A b  c d\r\n\nFIRST\nown\nown"), "\nown"),
        ((2, "twice\nfirst"), "twice"),
        ((2, "twice\nfirst"), "twice"),
        ((2, "same id\nown"), "same id"),
        ((3, "e d c b a a"), ""),
        ((4, "a b c"), "a b c"),
        ((5, "\n".join(["again"] * 50_000)), "again"),
        *(((10 + i, text), text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = with_extra_columns(
        create_df(spark, [row for row, _ in cases]), "key", "lines", "n_lines"
    )
    actual = dedup_lines(docs, passes=1)
    assert actual.columns == [*docs.columns, "removed_lines"]
    rows = actual.collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (row[0], text, "key") for row, text in cases
    )
    assert [(r.n_lines, r.removed_lines) for r in rows if r.doc_id == 1] == [
        (4, [0, 2, 4])
    ]


def test_empty_input_returns_no_rows_and_cleans_up_temp_dirs(spark):
    assert dedup_lines(create_df(spark, []), passes=1).collect() == []
    assert not list(Path(get_shared_dir(spark)).glob("scratch-*"))


def test_large_near_duplicate_group_generates_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_confirmed = line_dedup.confirmed
    base = generate_text(rng, 60)

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(line_dedup, "confirmed", record_pair_count)
    docs = create_df(
        spark, [(doc_id, apply_random_edits(rng, base, 2)) for doc_id in range(3000)]
    )
    assert to_multiset(
        dedup_lines(docs, passes=1).filter("text <> ''"), "doc_id"
    ) == to_multiset([(0,)])
    assert sum(pair_counts) < 10 * 3000


def test_filters_are_applied_in_join_condition(spark, monkeypatch):
    plans = []
    original_prefix_pairs = line_dedup._prefix_pairs

    def capture_plan(*args):
        pairs = original_prefix_pairs(*args)
        plans.append(pairs._jdf.queryExecution().optimizedPlan().toString())
        return pairs

    monkeypatch.setattr(line_dedup, "_prefix_pairs", capture_plan)
    dedup_lines(create_df(spark, [(1, "a b")]), passes=1)
    join_node = next(line for line in plans[0].splitlines() if "Join Inner" in line)
    assert "onward" in join_node and "bit_count((bits0" in join_node
