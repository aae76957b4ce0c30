import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.classifier import Classifier, evidence, features
from tallyhouse.llm.quality import filter_by_quality, score_documents, url_levels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_extra_columns,
)
from tests.support.compare import to_multiset

PAGES_DDL = "doc_id bigint, text string, url string"
LABELS_DDL = "doc_id bigint, good boolean"


def test_held_out_predictions_match_labels(spark, samples):
    sample_path = str(samples / "sf0.1")
    labels = jobs.read_quality_labels(spark, sample_path)
    docs = jobs.read_table(spark, sample_path, "documents")
    scores = score_documents(docs, labels.filter("doc_id % 4 > 0"), jobs.SITE_LEVELS)
    held_out_metrics = scores.join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    ).selectExpr(
        "avg(int(kept)) FILTER (WHERE quality AND civility) AS clean",
        "avg(int(kept)) FILTER (WHERE NOT quality) AS junk",
        "avg(int(kept)) FILTER (WHERE quality AND NOT civility) AS toxic",
    )
    keep_rates = held_out_metrics.first()
    assert (
        keep_rates.clean > 0.99 and keep_rates.junk < 0.02 and keep_rates.toxic < 0.1
    ), keep_rates


@pytest.mark.parametrize(
    ("kinds", "together", "common", "uses"),
    [(10, 6, 200, (1, 2, 5)), (600, 60, 140, (1, 2, 5)), (600, 60, 200, (2, 5))],
    ids=["few kinds", "many kinds", "common words speak for civility"],
)
def test_detects_single_toxic_term_when_training_examples_contain_many(
    kinds, together, common, uses
):
    # Both the texts and the toxic terms are synthetic.
    rng = random.Random(kinds)
    toxic_terms = [f"x{i:03}" for i in range(kinds)]

    def generate_text_with(words):
        filler = [
            f"w{rng.randrange(1000):03}" for _ in range(min(common, 200 - len(words)))
        ]
        while len(filler) + len(words) < 200:
            filler.append(
                f"{rng.choice('abcdefghijklmnopqrstuv')}{rng.randrange(1000):03}"
            )
        return " ".join(rng.sample(filler + words, 200))

    train_texts = [
        generate_text_with(rng.sample(toxic_terms, together if n < 400 else 0))
        for n in range(2000)
    ]
    model = Classifier.fit(
        features(pa.array(train_texts)), np.repeat([0.0, 1.0], [400, 1600])
    )

    def count_predicted_civil(term_lists):
        evidence_scores = (
            evidence([model], pa.array(map(generate_text_with, term_lists)))
            .flatten()
            .to_numpy()
        )
        return (evidence_scores + model.example_log_odds >= 0).sum()

    for count in uses:
        assert count_predicted_civil([term] * count for term in toxic_terms) == 0
    assert count_predicted_civil([[]] * 200) == 200


def test_site_priors_are_smoothed_by_sample_size(spark):
    rng, rows, labels = random.Random(1), [], []

    def add_labeled_docs(url, count, good_fraction):
        for i in range(count):
            is_good = i < good_fraction * count
            text = generate_text(rng, 40)
            # Simulate low-quality text with uppercase letters and exclamation marks.
            rows.append(
                (len(rows), text if is_good else text.upper().replace(" ", "!! "), url)
            )
            labels.append((len(labels), is_good))

    for host in range(20):
        for path, delta in (("a", -0.15), ("b", 0), ("c", 0.15)):
            add_labeled_docs(
                f"http://host{host}.example/{path}/", 30, 0.15 + 0.7 * host / 19 + delta
            )
    add_labeled_docs("http://sparse.example/a/", 2, 0)
    test_sites = [
        "host0.example/a",
        "host0.example/c",
        "sparse.example/a",
        "new.example/a",
        "host19.example/z",
    ]
    rows += [
        (-5 + n, "the same text everywhere", f"http://{site}/")
        for n, site in enumerate(test_sites)
    ]
    docs, labels = create_df(spark, rows, PAGES_DDL), create_df(
        spark, labels, LABELS_DDL
    )
    scores = score_documents(docs, labels, url_levels("url"), max_examples=400)
    test_rows = sorted(scores.filter("doc_id < 0").collect())
    assert len({round(row.good_evidence, 9) for row in test_rows}) == 1
    for column in ("good_prior", "good_score"):
        assert [row[column] for row in test_rows] == sorted(
            {row[column] for row in test_rows}
        )
    bad_prior, _, sparse_prior, unseen_prior, good_prior = (
        row.good_prior for row in test_rows
    )
    assert (
        bad_prior < 0.1
        and 0.25 < sparse_prior
        and unseen_prior == pytest.approx(0.52, abs=0.03)
        and good_prior > 0.8
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b", "x"),
        (4, "x", None),
    ]
    docs = with_extra_columns(
        create_df(spark, rows, PAGES_DDL), "key", "site", "kept", "labels"
    )
    labels = create_df(
        spark,
        [(4, True), (4, None), (4, True), (0, False), (None, False), (77, False)],
        LABELS_DDL,
    )
    scores = score_documents(docs, labels, ["url", "site"])
    expected = [(n, None, False) for n in range(4)] + [
        (n, True, True) for n in (4, 4, 5, 6, 7, None)
    ]
    assert to_multiset(scores, "doc_id", "good_score > 0.5", "kept") == to_multiset(
        expected
    )
    filtered_docs = filter_by_quality(docs, labels, ["url"])
    assert to_multiset(filtered_docs) == to_multiset(
        docs.filter("doc_id >= 4 OR doc_id IS NULL")
    )


def test_empty_tables(spark):
    docs = create_df(spark, [(1, "a", "x")], PAGES_DDL)
    labels = create_df(spark, [(1, True)], LABELS_DDL)
    assert to_multiset(
        score_documents(docs, labels.limit(0), []), "good_score", "kept"
    ) == to_multiset([(0.5, True)])
    assert score_documents(docs.limit(0), labels, ["url"]).collect() == []
