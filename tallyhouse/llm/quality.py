"""Document quality scoring with a text classifier and hierarchical site priors.

A classifier gives each document a likelihood ratio. The prior is estimated from the site's other
documents by hierarchical shrinkage: each host mean is shrunk toward the corpus mean, and each path
mean toward its host mean. Shrinkage strength is estimated from the corpus by the method of moments,
so a site's mean has high weight when between-site variance is high and none when it is zero. Sites
with few documents stay close to their parent's mean.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import apply_in_chunks
from tallyhouse.llm.classifier import FEATURES_SCHEMA, Classifier, evidence, features
from tallyhouse.llm.tables import (
    broadcast_if_small,
    document_key,
    top_n_per_group,
    temp_column_name,
    stored,
    join_on_document_key,
)
from tallyhouse.llm.urls import extract_host, extract_path
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.union import union_all

MAX_EXAMPLES = 5000

# Parent weight (a document pseudo-count) used when its sites differ by no more than sampling noise.
_FULL_POOLING = 1e15


def url_levels(url: Column | str) -> list[Column]:
    """Return the site hierarchy levels for a URL: host and first path segment."""
    return [extract_host(url), F.regexp_extract(extract_path(url), "^/([^/]*)/", 1)]


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return `doc_id`, three columns per criterion and a `kept` flag for each row of `docs`.

    `labels` contains `doc_id` and one column per criterion, which is true or 1 for positive
    examples. Classifiers are trained on at most `max_examples` labelled documents, sampled by id
    hash; all other steps use every document. `levels` defines the site hierarchy from coarsest to
    finest. `NAME_evidence` is the text's log likelihood ratio, `NAME_prior` is the site's prior
    probability, and `NAME_score` is the posterior. A document is kept if all its scores are at
    least `threshold`.

    Texts that are null or contain no words get null scores, are not kept, and are excluded from
    site statistics. A null level is treated as a regular site. Duplicate rows are each counted and
    get the same result. Null labels are skipped and duplicate labels are averaged. If a criterion
    lacks positive or negative examples, every document gets the smoothed positive rate, which is
    0.5 when there are no examples. Other columns are ignored.
    """
    scores = _compute_scores(docs, labels, levels, threshold, max_examples)
    return scores.select("key.doc_id", *scores.columns[1:])


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the rows of `docs` that `score_documents` marks as `kept`, unchanged."""
    scores = _compute_scores(docs, labels, levels, threshold, max_examples)
    rejected_keys = stored(scores.filter("NOT kept").select("key").distinct())
    return join_on_document_key(
        docs, broadcast_if_small(rejected_keys), temp_column_name(), "left_anti"
    )


def _compute_scores(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    threshold: float,
    max_examples: int,
) -> DataFrame:
    label_cols = [name for name in labels.columns if name != "doc_id"]
    models = _fit_classifiers(docs, labels, label_cols, max_examples)
    levels = [F.col(level) if isinstance(level, str) else level for level in levels]
    df = docs.select(
        document_key().alias("key"),
        F.array(*(level.cast("string") for level in levels))
        .cast("array<string>")
        .alias("site"),
        apply_in_chunks(partial(evidence, models), "array<double>", "text").alias(
            "evidence"
        ),
    )
    df = stored(df).withColumns(
        {
            f"own{i}": _logistic(F.col("evidence")[i] + float(model.example_log_odds))
            for i, model in enumerate(models)
        }
    )
    site_stats = _aggregate_by_site(
        df.filter("evidence IS NOT NULL"), len(levels), len(label_cols)
    )
    moments = _anova_moments(site_stats, len(label_cols))
    for depth, level_stats in enumerate(site_stats[1:], 1):
        level_stats = broadcast_if_small(
            level_stats, "128 + octet_length(to_json(site))"
        )
        level_stats = level_stats.select(
            F.col("site").alias("part"), F.struct("*").alias(f"level{depth}")
        )
        df = lookup(
            df.withColumn("part", F.slice("site", 1, depth)),
            level_stats,
            "part",
            "left",
        )
    output_cols = []
    is_kept = F.col("evidence").isNotNull()
    for i, name in enumerate(label_cols):
        prior = _prior(moments, i)
        score = _logistic(F.col("evidence")[i] + F.log(prior / (1 - prior)))
        metrics = {"evidence": F.col("evidence")[i], "prior": prior, "score": score}
        output_cols += [
            column.alias(f"{name}_{suffix}") for suffix, column in metrics.items()
        ]
        is_kept &= score >= threshold
    return df.select("key", *output_cols, is_kept.alias("kept"))


def _fit_classifiers(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_examples: int
) -> list[Classifier]:
    label_means = [F.avg(F.col(name).cast("double")) for name in label_cols]
    sampled_labels = labels.groupBy("doc_id").agg(F.array(*label_means).alias("labels"))
    sampled_labels = lookup(sampled_labels, docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features_col = apply_in_chunks(features, FEATURES_SCHEMA, "text").alias("features")
    examples = top_n_per_group(texts, ["doc_id"], "text").select(
        "doc_id", "labels", features_col
    )
    examples = examples.filter("features.n_words > 0").toArrow().sort_by("doc_id")
    models = []
    for i in range(len(label_cols)):
        label = pc.list_element(examples["labels"], i)
        train_features = examples["features"].filter(label.is_valid()).combine_chunks()
        models.append(Classifier.fit(train_features, label.drop_null().to_numpy()))
    return models


def _aggregate_by_site(
    df: DataFrame, num_levels: int, num_criteria: int
) -> list[DataFrame]:
    """Aggregate document counts (`n`) and text-only scores per level, from corpus to finest."""
    sum_inputs = {"n": "1"}
    for i in range(num_criteria):
        sum_inputs |= {f"sum{i}": f"own{i}", f"squares{i}": f"own{i} * own{i}"}
    agg_exprs = (
        F.expr(f"double(sum({expr})) AS {name}") for name, expr in sum_inputs.items()
    )
    site_stats = [
        stored(df.groupBy("site").agg(*agg_exprs)).withColumn(
            "child_squares", F.col("n")
        )
    ]
    for depth in reversed(range(num_levels)):
        agg_exprs = [F.sum(name).alias(name) for name in sum_inputs]
        by_parent = site_stats[0].groupBy(F.slice("site", 1, depth).alias("site"))
        site_stats.insert(
            0, by_parent.agg(*agg_exprs, F.expr("sum(n * n) AS child_squares"))
        )
    return site_stats


def _anova_moments(site_stats: Sequence[DataFrame], num_criteria: int) -> list[Row]:
    """Compute the nested ANOVA terms, returning one row per level."""
    terms = [
        "count(*) AS sites",
        "sum(n) AS n",
        "sum(child_squares / n) AS child_weight",
    ]
    for i in range(num_criteria):
        terms += [f"sum({name}{i}) AS {name}{i}" for name in ("sum", "squares")]
        terms.append(f"sum(sum{i} * sum{i} / n) AS explained{i}")
    by_level = union_all(site_stats).groupBy(F.size("site").alias("depth"))
    return sorted(by_level.agg(*map(F.expr, terms)).collect())


def _parent_weight(parent: Row, level: Row, i: int) -> float:
    """Return the parent mean's pseudo-count: the ratio of within-site to between-site variance."""
    if level.sites == parent.sites or level.sites == level.n:
        return _FULL_POOLING
    within_var = (level[f"squares{i}"] - level[f"explained{i}"]) / (
        level.n - level.sites
    )
    between_sum_sq = level[f"explained{i}"] - parent[f"explained{i}"]
    between_var = (between_sum_sq - (level.sites - parent.sites) * within_var) / (
        level.n - parent.child_weight
    )
    return max(within_var / between_var, 1.0) if between_var > 1e-12 else _FULL_POOLING


def _prior(moments: Sequence[Row], i: int) -> Column:
    """Return the site's leave-one-out posterior mean, to avoid double-counting the document's text."""
    if not moments:
        return F.lit(None).cast("double")
    prior = F.lit((moments[0][f"sum{i}"] + 1) / (moments[0].n + 2))
    for parent, level in zip(moments, moments[1:]):
        site = F.col(f"level{level.depth}")
        weight = _parent_weight(parent, level, i)
        prior = (site[f"sum{i}"] - F.col(f"own{i}") + weight * prior) / (
            site["n"] - 1 + weight
        )
    # Keep the prior strictly between 0 and 1 despite floating-point rounding.
    return 0.5 + (prior - 0.5) * (1 - 1e-9)


def _logistic(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
