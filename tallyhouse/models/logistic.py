"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialize


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """Fit a model and return the probability of boolean `label` as an expression over `features`.

    Falls back to the smoothed base rate if the examples don't contain both classes.
    """
    feature_array = F.array(*features).cast("array<double>").alias("values")
    examples = materialize(examples.select(feature_array, label))
    class_counts = dict(examples.groupBy(label).count().collect())
    if len(class_counts) < 2:
        return F.lit(
            (class_counts.get(True, 0) + 0.5) / (sum(class_counts.values()) + 1)
        )
    training_df = examples.select(
        array_to_vector("values").alias("features"),
        F.col(label).cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(training_df)
    terms = (
        float(w) * feature
        for w, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
