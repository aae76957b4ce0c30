"""Models beat simple baselines on held-out data, avoid data leakage and handle dirty input."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.models.recommendations import PRIOR_PURCHASES, recommend
from tests.support.compare import assert_matches_sql, to_multiset, fetch_sql_rows
from tests.support.dirty import generate_dirty_tables
from tests.support.tables import day, create_df, to_money, version, write_source


@pytest.fixture(scope="module")
def large_dir(samples):
    return str(samples / "sf0.1")


def result(spark, name, source_dir) -> pd.DataFrame:
    return JOBS[name](spark, source_dir).toArrow().to_pandas()


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def split_purchases_by_batch_date(source_dir):
    """Return each customer's products bought before the batch date, and on or after it."""
    past, future = defaultdict(set), defaultdict(set)
    for customer, product, is_past in fetch_sql_rows("purchases", source_dir):
        (past if is_past else future)[customer].add(product)
    return past, future


def test_cancellation_risk_meets_lead_time_baseline_and_is_calibrated(spark, large_dir):
    pdf = result(spark, "order_cancellation_risk", large_dir)
    lead_time_auc = compute_roc_auc(pdf.lead_days, pdf.cancelled)
    assert compute_roc_auc(pdf.risk, pdf.cancelled) >= lead_time_auc - 0.02
    assert pdf.risk.mean() == pytest.approx(pdf.cancelled.mean(), abs=0.05)


def test_repurchase_score_beats_recency_and_constant_baselines(spark, large_dir):
    pdf = result(spark, "customer_repurchase_score", large_dir)
    recency_auc = compute_roc_auc(-pdf.recency_days, pdf.reordered)
    assert compute_roc_auc(pdf.score, pdf.reordered) > recency_auc
    assert ((pdf.score - pdf.reordered) ** 2).mean() < pdf.reordered.var(ddof=0)


def test_demand_forecast_beats_previous_month_baseline(spark, large_dir):
    pdf = result(spark, "product_demand_forecast", large_dir)
    errors = pdf[["forecast_quantity", "previous_quantity"]].sub(
        pdf.actual_quantity, axis=0
    )
    assert errors.forecast_quantity.abs().sum() < errors.previous_quantity.abs().sum()


def test_segments_have_lower_inertia_than_single_feature_quintiles(spark, large_dir):
    pdf = result(spark, "customer_segments", large_dir)
    features = np.log1p(
        pdf[["recency_days", "order_count", "order_amount"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    centroids = features.groupby(pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    for feature in features:
        quintiles = pd.qcut(features[feature].rank(method="first"), 5, labels=False)
        assert compute_inertia(pdf.segment) < compute_inertia(quintiles)


def test_recommendation_hits_meet_popularity_baseline(spark, large_dir):
    past, future = split_purchases_by_batch_date(large_dir)
    buyer_counts = Counter(
        product for products in past.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        product in future[customer]
        for customer, purchased in past.items()
        for product in islice((p for p in best_sellers if p not in purchased), 10)
    )
    pdf = result(spark, "product_recommendations", large_dir)
    hits = sum(
        row.productcode in future[row.customernumber] for row in pdf.itertuples()
    )
    assert hits >= baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(1)
    purchases = {(int(rng.integers(25)), int(rng.geometric(0.05))) for _ in range(400)}
    rows = [(c, f"P{p}", [None, "all", "Ships"][p % 3], 100 + c) for c, p in purchases]
    line_by_product = {row[1]: row[2] for row in rows}
    line_sales = Counter(row[2] for row in rows)
    popularity = {
        code: sum(row[3] for row in rows if row[1] == code) for code in line_by_product
    }
    expected = []
    for customer in {row[0] for row in rows}:
        purchased = {row[1] for row in rows if row[0] == customer}
        purchases_by_line = Counter(line_by_product[code] for code in purchased)
        boost = {
            line: 1 + purchases_by_line[line] / (PRIOR_PURCHASES * sales / len(rows))
            for line, sales in line_sales.items()
        }
        ranked = sorted(
            set(line_by_product) - purchased,
            key=lambda c: (-popularity[c] * boost[line_by_product[c]], c),
        )
        expected += [(customer, rank, code) for rank, code in enumerate(ranked[:4], 1)]
    ddl = "customernumber bigint, productcode string, productline string, weight bigint"
    assert to_multiset(recommend(create_df(spark, ddl, rows), places=4)) == to_multiset(
        expected
    )


def test_recommends_unpurchased_products_to_every_buyer_on_dirty_data(spark, dirty_dir):
    past, _ = split_purchases_by_batch_date(dirty_dir)
    all_products = set().union(*past.values())
    pdf = result(spark, "product_recommendations", dirty_dir)
    assert set(pdf.customernumber) <= set(past)
    for customer, purchased in past.items():
        customer_pdf = pdf[pdf.customernumber == customer]
        candidates = all_products - purchased
        assert sorted(customer_pdf.place) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            customer_pdf.productcode.is_unique
            and set(customer_pdf.productcode) <= candidates
        )


# Per model: the SQL file for the non-prediction columns, then the lower and upper bounds
# of the prediction (the last column).
MODEL_GROUND_TRUTH = {
    "order_cancellation_risk": ("new_order_outcomes", 0, 1),
    "customer_repurchase_score": ("buyer_outcomes", 0, 1),
    "customer_segments": ("buyer_habits", 0, 4),
    "product_demand_forecast": ("product_demand", 0, 1e12),
}


@pytest.mark.parametrize("name", MODEL_GROUND_TRUTH)
def test_dirty_data_yields_exact_ground_truth_and_bounded_predictions(
    spark, dirty_dir, name
):
    sql_name, lower_bound, upper_bound = MODEL_GROUND_TRUTH[name]
    result_df = JOBS[name](spark, dirty_dir)
    *exact_columns, prediction_column = result_df.columns
    assert assert_matches_sql(result_df.select(*exact_columns), sql_name, dirty_dir) > 0
    assert all(
        lower_bound <= value <= upper_bound
        for (value,) in to_multiset(result_df, prediction_column)
    )


@pytest.mark.parametrize("name", [*MODEL_GROUND_TRUTH, "product_recommendations"])
def test_future_orders_do_not_leak_into_predictions(spark, dirty_dir, tmp_path, name):
    tables = generate_dirty_tables(seed=1)
    for n in range(30):
        order_key = {"ordernumber": 1000 + n}
        dates = {"orderdate": day(20), "cancelleddate": day(21)}
        line_fields = {
            "productcode": f"P{n % 3}",
            "quantityordered": 50,
            "priceeach": to_money(9),
        }
        tables["orders"].append(version(20, customernumber=n, **order_key, **dates))
        tables["orderdetails"].append(version(20, **order_key, **line_fields))
    baseline, with_future_orders = (
        to_multiset(
            (row[0], row[-1]) for row in JOBS[name](spark, source_dir).collect()
        )
        for source_dir in (dirty_dir, write_source(tmp_path, **tables))
    )
    assert baseline <= with_future_orders


@pytest.mark.parametrize("name", MODEL_GROUND_TRUTH)
def test_model_predicts_with_only_two_orders(spark, tmp_path, name):
    orders = [
        version(n, ordernumber=n, customernumber=n, orderdate=day(n - 2))
        for n in (-1, 1)
    ]
    details = [version(0, ordernumber=1, productcode="P")]
    rows = JOBS[name](
        spark, write_source(tmp_path, orders=orders, orderdetails=details)
    ).collect()
    assert rows and all(row[-1] >= 0 for row in rows)
