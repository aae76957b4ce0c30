"""Product recommendations for each customer.

A product's score is its popularity, boosted by the customer's affinity for its product line
relative to all customers. The boost preserves the popularity order within a line, so the top
products overall must be among the top unpurchased products of some candidate pool (`shelf`): either
all products, or a line the customer has bought from. Scoring only those candidates gives exact
results at a cost linear in the number of purchases.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranges import Ranges, number_rows
from tallyhouse.plans.control import scheduled
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import ORDERDETAILS, ORDERS, PRODUCTS

# Smoothing prior: each customer starts with this many purchases following the global distribution.
PRIOR_PURCHASES = 30
# A customer's contribution to a product's popularity halves this long after their last purchase.
_HALF_LIFE_DAYS = 180
_ALL_PRODUCTS = "all"
_STRIDE = 10_000


def product_recommendations(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Recommend unpurchased products to each customer, using orders before the batch date."""
    source, batch = scheduled(spark, source_dir)
    orders = source.current(ORDERS, "orderdate", "customernumber").dropna()
    age_days = F.datediff(F.lit(batch.day), F.max("orderdate"))
    # Integer sums don't depend on the order of addition, which keeps rankings deterministic.
    weight = F.ceil(1000 * F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    past_orders = orders.filter(F.col("orderdate") < batch.day)
    purchases = (
        lookup(source.versions(ORDERDETAILS), past_orders, "ordernumber")
        .groupBy("customernumber", "productcode")
        .agg(weight.alias("weight"))
    )
    purchases = lookup(
        purchases, source.current(PRODUCTS, "productline"), "productcode", "left"
    )
    return recommend(materialize(purchases), places)


def recommend(purchases: DataFrame, places: int) -> DataFrame:
    """Return each customer's top `places` products among those bought only by other customers.

    `purchases` has one row per `customernumber` and `productcode`, with its `productline` and the
    `weight` it contributes to the product's popularity.
    """
    pools = F.array(
        F.lit(_ALL_PRODUCTS), F.concat_ws(" ", F.lit("line"), "productline")
    )
    pool_purchases = purchases.withColumn("shelf", F.explode(pools))
    ranking = _rank_by_popularity(pool_purchases)
    products = ranking.select("position", "productcode", "popularity")
    ranges = _candidate_ranges(pool_purchases, ranking, places)
    ranges = lookup(
        ranges, _score_lower_bounds(ranges, products), "customernumber", "left"
    )
    scores = (
        lookup(_explode_positions(ranges), products, "position")
        .filter("popularity * boost >= zeroifnull(floor)")
        .groupBy("customernumber", "productcode")
        .agg(F.max(F.expr("popularity * boost")).alias("score"))
        .join(purchases.hint("merge"), ["customernumber", "productcode"], "left_anti")
    )
    score_window = Window.partitionBy("customernumber").orderBy(
        F.desc("score"), "productcode"
    )
    ranked = scores.withColumn("place", F.row_number().over(score_window))
    return ranked.filter(F.col("place") <= places).select(
        "customernumber", "place", "productcode"
    )


def _rank_by_popularity(pool_purchases: DataFrame) -> DataFrame:
    """Assign a global `position` to products, ordered by pool and then descending popularity."""
    product_stats = materialize(
        pool_purchases.groupBy("shelf", "productcode")
        .agg(F.sum("weight").alias("popularity"), F.count("*").alias("buyers"))
        .withColumn("obscurity", -F.col("popularity"))
    )
    ranges = Ranges.over(product_stats, ["shelf", "obscurity", "productcode"])
    return materialize(number_rows(product_stats, ranges, "position"))


def _candidate_ranges(
    pool_purchases: DataFrame, ranking: DataFrame, places: int
) -> DataFrame:
    """Return the range of candidate positions, `first` to `last`, per customer and pool.

    Each range contains at least `places` unpurchased products, unless the pool is too small
    (`runs_out`), in which case it covers the whole pool.
    """
    total_buyers = (
        ranking.filter(F.col("shelf") == _ALL_PRODUCTS).agg(F.sum("buyers")).scalar()
    )
    pool_bounds = ranking.groupBy("shelf").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("buyers").alias("buyers"),
    )
    counts = pool_purchases.groupBy("customernumber", "shelf").agg(
        F.count("*").alias("bought")
    )
    lift = F.col("bought") / (PRIOR_PURCHASES * F.col("buyers") / total_buyers)
    return lookup(counts, pool_bounds, "shelf").select(
        "customernumber",
        "shelf",
        F.when(F.col("shelf") == _ALL_PRODUCTS, 1).otherwise(1 + lift).alias("boost"),
        "first",
        F.expr(f"least(last, first + bought + {places} - 1) AS last"),
        F.expr(f"last < first + bought + {places} - 1 AS runs_out"),
    )


def _score_lower_bounds(ranges: DataFrame, products: DataFrame) -> DataFrame:
    """Return a lower bound on each customer's top scores, based on unboosted popularity."""
    ends = ranges.filter((F.col("shelf") == _ALL_PRODUCTS) & ~F.col("runs_out"))
    ends = ends.selectExpr("customernumber", "last AS position")
    return lookup(ends, products, "position").selectExpr(
        "customernumber", "popularity AS floor"
    )


def _explode_positions(ranges: DataFrame) -> DataFrame:
    """Explode ranges to one row per position, splitting long ones across tasks to avoid skew."""
    chunks = ranges.withColumn(
        "first", F.expr(f"explode(sequence(first, last, {_STRIDE}))")
    )
    return chunks.repartition("customernumber", "first").selectExpr(
        "customernumber",
        "boost",
        "floor",
        f"explode(sequence(first, least(last, first + {_STRIDE} - 1))) AS position",
    )
