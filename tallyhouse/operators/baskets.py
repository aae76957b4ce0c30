"""Exact frequent item pair counts for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.upsert import with_surrogate_ids
from tallyhouse.session import materialize

ITEMS_PER_TILE = 256

# Each held-out basket uses one bit of a bigint bitmask.
_MAX_HELD_OUT = 62


def frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_size: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_support` baskets.

    `basket_items` has distinct (`basket`, `item`) rows. In the result, `both` is the co-occurrence
    count, and `baskets_a` and `baskets_b` are the per-item basket counts. Baskets of any size are
    counted, with three optimizations to pair generation:

    - Items in fewer than `min_support` baskets can't be in a frequent pair and are pruned first.
    - The `min_support - 1` largest baskets are held out. They can't make a pair frequent on their
      own, so every frequent pair appears in another basket, and their counts are added afterwards.
    - Other large baskets are split into tiles, and the tile pairs are distributed across tasks.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    num_held_out = min(min_support - 1, _MAX_HELD_OUT)
    largest = sizes.orderBy(F.desc("size"), "basket").take(num_held_out + 1)
    held_out = [row.basket for row in largest[:num_held_out]]
    items = materialize(_frequent_items(basket_items, held_out, min_support))
    candidates = lookup(
        basket_items.filter(~F.col("basket").isin(held_out)), items, "item"
    )
    if len(largest) > num_held_out and largest[num_held_out].size > tile_size:
        pairs = _tiled_pairs(candidates, sizes, tile_size)
    else:
        pairs = _pairs_within(_collect_item_ids(candidates, "basket"))
    counts = pairs.groupBy("id_a", "id_b").agg(F.count("*").alias("seen"))
    item_stats = items.selectExpr("id", "struct(item, baskets, held_out)")
    for side in "ab":
        counts = lookup(counts, item_stats.toDF(f"id_{side}", side), f"id_{side}")
        counts = counts.filter(f"seen + bit_count({side}.held_out) >= {min_support}")
    return counts.selectExpr(
        "least(a, b).item AS item_a",
        "greatest(a, b).item AS item_b",
        "seen + bit_count(a.held_out & b.held_out) AS both",
        "least(a, b).baskets AS baskets_a",
        "greatest(a, b).baskets AS baskets_b",
    ).filter(F.col("both") >= min_support)


def _frequent_items(
    basket_items: DataFrame, held_out: list, min_support: int
) -> DataFrame:
    """Return each frequent item with its basket count and a bitmask of its held-out baskets.

    Pairs are counted by a numeric `id`, which is smaller and faster to compare than the item.
    """
    bits = (
        F.when(F.col("basket") == basket, 1 << index)
        for index, basket in enumerate(held_out)
    )
    counts = basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.bit_or(F.coalesce(*bits, F.lit(0))).alias("held_out"),
    )
    return with_surrogate_ids(
        counts.filter(F.col("baskets") >= min_support), ["item"], "id", loads_before=0
    )


def _collect_item_ids(basket_items: DataFrame, *group_by: str) -> DataFrame:
    """Collect sorted `ids` per group. Callers must limit each group to roughly the tile size."""
    return basket_items.groupBy(*group_by).agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )


def _pairs_within(tiles: DataFrame) -> DataFrame:
    exploded = tiles.selectExpr("ids", "posexplode(ids) AS (place, id_b)")
    return exploded.selectExpr("explode(slice(ids, 1, place)) AS id_a", "id_b")


def _tiled_pairs(
    basket_items: DataFrame, sizes: DataFrame, tile_size: int
) -> DataFrame:
    oversized = sizes.filter(F.col("size") > tile_size)
    oversized = oversized.select(
        "basket", F.ceil(F.col("size") / tile_size).alias("tiles")
    )
    tiled_items = lookup(basket_items, oversized, "basket", "left").fillna(1, "tiles")
    tiled_items = tiled_items.withColumn("tile", F.expr("pmod(xxhash64(id), tiles)"))
    tiles = _collect_item_ids(tiled_items, "basket", "tiles", "tile")
    low_tiles = tiles.filter("tile < tiles - 1").selectExpr(
        "basket",
        "tile AS low",
        "explode(sequence(tile + 1, tiles - 1)) AS high",
        "ids AS lows",
    )
    high_tiles = tiles.filter("tile > 0").selectExpr(
        "basket",
        "explode(sequence(0, tile - 1)) AS low",
        "tile AS high",
        "ids AS highs",
    )
    cross_tile_pairs = (
        low_tiles.join(high_tiles.hint("merge"), ["basket", "low", "high"])
        .selectExpr("explode(lows) AS one", "highs")
        .selectExpr("one", "explode(highs) AS other")
        .selectExpr("least(one, other) AS id_a", "greatest(one, other) AS id_b")
    )
    return _pairs_within(tiles).union(cross_tile_pairs)
