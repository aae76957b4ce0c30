"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is hot, and is salted into buckets of at most about this size.
ROWS_PER_SHARE = 50_000
_SAMPLES_PER_SALT_BUCKET = 100
_MAX_HOT_KEYS = 256


class HotKeys(NamedTuple):
    """Hot key `values`, the number of salt buckets (`shares`) and the columns to hash (`by`)."""

    values: list
    shares: int
    by: list[str]


def detect_hot_keys(rows: DataFrame, key: str, *salt_by: str) -> HotKeys:
    """Detect hot values of `key` by sampling. They affect only partitioning, never results."""
    sample = (
        rows.select(key)
        .dropna()
        .sample(_SAMPLES_PER_SALT_BUCKET / ROWS_PER_SHARE, seed=0)
    )
    counts = (
        sample.groupBy(key).count().filter(F.col("count") > _SAMPLES_PER_SALT_BUCKET)
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS))
    return HotKeys(
        list(top_counts),
        max(top_counts.values(), default=0) // _SAMPLES_PER_SALT_BUCKET + 1,
        list(salt_by),
    )


def filter_by_keys(few: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Filter `rows`, which are unique on `key`, to the keys in the small DataFrame `few`.

    The result is marked for broadcast, so joining it to `few` needs no shuffle.
    """
    return F.broadcast(
        rows.join(F.broadcast(few.selectExpr(*key)), list(key), "left_semi")
    )


def lookup(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to `parents`, which have one row per `key`. Null keys never match.

    Spark broadcasts `parents` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if neither of the join's shuffles is shared.
    It won't split if the join reuses the partitioning of an upstream aggregate, such as selecting
    the latest rows, or if a downstream aggregate reuses the join's. Joining on
    `coalesce(key, key)`, which the planner doesn't recognize as the key, prevents both.

    By default AQE only splits partitions above 256 MB compressed, which can take gigabytes of task
    memory. Keys in `hot` are salted up front, with the parent row replicated to each salt bucket.
    If `hot` is given but lists no keys, the join may share its shuffle with adjacent operations.
    """
    parents = parents.withColumnRenamed(key, "_parent")
    join_condition = F.expr(f"coalesce({key}, {key}) = coalesce(_parent, _parent)")
    if hot and hot.values:
        max_salt = F.when(F.col("_parent").isin(hot.values), hot.shares - 1).otherwise(
            0
        )
        parents = parents.withColumn(
            "_share", F.explode(F.sequence(F.lit(0), max_salt))
        )
        salt = F.when(
            F.col(key).isin(hot.values), F.pmod(F.xxhash64(*hot.by), hot.shares)
        )
        join_condition &= salt.otherwise(0) == F.col("_share")
    elif hot:
        join_condition = F.col(key) == F.col("_parent")
    return rows.join(parents, join_condition, how).drop("_parent", "_share")
