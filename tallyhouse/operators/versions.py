"""Deduplicate versioned records by selecting the latest version of each key.

Versions are ordered by update timestamp. Ties are broken by the remaining columns from left to
right, with nulls lowest, so the result is deterministic regardless of input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import UPDATE_TIMESTAMP


def get_latest(
    versions: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version of each key, with the key and `columns` (all by default).

    Spark applies the rank limit both before and after the shuffle, so each task shuffles at most
    one row per key, regardless of how many versions the key has.
    """
    value_columns = (
        [c for c in versions.columns if c not in key] if columns is None else columns
    )
    order_by = ", ".join(
        f"{column} DESC" for column in _ordering_columns(versions, key, value_columns)
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS _rank"
    return (
        versions.selectExpr(*key, *value_columns, rank_expr)
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_latest_with_aggregates(
    versions: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Like `get_latest`, but also compute named aggregates over all versions of each key."""
    latest = F.expr(
        f"max(struct({', '.join(_ordering_columns(versions, key, columns))})) AS _newest"
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = versions.groupBy(*key).agg(latest, *agg_exprs)
    return grouped.selectExpr(
        *key, *(f"_newest.{c} AS {c}" for c in columns), *aggregates
    )


def get_latest_per_day(
    versions: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version per key and `day`. Days without a version produce no row."""
    return get_latest(
        versions.withColumn("day", F.to_date(UPDATE_TIMESTAMP)), [*key, "day"], columns
    )


def _ordering_columns(
    versions: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> list[str]:
    """Return the sort columns: the update timestamp, followed by the tie-breakers.

    Columns after the last requested one cannot affect the result, so they are pruned.
    """
    tie_breakers = [
        c for c in versions.columns if c not in key and c != UPDATE_TIMESTAMP
    ]
    while tie_breakers and tie_breakers[-1] not in value_columns:
        tie_breakers.pop()
    return [UPDATE_TIMESTAMP, *tie_breakers]
