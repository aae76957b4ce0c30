"""Upsert (SCD type 1) operations for keyed tables with stable surrogate ids."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup

UPDATED_AT = "dw_update_timestamp"

# Persisted ids depend on this value. It allows two million loads of four trillion new rows each.
IDS_PER_LOAD = 1 << 42
_ID_SHARDS = 1 << 16


def update_matched(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    updated_at: Column,
    *,
    keep: Collection[str] = (),
) -> DataFrame:
    """Return all stored rows, overwriting those matched in `incoming` and recording `updated_at`.

    `incoming` has one row per key. Nulls overwrite too, and a matched row counts as updated even if
    no value changes. Columns listed in `keep` or missing from `incoming` are left unchanged.
    """
    incoming_columns = set(incoming.columns)
    is_unmatched = f"new.{key[0]} IS NULL"

    def build_merge_expr(column: str) -> str:
        if column in key:
            return column
        if column == UPDATED_AT:
            return f"if({is_unmatched}, old.{column}, _at) AS {column}"
        if column in keep or column not in incoming_columns:
            return f"old.{column}"
        return f"if({is_unmatched}, old.{column}, new.{column}) AS {column}"

    joined = (
        stored.withColumn("_at", updated_at)
        .alias("old")
        .join(incoming.alias("new"), list(key), "left")
    )
    return joined.selectExpr(*map(build_merge_expr, stored.columns))


def filter_new_keys(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored`.

    Avoids an anti join, which the optimizer would push below the latest-version deduplication,
    sending all versions of a hot key to one task.
    """
    joined = incoming.join(
        stored.selectExpr(*key, "true AS _stored"), list(key), "left"
    )
    return joined.filter("_stored IS NULL").drop("_stored")


def distinct_new_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct `rows` that are not in `existing`, using null-safe equality.

    Unlike `subtract`, this deduplicates before the join, so no single task receives every copy.
    """
    is_equal = F.expr(
        " AND ".join(f"new.{column} <=> old.{column}" for column in rows.columns)
    )
    return (
        rows.distinct().alias("new").join(existing.alias("old"), is_equal, "left_anti")
    )


def with_surrogate_ids(
    rows: DataFrame, key: Sequence[str], name: str, loads_before: int
) -> DataFrame:
    """Prepend a surrogate id column called `name` to `rows`, which must be unique on `key`.

    Each load of a table uses its own id range, so existing ids need not be read. Within that range,
    keys are hashed to shards that number their rows independently. As with an identity column, the
    ids have gaps, but they depend only on the keys: a retried task or a restarted batch generates
    the same ids.
    """
    key_sql = ", ".join(key)
    shard = f"pmod(xxhash64({key_sql}), {_ID_SHARDS})"
    row_index = f"row_number() OVER (PARTITION BY {shard} ORDER BY {key_sql}) - 1L"
    first_id = loads_before * IDS_PER_LOAD + 1
    return rows.selectExpr(
        f"{first_id}L + ({row_index}) * {_ID_SHARDS} + {shard} AS {name}", "*"
    )


def resolve_self_reference(
    rows: DataFrame, key: str, id_column: str, foreign_key: str, foreign_id_column: str
) -> DataFrame:
    """Resolve `foreign_key` to the referenced row's id, keeping the existing id if unmatched."""
    targets = rows.selectExpr(f"{key} AS {foreign_key}", f"{id_column} AS _linked")
    resolved_id = F.coalesce("_linked", foreign_id_column)
    joined = lookup(rows, targets, foreign_key, "left")
    return joined.withColumn(foreign_id_column, resolved_id).drop("_linked")
