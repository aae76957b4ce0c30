"""Helpers for materializing intermediate tables and joining results back to documents."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.session import configured, materialize, temporary_shared_dir

# Session config key for the broadcast join threshold, in estimated in-memory bytes.
BROADCAST_LIMIT_CONF = "spark.tallyhouse.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Store = Callable[[DataFrame], DataFrame]


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` in the shared directory and clean up its upstream shuffle files."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    with temporary_shared_dir(spark) as path:
        yield lambda df: stored(df, f"{path}/{uuid.uuid4().hex}")


def broadcast_if_small(df: DataFrame, row_bytes: str = "64") -> DataFrame:
    """Hint a broadcast join if the materialized `df` is small enough, otherwise a sort-merge join.

    `row_bytes` is a SQL expression for the size of a row. Spark's own estimate uses the compressed
    size, which gives no upper bound on memory usage.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
    (estimated_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return df.hint("broadcast" if estimated_bytes < limit_bytes else "merge")


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, for stages whose cost AQE underestimates from data size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def top_n_per_group(
    df: DataFrame, group_cols: list[str], order_col: str, n: int = 1
) -> DataFrame:
    """Return the first `n` rows per group, ordered by `order_col`.

    Each task shuffles only its local top `n` per group, so groups can be arbitrarily large.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(order_col))
    return df.withColumn("_rank", rank).filter(f"_rank <= {n}").drop("_rank")


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def document_key() -> Column:
    """Build the composite key that identifies and orders documents: id (nulls first), then text hash.

    Rows with the same id and text hash are one document. Rows that share only an id are distinct.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("digest"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), "text")


def join_on_document_key(
    docs: DataFrame, lookup_df: DataFrame, struct_name: str, how: str = "left"
) -> DataFrame:
    """Join `docs` to `lookup_df` on the document `key`, adding the matched row as `struct_name`."""
    lookup_df = lookup_df.select(F.struct("*").alias(struct_name))
    return docs.join(lookup_df, document_key() == lookup_df[struct_name]["key"], how)


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
