"""A many-to-one join whose single shuffle also puts the rows in storage order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.union import union_all


def range_partitioned_lookup(
    rows: DataFrame, parents: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Return the result of an inner `lookup`, range-partitioned by `key` into `num_partitions`.

    All rows with the same key go to one task, so use this only for data without hot keys.
    """
    value_columns = [column for column in parents.columns if column != key]
    combined = union_all(
        [rows, parents.select(key, F.struct(*value_columns).alias("_parent"))]
    )
    combined = combined.filter(F.isnotnull(key)).repartitionByRange(num_partitions, key)
    parent = F.first("_parent", ignorenulls=True).over(Window.partitionBy(key))
    children = combined.withColumn("_found", parent).filter(
        "_parent IS NULL AND _found IS NOT NULL"
    )
    return children.select(*rows.columns, "_found.*")
