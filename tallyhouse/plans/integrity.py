"""Post-load checks for the integrity constraints that a database would normally enforce."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.history import ACTIVE_FLAG
from tallyhouse.operators.union import union_all
from tallyhouse.plans.loads import load_warehouse
from tallyhouse.plans.model import (
    HISTORIES,
    TARGETS,
    HistorySpec,
    ParentRequirement,
    Target,
)
from tallyhouse.plans.warehouse import Warehouse

# (table name, check name, results). Each result has a group's row count (`rows`) and a `fail` flag.
type Check = tuple[str, str, DataFrame]


def integrity_report(warehouse: Warehouse) -> DataFrame:
    """Return the number of rows checked and the number of violations for each constraint."""
    checks = [
        *(check for target in TARGETS for check in _target_checks(warehouse, target)),
        *(
            check
            for history in HISTORIES
            for check in _history_checks(warehouse, history)
        ),
    ]
    return union_all(
        results.selectExpr(
            f"'{table_name}' AS table_name",
            f"'{check_name}' AS check_name",
            "zeroifnull(sum(rows)) AS row_count",
            "zeroifnull(sum(if(fail, rows, 0))) AS violations",
        )
        for table_name, check_name, results in checks
    )


def _target_checks(warehouse: Warehouse, target: Target) -> Iterator[Check]:
    df = warehouse.read(target.name)
    if target.key:
        yield target.name, "unique key", _check_uniqueness(df, target.key)
    if target.id_column:
        yield target.name, "unique id", _check_uniqueness(df, [target.id_column])
    for link in target.links:
        children = (
            df.dropna(subset=link.id_column)
            if link.needed is ParentRequirement.NEVER
            else df
        )
        results = _check_referential_integrity(
            children, link.id_column, warehouse, link.parent
        )
        yield target.name, f"{link.role} exists", results
    if target.self_link:
        foreign_key = target.self_link.id_column
        results = _check_referential_integrity(
            df.dropna(subset=foreign_key), foreign_key, warehouse, target
        )
        yield target.name, "manager exists", results


def _history_checks(warehouse: Warehouse, history: HistorySpec) -> Iterator[Check]:
    """Check that each key has exactly one active row and contiguous effective date ranges.

    A key has at most one history row per batch, which bounds the window partition size.
    """
    df = warehouse.read(history.name)
    key = history.dimension.id_column
    active_counts = _count_by(df.filter(f"{ACTIVE_FLAG} = 1"), [key])
    members = warehouse.read(history.dimension.name).join(active_counts, key, "left")
    yield history.name, "one active row", members.selectExpr(
        "1 AS rows", "NOT rows <=> 1 AS fail"
    )
    window = Window.partitionBy(key).orderBy("create_etl_batch_no")
    expected_end_date = F.date_sub(F.lead("effective_from_date").over(window), 1)
    has_gap_or_overlap = ~expected_end_date.eqNullSafe(F.col("effective_to_date"))
    yield history.name, "no gaps or overlaps", df.withColumns(
        {"rows": F.lit(1), "fail": has_gap_or_overlap}
    )


def _count_by(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("rows"))


def _check_uniqueness(df: DataFrame, columns: list[str]) -> DataFrame:
    fail_conditions = ["rows > 1", *(f"{column} IS NULL" for column in columns)]
    return _count_by(df, columns).selectExpr(
        "rows", f"{' OR '.join(fail_conditions)} AS fail"
    )


def _check_referential_integrity(
    df: DataFrame, foreign_key: str, warehouse: Warehouse, parent: Target
) -> DataFrame:
    """Flag orphaned foreign keys, using a union and aggregation to avoid join skew on hot keys."""
    children = df.selectExpr(f"{foreign_key} AS id", "1 AS child")
    parents = warehouse.read(parent.name).selectExpr(parent.id_column, "0")
    agg_exprs = F.expr("sum(child) AS rows"), F.expr("min(child) = 1 AS fail")
    return children.union(parents).groupBy("id").agg(*agg_exprs)


def warehouse_integrity_check(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the dimension, fact and history tables, then check keys, references and date ranges."""
    tables = [table.name for table in (*TARGETS, *HISTORIES)]
    return integrity_report(load_warehouse(spark, source_dir, out_dir, tables))
