"""Column-by-column comparison of two versions of a row."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def differing_columns(left: str, right: str, columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that differ between two structs or aliases.

    The comparison is null-safe. The result is null if no column differs.
    """
    diff_exprs = ", ".join(
        f"if({left}.{c} <=> {right}.{c}, NULL, '{c}')" for c in columns
    )
    return F.expr(f"nullif(concat_ws(',', {diff_exprs}), '')")
