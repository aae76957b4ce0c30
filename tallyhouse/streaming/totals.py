"""Incremental daily or monthly totals that support late-arriving rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.layout import DatePartitionedTable


def merge_into_totals(
    totals: DatePartitionedTable,
    deltas: DataFrame,
    key: Sequence[str],
    agg_exprs: Sequence[Column],
    micro_batch_id: int,
) -> None:
    """Merge `deltas`, which must have the same schema as the stored rows, into `totals`.

    The first column of `key` must be the table's date column. Only dates on or after the earliest
    delta are read and rewritten.
    """
    if not totals.exists:
        totals.append_dated(deltas.groupBy(*key).agg(*agg_exprs), micro_batch_id)
    elif earliest_date := deltas.agg(F.min(key[0])).first()[0]:
        combined = deltas.unionByName(totals.read_since(earliest_date))
        totals.replace_since(
            earliest_date, combined.groupBy(*key).agg(*agg_exprs), micro_batch_id
        )
