"""Heuristics for choosing task counts so that each task's rows fit in memory."""

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000
# Up to this many rows, a single task is faster than a shuffle.
FEW_ROWS = 100_000
# With less compressed input than this, startup and commit overhead dominate a task's run time.
_MIN_BYTES_PER_TASK = 256 << 10


def estimate_num_tasks(rows: DataFrame) -> int:
    """Return a task count that scales with the row count. `rows` should be cheap to count."""
    return max(
        rows.count() // ROWS_PER_TASK, rows.sparkSession.sparkContext.defaultParallelism
    )


def count_if_broadcastable(rows: DataFrame) -> int | None:
    """Return the row count if within `FEW_ROWS` and the broadcast threshold, otherwise None."""
    if _estimate_bytes(rows) > rows.sparkSession._jconf.autoBroadcastJoinThreshold():
        return None
    count = rows.coalesce(1).count()
    return count if count <= FEW_ROWS else None


def max_write_tasks(stored: DataFrame) -> int:
    """Return the task count beyond which rewriting `stored` only produces more small files."""
    return _estimate_bytes(stored) // _MIN_BYTES_PER_TASK + 1


def _estimate_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate without running a job. For stored data this is the file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
