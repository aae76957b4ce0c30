"""Type 2 slowly changing dimension (SCD2) histories and as-of joins."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.batch import Batch
from tallyhouse.operators.ranges import VALUES_PER_RANGE, Ranges
from tallyhouse.operators.upsert import UPDATED_AT
from tallyhouse.operators.versions import get_latest
from tallyhouse.sources.schemas import UPDATE_TIMESTAMP

ACTIVE_FLAG = "dw_active_record_ind"


def init_history(current: DataFrame, batch: Batch) -> DataFrame:
    """Create an active history row, effective from the batch date, for each row of `current`."""
    return current.withColumns(
        {
            "effective_from_date": F.lit(batch.day),
            "effective_to_date": F.lit(None).cast("date"),
            ACTIVE_FLAG: F.lit(1),
            **batch.audit_columns("create_"),
            "update_etl_batch_no": F.lit(None).cast("bigint"),
            "update_etl_batch_date": F.lit(None).cast("date"),
            UPDATED_AT: F.lit(None).cast("timestamp_ntz"),
        }
    )


def merge_history(
    active: DataFrame,
    current: DataFrame,
    key: str,
    tracked: str,
    batch: Batch,
    *,
    null_is_value: bool = False,
) -> DataFrame:
    """Merge the `current` values of some or all keys into the `active` history rows.

    A row whose value has changed is closed on the day before the batch date. Keys left without an
    active row get a new one. Changes to or from null are ignored unless `null_is_value` is set.
    A single join handles both closing and inserting, with each changed key producing two rows.
    """
    old = active.select(key, F.struct(*active.columns).alias("old"))
    new = init_history(current.select(key, tracked), batch)
    new = new.select(key, F.struct(*active.columns).alias("new"))
    equality_op = "<=>" if null_is_value else "="
    changed = F.expr(
        f"new IS NOT NULL AND NOT old.{tracked} {equality_op} new.{tracked}"
    )
    updates = {
        "effective_to_date": F.date_sub(F.lit(batch.day), 1),
        ACTIVE_FLAG: F.lit(0),
        **batch.audit_columns("update_"),
        UPDATED_AT: batch.time(),
    }
    closed = [
        updates[c].alias(c) if c in updates else f"old.{c}" for c in active.columns
    ]
    output_rows = (
        F.when(F.isnull("old"), F.array("new"))
        .when(changed, F.array(F.struct(*closed), "new"))
        .otherwise(F.array("old"))
    )
    return old.join(new, key, "full").select(F.inline(output_rows))


def build_daily_history(
    daily: DataFrame, key: str, tracked: str, *, null_is_value: bool = False
) -> DataFrame:
    """Build in one pass the history that running `merge_history` day by day would produce.

    `daily` has at most one row per key and `day`, so window size is bounded by the number of days.
    """
    window = Window.partitionBy(key).orderBy("day")
    value = F.col(tracked)
    if null_is_value:
        changed = ~value.eqNullSafe(F.lag(value).over(window))
    else:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        can_change = F.first(value).over(preceding).isNotNull()
        changed = can_change & (
            value != F.last(value, ignorenulls=True).over(preceding)
        )
    starts = daily.withColumn(
        "starts", (F.row_number().over(window) == 1) | changed
    ).filter("starts")
    next_start = F.lead("day").over(window)
    return starts.select(
        key,
        F.col("day").alias("effective_from_date"),
        F.date_sub(next_start, 1).alias("effective_to_date"),
        tracked,
        next_start.isNull().cast("int").alias(ACTIVE_FLAG),
    )


def build_timestamped_history(
    versions: DataFrame,
    key: str,
    tracked: Sequence[str],
    range_size: int = VALUES_PER_RANGE,
) -> DataFrame:
    """Build a numbered history row for each timestamp at which a tracked column changes.

    Changes to or from null count. A key can have any number of timestamps, so hot keys are split
    into ranges. Changes are detected within each range, then reconciled at the range boundaries.
    """
    ranges = Ranges.over(versions, [key, UPDATE_TIMESTAMP], range_size)
    cuts_per_key = Counter(cut[key] for cut in ranges.cuts)
    hot_keys = {value for value, num_cuts in cuts_per_key.items() if num_cuts > 1}
    ranges = replace(ranges, cuts=[cut for cut in ranges.cuts if cut[key] in hot_keys])
    states = ranges.place(
        get_latest(versions, [key, UPDATE_TIMESTAMP], tracked), "range"
    )
    states = states.select(
        key, UPDATE_TIMESTAMP, "range", F.struct(*tracked).alias("state")
    )
    window = Window.partitionBy(key, "range").orderBy(UPDATE_TIMESTAMP)
    changes = (
        states.withColumn(
            "starts", ~F.col("state").eqNullSafe(F.lag("state").over(window))
        )
        .filter("starts")
        .withColumns(
            {
                "place": F.row_number().over(window),
                "until": F.lead(UPDATE_TIMESTAMP).over(window),
            }
        )
    )
    # Safe to broadcast: at most two rows per cut point, and the number of cut points is bounded.
    boundaries = F.broadcast(
        _range_boundaries(changes.filter(F.col(key).isin(hot_keys)), key)
    )
    return (
        changes.join(boundaries, [key, "range"], "left")
        .filter("place > 1 OR carries_on IS NOT TRUE")
        .selectExpr(
            key,
            "cast(place + coalesce(shift, 0) AS int) AS version_no",
            f"{UPDATE_TIMESTAMP} AS valid_from",
            "coalesce(until, next_start) AS valid_to",
            "state.*",
            "coalesce(until, next_start) IS NULL AS is_current",
        )
    )


def _range_boundaries(changes: DataFrame, key: str) -> DataFrame:
    """Return the metadata needed to merge each range of a key with its adjacent ranges."""
    range_stats = changes.groupBy(key, "range").agg(
        F.count("*").alias("changes"),
        F.min_by("state", "place").alias("first_state"),
        F.max_by("state", "place").alias("last_state"),
        F.min(UPDATE_TIMESTAMP).alias("first_stamp"),
        F.min("until").alias("second_stamp"),
    )
    key_window = Window.partitionBy(key)
    forward = key_window.orderBy("range")
    backward = key_window.orderBy(F.desc("range"))
    continues_previous = F.col("first_state").eqNullSafe(
        F.lag("last_state").over(forward)
    )
    range_stats = range_stats.withColumn("carries_on", continues_previous)
    cumulative_versions = F.sum(F.expr("changes - int(carries_on)")).over(forward)
    first_start = F.min(F.expr("if(carries_on, second_stamp, first_stamp)"))
    return range_stats.select(
        key,
        "range",
        "carries_on",
        (cumulative_versions - F.col("changes")).alias("shift"),
        first_start.over(backward.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "next_start"
        ),
    )


def join_as_of(
    facts: DataFrame, daily: DataFrame, key: str, *, keep_early: bool = False
) -> DataFrame:
    """Join each fact to its key's attributes as of the end of its `day`.

    `daily` has at most one row per key and `day`. Facts before their key's first day are dropped,
    or kept with nulls if `keep_early` is set. Uses a union and a window rather than a join; if
    facts are pre-aggregated per key and day, window size is bounded by the number of days.
    """
    attributes = [c for c in daily.columns if c not in (key, "day")]
    states = daily.select(key, "day", F.struct(*attributes).alias("_state"))
    timeline = facts.unionByName(states, allowMissingColumns=True)
    timeline = timeline.withColumn("_is_fact", F.isnull("_state"))
    window = Window.partitionBy(key).orderBy("day", "_is_fact")
    effective_state = F.last("_state", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = timeline.withColumn("_state", effective_state).filter("_is_fact")
    if not keep_early:
        matched = matched.filter("_state IS NOT NULL")
    return matched.select(*facts.columns, "_state.*")
