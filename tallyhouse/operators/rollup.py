"""Daily summaries of multiple activity types, and their monthly rollups.

A daily column ending in `_apd` flags that an activity occurred. Its monthly sum counts the active
days, and the corresponding `_apm` column flags months with at least one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.batch import Batch
from tallyhouse.operators.upsert import UPDATED_AT

DAY_COLUMN = "summary_date"
MONTH_COLUMN = "start_of_the_month_date"


@dataclass(frozen=True)
class Sum:
    """The daily sum of the integer event column `value` for one activity."""

    name: str
    activity: str
    value: str


class Amount(Sum):
    """A sum in cents, reported as a monetary amount."""


@dataclass(frozen=True)
class Flag:
    """A daily indicator: 1 if any of `activities` occurred, otherwise 0."""

    name: str
    activities: tuple[str, ...]


type Measure = Sum | Flag


def summarize_days(
    events: DataFrame, entity: str, measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate `events`, which have an `activity` column, to one row per day and entity.

    An absent activity yields 0. A sum ignores nulls and is null if all its inputs are. On a day
    with multiple activities a sum is floored at 0, because the other activities each contribute a
    default of 0 and the maximum is taken.
    """
    sums = [measure for measure in measures if isinstance(measure, Sum)]
    flagged = (
        a
        for measure in measures
        if isinstance(measure, Flag)
        for a in measure.activities
    )
    activities = sorted({*flagged, *(measure.activity for measure in sums)})
    bits = {activity: 1 << index for index, activity in enumerate(activities)}

    def build_measure_expr(measure: Measure) -> str:
        name = measure.name
        if isinstance(measure, Flag):
            return f"int(occurred & {sum(bits[a] for a in measure.activities)} > 0) AS {name}"
        value = f"if(occurred = {bits[measure.activity]}, {name}, greatest({name}, 0))"
        return (
            f"{from_cents(value) if isinstance(measure, Amount) else value} AS {name}"
        )

    when_clauses = " ".join(
        f"WHEN '{activity}' THEN {bit}" for activity, bit in bits.items()
    )
    aggregates = [
        f"bit_or(CASE activity {when_clauses} END) AS occurred",
        *(
            f"sum(if(activity = '{s.activity}', {s.value}, NULL)) AS {s.name}"
            for s in sums
        ),
    ]
    grouped = events.groupBy(DAY_COLUMN, entity).agg(*map(F.expr, aggregates))
    return grouped.selectExpr(DAY_COLUMN, entity, *map(build_measure_expr, measures))


def summarize_months(
    daily: DataFrame, entity: str, measures: Sequence[Measure]
) -> DataFrame:
    """Sum daily `measures` per month and entity, with an `_apm` flag after each `_apd` count."""
    aggregates = []
    for measure in measures:
        name = measure.name
        if isinstance(measure, Amount):
            aggregates.append(f"{from_cents(f'sum({to_cents(name)})')} AS {name}")
        else:
            aggregates.append(f"sum({name}) AS {name}")
        if isinstance(measure, Flag):
            aggregates.append(
                f"int(sum({name}) > 0) AS {name.removesuffix('_apd')}_apm"
            )
    return daily.groupBy(month_start(DAY_COLUMN).alias(MONTH_COLUMN), entity).agg(
        *map(F.expr, aggregates)
    )


def with_audit_columns(monthly: DataFrame, batch: Batch) -> DataFrame:
    """Add the audit columns for newly inserted monthly rows."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return monthly.withColumns({**batch.audit_columns(), UPDATED_AT: null_timestamp})


def upsert_months(
    stored: DataFrame, increments: DataFrame, entity: str, batch: Batch
) -> DataFrame:
    """Add `increments` to the matching stored monthly rows, and insert the unmatched ones.

    A sum that is null on either side becomes null. Once set, a flag stays set.
    """
    audit_columns = batch.audit_columns()

    def build_merge_expr(column: str, sql_type: str) -> str:
        if column in (MONTH_COLUMN, entity):
            return column
        old, new = f"old.{column}", f"new.{column}"
        if column == UPDATED_AT:
            on_match = "_at"
        elif column in audit_columns:
            on_match = new
        else:
            on_match = (
                f"greatest({old}, {new})"
                if column.endswith("_apm")
                else f"{old} + {new}"
            )
        return (
            f"CASE WHEN new.etl_batch_no IS NULL THEN {old}"
            f" WHEN old.etl_batch_no IS NULL THEN {new}"
            f" ELSE cast({on_match} AS {sql_type}) END AS {column}"
        )

    incoming = with_audit_columns(increments, batch).withColumn("_at", batch.time())
    joined = stored.alias("old").join(
        incoming.alias("new"), [MONTH_COLUMN, entity], "full"
    )
    return joined.selectExpr(
        *(build_merge_expr(column, sql_type) for column, sql_type in stored.dtypes)
    )
