"""Surrogate key assignment: a shared registry per output root, and gap-free sequential ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ranges import Ranges, number_rows
from tallyhouse.operators.upsert import filter_new_keys, with_surrogate_ids
from tallyhouse.plans import model
from tallyhouse.plans.control import plan_initial_loads, scheduled
from tallyhouse.session import materialize, resolve_output_dir
from tallyhouse.sources.source import SourceWindow
from tallyhouse.sources.table import Table

# Reserved ids use the upper half of the id ranges, which regular dimension loads never reach.
_INITIAL_RESERVED_ID_RANGE = 1 << 20


class SurrogateKeyRegistry:
    """Maps each natural key of a table to one surrogate id, shared by all jobs under a root.

    A job that aggregates directly from the source may see a key before it is loaded. The job then
    reserves an id in `reserved_ids/TABLE`, which is reused when the key is inserted into the table.
    """

    def __init__(self, spark: SparkSession, root: str, target: model.Target):
        self._target = target
        self._table = Table(spark, f"{root}/warehouse/{target.name}")
        self._reserved = Table(spark, f"{root}/reserved_ids/{target.name}")

    def read(self) -> DataFrame:
        """Return each natural key with its surrogate id, including reserved ids."""
        key = self._target.source.key
        id_column = self._target.id_column
        if not self._table.exists:
            return self._reserved.read()
        stored = (
            self._table.read()
            .select(*self._target.key, id_column)
            .toDF(*key, id_column)
        )
        return (
            stored.union(self._reserved.read()).distinct()
            if self._reserved.exists
            else stored
        )

    def reserve(self, source: SourceWindow) -> None:
        """Reserve surrogate ids for the keys in `source` that don't have one yet."""
        key = self._target.source.key
        id_column = self._target.id_column
        new_keys = source.keys(self._target.source)
        if self._table.exists or self._reserved.exists:
            new_keys = filter_new_keys(new_keys, self.read().select(*key), key)
        id_range = _INITIAL_RESERVED_ID_RANGE + self._reserved.version
        self._reserved.append(
            with_surrogate_ids(new_keys, key, id_column, id_range).select(
                *key, id_column
            )
        )

    def given_to(self, inserts: DataFrame) -> DataFrame:
        """Assign surrogate ids to rows about to be inserted, reusing any reserved ids."""
        key = self._target.key
        id_column = self._target.id_column
        inserts = with_surrogate_ids(inserts, key, id_column, self._table.version)
        if not self._reserved.exists:
            return inserts
        joined = inserts.join(
            self._reserved.read().toDF(*key, "_reserved"), key, "left"
        )
        return joined.withColumn(id_column, F.coalesce("_reserved", id_column)).select(
            *inserts.columns
        )


class GapFreeKeyMap:
    """Maps natural keys to consecutive ids from 1, recording the `load_no` that assigned each.

    Within a load, ids are assigned in ascending key order.
    """

    def __init__(self, spark: SparkSession, root: str, target: model.Target):
        self._target = target
        self._table = Table(spark, f"{root}/keys/{target.name}")

    def read(self) -> DataFrame:
        return self._table.read()

    def extend(self, source: SourceWindow) -> None:
        """Assign the next consecutive ids to the keys in `source` that don't have one yet."""
        key = self._target.source.key
        id_column = self._target.id_column
        new_keys = source.keys(self._target.source)
        offset = 0
        if self._table.exists:
            new_keys = filter_new_keys(new_keys, self.read(), key)
            offset = self.read().count()
        new_keys = materialize(new_keys)
        numbered = number_rows(new_keys, Ranges.over(new_keys, key), id_column, offset)
        load_no = F.lit(self._table.version + 1).alias("load_no")
        self._table.append(numbered.select(*key, id_column, load_no))


def surrogate_key_assignment(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign gap-free ids to the initial batch's orders, then to the scheduled batch's new ones."""
    key_map = GapFreeKeyMap(spark, resolve_output_dir(spark, out_dir), model.ORDERS)
    for changes, _ in plan_initial_loads(*scheduled(spark, source_dir)):
        key_map.extend(changes)
    return key_map.read()
