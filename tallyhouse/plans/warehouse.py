"""Load staged rows into the dimension, fact, history and summary tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.batch import Batch
from tallyhouse.operators.history import ACTIVE_FLAG, merge_history, init_history
from tallyhouse.operators.lookup import HotKeys, detect_hot_keys, lookup, filter_by_keys
from tallyhouse.operators.ordered_lookup import range_partitioned_lookup
from tallyhouse.operators.sizing import (
    count_if_broadcastable,
    max_write_tasks,
    estimate_num_tasks,
)
from tallyhouse.operators.upsert import (
    UPDATED_AT,
    update_matched,
    resolve_self_reference,
    filter_new_keys,
)
from tallyhouse.operators.versions import get_latest
from tallyhouse.plans.keys import SurrogateKeyRegistry
from tallyhouse.plans.marts import SUMMARY_ENTITIES, Mart
from tallyhouse.plans.model import (
    ALL_TABLES,
    HISTORIES,
    TABLE_DEPENDENCIES,
    TARGETS,
    HistorySpec,
    ForeignKey,
    ParentRequirement,
    Target,
)
from tallyhouse.plans.sales import WarehouseSales
from tallyhouse.session import (
    run_in_dependency_order,
    materialize,
    temporary_shared_dir,
)
from tallyhouse.sources.layout import BlockedTable, MonthPartitionedTable
from tallyhouse.sources.table import BatchOrderError, Table

_log = logging.getLogger(__name__)

type Staged = Mapping[str, DataFrame]


class Warehouse:
    """The fourteen tables under `ROOT/warehouse`.

    Each table commits a batch in one atomic write and records the batch number. Loads are therefore
    idempotent: rerunning a completed batch is a no-op, and rerunning a failed batch resumes it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root
        self.path = f"{root}/warehouse"
        self.marts = [Mart(spark, root, entity) for entity in SUMMARY_ENTITIES]
        self._tables: dict[str, Table] = {}
        for target in TARGETS:
            self._tables[target.name] = self._table_for(
                target, f"{self.path}/{target.name}"
            )
        self._tables |= {
            h.name: Table(spark, f"{self.path}/{h.name}") for h in HISTORIES
        }
        for mart in self.marts:
            self._tables |= {
                mart.daily_name: mart.daily,
                mart.monthly_name: mart.monthly,
            }

    @property
    def exists(self) -> bool:
        """Whether every table has committed at least one batch."""
        return all(table.exists for table in self._tables.values())

    def table(self, name: str) -> Table:
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_near(self, target: Target, source_df: DataFrame) -> DataFrame:
        """Read a dimension or fact table, pruning any blocks that `source_df` cannot match."""
        table = self.table(target.name)
        return table.read(
            table.blocks_near(source_df, target.blocked_by)
            if target.blocked_by
            else None
        )

    def active_rows(self, history: HistorySpec) -> DataFrame:
        return self.table(history.name).read(["active"])

    def register_views(self) -> None:
        """Register the current snapshot of each existing table as a temp view of the same name."""
        for name, table in self._tables.items():
            if table.exists:
                table.read().createOrReplaceTempView(name)

    def pending(self, batch: Batch, tables: Sequence[str] = ALL_TABLES) -> list[str]:
        """Return the `tables` that have not committed the batch. Raise if it is out of order."""
        pending = [name for name in tables if not self.table(name).holds(batch.number)]
        last_batch_numbers = {self.table(name).batch_no for name in pending}
        if any(
            number is not None and number > batch.number
            for number in last_batch_numbers
        ):
            raise BatchOrderError(f"the warehouse is already past batch {batch.number}")
        if len(last_batch_numbers) > 1:
            raise BatchOrderError(
                f"finish batch {max(last_batch_numbers - {None})} first"
            )
        for parent in {
            parent for name in pending for parent in TABLE_DEPENDENCIES[name]
        } - set(pending):
            if (
                self.table(parent).exists
                and self.table(parent).batch_no != batch.number
            ):
                raise BatchOrderError(f"{parent} must be at batch {batch.number} first")
        for child, parents in TABLE_DEPENDENCIES.items():
            for parent in set(parents) & set(pending):
                if not self.table(parent).exists and self._was_loaded(child):
                    raise BatchOrderError(
                        f"{child} was loaded without {parent}; use a new root"
                    )
        return pending

    def _was_loaded(self, name: str) -> bool:
        """Whether `name` is a loaded target. Excludes summaries, which may be built from source."""
        return (
            any(target.name == name for target in TARGETS) and self.table(name).exists
        )

    def load(
        self,
        batch: Batch,
        staged: Staged,
        tables: Sequence[str] = ALL_TABLES,
        *,
        recount_since: date | None = None,
        null_is_value: bool = False,
        keep_fixed: bool = True,
    ) -> None:
        """Load the batch into `tables` in dependency order, running independent loads in parallel.

        `staged` maps each source table to the record versions to load. No new loads start after a
        failure. See `Mart` for `recount_since` and `merge_history` for `null_is_value`.
        If `keep_fixed` is false, updates also overwrite columns that are normally insert-only.
        """
        targets = (
            TARGETS if keep_fixed else [replace(target, fixed=()) for target in TARGETS]
        )
        loaders = {
            t.name: partial(self._load_target, t, staged, batch) for t in targets
        }
        loaders |= {
            h.name: partial(self._load_history, h, batch, null_is_value)
            for h in HISTORIES
        }
        for mart in self.marts:
            loaders[mart.daily_name] = partial(
                self._load_days, mart, batch, recount_since
            )
            loaders[mart.monthly_name] = partial(mart.load_months, batch, recount_since)
        pending = self.pending(batch, tables)

        def load_table(name: str) -> None:
            _log.info("batch %s: loading %s", batch.number, name)
            loaders[name]()

        dependencies = {
            name: set(TABLE_DEPENDENCIES[name]) & set(pending) for name in pending
        }
        run_in_dependency_order(self.spark, load_table, dependencies)

    def _table_for(self, target: Target, path: str) -> Table:
        if target.blocked_by:
            parents = (self.table(fk.parent.name) for fk in target.links)
            blocked_parent = next(
                (table for table in parents if isinstance(table, BlockedTable)), None
            )
            return BlockedTable(
                self.spark, path, target.stored_name(target.blocked_by), blocked_parent
            )
        if target.dated_by:
            return MonthPartitionedTable(self.spark, path, target.dated_by)
        return Table(self.spark, path)

    def _load_target(self, target: Target, staged: Staged, batch: Batch) -> None:
        table = self.table(target.name)
        versions = staged[target.name]
        if target.key:
            versions = versions.filter(
                " AND ".join(f"{c} IS NOT NULL" for c in target.source.key)
            )
        row_count = count_if_broadcastable(versions) if table.exists else None
        if row_count == 0:
            table.pass_over(batch.number)
        elif row_count:
            self._load_few(target, versions.coalesce(1), batch)
        else:
            self._load_many(target, versions, batch)

    def _load_few(self, target: Target, versions: DataFrame, batch: Batch) -> None:
        """Load a small batch with broadcast joins to avoid shuffling the target or its parents."""
        table, key = self.table(target.name), target.key
        blocks = self._blocks_to_load(target, versions)
        if blocks == []:
            table.pass_over(batch.number)
            return
        incoming = get_latest(versions, target.source.key) if key else versions
        for fk in target.links:
            incoming = self._with_parent_id(incoming, fk, blocks, few=versions)
        incoming = self._as_stored(target, incoming, batch)
        if not key:
            table.append_dated(incoming, batch.number)
            return
        existing = table.read(blocks)
        incoming_keys = versions.selectExpr(*target.source.key).toDF(*key)
        updated = update_matched(
            existing, F.broadcast(incoming), key, batch.time(), keep=target.fixed
        )
        inserts = filter_new_keys(
            incoming, filter_by_keys(incoming_keys, existing.selectExpr(*key), key), key
        )
        merged = updated.unionByName(self._inserted(target, inserts))
        self._store(target, merged.coalesce(max_write_tasks(existing)), batch, blocks)

    def _load_many(self, target: Target, versions: DataFrame, batch: Batch) -> None:
        table = self.table(target.name)
        blocks = self._blocks_to_load(target, versions)
        if table.exists and (versions.isEmpty() if blocks is None else not blocks):
            table.pass_over(batch.number)
            return
        if not table.exists and self._can_load_in_order(target, versions, blocks):
            incoming = self._as_stored(
                target, self._in_order(target, versions, blocks), batch
            )
            output = self._inserted(target, incoming)
            table.replace_blocks(blocks, output, batch.number, in_order=True)
            return
        incoming = get_latest(versions, target.source.key) if target.key else versions
        for fk in target.links:
            incoming = self._with_parent_id(incoming, fk, blocks)
        incoming = self._as_stored(target, incoming, batch)
        if not target.key:
            table.append_dated(incoming, batch.number)
        elif not table.exists:
            self._store(target, self._inserted(target, incoming), batch, blocks)
        else:
            # Materialize so Spark knows the input size and can broadcast it if small, avoiding a shuffle.
            with temporary_shared_dir(self.spark) as temp_dir:
                incoming = materialize(incoming, temp_dir)
                output = self._upserted(target, table.read(blocks), incoming, batch)
                self._store(target, output, batch, blocks)

    def _can_load_in_order(
        self, target: Target, versions: DataFrame, blocks: list[str] | None
    ) -> bool:
        """Whether a range-partitioned load is possible.

        Requires multiple blocks, a source key made up of exactly the foreign key columns, and no
        hot keys in the block column.
        """
        if len(blocks or ()) < 2 or {fk.column for fk in target.links} != {
            *target.source.key
        }:
            return False
        return not detect_hot_keys(versions, target.blocked_by).values

    def _in_order(
        self, target: Target, versions: DataFrame, blocks: list[str]
    ) -> DataFrame:
        """Return the latest versions with parent IDs, range-partitioned by the block column.

        All versions of a key have the same parents, so deduplication can run last. It shares one
        shuffle with the lookup on the block column and the partitioning into blocks.
        """
        key = target.source.key
        foreign_keys = {fk.column: fk for fk in target.links}
        parent_ids = self._parent_ids(foreign_keys.pop(target.blocked_by), blocks)
        df = versions
        for column, fk in foreign_keys.items():
            df = self._with_parent_id(
                df, fk, blocks, detect_hot_keys(versions, column, *key)
            )
        df = range_partitioned_lookup(
            df, parent_ids, target.blocked_by, estimate_num_tasks(versions)
        )
        id_columns = (fk.id_column for fk in target.links)
        return get_latest(df.select(*versions.columns, *id_columns), key)

    def _as_stored(self, target: Target, df: DataFrame, batch: Batch) -> DataFrame:
        return df.toDF(*map(target.stored_name, df.columns)).withColumns(
            batch.audit_columns()
        )

    def _upserted(
        self, target: Target, existing: DataFrame, incoming: DataFrame, batch: Batch
    ) -> DataFrame:
        # Apply the same filter to updates and inserts so they can reuse one shuffle.
        incoming = incoming.filter(" AND ".join(f"{c} IS NOT NULL" for c in target.key))
        updated = update_matched(
            existing, incoming, target.key, batch.time(), keep=target.fixed
        )
        matched_keys = existing.select(*target.key).join(
            incoming.select(*target.key), target.key
        )
        return updated.unionByName(
            self._inserted(target, filter_new_keys(incoming, matched_keys, target.key))
        )

    def _store(
        self, target: Target, df: DataFrame, batch: Batch, blocks: list[str] | None
    ) -> None:
        table = self.table(target.name)
        if target.self_link:
            df = resolve_self_reference(
                df, *target.key, target.id_column, *target.self_link
            )
        if target.blocked_by:
            table.replace_blocks(blocks, df, batch.number)
        else:
            table.replace(df, batch.number)

    def _inserted(self, target: Target, df: DataFrame) -> DataFrame:
        for fk in target.links:
            if fk.needed is ParentRequirement.TO_INSERT:
                df = df.filter(f"{fk.id_column} IS NOT NULL")
        null_columns = [f"cast(NULL AS timestamp_ntz) AS {UPDATED_AT}"]
        if target.self_link:
            null_columns.append(f"cast(NULL AS bigint) AS {target.self_link.id_column}")
        df = df.selectExpr("*", *null_columns)
        return (
            SurrogateKeyRegistry(self.spark, self._root, target).given_to(df)
            if target.id_column
            else df
        )

    def _blocks_to_load(self, target: Target, versions: DataFrame) -> list[str] | None:
        """Return the blocks to load, or None if the target is not block-partitioned.

        Rows that require a block-partitioned parent can only be written to blocks the parent has.
        """
        if not target.blocked_by:
            return None
        for fk in target.links:
            if fk.parent.blocked_by:
                return self.table(fk.parent.name).blocks_near(versions, fk.column)
        return self.table(target.name).blocks_of(versions, target.blocked_by)

    def _with_parent_id(
        self,
        df: DataFrame,
        fk: ForeignKey,
        blocks: list[str] | None,
        hot_keys: HotKeys | None = None,
        few: DataFrame | None = None,
    ) -> DataFrame:
        """Add the parent's surrogate key to `df`.

        If given, `few` is the small batch that `df` was derived from. The parent is prefiltered to
        the keys in that batch to limit data movement.
        """
        if (
            fk.needed is ParentRequirement.NEVER
            and not self.table(fk.parent.name).exists
        ):
            return df.withColumn(fk.id_column, F.lit(None).cast("bigint"))
        join_type = "inner" if fk.needed is ParentRequirement.ALWAYS else "left"
        parent_ids = self._parent_ids(fk, blocks)
        if few is not None:
            parent_ids = filter_by_keys(few, parent_ids, [fk.column])
        return lookup(df, parent_ids, fk.column, join_type, hot_keys)

    def _parent_ids(self, fk: ForeignKey, blocks: list[str] | None) -> DataFrame:
        parent = fk.parent
        table = self.table(fk.parent.name)
        return table.read(blocks if parent.blocked_by else None).selectExpr(
            f"{parent.key[0]} AS {fk.column}", f"{parent.id_column} AS {fk.id_column}"
        )

    def _load_history(
        self, history: HistorySpec, batch: Batch, null_is_value: bool
    ) -> None:
        """Load an SCD Type 2 table. Closed rows are immutable, so their partition is append-only."""
        table = self.table(history.name)
        key = history.dimension.id_column
        tracked = history.tracked
        dimension = self.read(history.dimension.name)
        if not table.exists:
            output = init_history(dimension.select(key, tracked), batch)
            table.append(output, batch.number, into="active")
            return
        active = self.active_rows(history)
        updates = dimension.filter(f"etl_batch_no > {table.batch_no}")
        output = merge_history(
            active, updates, key, tracked, batch, null_is_value=null_is_value
        )
        partition_expr = F.expr(f"if({ACTIVE_FLAG} = 1, 'active', 'closed')")
        table.replace(output, batch.number, partitions=["active"], into=partition_expr)

    def _load_days(self, mart: Mart, batch: Batch, recount_since: date | None) -> None:
        daily_summary = mart.subject.days(
            WarehouseSales(self.table, since=recount_since or batch.day)
        )
        daily_summary = daily_summary.withColumnRenamed(
            mart.subject.name, mart.id_column
        )
        mart.load_days(daily_summary, batch, recount_since)
