"""Streaming warehouse load. Each micro-batch of the eight sources is logged as one ETL batch."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import EPOCH, date_sql
from tallyhouse.operators.batch import Batch, now
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.union import union_all
from tallyhouse.operators.versions import get_latest
from tallyhouse.plans import model
from tallyhouse.plans.control import BatchLog
from tallyhouse.plans.model import ForeignKey, ParentRequirement, Target
from tallyhouse.plans.run import table_counts
from tallyhouse.plans.warehouse import Staged, Warehouse
from tallyhouse.session import (
    run_in_dependency_order,
    materialize,
    resolve_output_dir,
    temporary_shared_dir,
    run_concurrently,
)
from tallyhouse.sources.schemas import SOURCE_TABLES, UPDATE_TIMESTAMP
from tallyhouse.sources.source import SourceDirectory
from tallyhouse.sources.table import Table
from tallyhouse.streaming.feed import (
    CATCH_UP_READER,
    FileStreamReader,
    unpack_table_rows,
)
from tallyhouse.streaming.recount import recount


def stream_warehouse_load(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    feed: FileStreamReader = CATCH_UP_READER,
) -> DataFrame:
    """Load all fourteen tables in micro-batches and return their total and last-batch row counts.

    Batch numbers continue from the control log, and the batch date comes from the latest update
    timestamp seen so far. The eight streams advance independently and deliver some rows late, so,
    unlike in a scheduled batch, dimensions and facts are independent of arrival order:

    - Each key takes all columns from its latest version whose parents are loaded.
    - A version with a missing parent is deferred until the parent arrives.
    - A customer is linked to its sales employee regardless of which arrives first.

    The marts recompute the days and keys affected by each micro-batch, using the prices current
    at that time.
    """
    source = SourceDirectory(spark, source_dir)
    root = f"{resolve_output_dir(spark, out_dir)}/streams/warehouse"
    loader = MicroBatchLoader(spark, root)
    loader.log.adopt(source.batch_log())
    feed.run(feed.bundle(source, SOURCE_TABLES), loader.take, root)
    return table_counts(loader.warehouse, Batch.scheduled(loader.control.read()))


class MicroBatchLoader:
    """Loads micro-batches, persisting each step before applying it so restarts replay the same data.

    `changes/TABLE` holds the last micro-batch's `new` rows, each with the `old` row it replaced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.log = BatchLog(spark, root)
        self.control = Table(spark, f"{root}/batch_control")
        self.stage = Table(spark, f"{root}/stage")
        self.changes = {
            t: Table(spark, f"{root}/changes/{t.name}") for t in model.TARGETS
        }
        self.parked = {
            t: Table(spark, f"{root}/parked/{t.name}") for t in model.TARGETS
        }
        self.warehouse = Warehouse(spark, root)

    def take(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        if not self.stage.holds(micro_batch_id):
            source_table_cases = " ".join(
                f"WHEN {t.name} IS NOT NULL THEN '{t.name}'" for t in SOURCE_TABLES
            )
            self.stage.replace(
                micro_batch,
                micro_batch_id,
                into=F.expr(f"CASE {source_table_cases} END"),
            )
        staged = {
            t.name: unpack_table_rows(self.stage.read([t.name]), t)
            for t in SOURCE_TABLES
        }
        if not self.control.holds(micro_batch_id):
            self.control.replace(self._next_batch(staged), micro_batch_id)
        batch = Batch.scheduled(self.control.read())
        self.log.open(batch, now())
        parents = {
            target: [link.parent for link in target.links] for target in model.TARGETS
        }
        run_in_dependency_order(
            self._spark, partial(self._load, staged, batch, micro_batch_id), parents
        )
        if self.warehouse.exists:
            changes = {target: table.read() for target, table in self.changes.items()}
            refresh_mart = partial(recount, self.warehouse, changes, batch)
            run_concurrently(self._spark, refresh_mart, self.warehouse.marts)
        # Load the remaining tables: the history tables, plus the marts on the first micro-batch.
        self.warehouse.load(batch, {}, recount_since=date.min)
        self.log.close(batch, now())

    def _next_batch(self, staged: Staged) -> DataFrame:
        metadata_dfs = [
            rows.selectExpr(f"date({UPDATE_TIMESTAMP}) AS etl_batch_date")
            for rows in staged.values()
        ]
        metadata_dfs.append(self.log.read().select("etl_batch_no"))
        if self.control.exists:
            metadata_dfs.append(self.control.read().select("etl_batch_date"))
        return union_all(metadata_dfs).selectExpr(
            "coalesce(max(etl_batch_no), 0) + 1 AS etl_batch_no",
            f"coalesce(max(etl_batch_date), {date_sql(EPOCH)}) AS etl_batch_date",
        )

    def _load(
        self, staged: Staged, batch: Batch, micro_batch_id: int, target: Target
    ) -> None:
        required_links = [
            link for link in target.links if link.needed is not ParentRequirement.NEVER
        ]
        incoming = self._marked(
            staged[target.name].withColumn("slice_no", F.lit(micro_batch_id)),
            required_links,
        )
        with temporary_shared_dir(self._spark) as temp_dir:
            # Loaded and deferred rows share the same parent lookups; materialize to run them once.
            if required_links and not self.changes[target].holds(micro_batch_id):
                incoming = materialize(incoming, temp_dir)
            self._load_or_park(incoming, required_links, batch, micro_batch_id, target)

    def _load_or_park(
        self,
        incoming: DataFrame,
        required_links: list[ForeignKey],
        batch: Batch,
        micro_batch_id: int,
        target: Target,
    ) -> None:
        changes = self.changes[target]
        deferred = self.parked[target]
        if not changes.holds(micro_batch_id):
            retry_dfs = (
                [self._marked(deferred.read(), required_links)]
                if deferred.exists
                else []
            )
            versions = union_all([incoming, *retry_dfs]).filter("has_parents")
            changes.replace(self._changes(target, versions), micro_batch_id)
        rows = {target.name: changes.read().select("new.*")}
        self.warehouse.load(batch, rows, [target.name], keep_fixed=False)
        if required_links and not deferred.holds(micro_batch_id):
            # Deferred rows are partitioned by micro-batch. Rewrite only partitions with resolved rows.
            stale_partitions = []
            if deferred.partitions:
                resolved = self._marked(deferred.read(), required_links).filter(
                    "has_parents"
                )
                stale_partitions = [
                    str(n) for (n,) in resolved.select("slice_no").distinct().collect()
                ]
                incoming = incoming.unionByName(
                    self._marked(deferred.read(stale_partitions), required_links)
                )
            orphans = incoming.filter("NOT has_parents").drop("has_parents")
            deferred.replace(
                orphans,
                micro_batch_id,
                partitions=stale_partitions,
                into=F.col("slice_no"),
            )

    def _marked(self, rows: DataFrame, links: list[ForeignKey]) -> DataFrame:
        """Add a `has_parents` flag that is true when every foreign key in `links` resolves."""
        flagged = rows.withColumn("has_parents", F.lit(True))
        for link in links:
            parent_keys = self.warehouse.read_near(link.parent, rows)
            parent_keys = parent_keys.selectExpr(
                f"{link.parent.key[0]} AS {link.column}", "true AS is_known"
            )
            flagged = lookup(flagged, parent_keys, link.column, "left")
            has_parents = F.expr("has_parents AND is_known IS NOT NULL")
            flagged = flagged.withColumn("has_parents", has_parents).drop("is_known")
        return flagged

    def _changes(self, target: Target, versions: DataFrame) -> DataFrame:
        """Return `new`/`old` pairs for each key's latest version, unless the stored row is newer.

        Also includes stored rows whose optional parent has since arrived.
        """
        columns = target.source.columns
        key = list(target.source.key)
        # Struct comparison orders a key's versions by update timestamp, then by the other columns.
        row_struct = f"struct({UPDATE_TIMESTAMP}, {', '.join(c for c in columns if c != UPDATE_TIMESTAMP)})"
        versions = versions.select(*columns)
        if not key or not self.warehouse.table(target.name).exists:
            versions = get_latest(versions, key) if key else versions
            return versions.selectExpr(
                f"{row_struct} AS new", f"if(false, {row_struct}, NULL) AS old"
            )
        stored = self.warehouse.read_near(target, versions)
        stored = stored.withColumnsRenamed({target.stored_name(c): c for c in columns})
        for link in (
            link for link in target.links if link.needed is ParentRequirement.NEVER
        ):
            unlinked = self._marked(stored.filter(F.isnull(link.id_column)), [link])
            versions = versions.union(unlinked.filter("has_parents").select(*columns))
        latest = get_latest(versions, key).selectExpr(*key, f"{row_struct} AS new")
        version_pairs = latest.join(
            stored.selectExpr(*key, f"{row_struct} AS old"), key, "left"
        )
        return version_pairs.filter("old IS NULL OR new >= old").select("new", "old")
