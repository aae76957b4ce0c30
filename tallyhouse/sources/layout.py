"""Partitioning schemes that let a batch read and rewrite only a large table's affected parts."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_sql
from tallyhouse.sources.table import Table

# Block numbers wrap around, which bounds the partition count however sparse the keys are.
BLOCK_COUNT = 1 << 14
# Default block width, used when the initial load has no keys to estimate one from.
KEYS_PER_BLOCK = 1 << 27
LEAST_NUMBERS_PER_BLOCK = 1 << 10

# Target rows per block for the initial load, subject to these bounds on the block count.
_ROWS_PER_BLOCK = 4_000_000
_FEWEST_BLOCKS = 12
_MOST_BLOCKS = BLOCK_COUNT // 4
# Up to this many blocks, every task may write a file to each. Above it, rows are rebalanced first.
_SMALL_BLOCK_COUNT = 4

_OPEN_PARTITION = date.max.isoformat()


def rebalance_by_partition(rows: DataFrame, partition: Column) -> DataFrame:
    """Rebalance by `partition`. Unlike repartition, this splits large partitions across tasks."""
    return rows.withColumn("_part", partition).hint("rebalance", "_part").drop("_part")


class BlockedTable(Table):
    """A table range-partitioned into blocks by a numeric key, the SQL expression `number`.

    Orders are numbered sequentially and stop changing soon after creation, so a batch touches only
    a few recent blocks. The block width is estimated from the initial load and stored in the table
    metadata. A table inherits the width of its `like` table, if given, so that orders and their
    details are co-partitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        number: str = "ordernumber",
        like: "BlockedTable | None" = None,
    ):
        super().__init__(spark, path)
        self._number, self._like = number, like

    @property
    def width(self) -> int:
        return (
            self._like.width if self._like else self.notes.get("width", KEYS_PER_BLOCK)
        )

    def blocks_of(self, rows: DataFrame, number: str = "ordernumber") -> list[str]:
        """Return the names of the blocks that `rows` may fall in (at most `BLOCK_COUNT`)."""
        if not (self.exists or self._like) and "width" not in self.notes:
            block_range = self._fit_width(rows, number)
            if len(block_range) <= _MOST_BLOCKS:
                return [str(block % BLOCK_COUNT) for block in block_range]
        blocks = rows.select(self._block_of(number).alias("block")).dropna().distinct()
        return sorted(str(block) for (block,) in blocks.collect())

    def blocks_near(self, rows: DataFrame, number: str = "ordernumber") -> list[str]:
        """Return the existing blocks that may contain any of the keys in `rows`."""
        if len(self.partitions) < 2:
            return self.partitions
        return sorted(set(self.partitions) & set(self.blocks_of(rows, number)))

    def replace_blocks(
        self,
        blocks: Sequence[str],
        rows: DataFrame,
        batch_no: int | None = None,
        *,
        in_order: bool = False,
    ) -> None:
        """Overwrite `blocks` with `rows`, which must all belong to those blocks.

        Set `in_order` to skip the rebalance when the rows are already range-partitioned by key.
        """
        rows, into = self._placed(blocks, rows, in_order)
        self.replace(rows, batch_no, partitions=blocks, into=into)

    def append_blocks(
        self, blocks: Sequence[str], rows: DataFrame, batch_no: int | None = None
    ) -> None:
        """Append `rows`, which must all belong to `blocks`."""
        rows, into = self._placed(blocks, rows)
        self.append(rows, batch_no, into=into)

    def _fit_width(self, rows: DataFrame, number: str) -> range:
        """Set the block width, ignoring outlier keys, and return the block range `rows` span."""
        percentiles_sql = f"percentile_approx({number}, array(0.01, 0.99), 1000)"
        stats = rows.selectExpr(
            f"count({number})", f"min({number})", f"max({number})", percentiles_sql
        )
        count, min_key, max_key, percentiles = stats.first()
        if not count:
            return range(0)
        num_blocks = min(max(count // _ROWS_PER_BLOCK, _FEWEST_BLOCKS), _MOST_BLOCKS)
        self.notes["width"] = width = max(
            (percentiles[1] - percentiles[0]) // num_blocks, LEAST_NUMBERS_PER_BLOCK
        )
        # Match Spark's integer division, which truncates toward zero.
        first_block, last_block = (
            key // width if key > 0 else -(-key // width) for key in (min_key, max_key)
        )
        return range(first_block, last_block + 1)

    def _block_of(self, number: str) -> Column:
        return F.expr(f"pmod({number} div {self.width}, {BLOCK_COUNT})")

    def _placed(
        self, blocks: Sequence[str], rows: DataFrame, in_order: bool = False
    ) -> tuple[DataFrame, Column | str]:
        if len(blocks) == 1:
            return rows, blocks[0]
        block = self._block_of(self._number)
        return (
            rows
            if in_order or len(blocks) <= _SMALL_BLOCK_COUNT
            else rebalance_by_partition(rows, block)
        ), block


class DatePartitionedTable(Table):
    """A table partitioned for updates to recent dates. `day` is a non-null SQL expression.

    Each partition is named after an exclusive upper bound on its dates. Overwriting from a date
    moves the earlier rows into such a partition, which later writes skip unless they start further
    back. A write therefore produces at most two partitions, however many months it spans.
    """

    def __init__(self, spark: SparkSession, path: str, day: str):
        super().__init__(spark, path)
        self._day = day

    def is_since(self, since: date) -> Column:
        return F.expr(f"{self._day} >= {date_sql(since)}")

    def read_since(self, since: date) -> DataFrame:
        return self.read(self._partitions_since(since)).filter(self.is_since(since))

    def replace_since(
        self, since: date, rows: DataFrame, batch_no: int | None = None
    ) -> None:
        """Overwrite all data dated on or after `since` with `rows`."""
        partitions = self._partitions_since(since)
        is_since = self.is_since(since)
        into = _OPEN_PARTITION
        if partitions and since > date.min:
            rows = rows.unionByName(self.read(partitions).filter(~is_since))
            into = F.when(is_since, _OPEN_PARTITION).otherwise(since.isoformat())
        rows, into = self._placed(rows, into)
        self.replace(rows, batch_no, partitions=partitions, into=into)

    def append_dated(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Append rows regardless of their dates."""
        rows, into = self._placed(rows, _OPEN_PARTITION)
        self.append(rows, batch_no, into=into)

    def _placed(
        self, rows: DataFrame, into: Column | str
    ) -> tuple[DataFrame, Column | str]:
        return rows, into

    def _partitions_since(self, since: date) -> list[str]:
        return [
            name
            for name in self.partitions
            if name > since.isoformat() or name == _OPEN_PARTITION
        ]


class MonthPartitionedTable(DatePartitionedTable):
    """A table partitioned by month, so that reading a month scans no files from earlier months.

    Here `day` may be null. Such rows are append-only and never match a date filter.
    """

    def read_months(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions that may contain any of `days`."""
        return self.read(self._partitions_of(days))

    def replace_months(
        self, days: Iterable[date], rows: DataFrame, batch_no: int | None = None
    ) -> None:
        """Overwrite the partitions that `read_months(days)` reads with `rows`."""
        rows, into = self._placed(rows, _OPEN_PARTITION)
        self.replace(rows, batch_no, partitions=self._partitions_of(days), into=into)

    def _placed(self, rows: DataFrame, into: Column | str) -> tuple[DataFrame, Column]:
        next_month_start = f"coalesce(last_day({self._day}) + 1, {date_sql(date.min)})"
        month = F.expr(f"string(least({next_month_start}, {date_sql(date.max)}))")
        return rebalance_by_partition(rows, month), month

    def _partitions_of(self, days: Iterable[date]) -> list[str]:
        month_starts = {day.replace(day=1) for day in days} - {date.max.replace(day=1)}
        return [
            *(
                str((start + timedelta(days=31)).replace(day=1))
                for start in month_starts
            ),
            _OPEN_PARTITION,
        ]
