"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory that the same job reads destroys it, and a job that fails midway
leaves a partial table. Each change is therefore written to a new directory, then committed with a
small version file that lists the directories making up the table:

    orders/data/00000002-3fa1c09b/part=7/*.parquet
    orders/versions/00000002.json

The version file also records the batch number, so a restarted batch can detect completed writes.
A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.folder import HadoopDirectory

_DEFAULT_PARTITION = "all"
_CODEC = "zstd"


class BatchOrderError(RuntimeError):
    """Raised on an attempt to load a batch out of order."""


@dataclass(frozen=True)
class _Version:
    number: int
    batch_no: int | None
    schema: dict | None
    folders: dict[str, list[str]]
    notes: dict = field(default_factory=dict)


class Table:
    """A stored table with named partitions that can be read and overwritten independently."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def batch_no(self) -> int | None:
        """The last batch committed to the table."""
        return self._latest.batch_no

    @property
    def partitions(self) -> list[str]:
        return list(self._latest.folders)

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return StructType.fromJson(self._latest.schema)

    @cached_property
    def notes(self) -> dict:
        """Table-level metadata. Changes are persisted by the next commit."""
        return dict(self._latest.notes)

    def holds(self, batch_no: int) -> bool:
        """Return whether the batch has been committed to the table."""
        version = self._latest
        while version.batch_no is not None and version.batch_no > batch_no:
            version = self._version(version.number - 1)
        return version.batch_no == batch_no

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the directories of `partitions` (all by default), relative to the table path."""
        dirs_by_partition = self._latest.folders
        selected = dirs_by_partition if partitions is None else partitions
        return [
            data_dir
            for name in selected
            for data_dir in dirs_by_partition.get(name, ())
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of `partitions` (all by default) that later writes don't affect."""
        paths = [self._folder / data_dir for data_dir in self.folders(partitions)]
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return rows if paths else rows.limit(0)

    def append(
        self,
        rows: DataFrame,
        batch_no: int | None = None,
        *,
        into: Column | str = _DEFAULT_PARTITION,
    ) -> None:
        """Append rows to `into`, either a partition name or a per-row partition expression."""
        self.replace(rows, batch_no, partitions=(), into=into)

    def replace(
        self,
        rows: DataFrame,
        batch_no: int | None = None,
        *,
        partitions: Iterable[str] | None = None,
        into: Column | str = _DEFAULT_PARTITION,
    ) -> None:
        """Drop `partitions` (all by default) and append `rows`, which may be derived from them."""
        latest = self._latest
        batch_no = self._in_turn(batch_no)
        dropped = set(latest.folders if partitions is None else partitions)
        dirs_by_partition = {
            name: list(dirs)
            for name, dirs in latest.folders.items()
            if name not in dropped
        }
        for name, data_dir in self._write(rows, into).items():
            dirs_by_partition.setdefault(name, []).append(data_dir)
        self._publish(batch_no, rows.schema.jsonValue(), dirs_by_partition)

    def pass_over(self, batch_no: int) -> None:
        """Commit a batch that has no data for this table."""
        self._publish(
            self._in_turn(batch_no), self._latest.schema, self._latest.folders
        )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed writes, for retention cleanup."""
        referenced, unreferenced = set(self.folders()), []
        for name in self._folder.names_in("data"):
            is_in_progress = int(name.partition("-")[0]) > self.version
            if not is_in_progress:
                data_dirs = self._partition_folders(f"data/{name}").values() or [
                    f"data/{name}"
                ]
                unreferenced += [
                    self._folder / data_dir
                    for data_dir in data_dirs
                    if data_dir not in referenced
                ]
        return unreferenced

    def _in_turn(self, batch_no: int | None) -> int | None:
        if None not in (batch_no, self.batch_no) and batch_no < self.batch_no:
            raise BatchOrderError(
                f"{self.path} is at batch {self.batch_no}, past {batch_no}"
            )
        return self.batch_no if batch_no is None else batch_no

    def _publish(
        self,
        batch_no: int | None,
        schema: dict,
        dirs_by_partition: dict[str, list[str]],
    ) -> None:
        version = _Version(
            self.version + 1, batch_no, schema, dirs_by_partition, dict(self.notes)
        )
        self._folder.publish_text(
            _get_version_path(version.number), json.dumps(asdict(version))
        )
        self._latest = version

    def _write(self, rows: DataFrame, into: Column | str) -> dict[str, str]:
        data_dir = f"data/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        if isinstance(into, str):
            rows.write.parquet(self._folder / data_dir, compression=_CODEC)
            return {into: data_dir}
        writer = rows.withColumn("part", into).write.partitionBy("part")
        writer.parquet(self._folder / data_dir, compression=_CODEC)
        return self._partition_folders(data_dir)

    def _partition_folders(self, data_dir: str) -> dict[str, str]:
        names = [
            name for name in self._folder.names_in(data_dir) if name.startswith("part=")
        ]
        return {name.removeprefix("part="): f"{data_dir}/{name}" for name in names}

    @cached_property
    def _folder(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, self.path)

    @cached_property
    def _latest(self) -> _Version:
        names = [
            name for name in self._folder.names_in("versions") if name.endswith(".json")
        ]
        return self._version(
            max((int(name.removesuffix(".json")) for name in names), default=0)
        )

    def _version(self, number: int) -> _Version:
        if number == 0:
            return _Version(0, None, None, {})
        return _Version(**json.loads(self._folder.read_text(_get_version_path(number))))


def _get_version_path(number: int) -> str:
    return f"versions/{number:08d}.json"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the stored result."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
