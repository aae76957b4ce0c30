"""Store a corpus as a single sequence of token ids, sharded into random-access files.

    STORE/shards/*.dac    consecutive documents, in the `direct_codes` format
    STORE/index           Parquet: each `file` with its `start`, `n_tokens` and `n_documents`

Each task attempt writes uniquely named files, and Spark commits the index last. Orphaned files from
a lost executor are not indexed, so they are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.direct_codes import Shard, encode_shard
from tallyhouse.llm.tables import num_shuffle_partitions, stored
from tallyhouse.llm.tokens import TOKEN_DTYPE, Encoder
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.folder import HadoopDirectory

SHARD_TOKENS = 1 << 21

_SHARD_METADATA_SCHEMA = (
    "task bigint, before bigint, file string, n_tokens bigint, n_documents bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class TokenStore:
    """Sharded token store. `path` must be accessible to both Spark and Arrow on every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._shards = f"{self._folder.uri}/shards".replace("s3a://", "s3://", 1)

    def write(
        self, docs: DataFrame, encoder: Encoder, shard_tokens: int = SHARD_TOKENS
    ) -> None:
        """Tokenize each `text` and write the token ids in ascending `doc_id` order, nulls last.

        A shard is closed after the document that brings it to at least `shard_tokens`. Duplicate
        rows are kept, and rows with the same id are ordered by text hash. A null or empty text
        produces only the end token. Other columns are ignored. A store can only be written once.
        """
        if self._folder.has("index"):
            raise FileExistsError(f"{self._folder.path} already holds token ids")
        texts = docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text AS text")
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        texts = texts.repartitionByRange(
            num_shuffle_partitions(texts), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        write_partition = partial(_write_shards, self._shards, encoder, shard_tokens)
        shards = stored(texts.mapInArrow(write_partition, _SHARD_METADATA_SCHEMA))
        # This unpartitioned window only processes one row per task.
        preceding_tasks = Window.orderBy("task").rowsBetween(
            Window.unboundedPreceding, -1
        )
        tasks = shards.groupBy("task").agg(F.sum("n_tokens").alias("tokens"))
        tasks = tasks.select(
            "task", F.sum("tokens").over(preceding_tasks).alias("base")
        )
        index = lookup(shards, tasks, "task").selectExpr(
            "file", "coalesce(base, 0) + before AS start", "n_tokens", "n_documents"
        )
        index.write.parquet(self._folder / "index")

    def index(self) -> DataFrame:
        return self._spark.read.parquet(self._folder / "index")

    def shard(self, file_name: str) -> Shard:
        """Open an indexed shard in the current process, e.g. for a training data loader."""
        return _open_shard(self._shards, file_name)

    def documents(self) -> DataFrame:
        """Read each document's `doc_id`, corpus offset `start`, `n_tokens` and binary `ids`."""
        index = self.index()
        index = index.repartition(num_shuffle_partitions(index))
        return index.mapInArrow(
            partial(_read_documents, self._shards), _DOCUMENTS_SCHEMA
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each `position`, dropping null and out-of-range positions."""
        bucket_bounds = (
            f"start div {SHARD_TOKENS}, (start + n_tokens - 1) div {SHARD_TOKENS}"
        )
        shards = self.index().selectExpr(
            "*", f"explode(sequence({bucket_bounds})) AS stretch"
        )
        requests = positions.selectExpr("cast(position AS bigint) AS position")
        requests = requests.withColumn(
            "stretch", F.expr(f"position div {SHARD_TOKENS}")
        )
        requests = requests.join(shards, "stretch").filter(
            "position - start BETWEEN 0 AND n_tokens - 1"
        )
        requests = requests.select("file", "start", "position").hint(
            "rebalance", "file"
        )
        read_partition = partial(_read_positions, self._shards)
        return requests.sortWithinPartitions("file").mapInArrow(
            read_partition, "position long, token_id long"
        )


def _write_shards(
    folder: str, encoder: Encoder, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    metadata = {"task": TaskContext.get().partitionId(), "before": 0}
    for documents in _group_into_shards(encoder.documents(batches), shard_tokens):
        doc_ids, token_ids = zip(*documents)
        file_name = f"{metadata['task']:06d}-{metadata['before']:012d}-{uuid.uuid4().hex[:12]}.dac"
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            stream.write(encode_shard(doc_ids, token_ids))
        metadata |= {
            "file": file_name,
            "n_tokens": sum(map(len, token_ids)),
            "n_documents": len(token_ids),
        }
        yield pa.RecordBatch.from_pylist([metadata])
        metadata["before"] += metadata["n_tokens"]


def _group_into_shards(
    documents: Iterator[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard_docs, token_count = [], 0
    for doc_id, token_ids in documents:
        shard_docs.append((doc_id, token_ids))
        token_count += len(token_ids)
        if token_count >= shard_tokens:
            yield shard_docs
            shard_docs, token_count = [], 0
    if shard_docs:
        yield shard_docs


def _open_shard(folder: str, file_name: str) -> Shard:
    """Memory-map a local shard or download a remote one, without decoding it."""
    fs, path = FileSystem.from_uri(folder)
    if isinstance(fs, LocalFileSystem):
        fs = LocalFileSystem(use_mmap=True)
    with fs.open_input_file(f"{path}/{file_name}") as stream:
        return Shard(stream.read_buffer())


def _read_documents(
    folder: str, index: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in index:
        for row in batch.to_pylist():
            shard = _open_shard(folder, row["file"])
            offsets = (shard.bounds * TOKEN_DTYPE.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(shard.all_ids())]
            columns = {
                "doc_id": shard.doc_ids,
                "start": row["start"] + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": pa.Array.from_buffers(pa.binary(), len(shard.doc_ids), buffers),
            }
            yield pa.record_batch(columns)


def _read_positions(
    folder: str, asked: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in asked:
        shard_groups = np.unique(batch["start"], return_index=True, return_counts=True)
        for start, first_row, count in zip(*shard_groups):
            positions = batch["position"][first_row : first_row + count].to_numpy()
            token_ids = _open_shard(folder, batch["file"][first_row].as_py()).ids_at(
                positions - start
            )
            yield pa.record_batch(
                {"position": positions, "token_id": token_ids.astype(np.int64)}
            )
