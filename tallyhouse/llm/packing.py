"""Pack documents into training sequences with bounded-space online bin packing.

Each task keeps a fixed number of windows (bins) open and places documents by best fit. If a document
fits in no window, the fullest one is emitted (Csirik and Johnson, "Bounded Space On-Line Bin Packing:
Best Is Better than First", 2001). Only windows still open at the end of a task are shuffled, to be
merged with those from a bounded number of other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, count
from operator import attrgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.tables import stored
from tallyhouse.llm.tokens import TOKEN_DTYPE, Encoder

_PIECES_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "doc_tokens")),
        ("ids", pa.binary()),
        *((name, pa.int64()) for name in ("length", "sequence_id", "offset")),
        ("is_open", pa.bool_()),
    ]
)
# The upper bits of a sequence id identify the task that created it: even for packing, odd for merging.
_TASK_SHIFT = 32
_TASKS_PER_MERGE = 64


@dataclass(frozen=True)
class PackingConfig:
    length: int = 2048
    open_windows: int = 32
    # If an evicted window would need more padding than this, split the document that did not fit
    # and fill the window with its leading tokens. Set to `length` to split only documents longer
    # than a sequence.
    max_padding: int = 16

    def __post_init__(self):
        if min(self.length, self.open_windows) < 1 or self.max_padding < 0:
            raise ValueError(f"nothing can be packed by {self}")


DEFAULT_PACKING = PackingConfig()


@dataclass(frozen=True)
class _Piece:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // TOKEN_DTYPE.itemsize

    def cut(self, length: int) -> tuple[Self, Self]:
        head = self.ids[: length * TOKEN_DTYPE.itemsize]
        tail = self.ids[length * TOKEN_DTYPE.itemsize :]
        return replace(self, ids=head), replace(
            self, start=self.start + length, ids=tail
        )


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece)


def pack(
    docs: DataFrame, encoder: Encoder, packing: PackingConfig = DEFAULT_PACKING
) -> DataFrame:
    """Tokenize each `text`, split it into pieces, and assign each piece a sequence and offset.

    Returns one row per piece: `doc_id`, `start` within the document, `doc_tokens`, binary token
    `ids`, `length` in tokens, `sequence_id` and `offset`. Pieces are contiguous from offset 0, and
    sequence ids are unique but not consecutive. Which documents share a sequence depends on the
    partitioning of `docs`. At most one sequence per 64 partitions needs more than `max_padding`
    padding tokens.

    All rows are packed, including duplicates and rows with a null id. Null or empty text produces
    only the end-of-document token. Other columns are ignored.
    """
    schema = from_arrow_schema(_PIECES_SCHEMA)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    )
    pieces = stored(
        texts.mapInArrow(partial(_pack_partition, encoder, packing), schema)
    )
    merge_group = F.expr(
        f"shiftright(sequence_id, {_TASK_SHIFT + 1}) div {_TASKS_PER_MERGE}"
    )
    open_pieces = (
        pieces.where("is_open").withColumn("group", merge_group).groupBy("group")
    )
    repacked = open_pieces.applyInArrow(
        lambda table: _repack_leftovers(packing, table), schema
    )
    return pieces.where("NOT is_open").union(repacked).drop("is_open")


def build_sequences(
    pieces: DataFrame, pad_id: int, length: int = DEFAULT_PACKING.length
) -> DataFrame:
    """Return one row per sequence with `ids` padded to `length`, `n_tokens` and piece `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        length * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded.alias("ids"), "n_tokens", offsets)


def _pack_best_fit(
    pieces: Iterable[_Piece], packing: PackingConfig, windows: list[_Window]
) -> Iterator[_Window]:
    """Pack pieces by best fit and yield closed windows. Open ones stay in `windows`, fullest first."""
    free_space = attrgetter("room")
    for piece in pieces:
        if len(windows) == packing.open_windows and windows[-1].room < len(piece):
            fullest = windows.pop(0)
            if fullest.room > packing.max_padding:
                head, piece = piece.cut(fullest.room)
                fullest.add(head)
            yield fullest
        best_index = bisect_left(windows, len(piece), key=free_space)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else _Window(packing.length)
        )
        window.add(piece)
        if window.room:
            insort(windows, window, key=free_space)
        else:
            yield window


def _pack_partition(
    encoder: Encoder, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pieces = (
        _Piece(doc_id, start, len(ids), ids[start : start + packing.length].tobytes())
        for doc_id, ids in encoder.documents(batches)
        for start in range(0, len(ids), packing.length)
    )
    sequence_ids = count(2 * TaskContext.get().partitionId() << _TASK_SHIFT)
    open_windows = []
    for closed_windows in batched(_pack_best_fit(pieces, packing, open_windows), 256):
        yield _to_record_batch(closed_windows, sequence_ids, is_open=False)
    yield _to_record_batch(open_windows, sequence_ids, is_open=True)


def _repack_leftovers(packing: PackingConfig, open_pieces: pa.Table) -> pa.Table:
    """Repack pieces by best-fit decreasing, then pack the remainder with a single open window."""
    rows = open_pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    pieces = [
        _Piece(**row) for row in rows.select(_PIECES_SCHEMA.names[:4]).to_pylist()
    ]
    closed_windows = []
    for pass_config in (packing, replace(packing, open_windows=1)):
        open_windows = []
        closed_windows += _pack_best_fit(
            sorted(pieces, key=len, reverse=True), pass_config, open_windows
        )
        pieces = [piece for window in open_windows for piece in window.pieces]
        if packing.max_padding >= packing.length:
            break
    sequence_ids = count(2 * open_pieces["group"][0].as_py() + 1 << _TASK_SHIFT)
    return pa.table(
        _to_record_batch(closed_windows + open_windows, sequence_ids, is_open=False)
    )


def _to_record_batch(
    windows: Iterable[_Window], sequence_ids: Iterator[int], is_open: bool
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        placement = {"sequence_id": sequence_id, "offset": 0, "is_open": is_open}
        for piece in window.pieces:
            rows.append(vars(piece) | placement | {"length": len(piece)})
            placement["offset"] += len(piece)
    return pa.RecordBatch.from_pylist(rows, _PIECES_SCHEMA)
