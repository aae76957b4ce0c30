"""Shard file format that stores token ids as directly addressable codes (DACs).

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes"
(2013). Token ids are dictionary-encoded by descending frequency, and each code is split into
chunks. The first level stores every token's least significant chunk and a continuation bit. The
next level stores chunks only for tokens with that bit set, so a token's position there is its rank:
the number of set bits before it. A rank directory makes this a constant-time lookup, with no block
decoding.

A file is `MAGIC` followed by little-endian sections, each a 64-bit byte count and a payload padded
to a multiple of eight bytes. The sections are the chunk widths, the code-to-id dictionary, the
document ids, their validity mask, the document offsets, and each level's chunks, continuation
bitmap and rank directory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.tokens import TOKEN_DTYPE

MAGIC = b"TOKDAC01"
CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_LONGS_PER_RANK = 8


@dataclass(frozen=True)
class _Level:
    width: int
    chunks: np.ndarray
    goes_on: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, width: int) -> Self:
        per_byte = 8 // width
        low_bits = np.pad(
            codes.astype(np.uint8) & (1 << width) - 1, (0, -len(codes) % per_byte)
        )
        chunks = sum(low_bits[i::per_byte] << i * width for i in range(per_byte))
        block_bits = 64 * _LONGS_PER_RANK
        flags = np.pad(codes >> width > 0, (0, block_bits - len(codes) % block_bits))
        continuation_bits = np.packbits(flags, bitorder="little").view("<u8")
        ranks = counts_to_offsets(np.bitwise_count(continuation_bits))[
            :-1:_LONGS_PER_RANK
        ]
        return cls(width, chunks, continuation_bits, ranks.astype("<u4"))

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (
            self.chunks[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        )

    def goes_on_at(self, positions: np.ndarray) -> np.ndarray:
        return self.goes_on.view(np.uint8)[positions >> 3] >> (positions & 7) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits that are set before each position."""
        blocks, offsets = np.divmod(positions, 64 * _LONGS_PER_RANK)
        n_bits = np.clip(
            offsets[:, None] - 64 * np.arange(_LONGS_PER_RANK), 0, 64
        ).astype(np.uint64)
        masks = np.where(n_bits == 64, ~np.uint64(0), (1 << n_bits % 64) - 1)
        preceding_bits = self.goes_on.reshape(-1, _LONGS_PER_RANK)[blocks] & masks
        return self.ranks[blocks] + np.bitwise_count(preceding_bits).sum(
            axis=1, dtype=np.int64
        )

    def unpacked(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all `count` chunks in order, along with their continuation flags."""
        shifted = [self.chunks >> shift for shift in range(0, 8, self.width)]
        chunks = np.column_stack(shifted).ravel()[:count] & (1 << self.width) - 1
        flags = np.unpackbits(self.goes_on.view(np.uint8), bitorder="little")[:count]
        return chunks, flags.view(bool)


def encode_shard(
    doc_ids: Sequence[int | None],
    documents: Sequence[np.ndarray],
    widths: Sequence[int] = CHUNK_WIDTHS,
) -> bytes:
    """Serialize the documents' token ids as a shard. `widths` must each divide 8 and sum to 32."""
    if sum(widths) != 32 or any(8 % width for width in widths):
        raise ValueError(
            f"chunks of {widths} bits don't make up a 32-bit id from parts of bytes"
        )
    encoded = pa.array(np.concatenate(documents)).dictionary_encode()
    frequency_order = np.argsort(-np.bincount(encoded.indices), kind="stable")
    codes = np.argsort(frequency_order).astype(np.uint32)[encoded.indices.to_numpy()]
    sections = [
        np.array(widths, np.uint8),
        encoded.dictionary.to_numpy()[frequency_order].astype(TOKEN_DTYPE),
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        np.array([doc_id is not None for doc_id in doc_ids]),
        counts_to_offsets([len(ids) for ids in documents]).astype("<i8"),
    ]
    for width in widths:
        level = _Level.of(codes, width)
        sections += [level.chunks, level.goes_on, level.ranks]
        codes = codes.compress(codes >> width > 0) >> width
    parts = (
        s.nbytes.to_bytes(8, "little") + s.tobytes() + bytes(-s.nbytes % 8)
        for s in sections
    )
    return b"".join([MAGIC, *parts])


class Shard:
    """Zero-copy view of a shard file's bytes, which may be memory-mapped."""

    def __init__(self, file: bytes | pa.Buffer):
        sections = _iter_sections(np.frombuffer(file, np.uint8))
        widths, self._ids, doc_ids, has_id, self.bounds = (
            next(sections).view(dtype)
            for dtype in (np.uint8, TOKEN_DTYPE, "<i8", bool, "<i8")
        )
        self.doc_ids = pa.array(doc_ids, mask=~has_id)
        self._levels = [
            _Level(
                width,
                next(sections),
                next(sections).view("<u8"),
                next(sections).view("<u4"),
            )
            for width in widths.tolist()
        ]

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def ids_at(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the token ids at `positions`, in constant time per position."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"the shard has positions from 0 until {len(self)}")
        codes = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            codes[pending] |= level.chunks_at(indices) << shift
            has_next = level.goes_on_at(indices)
            pending = pending[has_next]
            indices = level.rank(indices[has_next])
            shift += level.width
        return self._ids[codes]

    def all_ids(self) -> np.ndarray:
        """Decode all token ids in order. A sequential scan doesn't need the rank directory."""
        return self._ids[self._numbers(0, len(self))]

    def _numbers(self, depth: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        chunks, has_next = level.unpacked(count)
        codes = chunks.astype(np.uint32)
        pending = np.flatnonzero(has_next)
        if len(pending):
            codes[pending] |= self._numbers(depth + 1, len(pending)) << level.width
        return codes


def _iter_sections(file: np.ndarray) -> Iterator[np.ndarray]:
    if file[: len(MAGIC)].tobytes() != MAGIC:
        raise ValueError("this is no file of token ids")
    start = len(MAGIC) + 8
    while True:
        size = int.from_bytes(file[start - 8 : start].tobytes(), "little")
        if start + size > len(file):
            raise ValueError("the file of token ids is cut short")
        yield file[start : start + size]
        start += size + -size % 8 + 8
