"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    mix64,
    element_indices,
)

# Word character classes, applied after ASCII lowercasing. Both match all non-ASCII characters.
NOT_BLANK = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. `data` needs 8 padding bytes after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_prefix(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])

    hashes = hash_prefix(starts, lengths) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    rows, chunk_indices = element_indices((lengths[long_spans] - 1) // 8)
    spans = long_spans[rows]
    byte_offsets = 8 * (chunk_indices + 1)
    chunk_hashes = hash_prefix(
        starts[spans] + byte_offsets, lengths[spans] - byte_offsets
    )
    np.add.at(hashes, spans, mix64(chunk_hashes + byte_offsets.view(np.uint64)))
    return mix64(hashes)


class Words:
    """Word boundaries for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has words `bounds[t]` to `bounds[t + 1]`.
    `data` holds the ASCII-lowercased UTF-8 texts, each surrounded by newlines, with text `t`
    starting at `offsets[t]`. A null text has no words.
    """

    def __init__(self, texts: pa.Array, char_class: str = NOT_BLANK):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        self.data = b"\n".join([b"", *texts.to_pylist(), b" " * 8]).lower()
        self.offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        is_word_byte = np.zeros(256, bool)
        is_word_byte[
            list(b"".join(re.findall(char_class.encode(), bytes(range(256)))))
        ] = True
        in_word = np.frombuffer(self.data.translate(is_word_byte.tobytes()), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges.reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def phrase_hashes(
        self, start: np.ndarray | slice, stop: np.ndarray | slice
    ) -> np.ndarray:
        """Return a rolling hash of each word range [`start`, `stop`)."""
        prefix_sums, inverse_powers = self._rolling
        return (prefix_sums[stop] - prefix_sums[start]) * inverse_powers[start]

    def phrases(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return each word range [`start`, `stop`) as bytes, joined by single spaces."""
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        rows, positions = element_indices(stop - start)
        words = words_and_gaps.take(2 * (start[rows] + positions)).cast(pa.binary())
        return pc.binary_join(to_list_array(stop - start, words), b" ")

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, `start` and `stop` of every shingle of `width` words.

        A shorter text produces a single shingle, unless it has no words.
        """
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        text_indices, positions = element_indices(counts)
        start = self.bounds[text_indices] + positions
        return text_indices, start, start + np.minimum(self.counts, width)[text_indices]

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.hashes) + 1, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        return (
            np.cumulative_sum(self.hashes * powers[:-1], include_initial=True),
            inverse_powers,
        )
