"""Encode text as token ids using a Hugging Face `tokenizers` file."""

import json
import os
import string
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    limit_arrow_batch_size,
    chunk_slices,
)
from tallyhouse.llm.words import hash_spans

# Binary columns store token ids as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

# Tokenizer steps known never to cross the boundaries from `_find_split_points`: these normalizers,
# and the split pattern used by tokenizers with end-of-word markers.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_NON_SPACE = bytes(
    byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)
)
_IS_SPACE, _IS_LETTER, _IS_STOP = (
    bytes(chr(byte) in chars for byte in range(256))
    for chars in (" \n", string.ascii_letters, ".,;:!?")
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """A tokenizer broadcast to the executors. Its file only needs to exist on the driver.

    `end_id` is appended to every text, and null texts are treated as empty. Special token strings
    are encoded as plain text, so documents can't inject special tokens.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        limit_arrow_batch_size(spark)
        self._shared = spark.sparkContext.broadcast(
            {"file": Path(path).read_text("utf-8")}
        )
        self._end_id = end_id

    def documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's `doc_id` and the token ids of its `text`."""
        # Python workers reuse broadcast values across tasks, which also preserves the word cache.
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = CachingTokenizer(worker_state["file"])
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                ids, offsets = worker_state["tokenizer"].encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], self._end_id)
                split_points = (offsets + np.arange(len(offsets)))[1:-1]
                yield from zip(
                    batch["doc_id"][chunk].to_pylist(), np.split(ids, split_points)
                )


class CachingTokenizer:
    """Produces the same ids as the underlying tokenizer, caching the result for each word.

    The cache is a hash table of `num_slots` slots, keyed by 64-bit word hash and cleared once half
    full. Tokenizers that might cross word boundaries bypass the cache and encode whole texts.
    """

    def __init__(self, file: str, num_slots: int = 1 << 22):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(file)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._goes_by_word = _goes_by_word(json.loads(file))
        self._keys = np.zeros(num_slots, np.uint64)
        self._spans = np.zeros((num_slots, 2), np.uint32)
        self._ids = np.zeros(4 * num_slots, TOKEN_DTYPE)
        self._key_count = self._id_count = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the `len(texts) + 1` offsets delimiting texts."""
        texts = texts.fill_null("")
        if not self._goes_by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
            )
            return ids, counts_to_offsets([len(encoding) for encoding in encodings])
        data = b"".join([*texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
        split_points = _find_split_points(data, offsets)
        step = len(self._keys) // 8
        chunks = [
            self._recall(data, split_points[i : i + step + 1])
            for i in range(0, len(split_points), step)
        ]
        ids, counts = map(np.concatenate, zip(*chunks))
        return ids, counts_to_offsets(counts)[np.searchsorted(split_points, offsets)]

    def _recall(
        self, data: bytes, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts for the words between `split_points`."""
        if 2 * self._key_count > len(self._keys) or self._id_count > 3 * len(
            self._keys
        ):
            self._keys[:] = self._key_count = self._id_count = 0
        slots, misses = self._find_or_add(
            hash_spans(data, split_points[:-1], np.diff(split_points)) | 1
        )
        spans = zip(split_points[misses].tolist(), split_points[misses + 1].tolist())
        self._learn(
            slots[misses],
            [data[start:stop].decode(errors="replace") for start, stop in spans],
        )
        starts, counts = self._spans.take(slots, axis=0).astype(np.int64).T
        offsets = counts_to_offsets(counts)
        return (
            self._ids[
                np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
            ],
            counts,
        )

    def _find_or_add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert keys by linear probing. Return their slots and one index per new key."""
        slots = ((keys >> 1) % len(self._keys)).view(np.int64)
        is_new = np.zeros(len(keys), bool)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            to_insert = pending[self._keys[slots[pending]] == 0]
            self._keys[slots[to_insert]], is_new[to_insert] = keys[to_insert], True
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        new_indices = np.flatnonzero(is_new)
        return slots, new_indices[np.unique(slots[new_indices], return_index=True)[1]]

    def _learn(self, slots: np.ndarray, words: list[str]) -> None:
        self._key_count += len(words)
        for batch_index, batch in enumerate(batched(words, 256)):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            offsets = self._id_count + counts_to_offsets(counts)
            if offsets[-1] > len(self._ids):
                self._ids = np.resize(self._ids, offsets[-1] + len(self._keys))
            self._ids[offsets[0] : offsets[-1]], self._id_count = (
                encoding.ids,
                offsets[-1],
            )
            self._spans[slots[256 * batch_index :][:256]] = np.column_stack(
                [offsets[:-1], counts]
            )


def _find_split_points(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span.

    Splits fall between texts, before the last character of a whitespace run, and between a letter
    and the punctuation that follows it.
    """
    is_space, is_non_space, is_letter, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (_IS_SPACE, _IS_NON_SPACE, _IS_LETTER, _IS_STOP)
    )
    is_split = is_space[:-1] & is_non_space[1:]
    is_split[1:] |= is_letter[:-2] & is_punctuation[1:-1]
    # Don't split a text's trailing whitespace: the following byte belongs to the next text.
    is_split[offsets - 1] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _goes_by_word(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    if any(
        step not in _LOCAL_NORMALIZERS
        for step in get_steps("normalizer", "normalizers")
    ):
        return False
    if not all(token["special"] for token in config.get("added_tokens", ())):
        return False
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [split, {"type": "ByteLevel", "add_prefix_space": False}]:
            return split == _WORD_SPLIT
    return False
