import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import chunk_slices
from tallyhouse.llm.similarity import shingle_sets
from tallyhouse.llm.tokens import CachingTokenizer, tokenizer_file
from tallyhouse.llm.words import ALPHANUMERIC, NOT_BLANK, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_token_ids,
    extract_shingles,
    tokenizer,
    extract_words,
)

FRAGMENTS = [*" \n\t\r.,!'aAbZ09é漢Σİ\x00\x1c\x85\xa0 　́—", "'s", "  ", "longerword"]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=40
).map("".join)
TEXT_BATCH_STRATEGY = st.lists(
    st.none() | TEXT_STRATEGY | st.text(max_size=20), min_size=1, max_size=6
)
property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@property_test_settings
@given(TEXT_BATCH_STRATEGY, st.sampled_from([NOT_BLANK, ALPHANUMERIC]))
def test_words_match_pattern_and_hash_consistently(texts, char_class):
    words = Words(pa.array(texts, pa.string()), char_class)
    expected = [
        word.encode() for text in texts for word in extract_words(text, char_class)
    ]
    indices = np.arange(len(expected))
    assert words.counts.tolist() == [
        len(extract_words(text, char_class)) for text in texts
    ]
    assert words.phrases(indices, indices + 1).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@property_test_settings
@given(TEXT_BATCH_STRATEGY, st.integers(1, 5))
def test_shingle_sets_match_reference_and_bitmaps_bound_symmetric_difference(
    texts, width
):
    actual = shingle_sets(Words(pa.array(texts, pa.string())), width)
    expected = [extract_shingles(text, width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert (actual.digests()[0] == actual.digests()[-1]) == (
        expected[0] == expected[-1]
    )
    bitmaps = np.array(actual.bitmaps(2).to_pylist()).view(np.uint64)
    assert np.bitwise_count(bitmaps[0] ^ bitmaps[-1]).sum() <= len(
        expected[0] ^ expected[-1]
    )


def test_chunk_slices_cover_every_row_once():
    texts = pa.array([None, "a" * 30, "", "b", "c" * 9, None, "d"])
    chunks = [
        texts[row_slice].to_pylist() for row_slice in chunk_slices(texts, size=10)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("slots", [32, 1 << 16])
def test_cached_tokenization_matches_full_text_tokenization(name, slots):
    caching_tokenizer = CachingTokenizer(Path(tokenizer_file(name)).read_text(), slots)

    def assert_matches_reference(texts):
        ids, offsets = caching_tokenizer.encode(pa.array(texts, pa.string()))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [encode_token_ids(name, text) for text in texts]

    assert_matches_reference(EDGE_CASE_TEXTS)
    property_test_settings(given(TEXT_BATCH_STRATEGY)(assert_matches_reference))()


def test_falls_back_to_full_text_when_normalizer_crosses_word_boundaries():
    config = json.loads(tokenizer("byte_bpe_50k.json").to_str())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    ids, _ = CachingTokenizer(json.dumps(config), 32).encode(
        pa.array(["one a b", None])
    )
    assert ids.tolist() == encode_token_ids("byte_bpe_50k.json", "one c")
