import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.packing import PackingConfig, pack, build_sequences
from tallyhouse.llm.tokens import TOKEN_DTYPE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    encode_token_ids,
    generate_text,
    with_extra_columns,
)
from tests.support.compare import to_multiset

TOKENIZER_NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return jobs.build_training_encoder(spark)


def group_contiguous_pieces(pieces, group_col, offset_col):
    """Group pieces by `group_col` in offset order, asserting that each group is contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return groups


def get_sequence_lengths(pieces):
    return [
        sum(p.length for p in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]


def create_docs_with_lengths(spark, lengths, parts=1):
    rows = [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    return create_df(spark, rows, parts=parts).sortWithinPartitions("doc_id")


def test_packs_entire_sample_corpus_with_minimal_padding(spark, sample_dir):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc in jobs.read_table(spark, sample_dir, "documents").collect():
        ids = np.array([*encode_token_ids(TOKENIZER_NAME, doc.text), 1], TOKEN_DTYPE)
        assert sum(piece.length for piece in pieces_by_doc[doc.doc_id]) == len(ids)
        for piece in pieces_by_doc[doc.doc_id]:
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
            assert piece.doc_tokens == len(ids)
    assert all(
        2048 - 16 <= length <= 2048
        for length in sorted(get_sequence_lengths(pieces))[1:]
    )


def test_edge_case_texts_round_trip_through_padded_sequences(spark, encoder):
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, rng.randrange(40)) for _ in range(200)),
            ]
        )
    )
    docs = with_extra_columns(create_df(spark, rows, parts=5), "ids", "length", "group")
    packed = pack(
        docs, encoder, PackingConfig(length=64, open_windows=4, max_padding=2)
    )
    sequences_by_id = {
        row.sequence_id: row
        for row in build_sequences(packed, pad_id=7, length=64).collect()
    }
    pieces_by_doc = group_contiguous_pieces(packed.collect(), "doc_id", "start")
    for doc_id, text in rows:
        pieces = pieces_by_doc[doc_id]
        chunks = [
            sequences_by_id[p.sequence_id].ids[4 * p.offset :][: 4 * p.length]
            for p in pieces
        ]
        assert np.frombuffer(b"".join(chunks), TOKEN_DTYPE).tolist() == [
            *encode_token_ids(TOKENIZER_NAME, text),
            1,
        ]
    for row in sequences_by_id.values():
        assert np.frombuffer(row.ids, TOKEN_DTYPE)[row.n_tokens :].tolist() == [7] * (
            64 - row.n_tokens
        )


def test_uses_best_fit_and_closes_fullest_window(spark, encoder):
    docs = create_docs_with_lengths(spark, [5, 7, 2, 8, 5])
    pieces = pack(
        docs, encoder, PackingConfig(length=10, open_windows=2, max_padding=10)
    ).collect()
    actual = [
        [p.doc_id for p in group]
        for _, group in sorted(
            group_contiguous_pieces(pieces, "sequence_id", "offset").items()
        )
    ]
    assert actual == [[1, 2], [0, 4], [3]]


def test_merges_partial_sequences_across_partitions_even_if_no_two_documents_fit(
    spark, encoder
):
    pieces = pack(
        create_docs_with_lengths(spark, [60] * 41, parts=8),
        encoder,
        PackingConfig(100, 2, 0),
    ).collect()
    assert list(accumulate(sorted(get_sequence_lengths(pieces)))) == list(
        range(60, 60 * 41 + 1, 100)
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, encoder):
    pieces = pack(create_df(spark, [(1, "a"), (1, "a"), (None, None)]), encoder)
    assert to_multiset(pieces, "doc_id", "length") == to_multiset(
        [(1, 2), (1, 2), (None, 1)]
    )
    assert pack(create_df(spark, []), encoder).collect() == []
