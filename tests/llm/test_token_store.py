import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.direct_codes import CHUNK_WIDTHS, Shard, encode_shard
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.tokens import TOKEN_DTYPE, Encoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    encode_token_ids,
    generate_text,
    with_extra_columns,
)
from tests.support.compare import to_multiset

TOKENIZER_NAME = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, tokenizer_file(TOKENIZER_NAME), end_id=2)


def iter_expected_token_rows(rows):
    start = 0
    for doc_id, text in rows:
        ids = np.array([*encode_token_ids(TOKENIZER_NAME, text), 2], TOKEN_DTYPE)
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@pytest.mark.parametrize("widths", [CHUNK_WIDTHS, (8, 8, 8, 8), (1, 1, 2, 4, 8, 8, 8)])
@pytest.mark.parametrize("count", [1, 511, 512, 513, 200_000])
def test_shard_supports_random_access(widths, count):
    rng = np.random.default_rng(count)
    ids = (rng.integers(1 << 32, size=count) >> rng.integers(32, size=count)).astype(
        TOKEN_DTYPE
    )
    shard = Shard(encode_shard([5, None], np.array_split(ids, 2), widths))
    positions = rng.permutation(count)
    assert (shard.ids_at(positions) == ids[positions]).all() and (
        shard.all_ids() == ids
    ).all()
    assert shard.doc_ids.to_pylist() == [5, None]
    with pytest.raises(IndexError):
        shard.ids_at([count])


def test_shard_compresses_frequent_ids_and_detects_corruption():
    ids = (50_000 - np.random.default_rng(1).zipf(1.3, 500_000) % 50_000).astype(
        TOKEN_DTYPE
    )
    shard_bytes = encode_shard([1], [ids])
    assert len(shard_bytes) < 1.6 * len(ids)
    for corrupted_bytes in (shard_bytes[:-20], b"other" + shard_bytes):
        with pytest.raises(ValueError):
            Shard(corrupted_bytes)


def test_sample_corpus_round_trips_in_order(spark, sample_dir):
    rows = sorted(
        to_multiset(jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in iter_expected_token_rows(rows)
    ]
    assert to_multiset(jobs.stored_tokens(spark, sample_dir)) == to_multiset(expected)


def test_edge_case_rows_round_trip_through_multiple_shards(spark, encoder, tmp_path):
    rng = random.Random(1)
    rows = list(
        enumerate([*(generate_text(rng, n) for n in range(80)), *EDGE_CASE_TEXTS], -5)
    )
    rows += [(100, "twice"), (100, "twice"), (None, "<|endoftext|> without an id")]
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(
        with_extra_columns(create_df(spark, rows[::-1]), "start", "ids"),
        encoder,
        shard_tokens=300,
    )
    # Simulate a partial shard file left by a task whose executor was lost.
    Path(tmp_path, "a store", "shards", "000000-unfinished.dac").write_bytes(b"TOK")
    assert to_multiset(store.documents()) == to_multiset(iter_expected_token_rows(rows))

    corpus_ids = np.frombuffer(
        b"".join(row[-1] for row in iter_expected_token_rows(rows)), TOKEN_DTYPE
    ).tolist()
    valid_positions = [
        0,
        0,
        len(corpus_ids) - 1,
        *rng.sample(range(len(corpus_ids)), 500),
    ]
    query_positions = create_df(
        spark,
        [(p,) for p in [*valid_positions, -1, len(corpus_ids), None]],
        "position bigint",
    )
    assert to_multiset(store.tokens_at(query_positions)) == to_multiset(
        (p, corpus_ids[p]) for p in valid_positions
    )
    last_entry = store.index().orderBy("start").tail(1)[0]
    assert (
        store.shard(last_entry.file).all_ids().tolist()
        == corpus_ids[last_entry.start :]
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, encoder, root):
    store = TokenStore(spark, root)
    store.write(create_df(spark, []), encoder)
    assert store.documents().collect() == []
    with pytest.raises(FileExistsError):
        store.write(create_df(spark, []), encoder)
