import random

import corpus_pipeline
from tallyhouse.llm.jobs import read_table
from tallyhouse.llm.tables import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    encode_token_ids,
    with_extra_columns,
)
from tests.support.compare import to_multiset

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_removes_its_target_documents_and_keeps_clean_ones(
    spark, samples, tmp_path
):
    sample_path = str(samples / "sf0.01")
    corpus_path = str(tmp_path / "corpus")
    output_path = str(tmp_path / "out")
    docs, labels, benchmark = (
        read_table(spark, sample_path, t) for t in ("documents", "labels", "benchmark")
    )
    clean_docs = docs.join(labels, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND lang = 'en'"
    )
    rng = random.Random(1)
    words = " ".join(sorted(row.text for row in clean_docs.collect())).split()

    def generate_line():
        return " ".join(rng.choices(words, k=70))

    # Synthetic documents from the sample's vocabulary: clean ones, plus one for each stage to remove.
    first_line = generate_line()
    second_line = generate_line()
    unique_line = generate_line()
    texts = {
        -7: f"{first_line}\n{second_line}",
        -6: generate_line().upper().replace(" ", "!! "),
        -5: f"{second_line}\n{first_line}",
        -4: f"{first_line} {second_line} more",
        -3: f"{generate_line()} {benchmark.orderBy('item_id').first().text}",
        -2: f"{unique_line}\n{first_line} more",
    }
    rows = [
        *texts.items(),
        (-7, texts[-7]),
        (None, generate_line()),
        *enumerate(EDGE_CASE_TEXTS, 10_000),
    ]
    synthetic_docs = create_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENTS_DDL
    )
    tables = {
        "documents": with_extra_columns(docs.union(synthetic_docs), "kept"),
        "labels": labels,
        "benchmark": benchmark,
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_path}/{name}.parquet")

    pieces = corpus_pipeline.run(spark, corpus_path, output_path)
    expected_ids_by_stage = [
        [-7, -7, -5, -4, -3, -2],
        [-7, -7, -4, -3, -2],
        [-7, -3, -2],
        [-7, -2],
    ]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        stage_output = spark.read.parquet(f"{output_path}/{name}")
        assert stage_output.dtypes == docs.dtypes
        assert (
            sorted(row.doc_id for row in stage_output.filter("doc_id < 0").collect())
            == expected
        ), name
    assert to_multiset(
        stage_output.filter("doc_id = -2"), "text", "n_chars"
    ) == to_multiset([(unique_line, len(unique_line))])
    token_counts = [
        (row.doc_id, len(encode_token_ids("word_bpe_49k.json", row.text)) + 1)
        for row in stage_output.collect()
    ]
    assert len(token_counts) > 600 and to_multiset(
        pieces.groupBy("doc_id").sum("length")
    ) == to_multiset(token_counts)


def test_every_stage_handles_empty_corpus(spark, sample_dir):
    docs = create_df(spark, [], DOCUMENTS_DDL)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sample_dir))
        assert docs.isEmpty()
