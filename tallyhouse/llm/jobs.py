"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

    documents       doc_id, text, lang, source, n_chars
    labels          doc_id, quality, toxic
    benchmark       item_id, text
    pages           page_id, url, html
    embeddings      vec_id, embedding
    conversations   conv_id, turn, role, text

Jobs with binary or very large output return checksums computed from that output instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.chat import parse_turns, build_prefix_examples, loss_text
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.extraction import extract_text
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.packing import pack
from tallyhouse.llm.quality import score_documents
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.tokens import Encoder, tokenizer_file
from tallyhouse.llm.top_k import quantize, top_k
from tallyhouse.llm.url_filter import evaluate_urls
from tallyhouse.session import resolve_output_dir

# Documents have no URL, so `source` is used as the host and `lang` as the path.
SITE_LEVELS = ("source", "lang")

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels as boolean criteria for keeping a document: high quality and non-toxic."""
    labels = read_table(spark, corpus_dir, "labels")
    return labels.selectExpr(
        "doc_id", "quality = 1 AS quality", "toxic = 0 AS civility"
    )


def build_training_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoder:
    return Encoder(spark, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return every document with duplicates of earlier lines removed."""
    docs = dedup_lines(read_table(spark, corpus_dir, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Determine whether each page is allowed, based on `URL_RULES` and page-declared aliases."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("verdict", "host", "path")
    )
    return evaluate_urls(read_table(spark, corpus_dir, "pages"), rules)


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    pieces = pack(
        read_table(spark, corpus_dir, "documents"),
        build_training_encoder(spark, tokenizer_dir),
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document and flag whether it passes the quality filter."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_documents(docs, read_quality_labels(spark, corpus_dir), SITE_LEVELS)


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap and the items it matches."""
    docs, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th embedding, excluding itself."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def stored_tokens(
    spark: SparkSession,
    corpus_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize all documents into a token store, then read back and summarize each one."""
    store = TokenStore(spark, resolve_output_dir(spark, out_dir))
    encoder = Encoder(
        spark, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    store.write(read_table(spark, corpus_dir, "documents"), encoder)
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicates(read_table(spark, corpus_dir, "documents"), width=4)


def chat_example_summaries(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples and summarize each conversation from their text alone."""
    examples = build_prefix_examples(
        turns, keep_unanswered=True, train_end_marker=False
    )
    examples = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), parse_turns("text")).alias("turns"),
        F.struct("n_turns", loss_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    transcript_sql = (
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')"
    )
    return examples.groupBy("conv_id").agg(
        F.expr("bigint(max(array_size(turns))) AS n_turns"),
        F.expr(f"max(sha2({transcript_sql}, 256)) AS turns_sha256"),
        F.expr("sum(length(reply.text)) AS loss_chars"),
        F.expr(
            "sha2(array_join(sort_array(collect_list(reply)).text, ''), 256) AS loss_sha256"
        ),
        F.expr("sum(chars) AS formatted_chars"),
        F.expr("count(*) AS n_examples"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_text(read_table(spark, corpus_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")
