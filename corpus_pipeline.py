"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_DIR OUT_DIR

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus
tables. Each result is written to Parquet and read back to truncate the lineage, so losing an
executor only requires rerunning that executor's tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jobs import (
    SITE_LEVELS,
    read_quality_labels,
    read_table,
    build_training_encoder,
)
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.packing import pack
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.tables import stored
from tallyhouse.session import build_session, resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents, and those whose text is null or has no words."""
    return filter_by_quality(
        docs.select(*DOCUMENT_COLUMNS), read_quality_labels(spark, sf_dir), SITE_LEVELS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line."""
    deduped = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    deduped = deduped.filter("n_lines = 0 OR size(removed_lines) < n_lines")
    return deduped.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null text never matches."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs, each assigned to a 2048-token sequence."""
    return pack(docs, build_training_encoder(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages in order, writing each stage's output to `out_dir/NAME`."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.corpus_dir, args.out_dir)


if __name__ == "__main__":
    main()
