"""Synthetic document generators and reference text-processing helpers for the operator tests."""

import os
import random
import re
from fractions import Fraction
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

DOCS_DDL = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "É é   漢字 🙂",
    "a\x00b",
    "w" * 70_000,
]


def create_df(
    spark: SparkSession, rows: list[tuple], ddl: str = DOCS_DDL, parts: int = 3
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(parts)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns the operators should ignore, each with its own name as a literal value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in (*names, "a.b")))


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def extract_words(text: str | None, char_class: str = r"[^\x20\x09-\x0D]") -> list[str]:
    return re.findall(f"{char_class}+", (text or "").encode().lower().decode())


def extract_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = extract_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def meets_jaccard_threshold(left: set, right: set, threshold: str = "0.8") -> bool:
    return bool(left) and len(left & right) >= Fraction(threshold) * len(left | right)


@cache
def tokenizer(name: str) -> Tokenizer:
    loaded = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    loaded.encode_special_tokens = True
    return loaded


def encode_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
