"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filmlake.llm.tokens import get_default_tokenizer_path
from filmlake.plain_sql import load_plain_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  Leading and trailing  \n",
    "tabs\tand\x0bfeeds\x0cand\r\nlines\n\n\n next",
    "no break   wide　 space \n em\u0085 next\x1f unit",
    "it's we'll 12345 67.8 <|endoftext|> x  <|endoftext|>  y",
    "Ünïcödé Ж 漢字 かな 😀 é \x00 nul",
    "x" * 30_000,
]


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_default_tokenizer_path())


def encode_text(text: str | None) -> list[int]:
    """Encode the full text with the tokenizers library and append the EOS token ID."""
    return [*_load_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, with at most three partitions."""
    names = [field.split()[0] for field in schema.split(",")]
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(3)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def add_dirty_data(df: DataFrame, *conflicting_columns: str) -> DataFrame:
    """Add a duplicate and a null-key copy of each row, plus columns with conflicting names."""
    key = df.columns[0]
    dirty_df = df.union(df).union(df.withColumn(key, F.lit(None))).coalesce(3)
    return dirty_df.withColumns({name: F.lit("clash") for name in conflicting_columns})


def run_reference_sql(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {table} AS FROM '{files}'")
        return connection.sql(load_plain_sql(job_name)).to_arrow_table()
