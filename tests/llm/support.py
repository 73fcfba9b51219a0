"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from isotherm.llm.encoding import TOKEN_ID_DTYPE, resolve_tokenizer_path
from isotherm.llm.recipes import BYTE_TOKENIZER, WORD_TOKENIZER
from isotherm.llm.statements import get_job_sql
from isotherm.session import create_local_dataframe

BYTES = resolve_tokenizer_path(BYTE_TOKENIZER)
WORDS = resolve_tokenizer_path(WORD_TOKENIZER)

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "key digest row row_hash start length words terms label features score spans shard slot part host ids "
    "component_id dropped_id document result"
).split()


def generate_text(n_words: int, seed: object, vocabulary: int = 5000) -> str:
    """Generate seeded random text from a vocabulary of the given size."""
    rng = random.Random(str(seed))
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def make_word(word_id: int) -> str:
    """Map an integer to a unique pronounceable word."""
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(word_id)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "Über  naïve 😀 text, <|endoftext|> again."),
    (904, "a row that comes twice"),
    (904, "a row that comes twice"),
    (905, "one id"),
    (905, "with two different texts"),
    (None, "a row without an id"),
    (None, None),
    (-906, generate_text(30_000, "long")),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra null columns to expose column name collisions."""
    df = create_local_dataframe(spark, list(rows), "doc_id long, text string")
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(None).cast("string"))
    )


def normalize_rows(rows: Iterable[Sequence]) -> list[str]:
    """Convert rows to sorted strings for order-independent, null-safe comparison."""
    return sorted(repr(tuple(row)) for row in rows)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(path: str, text: str | None) -> Encoding:
    """Return the reference encoding by passing the full text directly to the tokenizer."""
    return _tokenizer(path).encode(text or "", add_special_tokens=False)


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Deserialize binary token IDs into a list."""
    return np.frombuffer(packed_ids, TOKEN_ID_DTYPE).tolist()


def run_statement(job_name: str, input_dir: str) -> pa.Table:
    """Run a corpus job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(input_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(get_job_sql(job_name)).to_arrow_table()
