"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "row_no",
    "key",
    "kept",
    "score",
    "size",
    "salt",
    "place",
    "count",
    "host",
    "kind",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from random consonant-vowel words. Texts with different seeds share no long phrases."""
    rng = random.Random(seed)
    return " ".join(
        make_synthetic_word(rng.randrange(vocabulary)) for _ in range(num_words)
    )


def make_synthetic_word(word_id: int) -> str:
    return "".join(
        "gklmnprstv"[int(digit)] + "iou"[i % 3] for i, digit in enumerate(str(word_id))
    )


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a DataFrame coalesced to three partitions, with extra columns to expose name collisions."""
    return (
        make_df(spark, schema, rows)
        .coalesce(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering null, empty, blank, non-ASCII and very long texts, duplicate rows and IDs, and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "Ä ä \U0001f600\u00a0x\x00",
        generate_text(first_id, 30_000),
    ]
    duplicate_row = (first_id - 1, generate_text(first_id + 1, 90))
    id_edge_cases = [
        (first_id, generate_text(first_id + 2, 20)),
        (None, generate_text(first_id + 3, 20)),
        (None, duplicate_row[1]),
    ]
    return [*enumerate(texts, first_id), duplicate_row, duplicate_row, *id_edge_cases]


def read_sample_rows(data_root: str, table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_root}/{scale}/{table}.parquet").to_pylist()
