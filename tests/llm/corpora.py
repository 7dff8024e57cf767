"""Small test corpora with synthetic text generated from random syllables."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_sample_lake_path

Row = tuple[int | None, str | None]

SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "u", "é")
]

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    *(
        "row_id",
        "row_variant",
        "document",
        "key",
        "start",
        "size",
        "score",
        "kept",
        "spans",
        "count",
    ),
    *(
        "component_id",
        "path",
        "epoch",
        "n_tokens",
        "n_words",
        "measures",
        "item_id",
        "grade",
        "odd.name",
    ),
)


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def edge_case_rows() -> list[Row]:
    """Return rows with nulls, blanks, long texts, unusual characters, duplicates, and null, reused or extreme IDs."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (1004, "x"),
        (1005, "ÉCOLE naïve 字 😀 \x00 İß end"),
        (1006, generate_text(1006, 30_000)),
        (1007, "a" * 3000),
        (1008, "la " * 1500),
        (1009, generate_text(1009, 80)),
        (1009, generate_text(1009, 80)),
        (1010, generate_text(1010, 60)),
        (1010, generate_text(1011, 70)),
        (None, generate_text(1012, 60)),
        (None, generate_text(1013, 60)),
        (None, None),
        (-5, generate_text(1014, 60)),
        (2**62, generate_text(1015, 60)),
    ]


def create_corpus_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition corpus DataFrame with extra columns to expose column name collisions."""
    docs_df = create_df(spark, "doc_id long, text string", *rows).repartition(3)
    return docs_df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def sample_rows(
    scale: str = "sf0.001",
    table: str = "documents",
    columns: Iterable[str] = ("doc_id", "text"),
) -> list:
    arrow_table = pq.read_table(
        f"{get_sample_lake_path(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def write_documents_table(
    spark: SparkSession, folder: object, rows: Iterable[Row]
) -> str:
    """Write the rows as the ``documents`` table in ``folder`` and return the folder path."""
    create_corpus_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def assert_same_rows(actual_df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    actual = Counter(map(tuple, actual_df.collect()))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"surplus: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"[
        :2000
    ]


def edit_distances(pattern: bytes | list, text: bytes | list) -> list[int]:
    """Return the pattern's minimum edit distance to a substring ending at each position, using the full DP table."""
    column = list(range(len(pattern) + 1))
    distances = []
    for text_symbol in text:
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != text_symbol),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        distances.append(column[-1])
    return distances
