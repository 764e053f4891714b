"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung keit ver ei äu zw ö".split(),
    "cc": "жи ра то ну ше вы ля до".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words joined by odd\x1cspaces",
    "emoji 😀😀 and 中文 and \x00 nul",
    "1234 !!! ???",
    "a" * 3_000,
    "la " * 2_000,
]


def generate_prose(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def generate_low_quality_text(seed: int) -> str:
    """Generate text with excess symbols, all caps or repeated words, depending on the seed."""
    words = generate_prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:12] for _ in range(5)),
    ][seed % 3]


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the words at the given positions with distinct placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}x{position}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text) pairs."""
    return create_small_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).repartition(3)


def with_conflicting_columns(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return documents.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def write_tables(
    spark: SparkSession,
    data_dir: Path,
    documents: Sequence[tuple],
    labels: Sequence[tuple],
) -> str:
    create_small_dataframe(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)
