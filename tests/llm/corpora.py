"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = ("ta", "ren", "o", "mil", "su", "dé", "ka", "bor", "ni", "ü")
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "whole",
    "digest",
    "row",
    "rank",
    "kept",
    "place",
    "statistics",
    "cuts",
    "position",
    "a.b c",
)

_RANK_WEIGHTS = list(accumulate(1 / rank for rank in range(5, len(VOCABULARY) + 5)))


def words(seed: object, count: int) -> list[str]:
    return random.Random(str(seed)).choices(
        VOCABULARY, cum_weights=_RANK_WEIGHTS, k=count
    )


def generate_prose(seed: object, word_count: int = 120) -> str:
    """Generate lines of twelve words, each line capitalized and ending in a period."""
    tokens = words(seed, word_count)
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, word_count, 12)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and a single language and source."""
    return make_documents_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        partitions,
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
