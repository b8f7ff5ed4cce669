"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = (
    "row",
    "doc_key",
    "size",
    "position",
    "queue",
    "shard",
    "slot",
    "group",
    "digest",
    "kept",
    "fingerprint",
    "found",
    "draw",
    "lane",
    "ids",
    "license",
    "score",
    "_salt",
    "rank",
    "metadata",
)


class Doc(NamedTuple):
    """A row of the ``documents`` table."""

    doc_id: int | None
    text: str | None
    source: str | None = "web"
    lang: str | None = "en"


def make_documents_df(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned documents DataFrame with an extra column for each name in ``COLLIDING_COLUMNS``."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "lang": pa.string(),
        }
    )
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], schema)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ra ne su lo vi é ß"
) -> str:
    """Generate seeded random text with one to three syllables per word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Doc]:
    """Return rows with nulls in every column, blank and very long texts, extreme ids, and duplicate ids, texts and rows."""
    return [
        Doc(1000, None),
        Doc(1001, ""),
        Doc(1002, " \t\r\n\x0b\x0c"),
        Doc(1003, generate_text(1003, 40), None, None),
        Doc(None, generate_text(1004, 30)),
        Doc(None, generate_text(1003, 40)),
        Doc(None, None, None, None),
        *[Doc(1005, generate_text(1005, 25), "books")] * 3,
        Doc(1005, generate_text(1006, 25), ""),
        Doc(-(2**63), "One WORD É \x00 🙂 漢字\r\n"),
        Doc(2**63 - 2, "ab"),
        Doc(1007, generate_text(1007, 110_000), "books"),
    ]


def make_key_collision_documents() -> list[Doc]:
    """Return distinct rows that share an id and text, treating null text as empty."""
    return [
        Doc(1, "the same words", "web", "en"),
        Doc(1, "the same words", "web", "de"),
        Doc(1, "the same words", "books", "en"),
        Doc(None, "no id", None, "en"),
        Doc(None, "no id", "en", None),
        Doc(2, None),
        Doc(2, ""),
    ]


def assert_rows_unchanged(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the input's column names and types and contains only input rows."""
    assert result_df.dtypes == input_df.dtypes
    assert set(result_df.collect()) <= set(input_df.collect())
