"""Small synthetic corpora for tests. All texts consist of randomly generated words."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import table

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names of temporary columns that the operators use internally but do not return.
INTERNAL_COLUMN_NAMES = (
    "key",
    "row",
    "doc",
    "original",
    "label",
    "words",
    "lines",
    "position",
    "bucket",
    "count",
    "_route",
)


def generate_words(
    seed, num_words: int, alphabet: str = "abdefgiklmnoprstu"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(num_words)
    ]


def generate_text(
    seed, num_words: int = 60, alphabet: str = "abdefgiklmnoprstu"
) -> str:
    """Generate random text in ten-word sentences."""
    words = generate_words(seed, num_words, alphabet)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def documents(spark: SparkSession, records) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples, optionally extended with lang and source."""
    padded = [(*record, "en", "web")[:4] for record in records]
    return table(
        spark,
        DOCUMENTS_DDL,
        [(*record, None if record[1] is None else len(record[1])) for record in padded],
    )


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and `output_columns`, plus one with a dotted name."""
    return docs.withColumns(
        {
            name: F.lit("mine")
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns, "dotted.name")
        }
    )


def assert_columns_preserved(result: DataFrame) -> None:
    columns = [*INTERNAL_COLUMN_NAMES, "`dotted.name`"]
    assert {tuple(row) for row in result.select(*columns).collect()} == {
        ("mine",) * len(columns)
    }
    assert len(set(result.columns)) == len(result.columns)
