"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  two",
    "12 34",
    "ÄÖÜ äöü ß 𝒳 😀 x y",
    "\x00",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "anchor block count digest edits floor key length part rank root score shard size spans start".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ra ti po de vu"
) -> str:
    """Generate ``num_words`` words of two to four random syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    return (
        create_literal_df(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
        .repartition(3)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``, as tuples if multiple columns are given."""
    sorted_table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [sorted_table[column].to_pylist() for column in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))
