"""Helpers that build small synthetic corpora for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc_key document digest kept size count node row rank key words lines passages matches leaks blob "
    "rules score draw limit _page _salt"
).split()


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Materialize rows as a multi-file table, with extra columns to test for name collisions."""
    extra_columns = {name: F.lit(f"my {name}") for name in COLLIDING_COLUMNS}
    return materialize(
        create_local_df(spark, list(rows), schema)
        .withColumns(extra_columns)
        .repartition(3),
        "test",
    )


def assert_columns_preserved(result_df: DataFrame, source_df: DataFrame) -> None:
    assert result_df.dtypes == source_df.dtypes
    assert {tuple(row) for row in result_df.select(COLLIDING_COLUMNS).collect()} <= {
        tuple(f"my {n}" for n in COLLIDING_COLUMNS)
    }


def prose(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` words with a Zipf-like distribution: a few are very common and most are rare."""
    return [f"w{int(50_000 ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], edit_count: int
) -> list[str]:
    """Return a copy of ``words`` with ``edit_count`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(edit_count):
        index = rng.randrange(len(words))
        new_words = [f"edit{rng.randrange(10**9)}"]
        start, end, replacement = rng.choice(
            [
                (index, index + 1, new_words),
                (index, index, new_words),
                (index, index + 1, []),
            ]
        )
        words[start:end] = replacement
    return words


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by id, with nulls last."""
    return row[0] is None, row[0] or 0
