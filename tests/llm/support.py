"""Helpers that build small synthetic corpora for the training-data tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Names of the operators' output and intermediate columns, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "id",
        "label",
        "score",
        "count",
        "group",
        "first",
        "copies",
        "stays",
        "fingerprint",
        "component_id",
    ),
    *(
        "window",
        "start",
        "n_words",
        "features",
        "host",
        "rule",
        "digest",
        "size",
        "rank",
        "vector",
        "place",
        "part",
    ),
    *("meta.url", "two words", "back`tick"),
)


def documents(
    spark: SparkSession, texts: list, partitions: int | None = None
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and conflicting columns. IDs default to the zero-based index."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string", partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po de vu"
) -> str:
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if node in plan
    ]
