"""Column expressions shared by several operators. All of them are evaluated in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)


def as_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced repeatedly or in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def constant(value: object, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal of SQL type ``data_type`` to keep query plans small."""
    return from_json(lit(json.dumps(value)), data_type)


def flag_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def match_ratio(text: Column, pattern: str) -> Column:
    """Return the number of ``pattern`` matches per character, or 0 for empty text."""
    return regexp_count(text, lit(pattern)) / greatest(F.length(text), lit(1))


def character_entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for empty text."""

    def compute_entropy(sorted_chars: Column) -> Column:
        length = size(sorted_chars)

        def add_run(acc: Column, end: Column) -> Column:
            entropy, start = acc[0], acc[1]
            probability = (end - start) / length
            return array(entropy - probability * log2(probability), end)

        run_ends = F.filter(
            sequence(lit(1), length),
            lambda i: ~sorted_chars[i - 1].eqNullSafe(get(sorted_chars, i)),
        )
        return aggregate(run_ends, lit([0.0, 0.0]).cast("array<double>"), add_run)[0]

    return when(
        F.length(text) > 0, let(sort_array(split(text, "")), compute_entropy)
    ).otherwise(0.0)


def document_key(documents: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a compact key for joining results back to a document: a struct of its ``id`` and a ``digest`` of its text.

    Unlike the id alone, this key distinguishes different texts with the same id and still joins when the id is null.
    """
    return struct(
        documents[id_column].alias("id"),
        xxhash64(documents[text_column]).alias("digest"),
    )
