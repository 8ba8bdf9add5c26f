"""String expressions for truncation, null handling and parsing."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    substring,
    substring_index,
    translate,
    when,
)

MISSING = "None"


def quoted(name: str) -> str:
    """Quote a column or table identifier with backticks, so Spark doesn't parse its dots as separators."""
    return "`" + name.replace("`", "``") + "`"


def or_none(text: Column | str) -> Column:
    """Replace null with the string ``None``, so a missing field doesn't make an entire concatenation null."""
    return coalesce(text, lit(MISSING))


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    whitespace = r"[\s\x1c-\x1f]"
    return regexp_replace(
        text, rf"(?U)\A{whitespace}++|(?<!{whitespace}){whitespace}++\z", ""
    )


def text_before(text: Column | str, delimiter: str) -> Column:
    """Return the untrimmed text before the first ``delimiter``, or the entire text if it doesn't occur."""
    return substring_index(text, delimiter, 1)


def join_and_truncate(*parts: Column | str, limit: int | None = None) -> Column:
    """Join the parts with spaces and truncate to a model's input ``limit`` in characters. Null if any part is null."""
    interleaved = [col for part in parts for col in (lit(" "), part)][1:]
    return (
        concat(*interleaved)
        if limit is None
        else substring(concat(*interleaved), 1, limit)
    )


def distinct_words(text: Column | str) -> Column:
    """Return the sorted, distinct, lowercased ASCII alphanumeric tokens in the text."""
    # Replace the only non-ASCII characters that lowercase to ASCII letters.
    for char in ("\N{KELVIN SIGN}", "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"):
        text = replace(text, lit(char), lit(" "))
    return sort_array(
        array_distinct(regexp_extract_all(lower(text), lit("[a-z0-9]+"), 0))
    )


def first_word(response: Column | str) -> Column:
    """Return a response's first space-delimited token, lowercased and without commas, periods or semicolons."""
    return text_before(translate(lower(strip(response)), ",.;", ""), " ")


def is_affirmative(response: Column | str) -> Column:
    """Return whether a response's :func:`first_word` is ``yes``, or null for a null response."""
    return first_word(response) == "yes"


def label_or_unknown(value: Column, allowed_labels: Collection[str]) -> Column:
    """Return the value if it exactly matches one of ``allowed_labels``, otherwise ``unknown``."""
    return when(value.isin(*allowed_labels), value).otherwise("unknown")
