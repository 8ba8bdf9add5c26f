"""Numeric expressions that are safe on dirty data: no division errors, and monetary sums independent of row order."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    from_json,
    isnull,
    lit,
    log10,
    pmod,
    repeat,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

MONEY_TYPE = "decimal(28, 9)"


def as_money(amount: Column) -> Column:
    """Cast a double amount to decimal, so sums are exact and half cents aren't skewed by floating-point error."""
    return amount.cast(MONEY_TYPE)


def round_to_cents(total: Column) -> Column:
    """Round to two decimal places, with ties away from zero, and cast to double."""
    return F.round(total, 2).cast("double")


def safe_ratio(
    numerator: Column,
    denominator: Column,
    scale: float = 1.0,
    digits: int | None = None,
) -> Column:
    """Return ``scale * numerator / denominator``, optionally rounded half up, or null if the denominator is 0."""
    ratio = try_divide(numerator.cast("double") * scale, denominator.cast("double"))
    return ratio if digits is None else F.round(ratio, digits)


def percent_change(value: Column, previous: Column) -> Column:
    """Return ``(value - previous) / previous * 100``, or null if either is null or ``previous`` is 0."""
    return safe_ratio(value - previous, previous) * 100


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def price_bucket(price: Column) -> Column:
    """Round ``price`` up to a power of ten, formatted as a decimal string such as ``100`` or ``0.1``.

    Returns null unless the price is positive.
    """
    # Use log10 only to find the nearest power, then compare against it directly so bucket boundaries are exact.
    nearest_exponent = F.round(log10(price)).cast("int")
    exponent = nearest_exponent + (
        price > concat(lit("1e"), nearest_exponent.cast("string")).cast("double")
    ).cast("int")
    integer_label = concat(lit("1"), repeat(lit("0"), exponent))
    fractional_label = concat(lit("0."), repeat(lit("0"), -exponent - 1), lit("1"))
    return when(exponent >= 0, integer_label).otherwise(fractional_label)


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a seeded 64-bit hash of the columns. Unlike plain ``xxhash64``, it accounts for which ones are null."""
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))


def deterministic_uniform(columns: Sequence[str], seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the seed and the column values."""
    return shiftrightunsigned(row_hash(columns, seed), 11) / float(1 << 53)


def hash_bucket(columns: Sequence[str | Column], num_buckets: Column | int) -> Column:
    """Hash the column values to a deterministic bucket id from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def literal_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` column, passed to Spark as a single literal regardless of its length."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")
