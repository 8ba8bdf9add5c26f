"""Data quality checks. Each check is an aggregate that counts violations, so all checks run in a single scan."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    rint,
    struct,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tarnworks.functions.times import instant, parse_day_first_date, shift_days

logger = logging.getLogger(__name__)

STOP, REPORT = "stop", "report"
DECLARED_TYPES = ("string", "number", "integer", "boolean", "date")


@dataclass(frozen=True)
class Check:
    """A column-level quality rule. ``violations`` is any aggregate expression; the check passes if it is 0."""

    rule: str
    column: str
    violations: Column


class QualityError(RuntimeError):
    """Raised when at least one check fails. ``report`` has a row for every check that ran."""

    def __init__(self, report: Sequence[Row]):
        super().__init__(describe_failures(report))
        self.report = list(report)


def no_nulls(column: str) -> Check:
    """Build a check that counts nulls. NaN, zero and empty strings are not treated as null."""
    return Check("no_nulls", column, count("*") - count(column))


def unique(column: str) -> Check:
    """Build a check that counts non-null duplicates exactly, excluding each value's first occurrence."""
    return Check("unique", column, count(column) - count_distinct(column))


def fresh(column: str, now: Column | datetime | str, days: int = 1) -> Check:
    """Build a check that reports one violation unless the latest ``dd/MM/yyyy`` date satisfies :func:`is_fresh`."""
    now = now if isinstance(now, Column) else lit(instant(now))
    return Check(
        "freshness",
        column,
        (~is_fresh(F.max(parse_day_first_date(column)), now, days)).cast("int"),
    )


def is_fresh(latest: Column, now: Column, days: int = 1) -> Column:
    """Return whether ``now - days < latest <= now``. False for stale, future and null timestamps."""
    return coalesce((latest > shift_days(now, -days)) & (latest <= now), lit(False))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``rule``, ``column_name``, ``violations`` and ``passed`` for each check in a single scan."""
    if not checks:
        raise ValueError("There is nothing to check")
    results = [
        struct(
            lit(check.rule).alias("rule"),
            lit(check.column).alias("column_name"),
            check.violations.cast("bigint").alias("violations"),
        )
        for check in checks
    ]
    # The row count forces an aggregation even if every check is a constant.
    report_df = df.agg(array(*results).alias("results"), count("*")).select(
        inline("results")
    )
    return report_df.withColumn("passed", col("violations").eqNullSafe(0))


def enforce_checks(
    df: DataFrame, checks: Sequence[Check], on_fail: str = STOP
) -> list[Row]:
    """Run the checks eagerly and return the report. On failure, ``"stop"`` raises and ``"report"`` logs a warning."""
    if on_fail not in (STOP, REPORT):
        raise ValueError(f"on_fail must be {STOP!r} or {REPORT!r}, not {on_fail!r}")
    report = run_checks(df, checks).collect() if checks else []
    if not all(result.passed for result in report):
        if on_fail == STOP:
            raise QualityError(report)
        logger.warning("Going on despite failed checks: %s", describe_failures(report))
    return report


def describe_failures(report: Sequence[Row]) -> str:
    """Return a one-line summary of the failed checks, or an empty string if all passed."""
    failed = (result for result in report if not result.passed)
    return "; ".join(
        f"{result.rule} on {result.column_name}: violations={result.violations}"
        for result in failed
    )


def build_type_checks(
    schema: StructType, declared_types: Mapping[str, str]
) -> list[Check]:
    """Build one check per ``{column: type}`` entry, counting non-null values that don't conform to the type.

    Types must be in ``DECLARED_TYPES``, and each check uses its type as the rule name. Column names are
    case-insensitive. A missing column fails with a null violation count.
    """
    fields = {field.name.lower(): field for field in schema}
    checks = []
    for name, type_name in declared_types.items():
        if type_name not in DECLARED_TYPES:
            raise ValueError(f"Unknown type {type_name!r} declared for {name}")
        field = fields.get(name.lower())
        checks.append(
            Check(
                type_name,
                name,
                (
                    lit(None)
                    if field is None
                    else _count_type_mismatches(field, type_name)
                ),
            )
        )
    return checks


def check_declared_schema(
    df: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Validate ``df`` against a ``{column: type}`` mapping, reporting missing columns and type mismatches."""
    return run_checks(df, build_type_checks(df.schema, declared_types)).select(
        "column_name",
        col("rule").alias("declared_type"),
        isnotnull("violations").alias("present"),
        "violations",
        "passed",
    )


def _count_type_mismatches(column: StructField, type_name: str) -> Column:
    value = col(f"`{column.name}`")
    data_type = column.dataType
    is_string = isinstance(data_type, StringType)
    if type_name in ("number", "integer") and (
        is_string or isinstance(data_type, NumericType)
    ):
        number = value.try_cast("double")
        is_valid = F.abs(number) < float("inf")
        if type_name == "integer":
            is_valid &= rint(number) == number
    elif type_name == "date":
        is_temporal = isinstance(data_type, DateType | TimestampType | TimestampNTZType)
        is_valid = (
            parse_day_first_date(value).isNotNull() if is_string else lit(is_temporal)
        )
    elif type_name == "boolean":
        is_valid = (
            value.try_cast("boolean").isNotNull()
            if is_string
            else lit(isinstance(data_type, BooleanType))
        )
    else:
        is_valid = lit(type_name == "string" and is_string)
    return count_if(value.isNotNull() & ~is_valid.eqNullSafe(True))
