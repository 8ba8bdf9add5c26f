"""Data contracts: the columns and quality rules that a data product's JSON descriptor declares for its ports."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tarnworks.operators import quality

# Supported rules, as {rule name: (threshold key, allowed units)}.
TABLE_RULES = {"freshness": ("mustBeLessThan", ("day",))}
COLUMN_RULES = {
    "duplicateCount": ("mustBeEqualTo", ("row", None)),
    "null": ("mustBeEqualTo", ("row", None)),
}


class ContractError(ValueError):
    """Raised when a descriptor is incomplete or declares an invalid or unsupported rule."""


@dataclass(frozen=True)
class Rule:
    """A quality rule on one column, or on the whole table if ``column`` is ``None``."""

    name: str
    threshold: int
    column: str | None

    @classmethod
    def parse(cls, spec: Mapping[str, str], column: str | None = None) -> Rule:
        supported_rules = TABLE_RULES if column is None else COLUMN_RULES
        if spec.get("rule") not in supported_rules:
            raise ContractError(f"Unknown quality rule: {spec}")
        threshold_key, units = supported_rules[spec["rule"]]
        if spec.get("unit") not in units:
            raise ContractError(f"Unknown unit: {spec}")
        try:
            threshold = int(spec[threshold_key])
        except (KeyError, TypeError, ValueError):
            raise ContractError(
                f"{threshold_key} must be a whole number: {spec}"
            ) from None
        if column is not None and threshold != 0:
            raise ContractError(f"{threshold_key} must be 0: {spec}")
        return cls(spec["rule"], threshold, column)

    def check(self, date_column: str, now: Column | datetime | str) -> quality.Check:
        if self.name == "freshness":
            return quality.fresh(date_column, now, self.threshold)
        build_check = (
            quality.unique if self.name == "duplicateCount" else quality.no_nulls
        )
        return replace(build_check(self.column), rule=self.name)


@dataclass(frozen=True)
class Port:
    """An input or output table of a data product, with its name, ``{column: type}`` schema and quality rules."""

    table: str
    columns: dict[str, str]
    rules: list[Rule]

    @classmethod
    def parse(cls, api: Mapping) -> Port:
        schema = api["definition"]["schema"]
        table = schema["tables"][0]
        # A table with no table-level rules may list its columns directly.
        columns, table_rules = (
            (table["properties"], table.get("quality", []))
            if "properties" in table
            else (table, [])
        )
        rules = [Rule.parse(rule) for rule in table_rules]
        rules += [
            Rule.parse(rule, name)
            for name, column in columns.items()
            for rule in column.get("quality", [])
        ]
        return cls(
            schema["databaseName"],
            {name: column["type"] for name, column in columns.items()},
            rules,
        )

    def checks(
        self, date_column: str, now: Column | datetime | str
    ) -> list[quality.Check]:
        """Build a check for each table and column rule. Freshness uses the latest date in ``date_column``."""
        return [rule.check(date_column, now) for rule in self.rules]

    def project(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df``, in the declared order and with lowercase names."""
        return df.select(*(col(name).alias(name.lower()) for name in self.columns))


@dataclass(frozen=True)
class Descriptor:
    """A data product's first input port and first output port."""

    name: str
    input: Port
    output: Port

    @classmethod
    def parse(cls, text: str) -> Descriptor:
        """Parse JSON in the open Data Product Descriptor Specification format. Unknown rules raise an error."""
        document = json.loads(text)
        try:
            ports = document["interfaceComponents"]
            return cls(
                document["info"]["name"],
                Port.parse(ports["inputPorts"][0]["expectations"]["api"]),
                Port.parse(ports["outputPorts"][0]["promises"]["api"]),
            )
        except (KeyError, IndexError) as error:
            raise ContractError(f"The descriptor is incomplete: {error!r}") from error
