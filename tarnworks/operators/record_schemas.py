"""Convert a record's JSON Schema to Spark types and validate model output against it."""

from __future__ import annotations

import operator
import re
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_integer(number: float) -> int:
    if number != int(number) or not -(2**63) <= number < 2**63:
        raise ValueError(number)
    return int(number)


def _parse_finite_float(number: float) -> float:
    if not abs(number) <= sys.float_info.max:
        raise ValueError(number)
    return float(number)


# Maps each scalar type or format to (Spark type, accepted Python types after JSON decoding, parser).
SCALAR_TYPES = {
    "string": (StringType(), (str,), lambda text: text.encode().decode()),
    "date": (DateType(), (str,), date.fromisoformat),
    "date-time": (TimestampType(), (str,), _parse_timestamp),
    "integer": (LongType(), (int, float), _parse_integer),
    "number": (DoubleType(), (int, float), _parse_finite_float),
    "boolean": (BooleanType(), (bool,), bool),
}

# Maps each validation keyword to a predicate that takes the value and the keyword's argument.
CONSTRAINTS = {
    "enum": lambda value, choices: value in choices,
    "const": operator.eq,
    "minimum": operator.ge,
    "maximum": operator.le,
    "exclusiveMinimum": operator.gt,
    "exclusiveMaximum": operator.lt,
    "pattern": lambda text, pattern: re.search(pattern, text),
    **dict.fromkeys(
        ("minLength", "minItems"), lambda value, min_length: len(value) >= min_length
    ),
    **dict.fromkeys(
        ("maxLength", "maxItems"), lambda value, max_length: len(value) <= max_length
    ),
}
STRUCTURAL_KEYWORDS = {
    "type",
    "format",
    "properties",
    "required",
    "additionalProperties",
    "items",
}
ANNOTATION_KEYWORDS = {"$schema", "title", "description", "default", "examples"}


class SchemaMismatchError(ValueError):
    """Raised when a value does not conform to its schema."""


def inline_refs(schema: Mapping) -> dict:
    """Replace each ``$ref`` with its ``$defs`` entry so that the schema can be nested inside another."""

    def resolve(node: Any, visited: tuple[str, ...]) -> Any:
        if isinstance(node, list | tuple):
            return [resolve(item, visited) for item in node]
        if not isinstance(node, Mapping):
            return node
        resolved = {
            key: resolve(value, visited)
            for key, value in node.items()
            if key not in ("$ref", "$defs")
        }
        if "$ref" not in node:
            return resolved
        name = node["$ref"].removeprefix("#/$defs/")
        if name in visited or name not in schema.get("$defs", {}):
            raise ValueError(
                f"{node['$ref']} is unknown or contains itself, so it has no column type"
            )
        return resolve(schema["$defs"][name], (*visited, name)) | resolved

    return resolve(schema, ())


@dataclass(frozen=True)
class SchemaNode:
    """A schema node of type ``kind``, optionally ``nullable``. ``parts`` holds object fields or the array item node."""

    kind: str
    nullable: bool
    schema: Mapping
    parts: Mapping[str, SchemaNode]

    @classmethod
    def of(cls, schema: Mapping) -> SchemaNode:
        """Parse a JSON Schema. Raises on unsupported keywords and types with no Spark equivalent, such as unions."""
        base = {
            keyword: value for keyword, value in schema.items() if keyword != "anyOf"
        }
        variants = [
            {**base, **variant, "type": kind}
            for variant in schema.get("anyOf", [base])
            for kind in (
                variant["type"]
                if isinstance(variant.get("type"), list)
                else [variant.get("type")]
            )
        ]
        non_null = [variant for variant in variants if variant["type"] != "null"]
        if len(non_null) != 1 or non_null[0]["type"] not in (
            *SCALAR_TYPES,
            "object",
            "array",
        ):
            raise ValueError(f"A value needs exactly one type beside null: {schema}")
        (selected,) = non_null
        if (
            unsupported := selected.keys()
            - CONSTRAINTS.keys()
            - STRUCTURAL_KEYWORDS
            - ANNOTATION_KEYWORDS
        ):
            raise ValueError(
                f"These keywords can't be checked: {', '.join(sorted(unsupported))}"
            )

        kind = (
            selected["format"]
            if selected.get("format") in ("date", "date-time")
            else selected["type"]
        )
        children = (
            {"items": selected.get("items", {})}
            if kind == "array"
            else selected.get("properties", {})
        )
        if kind == "object" and not children:
            raise ValueError(f"An object needs properties: {schema}")
        return cls(
            kind,
            len(variants) > 1,
            selected,
            {name: cls.of(child) for name, child in children.items()},
        )

    def column_type(self) -> DataType:
        if self.kind == "object":
            return StructType(
                [
                    StructField(name, child.column_type())
                    for name, child in self.parts.items()
                ]
            )
        return (
            ArrayType(self.parts["items"].column_type())
            if self.kind == "array"
            else SCALAR_TYPES[self.kind][0]
        )

    def read(self, value: Any, path: str = "$") -> Any:
        """Validate decoded JSON and return it as a value of :meth:`column_type`.

        Invalid values raise :class:`SchemaMismatchError` instead of being coerced.
        """
        if value is None and self.nullable:
            return None
        if self.kind == "object" and isinstance(value, dict):
            parsed = self._read_fields(value, path)
        elif self.kind == "array" and isinstance(value, list):
            parsed = [
                self.parts["items"].read(item, f"{path}[{index}]")
                for index, item in enumerate(value)
            ]
        elif self.kind in SCALAR_TYPES and type(value) in SCALAR_TYPES[self.kind][1]:
            try:
                parsed = SCALAR_TYPES[self.kind][2](value)
            except (ValueError, OverflowError):
                raise SchemaMismatchError(f"{path} is no valid {self.kind}") from None
        else:
            raise SchemaMismatchError(f"{path} is no {self.kind}")
        for keyword, predicate in CONSTRAINTS.items():
            if keyword in self.schema and not predicate(value, self.schema[keyword]):
                raise SchemaMismatchError(f"{path} breaks its {keyword}")
        return parsed

    def _read_fields(self, record: dict, path: str) -> dict:
        if missing := [
            name for name in self.schema.get("required", ()) if name not in record
        ]:
            raise SchemaMismatchError(f"{path}.{missing[0]} is missing")
        if self.schema.get("additionalProperties") is False and (
            unexpected := record.keys() - self.parts.keys()
        ):
            raise SchemaMismatchError(f"{path} has no field {min(unexpected)!a}")
        fields = self.parts.items()
        return {
            name: child.read(record[name], f"{path}.{name}") if name in record else None
            for name, child in fields
        }
