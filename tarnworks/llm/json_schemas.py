"""JSON Schema validation and canonical JSON serialization using Spark's variant functions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lpad,
    ltrim,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    regexp_extract,
    regexp_extract_all,
    right,
    rint,
    rpad,
    rtrim,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tarnworks.llm.columns import flag_names, let

# Supported validation and annotation keywords. Any other keyword raises an error instead of being silently ignored.
VALIDATION_KEYWORDS = {
    *("type", "enum", "const", "allOf", "anyOf", "oneOf", "not", "$ref"),
    *(
        "minimum",
        "maximum",
        "exclusiveMinimum",
        "exclusiveMaximum",
        "multipleOf",
        "minLength",
        "maxLength",
        "pattern",
    ),
    *("items", "prefixItems", "minItems", "maxItems", "uniqueItems"),
    *(
        "properties",
        "required",
        "additionalProperties",
        "minProperties",
        "maxProperties",
    ),
}
ANNOTATION_KEYWORDS = {
    *(
        "$schema",
        "$comment",
        "$defs",
        "definitions",
        "title",
        "description",
        "default",
        "format",
    ),
    *("deprecated", "readOnly", "writeOnly", "discriminator"),
}

# Maps each JSON type to the prefix of its Spark variant type name. All other variant types are numeric.
VARIANT_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
}

# A variant stores a number exactly if it has no exponent and at most this many digits.
MAX_EXACT_DIGITS = 38
MAYBE_INEXACT_PATTERN = rf"[0-9](?:[eE][-+0-9]|[0-9.]{{{MAX_EXACT_DIGITS}}})"
NUMBER_PATTERN = r"\A(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([-+]?[0-9]++))?\z"
JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]|\\.)*+"?|[-0-9][-+.0-9eE]*+|[^"0-9-]++'


def parse_json(text: Column) -> Column:
    """Parse exactly one JSON value into a variant. Invalid JSON, duplicate keys and oversized numbers yield null.

    Equal numbers produce equal variants regardless of notation.
    """
    # Spark's parser ignores trailing content. To detect it, wrap the text in an array with its hash as a sentinel.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(
            lit("["),
            _normalize_json_numbers(text),
            lit(","),
            sentinel.cast("string"),
            lit("]"),
        )
    )

    def unwrap(array: Column) -> Column:
        return when(
            try_variant_get(array, "$[1]", "long") == sentinel,
            try_variant_get(array, "$[0]", "variant"),
        )

    return let(wrapped, unwrap)


def has_oversized_number(text: Column) -> Column:
    """Check whether JSON text contains a number that needs more than ``MAX_EXACT_DIGITS`` digits in plain notation."""
    return text.isNotNull() & _normalize_json_numbers(text).isNull()


def canonical_object(**fields: Column) -> Column:
    """Build a struct that :func:`canonical_json` serializes with sorted keys."""
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def canonical_json(value: Column) -> Column:
    """Serialize to compact JSON, omitting null struct fields, sorting variant keys and trimming trailing decimal zeros."""
    return to_json(value, {"ignoreNullFields": "true"})


def violations(value: Column, schema: Mapping | bool, path: str = "$") -> Column:
    """Validate a variant against ``schema``, returning an array of errors like ``$.days:maximum`` (empty for SQL null).

    Every ``$ref`` must be local to the schema and non-recursive.
    """
    return _find_violations(value, schema, _ValidationScope(path, schema))


@dataclass(frozen=True)
class _ValidationScope:
    """The current JSON path (``place``), the ``root`` schema, and the references ``followed`` so far."""

    place: str
    root: Mapping | bool
    followed: tuple[str, ...] = ()

    def at(self, segment: str) -> _ValidationScope:
        return replace(self, place=self.place + segment)

    def follow(self, pointer: str) -> tuple[Mapping | bool, _ValidationScope]:
        """Resolve a JSON pointer like ``#/$defs/Address`` to its subschema and scope."""
        if pointer in self.followed:
            raise ValueError(
                f"The schema at {self.place} contains itself through {pointer}"
            )
        node = {"#": self.root}
        try:
            for segment in unquote(pointer).split("/"):
                node = node[
                    (
                        int(segment)
                        if isinstance(node, list)
                        else segment.replace("~1", "/").replace("~0", "~")
                    )
                ]
        except (LookupError, TypeError, ValueError):
            raise ValueError(
                f"The schema at {self.place} has no part {pointer}"
            ) from None
        return node, replace(self, followed=(*self.followed, pointer))


def _find_violations(
    value: Column, schema: Mapping | bool, scope: _ValidationScope
) -> Column:
    path = scope.place
    if isinstance(schema, bool):
        return flag_names({f"{path}:not_allowed": value.isNotNull() & lit(not schema)})
    if unknown := set(schema) - VALIDATION_KEYWORDS - ANNOTATION_KEYWORDS:
        raise ValueError(
            f"The schema at {path} has keywords that can't be checked: {', '.join(sorted(unknown))}"
        )

    def validate(variant: Column, kind: Column) -> Column:
        typed = _TypedVariant(variant, kind)
        direct = flag_names(
            {
                f"{path}:{keyword}": ~passed
                for keyword, passed in _keyword_checks(typed, schema, scope)
            }
        )
        errors = array_compact(
            F.array(
                direct.cast("array<string>"),
                *_find_nested_violations(typed, schema, scope),
            )
        )
        return when(variant.isNotNull(), array_distinct(flatten(errors))).otherwise(
            F.array()
        )

    return let(
        value,
        lambda variant: let(_json_type(variant), lambda kind: validate(variant, kind)),
    )


class _TypedVariant:
    """A variant of known JSON type, cast to each SQL type. Casts that don't match the JSON type are null."""

    def __init__(self, value: Column, kind: Column):
        def cast_if_type(json_type: str, sql_type: str) -> Column:
            return when(kind == json_type, try_variant_get(value, "$", sql_type))

        self.value, self.kind = value, kind
        self.number = cast_if_type("number", "double")
        self.text = cast_if_type("string", "string")
        self.items = cast_if_type("array", "array<variant>")
        self.fields = cast_if_type("object", "map<string, variant>")


def _keyword_checks(
    typed: _TypedVariant, schema: Mapping, scope: _ValidationScope
) -> Iterator[tuple[str, Column]]:
    """Return ``(keyword, passed)`` pairs for the value itself. ``passed`` is null if the keyword is for another type."""

    def has_type(names: str | list[str]) -> Column:
        names = [names] if isinstance(names, str) else names
        return typed.kind.isin(names) | (
            lit("integer" in names) & (typed.number % 1).eqNullSafe(0)
        )

    def is_in_enum(choices: list) -> Column:
        serialized = (
            canonical_json(
                F.parse_json(_normalize_json_numbers(lit(json.dumps(choice))))
            )
            for choice in choices
        )
        return canonical_json(typed.value).isin(
            *(coalesce(choice, lit("")) for choice in serialized)
        )

    def count_matches(subschemas: list) -> Column:
        matches = (
            size(_find_violations(typed.value, subschema, scope)) == 0
            for subschema in subschemas
        )
        return sum((is_match.cast("int") for is_match in matches), lit(0))

    def is_multiple(divisor: float) -> Column:
        # Decimal fractions such as 0.1 have no exact double representation, so allow for rounding error.
        return let(
            typed.number / divisor,
            lambda quotient: F.abs(quotient - rint(quotient))
            <= F.abs(quotient) * 1e-15,
        )

    def has_unique_items(required: bool) -> Column:
        distinct = array_distinct(
            transform(typed.items, lambda item: canonical_json(item))
        )
        return lit(not required) | (array_size(distinct) == array_size(typed.items))

    checks = {
        "type": has_type,
        "enum": is_in_enum,
        "const": lambda choice: is_in_enum([choice]),
        "anyOf": lambda subschemas: count_matches(subschemas) > 0,
        "oneOf": lambda subschemas: count_matches(subschemas) == 1,
        "not": lambda subschema: count_matches([subschema]) == 0,
        "minimum": lambda bound: typed.number >= bound,
        "maximum": lambda bound: typed.number <= bound,
        "exclusiveMinimum": lambda bound: typed.number > bound,
        "exclusiveMaximum": lambda bound: typed.number < bound,
        "multipleOf": is_multiple,
        "minLength": lambda bound: length(typed.text) >= bound,
        "maxLength": lambda bound: length(typed.text) <= bound,
        "pattern": typed.text.rlike,
        "minItems": lambda bound: array_size(typed.items) >= bound,
        "maxItems": lambda bound: array_size(typed.items) <= bound,
        "uniqueItems": has_unique_items,
        "minProperties": lambda bound: array_size(map_keys(typed.fields)) >= bound,
        "maxProperties": lambda bound: array_size(map_keys(typed.fields)) <= bound,
    }
    return (
        (keyword, check(schema[keyword]))
        for keyword, check in checks.items()
        if keyword in schema
    )


def _find_nested_violations(
    typed: _TypedVariant, schema: Mapping, scope: _ValidationScope
) -> Iterator[Column]:
    """Yield arrays of subschema violations for the value, its fields and its items; null where not applicable."""

    def validate_each(values: Column, keyword: str, segment: str) -> Column:
        return flatten(
            transform(
                values,
                lambda value: _find_violations(
                    value, schema[keyword], scope.at(segment)
                ),
            )
        )

    if "$ref" in schema:
        yield _find_violations(typed.value, *scope.follow(schema["$ref"]))
    for subschema in schema.get("allOf", ()):
        yield _find_violations(typed.value, subschema, scope)

    fields = typed.fields
    properties = schema.get("properties", {})
    if required := schema.get("required"):
        yield flag_names(
            {
                f"{scope.place}.{name}:required": ~map_contains_key(fields, name)
                for name in required
            }
        )
    for name, subschema in properties.items():
        yield _find_violations(
            try_element_at(fields, lit(name)), subschema, scope.at(f".{name}")
        )
    if "additionalProperties" in schema:
        additional_values = map_values(
            map_filter(fields, lambda name, _: ~name.isin(*properties))
        )
        yield validate_each(additional_values, "additionalProperties", ".*")

    prefix_items = schema.get("prefixItems", ())
    for index, subschema in enumerate(prefix_items):
        yield _find_violations(
            get(typed.items, index), subschema, scope.at(f"[{index}]")
        )
    if "items" in schema:
        yield validate_each(
            F.filter(typed.items, lambda _, index: index >= len(prefix_items)),
            "items",
            "[]",
        )


def _json_type(value: Column) -> Column:
    def to_json_type(kind: Column) -> Column:
        cases = (
            when(kind.startswith(prefix), name)
            for name, prefix in VARIANT_TYPES.items()
        )
        return coalesce(*cases, lit("number"))

    return let(schema_of_variant(value), to_json_type)


def _normalize_json_numbers(text: Column) -> Column:
    """Rewrite JSON numbers without exponents or redundant zeros. Return null if any number is then too long."""

    def join_tokens(tokens: Column) -> Column:
        return when(forall(tokens, isnotnull), array_join(tokens, ""))

    tokens = regexp_extract_all(text, lit(JSON_TOKEN_PATTERN), 0)
    normalized = transform(
        tokens,
        lambda token: when(
            token.rlike(NUMBER_PATTERN), _normalize_number(token)
        ).otherwise(token),
    )
    return when(
        text.rlike(MAYBE_INEXACT_PATTERN), let(normalized, join_tokens)
    ).otherwise(text)


def _normalize_number(number: Column) -> Column:
    sign, integer, fraction, exponent = (
        regexp_extract(number, NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    significand = ltrim(concat(integer, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")

    def format_decimal(digits: Column, point: Column) -> Column:
        """Format ``0.<digits> * 10 ** point`` in plain decimal notation."""
        scale = greatest(length(digits) - point, lit(0))
        int_part = when(point > 0, rpad(digits, point.cast("int"), "0")).otherwise("0")
        frac_part = when(
            scale > 0, lpad(right(digits, scale.cast("int")), scale.cast("int"), "0")
        )
        fits = greatest(point, lit(0)) + scale <= MAX_EXACT_DIGITS
        return when(digits == "", "0").when(
            point.isNotNull() & fits, concat(sign, concat_ws(".", int_part, frac_part))
        )

    point = shift + length(significand) - length(fraction)
    return let(
        rtrim(significand, lit("0")),
        lambda digits: let(point, lambda pos: format_decimal(digits, pos)),
    )
