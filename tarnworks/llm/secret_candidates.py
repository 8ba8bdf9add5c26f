"""Regex patterns that find candidate credentials, and features that separate real secrets from false positives."""

from __future__ import annotations

import zlib
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    concat,
    concat_ws,
    crc32,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    substring_index,
    when,
)

from tarnworks.llm.columns import character_entropy, constant, let, match_ratio
from tarnworks.llm.trees import feature_vector

# Credential keywords and the prefixes often concatenated with them. They match only whole segments of an identifier,
# delimited by separators or a case change: "apiKey" matches, but "Turkey" does not.
PASSWORD_WORDS = "password|passwd|passphrase|passcode|pwd"
SECRET_WORDS = (
    f"{PASSWORD_WORDS}|pass|pw|secret|token|key|authorization|auth|bearer|credentials?"
)
SECRET_NAME_PREFIXES = "api|access|secret|private|auth|app|client|admin|root|master|db|pg|signing|encryption|session|refresh|license"
SECRET_PART = rf"(?:(?<![A-Za-z])|(?=[A-Z][a-z]))(?i:(?:{SECRET_NAME_PREFIXES})?(?:{SECRET_WORDS}))(?![a-z]|(?<=[A-Z])[A-Z])"

# Prefixes that precede a value: a secret's name in an assignment, tag or command-line option, or a username in a URL.
SECRET_NAME = rf"(?=[\w-]*?{SECRET_PART})[\w-]++"
NAME_END = r"""["'\]]*+[ \t]*+"""
ASSIGNMENT = rf"(?=[\w-]++{NAME_END}[=:]){SECRET_NAME}{NAME_END}(?::[ \t]*+\w++[ \t]++(?==))?(?:=>|:=|=++|:)[ \t]*+"
TAG = rf"(?<=<){SECRET_NAME}>"
OPTION = rf"(?=--){SECRET_NAME}[ \t]++(?!-)"
SCHEME = r"(?i:(?:bearer|basic|token) ++(?=\S{8}))?+"
URL_USER = r"[a-z][a-z0-9]*+://[^\s/:@]*+:"

# Candidate patterns, with no length limit. They favor recall, because a classifier removes false positives afterwards.
KEY_LABEL = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
# The search for the END marker stops at the next run of dashes, so a truncated key doesn't match into the next key.
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_LABEL}(?:(?>[\s\S]*?-{{5,}})END {KEY_LABEL}|[\w+/=\\\r\n]*+)"
)
URL_PASSWORD = r"[^\s/]+(?=@)"
QUOTED_VALUE = r"(?:(?!\k<quote>)[^\\\n]|\\.)++(?=\k<quote>)"
BARE_VALUE = r"""(?!//)(?:(?!&\w++=|</)[^\s"'`,;])++"""
NAMED_VALUE = (
    rf"""((?>{ASSIGNMENT}|{TAG}|{OPTION})(?:[bfru]?(?<quote>["'`]))?{SCHEME})"""
    rf"""(?![bfru]["']|-----BEGIN|{URL_USER})(?:{QUOTED_VALUE}|{BARE_VALUE})"""
)
LONG_TOKEN = r"[\w+/-]{20,}+(?:\.[\w+/-]{16,}+)*+"
# The capture groups in ``PREFIX_GROUPS`` hold the prefix that precedes the value itself.
CANDIDATE = rf"(?<![A-Za-z0-9])(?:{PRIVATE_KEY}|({URL_USER}){URL_PASSWORD}|(?<![_-]){NAMED_VALUE}|{LONG_TOKEN})"
PREFIX_GROUPS = (1, 2)

# Documented prefixes of well-known credential formats, keyed by the ``kind`` reported in findings.
KNOWN_FORMATS = {
    "private_key": r"-----BEGIN",
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    "github_token": r"gh[pousr]_\w{30}|github_pat_",
    "gitlab_token": r"glpat-",
    "slack_token": r"xox[abprs]-",
    "google_api_key": r"AIza[\w-]{30}",
    "secret_api_key": r"[rs]k_live_|sk-[\w-]{20}",
    "json_web_token": r"eyJ[\w-]+\.eyJ",
}

# Context words, value formats and path patterns that make a candidate more or less likely to be a credential.
NON_SECRET_WORDS = r"commit|revision|sha ?\d|md5|\bhash\b|checksum|digest|etag\b|uuid|\bid\b|version|public|example"
PLACEHOLDERS = (
    r"example|your|change.?me|placeholder|dummy|redacted|xxx|\*{3}|\.{3}|^[<{\[]|^[$%][{(]|^\$[a-z_]+\z|^%s"
    rf"|^(?:my|the|some|test).?(?:{SECRET_WORDS})\z"
)
CODE_EXPRESSION = (
    r"\A[!&*@$]?[A-Za-z_][\w$]*+(?:(?:\.|->|::)[A-Za-z_]|[(\[<])|\A[(\[{]|[)\]}:]\z"
)
NUMERIC_VALUE = r"\A[-+(]?[0-9][-+0-9.:/() TZ%]*+\z"
URL_PATH_OR_EMAIL = r"\A(?:[a-z]++://|~?\.{0,2}/[a-z.]|[\w.]++@\w++\.)|\.[a-z]{2,4}\z"
SAMPLE_PATHS = r"test|spec|fixture|mock|sample|example|docs?/|readme|\.md$|\.lock$"
CONFIG_PATHS = r"\.env|config|settings|credential|secret|deploy|\.(?:ya?ml|ini|toml|properties|pem|tf)$"

PRECEDING_NAME = (
    rf"""([\w-]++){NAME_END}(?:: ?\w++ (?==))?(?:[=:>]++|(?<= )) ?(?:[bfru]?["'`])?\z"""
)
CONTEXT_CHARACTERS = 64
NEAR_CONTEXT_CHARACTERS = 20


def candidate_features(
    value: Column, before: Column, after: Column, path: Column, dictionary: Column
) -> Column:
    """Build a candidate's feature vector from its ``value``, the surrounding text and its file ``path``."""
    before = right(
        regexp_replace(substring_index(before, "\n", -1), r"[ \t]+", " "),
        lit(CONTEXT_CHARACTERS),
    )
    after = left(substring_index(after, "\n", 1), lit(CONTEXT_CHARACTERS))
    path_features = {
        "sample_path": lower(path).rlike(SAMPLE_PATHS),
        "settings_path": lower(path).rlike(CONFIG_PATHS),
    }
    return concat(
        feature_vector(_value_features(value, dictionary) | path_features),
        let(
            array(before, after),
            lambda context: feature_vector(_context_features(context[0], context[1])),
        ),
    )


def secret_kind(value: Column) -> Column:
    """Return the name of the ``KNOWN_FORMATS`` entry that matches the start of a value, or ``generic``."""
    format_matches = (
        when(value.rlike(rf"\A(?:{pattern})"), kind)
        for kind, pattern in KNOWN_FORMATS.items()
    )
    return coalesce(*format_matches, lit("generic"))


def build_word_hash_table(words: Collection[str]) -> Column:
    """Build a literal hash table of lowercase words for constant-time lookups in :func:`dictionary_coverage`."""
    buckets: list[list[str]] = [[] for _ in range(len(words) // 8 + 1)]
    for word in sorted(words):
        buckets[zlib.crc32(word.encode()) % len(buckets)].append(word)
    return constant(buckets, "array<array<string>>")


def dictionary_coverage(value: Column, dictionary: Column) -> Column:
    """Return the fraction of a value's characters that belong to dictionary words, splitting on camel case.

    ``dictionary`` must come from :func:`build_word_hash_table`.
    """

    def matched_length(word: Column) -> Column:
        bucket = dictionary[(crc32(word) % size(dictionary)).cast("int")]
        return when(array_contains(bucket, word), length(word)).otherwise(0)

    tokens = regexp_extract_all(value, lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0)
    covered_length = aggregate(
        tokens, lit(0), lambda acc, token: acc + let(lower(token), matched_length)
    )
    return covered_length / greatest(length(value), lit(1))


def _value_features(value: Column, dictionary: Column) -> dict[str, Column]:
    return {
        "length": length(value),
        "entropy": character_entropy(value),
        "digits": match_ratio(value, "[0-9]"),
        "capitals": match_ratio(value, "[A-Z]"),
        "separators": match_ratio(value, "[-_./]"),
        "symbols": match_ratio(value, "[!@#$%^&*?+;~]"),
        "spaces": match_ratio(value, " "),
        "vowels": match_ratio(value, "[aeiouAEIOU]"),
        "class_transitions": match_ratio(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "letter_digit_transitions": match_ratio(
            value, "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
        ),
        "dictionary_coverage": let(
            dictionary, lambda table: dictionary_coverage(value, table)
        ),
        "known_format": value.rlike(
            f"(?<![A-Za-z0-9])(?:{'|'.join(KNOWN_FORMATS.values())})"
        ),
        "placeholder": lower(value).rlike(PLACEHOLDERS),
        "code_expression": value.rlike(CODE_EXPRESSION),
        "figures": value.rlike(NUMERIC_VALUE),
        "address": value.rlike(URL_PATH_OR_EMAIL),
        "names_a_secret": value.rlike(SECRET_PART) & ~value.rlike("[0-9]"),
    }


def _context_features(before: Column, after: Column) -> dict[str, Column]:
    name = regexp_extract(
        regexp_replace(before, r"(?i)(?<=\W )\W?(?:bearer|basic|token) \z", ""),
        PRECEDING_NAME,
        1,
    )
    near_context = right(before, lit(NEAR_CONTEXT_CHARACTERS))
    full_context = concat_ws(" ", before, after)
    return {
        "password_name": _split_identifiers(name).rlike(
            rf"(?:{PASSWORD_WORDS}|\bpw|\w ?pass) ?[0-9]*\z"
        ),
        "credential_name": _split_identifiers(name).rlike(
            rf"(?:secret|authorization|(?:{SECRET_NAME_PREFIXES}) ?(?:key|token))(?: base)?\z"
        ),
        "name_ends_in_secret_word": _split_identifiers(name).rlike(
            rf"\b(?:{SECRET_NAME_PREFIXES})?(?:{SECRET_WORDS})\z"
        ),
        "name_in_capitals": name.rlike(r"\A[A-Z0-9_]+\z"),
        "assigned": before.rlike(r"[=:]\W{0,6}\z"),
        "spaced_equals": before.rlike(r"[=>] \z"),
        "option": name.startswith("--"),
        "quoted": before.rlike(r"""["'`>]\z"""),
        "url_password": before.rlike(r"://[^\s/]*:\z") & after.startswith("@"),
        "in_url": before.rlike(r"(?:://|www\.)\S*\z"),
        "ends_line": after.rlike(r"\A\s*\z"),
        "ends_argument": after.rlike(r"\A[,;]"),
        "secret_word_nearest": near_context.rlike(SECRET_PART),
        "secret_word_around": full_context.rlike(SECRET_PART),
        "harmless_word_nearest": _split_identifiers(near_context).rlike(
            NON_SECRET_WORDS
        ),
        "harmless_word_around": _split_identifiers(full_context).rlike(
            NON_SECRET_WORDS
        ),
    }


def _split_identifiers(text: Column) -> Column:
    """Split snake-case, kebab-case and camel-case identifiers into space-separated words, and lowercase the text."""
    return lower(regexp_replace(text, "[-_]+|(?<=[A-Za-z])(?=[A-Z][a-z])", " "))
