"""LLM-based extraction of typed records from texts of any length, using a caller-supplied JSON Schema.

Texts are chunked into overlapping passages that fit the model's context window. Each passage is a separate row and
model call, so long documents are distributed across tasks. The model receives the schema and must quote the line where
each record begins. A passage keeps only the records that begin before the next passage starts. As a result, records
that span a boundary are seen in full and counted once, genuine duplicates are preserved, and records whose quote is not
in the source text are rejected.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    udtf,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from tarnworks.batches import limit_batch_bytes, small_slices
from tarnworks.functions.text import quoted
from tarnworks.models import FRAGMENT_NOTICE, ChatModel
from tarnworks.operators.inference import CallPolicy, run_prompts_cached, prompt_digest
from tarnworks.operators.joins import keyed_join
from tarnworks.operators.record_schemas import (
    SchemaMismatchError,
    SchemaNode,
    inline_refs,
)
from tarnworks.session import ship_package
from tarnworks.workspace import scratch_table

EXTRACTION_INSTRUCTIONS = """\
The message is a passage of a document. List every record in it that the schema describes, in order and with repeats.
Give each a "quote": the line in which it begins, copied exactly. Reply only with JSON that fits this schema:"""

OFFSET, PROBLEM = "text_offset", "_problem"
PASSAGE_FIELDS = {
    "start": pa.int64(),
    "text": pa.string(),
    "owned": pa.int64(),
    "is_fragment": pa.bool_(),
}
# Chat models often wrap JSON in a Markdown code block.
CODE_FENCE_PATTERN = re.compile(r"```(?:json)?(.*)```", re.DOTALL)


class Passage(NamedTuple):
    """A chunk of ``text`` at offset ``start``. Its first ``owned`` characters don't overlap any later passage."""

    start: int
    text: str
    owned: int
    is_fragment: bool


@dataclass(frozen=True)
class WindowConfig:
    """Chunking settings: the maximum ``characters`` per passage and the maximum ``overlap`` fraction with the next."""

    characters: int = 2000
    overlap: float = 0.1

    def __post_init__(self):
        if self.characters < 1 or not 0 <= self.overlap < 1:
            raise ValueError(
                "A window must hold a character, and overlap the next by less than its length"
            )

    def passages(self, text: str) -> Iterator[Passage]:
        """Yield passages of complete lines. A line longer than the window is split into its own overlapping fragments."""
        start = 0
        while start < len(text):
            at_line_start = start == 0 or text[start - 1] == "\n"
            line_fits = (
                at_line_start and self._line_end(text, start) - start <= self.characters
            )
            stop, next_start = (
                self._whole_lines(text, start)
                if line_fits
                else self._fragment(text, start)
            )
            if stop > start:
                yield Passage(
                    start, text[start:stop], next_start - start, not line_fits
                )
            start = next_start

    def _whole_lines(self, text: str, start: int) -> tuple[int, int]:
        if len(text) - start <= self.characters:
            return len(text), len(text)
        stop = text.rfind("\n", start, start + self.characters + 1)
        # Reduce the overlap if it would leave no room for the next line.
        search_from = max(
            start,
            stop - self._overlap_characters - 1,
            self._line_end(text, stop + 1) - self.characters - 1,
        )
        return stop, text.find("\n", min(search_from, stop)) + 1

    def _fragment(self, text: str, start: int) -> tuple[int, int]:
        line_end = self._line_end(text, start)
        stop = start + self.characters
        return (
            (line_end, line_end + 1)
            if line_end <= stop
            else (stop, stop - self._overlap_characters)
        )

    def _line_end(self, text: str, start: int) -> int:
        """Return the line's end offset, or the text length if there is no newline within the window."""
        newline_offset = text.find("\n", start, start + self.characters + 1)
        return newline_offset if newline_offset >= 0 else len(text)

    @property
    def _overlap_characters(self) -> int:
        return int(self.characters * self.overlap)


class ExtractionResult(NamedTuple):
    """The output of an extraction. ``records`` and ``problems`` start with all input columns except the text column.

    ``records`` adds the schema's fields and the zero-based ``text_offset`` of each quote. ``problems`` adds the
    passage's ``text_offset``, the ``problem`` and the model's ``reply``. ``replies`` holds the error-free replies,
    which can be passed to a later extraction as a cache.
    """

    records: DataFrame
    problems: DataFrame
    replies: DataFrame
    figures: dict[str, int]


def extract_records(
    texts: DataFrame,
    schema: Mapping,
    model: ChatModel,
    policy: CallPolicy = CallPolicy(),
    windowing: WindowConfig = WindowConfig(),
    *,
    text_column: str = "text",
    context: Column | None = None,
    earlier: DataFrame | None = None,
) -> ExtractionResult:
    """Extract records matching ``schema``, the JSON Schema of an object. ``context`` describes a document to the model.

    Null and empty texts produce no output. Rejected calls, unparseable replies and records that fail validation are
    reported as problems without blocking other records. Raises if more calls go unanswered than ``policy`` allows.
    Identical prompts are deduplicated, and those with a cached reply in ``earlier`` are not sent.
    """
    schema = inline_refs(schema)
    passthrough_names = [name for name in texts.columns if name != text_column]
    fields = _record_output_schema(SchemaNode.of(schema)).names
    for output_names in (
        [*passthrough_names, *fields],
        [*passthrough_names, OFFSET, "problem", "reply"],
    ):
        if duplicates := [
            name
            for name, count in Counter(map(str.lower, output_names)).items()
            if count > 1
        ]:
            raise ValueError(
                f"These columns would occur twice: {', '.join(duplicates)}"
            )

    ship_package(texts.sparkSession)
    limit_batch_bytes(texts.sparkSession)
    reply_schema = json.dumps(build_reply_schema(schema))
    notice = when(col("is_fragment"), FRAGMENT_NOTICE)
    prompt = concat_ws(
        "\n", "context", lit(EXTRACTION_INSTRUCTIONS), lit(reply_schema), notice
    ), col("text")
    passages = texts.select(
        struct(lit(0).alias(OFFSET), *map(quoted, passthrough_names)).alias("origin"),
        lit(context).cast("string").alias("context"),
        inline(_split_into_passages(col(quoted(text_column)), windowing)),
    )
    passages = scratch_table(
        passages.withColumn("prompt", prompt_digest(*prompt, model))
    )
    replies, metrics = run_prompts_cached(
        passages.drop("origin", "start", "owned"),
        *prompt,
        model,
        policy,
        reply_schema,
        earlier,
    )
    parsed_df = scratch_table(
        _parse_replies(keyed_join(passages, replies, ["prompt"]), schema)
    )

    passthrough_columns = [
        col("origin")[name].alias(name) for name in passthrough_names
    ]
    problem = col(f"record.{PROBLEM}")
    invalid_df = parsed_df.filter(problem.isNotNull())
    return ExtractionResult(
        parsed_df.filter(problem.isNull())
        .select(*passthrough_columns, "record.*")
        .drop(PROBLEM),
        invalid_df.select(
            *passthrough_columns,
            col("start").alias(OFFSET),
            problem.alias("problem"),
            "reply",
        ),
        keyed_join(
            replies.drop("error"),
            invalid_df.select("prompt").distinct(),
            ["prompt"],
            "left_anti",
        ),
        metrics,
    )


def build_reply_schema(record_schema: Mapping) -> dict:
    """Build the JSON Schema of the model's reply for a passage: a list of records, each paired with its quote."""

    def strict_object(**properties) -> dict:
        return {
            "type": "object",
            "properties": properties,
            "required": [*properties],
            "additionalProperties": False,
        }

    return strict_object(
        records={
            "type": "array",
            "items": strict_object(quote={"type": "string"}, record=record_schema),
        }
    )


@dataclass
class _RecordAnalyzeResult(AnalyzeResult):
    shape: SchemaNode | None = None


class ParseRecords:
    """A UDTF that parses a reply into records. Spark derives the output columns from the constant ``schema``."""

    def __init__(self, analyze_result: _RecordAnalyzeResult):
        self.shape = analyze_result.shape

    @staticmethod
    def analyze(schema: AnalyzeArgument, *_: AnalyzeArgument) -> AnalyzeResult:
        schema_node = SchemaNode.of(json.loads(schema.value))
        return _RecordAnalyzeResult(
            _record_output_schema(schema_node), shape=schema_node
        )

    def eval(
        self, schema: str, reply: str, error: str, passage: str, start: int, owned: int
    ) -> Iterator[tuple]:
        null_fields = [None] * (len(self.shape.parts) + 1)
        try:
            entries = _parse_record_list(reply, error)
        except SchemaMismatchError as exc:
            yield *null_fields, str(exc)
            return
        seen_counts = Counter()
        for index, entry in enumerate(entries):
            try:
                offsets = _find_quote_offsets(
                    entry.get("quote") if isinstance(entry, dict) else None, passage
                )
                if not offsets:
                    raise SchemaMismatchError(
                        f"records[{index}] quotes nothing from the passage"
                    )
                # Match duplicate records to successive occurrences of their quote.
                offset = offsets[min(seen_counts[repr(entry)], len(offsets) - 1)]
                seen_counts[repr(entry)] += 1
                if offset < owned:
                    yield *self.shape.read(
                        entry.get("record"), f"records[{index}]"
                    ).values(), start + offset, None
            except SchemaMismatchError as exc:
                yield *null_fields, str(exc)


def _parse_replies(calls: DataFrame, schema: Mapping) -> DataFrame:
    """Parse each call's reply into one row per ``record`` or problem. Only problem rows keep the full ``reply``."""
    arguments = (
        col(name).outer() for name in ("reply", "error", "text", "start", "owned")
    )
    records = udtf(ParseRecords, useArrow=True)(lit(json.dumps(schema)), *arguments)
    parsed_df = calls.alias("call").lateralJoin(records.alias("typed"))
    reply = when(isnotnull(f"typed.{PROBLEM}"), col("call.reply")).alias("reply")
    return parsed_df.select(
        "call.origin",
        "call.start",
        "call.prompt",
        struct("typed.*").alias("record"),
        reply,
    )


def _record_output_schema(schema_node: SchemaNode) -> StructType:
    if schema_node.kind != "object" or schema_node.nullable:
        raise ValueError("A record's schema must describe an object")
    return schema_node.column_type().add(OFFSET, LongType()).add(PROBLEM, StringType())


def _parse_record_list(reply: str | None, error: str | None) -> list:
    if reply is None:
        raise SchemaMismatchError(error)
    fence_match = CODE_FENCE_PATTERN.fullmatch(reply.strip())
    try:
        parsed = json.loads(fence_match[1] if fence_match else reply)
    except (ValueError, RecursionError):
        raise SchemaMismatchError("The reply is no JSON") from None
    if not isinstance(parsed, dict) or not isinstance(parsed.get("records"), list):
        raise SchemaMismatchError("The reply has no list of records")
    return parsed["records"]


def _find_quote_offsets(quote: object, passage: str) -> list[int]:
    """Return the offsets where ``quote`` matches a full line of ``passage``, falling back to substring matches."""
    if not isinstance(quote, str) or not quote:
        return []
    return _find_occurrences(f"\n{quote}\n", f"\n{passage}\n") or _find_occurrences(
        quote, passage
    )


def _find_occurrences(substring: str, text: str) -> list[int]:
    offsets = [text.find(substring)]
    while offsets[-1] >= 0:
        offsets.append(text.find(substring, offsets[-1] + 1))
    return offsets[:-1]


def _split_into_passages(text: Column, windowing: WindowConfig) -> Column:
    @arrow_udf(
        "array<struct<start: bigint, text: string, owned: bigint, is_fragment: boolean>>"
    )
    def chunk_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chain.from_iterable(map(small_slices, batches)):
            passages = [
                list(windowing.passages(text or "")) for text in texts.to_pylist()
            ]
            yield pa.array(passages, pa.list_(pa.struct(PASSAGE_FIELDS)))

    return chunk_texts(make_valid_utf8(text))
