"""Convert chat logs with tool calls into canonical JSON transcripts.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. An assistant message may have ``tool_calls``, an array
of ``id``, ``name`` and JSON ``arguments``, in which ``${ID}`` references the result of another call. A message with
the role ``tool`` identifies its call in ``tool_call_id``.

Calls and results are hash-joined by id. The calls of a message are sorted topologically, each followed by its result
regardless of where that appears in the log, and their arguments are validated against the tool's JSON Schema. All
logic uses DataFrame expressions. Plain messages are shuffled once, and very long conversations are split into parts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from tarnworks.functions.numbers import integer_divide, row_hash
from tarnworks.llm.columns import as_text, flag_names, let
from tarnworks.llm.json_schemas import (
    canonical_json,
    canonical_object,
    has_oversized_number,
    parse_json,
    violations,
)
from tarnworks.operators.joins import keyed_join, materialize_for_join
from tarnworks.operators.ordering import with_row_numbers
from tarnworks.workspace import scratch_table_with_count, scratch_table

ROLES = ("system", "user", "assistant", "tool")
CALLS_SCHEMA = "array<struct<id string, name string, arguments string>>"
CALLS_WITH_DEPENDENCIES_SCHEMA = (
    "array<struct<call_id string, name string, arguments string, needs array<string>>>"
)
REFERENCE_PATTERN = r"\$\{([^{}]+)\}"
# A message's text sorts before its calls, whose slots start at 0.
TEXT_SLOT = -1
MESSAGES_PER_PART = 2_000


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    max_messages: int | None = MESSAGES_PER_PART,
) -> DataFrame:
    """Format chat messages as validated JSON transcripts.

    Returns ``conv_id``, ``part``, ``messages`` (a JSON array), ``n_messages``, ``n_calls``, ``problems`` and ``valid``.

    ``tools`` maps each tool name to its argument schema. A row holds up to ``max_messages`` messages of a
    conversation, which bounds how much one task collects; ``None`` disables the limit. Parts are numbered from 0, and
    a result stays in the same part as its call. ``problems`` and ``valid`` always describe the whole conversation.

    Only exact duplicate rows are dropped. A null ``conv_id`` is a regular key, null turns sort last, null text is
    treated as empty, and messages within a turn are ordered by a content hash. ``problems`` is a sorted array of:

    * ``unknown_role``, ``unknown_tool``, ``malformed_arguments``, and schema violations like ``forecast$.days:type``;
    * ``oversized_number``, for arguments with a number of over 38 digits (kept as text, like malformed arguments);
    * ``call_by_other_role``, for calls from a non-assistant role, which is preserved;
    * ``missing_call_id``, ``repeated_call_id`` (the first call gets the result) and ``unanswered_call``;
    * ``orphan_result`` and ``repeated_result``, for results that then keep their original position;
    * ``unknown_reference``, ``forward_reference`` (to a later message) and ``cyclic_reference``.
    """
    turns = _normalize_messages(messages)
    calls = scratch_table(
        turns.select(
            "conv_id",
            "place",
            "role",
            inline(_sort_calls_topologically(turns.tool_calls)),
        )
    )
    results = turns.filter(col("role") == "tool").withColumnRenamed(
        "tool_call_id", "call_id"
    )
    references = calls.select(
        "conv_id", "place", "slot", explode("needs").alias("call_id")
    )
    call_lookup = scratch_table(_match_calls_to_results(calls, results)).hint(
        "shuffle_hash"
    )

    def join_call_lookup(df: DataFrame) -> DataFrame:
        return keyed_join(
            df, call_lookup, ["conv_id", "call_id"], "left", nulls_match=True
        )

    entries = [
        _build_text_entries(turns),
        _build_call_entries(join_call_lookup(calls), tools),
        _build_result_entries(join_call_lookup(results)),
        _build_reference_entries(join_call_lookup(references)),
    ]
    entries = reduce(DataFrame.union, entries)
    oversized = (
        None
        if max_messages is None
        else _find_oversized_conversations(turns, max_messages)
    )
    if oversized is None:
        chats = _serialize_entries(entries.withColumn("part", lit(0).cast("long")))
    else:
        chats = _propagate_problems(
            _serialize_entries(
                _with_part_numbers(entries, turns, oversized, max_messages)
            ),
            oversized,
        )
    return chats.withColumn("valid", size("problems") == 0)


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Select the expected columns and add the sort key ``place``. A log without tool columns has no calls."""
    dtypes = dict(messages.dtypes)
    calls = lit(None)
    if dtypes.get("tool_calls", "").startswith("array<struct"):
        calls = transform(
            array_compact("tool_calls"),
            lambda x: struct(x["id"], x["name"], x["arguments"]),
        )
    turns = messages.select(
        "conv_id",
        "turn",
        "role",
        as_text("text").alias("text"),
        coalesce(calls.cast(CALLS_SCHEMA), array().cast(CALLS_SCHEMA)).alias(
            "tool_calls"
        ),
        (col("tool_call_id") if "tool_call_id" in dtypes else lit(None))
        .cast("string")
        .alias("tool_call_id"),
    )
    tiebreaker = row_hash(["role", "text", "tool_calls", "tool_call_id"])
    return turns.withColumn(
        "place",
        struct(isnull("turn").alias("unnumbered"), "turn", tiebreaker.alias("tie")),
    )


def _sort_calls_topologically(tool_calls: Column) -> Column:
    """Sort one message's calls by dependency (Kahn, 1962).

    Each call gets a ``slot`` after all the calls it ``needs``. Calls flagged as ``cyclic`` go last.
    """

    def with_dependencies(call: Column) -> Column:
        return call.withField(
            "needs",
            regexp_extract_all(as_text(call["arguments"]), lit(REFERENCE_PATTERN), 1),
        )

    def schedule_ready_calls(state: Column, _: Column) -> Column:
        scheduled = state[0]
        pending = state[1]
        last_scheduled = state[2]

        def next_state(pending_ids: Column) -> Column:
            ready = F.filter(
                pending, lambda call: ~arrays_overlap(call["needs"], pending_ids)
            )
            blocked = F.filter(
                pending, lambda call: arrays_overlap(call["needs"], pending_ids)
            )
            return let(
                ready, lambda calls: array(concat(scheduled, calls), blocked, calls)
            )

        # Once an iteration schedules no calls, later iterations can't make progress either.
        return when(
            size(last_scheduled) > 0, let(array_compact(pending["call_id"]), next_state)
        ).otherwise(state)

    def assign_slots(state: Column) -> Column:
        def with_slot(call: Column, slot: Column) -> Column:
            return call.withField("slot", slot).withField(
                "cyclic", slot >= size(state[0])
            )

        return transform(concat(state[0], state[1]), with_slot)

    def sort_calls(calls: Column) -> Column:
        return aggregate(
            calls,
            array(F.slice(calls, 1, 0), calls, calls),
            schedule_ready_calls,
            assign_slots,
        )

    return let(
        transform(tool_calls, with_dependencies).cast(CALLS_WITH_DEPENDENCIES_SCHEMA),
        sort_calls,
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per distinct call id, with its first call (``caller``) and first result's position (``answer``)."""
    keys = ["conv_id", "call_id"]
    first_calls = (
        calls.dropna(subset="call_id")
        .groupBy(keys)
        .agg(F.min(struct("place", "slot", "name")).alias("caller"))
    )
    first_results = results.groupBy(keys).agg(F.min("place").alias("answer"))
    return keyed_join(
        first_calls, first_results.hint("shuffle_hash"), keys, "left", nulls_match=True
    )


def _build_entries(
    df: DataFrame,
    sort_key: Column,
    slot: Column,
    json: Column,
    problems: Column,
    is_result: bool = False,
) -> DataFrame:
    columns = {
        "place": sort_key,
        "slot": slot,
        "is_result": lit(is_result),
        "json": json,
        "problems": problems,
    }
    return df.select("conv_id", *(value.alias(name) for name, value in columns.items()))


def _build_text_entries(turns: DataFrame) -> DataFrame:
    role = col("role")
    text_turns = turns.filter(
        ~role.eqNullSafe("tool") & ((col("text") != "") | (size("tool_calls") == 0))
    )
    json = canonical_json(canonical_object(role=role, content=col("text")))
    problems = flag_names({"unknown_role": role.isNull() | ~role.isin(*ROLES)})
    return _build_entries(text_turns, col("place"), lit(TEXT_SLOT), json, problems)


def _build_call_entries(calls: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    name, parsed = col("name"), col("parsed")
    raw_arguments = when(trim("arguments") != "", col("arguments")).otherwise("{}")
    calls = calls.withColumn("parsed", parse_json(raw_arguments))
    arguments = coalesce(parsed, col("arguments").cast("variant"))
    call = canonical_object(id=col("call_id"), name=name, arguments=arguments)
    json = canonical_json(canonical_object(role=col("role"), tool_calls=array(call)))

    is_first = (col("caller.place") == col("place")) & (
        col("caller.slot") == col("slot")
    )
    call_checks = {
        "unknown_tool": name.isNull() | ~name.isin(*tools),
        "malformed_arguments": parsed.isNull() & ~has_oversized_number(raw_arguments),
        "oversized_number": parsed.isNull() & has_oversized_number(raw_arguments),
        "call_by_other_role": ~col("role").eqNullSafe("assistant"),
        "missing_call_id": isnull("call_id"),
        "repeated_call_id": ~is_first,
        "unanswered_call": is_first & isnull("answer"),
        "cyclic_reference": col("cyclic"),
    }
    schema_violations = (
        when(name == tool, violations(parsed, schema, f"{tool}$"))
        for tool, schema in tools.items()
    )
    problems = concat(flag_names(call_checks), coalesce(*schema_violations, array()))
    return _build_entries(calls, col("place"), col("slot"), json, problems)


def _build_result_entries(results: DataFrame) -> DataFrame:
    is_first_result = col("answer") == col("place")
    sort_key = when(is_first_result, col("caller.place")).otherwise(col("place"))
    slot = when(is_first_result, col("caller.slot")).otherwise(TEXT_SLOT)
    fields = {
        "role": "role",
        "content": "text",
        "name": "caller.name",
        "tool_call_id": "call_id",
    }
    json = canonical_json(
        canonical_object(**{key: col(column) for key, column in fields.items()})
    )
    problems = flag_names(
        {"orphan_result": isnull("caller"), "repeated_result": ~is_first_result}
    )
    return _build_entries(results, sort_key, slot, json, problems, is_result=True)


def _build_reference_entries(references: DataFrame) -> DataFrame:
    """Build entries with null JSON that only report unknown and forward references."""
    is_unknown = isnull("caller")
    is_forward = col("caller.place") > col("place")
    problems = flag_names(
        {"unknown_reference": is_unknown, "forward_reference": is_forward}
    )
    invalid_references = references.filter(is_unknown | is_forward)
    return _build_entries(
        invalid_references,
        col("place"),
        col("slot"),
        lit(None).cast("string"),
        problems,
    )


def _serialize_entries(entries: DataFrame) -> DataFrame:
    sorted_entries = sort_array(
        collect_set(struct("place", "slot", "is_result", "json", "problems"))
    )
    grouped = entries.groupBy("conv_id", "part").agg(sorted_entries.alias("entries"))
    json_entries = F.filter("entries", lambda entry: entry["json"].isNotNull())
    return grouped.select(
        "conv_id",
        "part",
        concat(lit("["), array_join("entries.json", ","), lit("]")).alias("messages"),
        size(json_entries).alias("n_messages"),
        size(
            F.filter(
                json_entries,
                lambda entry: (entry["slot"] != TEXT_SLOT) & ~entry["is_result"],
            )
        ).alias("n_calls"),
        sort_array(array_distinct(flatten("entries.problems"))).alias("problems"),
    )


def _find_oversized_conversations(
    turns: DataFrame, max_messages: int
) -> DataFrame | None:
    """Return the conversations with more than ``max_messages`` messages, or ``None`` if there are none."""
    if max_messages < 1:
        raise ValueError("A part must hold at least one message")
    oversized, count = scratch_table_with_count(
        turns.groupBy("conv_id").count().filter(col("count") > max_messages)
    )
    return oversized if count else None


def _propagate_problems(parts: DataFrame, oversized: DataFrame) -> DataFrame:
    """Set each part's ``problems`` to those of its whole conversation."""
    parts = scratch_table(parts)
    problems = parts.select("conv_id", explode("problems").alias("problem"))
    problems = keyed_join(
        problems, oversized, ["conv_id"], "left_semi", nulls_match=True
    )
    conv_problems = materialize_for_join(
        problems.groupBy("conv_id").agg(
            sort_array(collect_set("problem")).alias("shared")
        )
    )
    joined = keyed_join(parts, conv_problems, ["conv_id"], "left", nulls_match=True)
    return joined.withColumn("problems", coalesce("shared", "problems")).drop("shared")


def _with_part_numbers(
    entries: DataFrame, turns: DataFrame, oversized: DataFrame, max_messages: int
) -> DataFrame:
    """Add each entry's ``part``. Only oversized conversations are numbered, by range-sorting keys without the text."""
    sort_keys = keyed_join(
        turns.select("conv_id", "place"),
        oversized,
        ["conv_id"],
        "left_semi",
        nulls_match=True,
    )
    numbered = with_row_numbers(sort_keys.distinct(), [col("conv_id"), col("place")])
    offsets = numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    part = integer_divide(col("position") - col("first"), max_messages).alias("part")
    parts = materialize_for_join(
        keyed_join(numbered, offsets, ["conv_id"], nulls_match=True).select(
            "conv_id", "place", part
        )
    )
    return keyed_join(
        entries, parts, ["conv_id", "place"], "left", nulls_match=True
    ).fillna({"part": 0})
