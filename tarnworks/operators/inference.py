"""Run inference with user-supplied models from Spark tasks.

Only the input columns are sent to Python, and each response is returned on its input row. The UDFs are marked
non-deterministic so that the optimizer never duplicates the calls. Every action on the result does repeat them,
so materialize it before reusing it.
"""

from __future__ import annotations

import math
import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    assert_true,
    col,
    concat,
    count,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from tarnworks.batches import limit_batch_bytes, small_slices
from tarnworks.concurrency import task_count
from tarnworks.models import (
    ChatModel,
    Converter,
    EmbeddingModel,
    Prompt,
    RateLimited,
    Rejected,
    is_named,
    model_name,
)
from tarnworks.operators.joins import keyed_join
from tarnworks.operators.matrices import from_matrix, chunk_slices
from tarnworks.operators.quotas import Clock, TokenBucket, divide_quota
from tarnworks.session import ship_package
from tarnworks.workspace import scratch_table

TEXTS_PER_CALL = 96


class ModelOutageError(RuntimeError):
    """More calls went unanswered than the policy allows."""


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, rate limit and retry settings for calls to a model service.

    Each task makes at most ``threads`` concurrent calls. ``tasks`` fixes the number of tasks; otherwise it is bounded by
    the cluster's cores. ``requests_per_minute`` caps the attempts in any minute across all tasks of a step. A
    rate-limited call is tried up to ``attempts`` times, with exponential backoff starting at ``first_wait`` seconds.
    Each delay is extended by a random fraction of up to ``jitter``, so that tasks don't all retry at once. A run fails
    if the fraction of unanswered calls exceeds ``max_unanswered``.
    """

    threads: int = 4
    tasks: int | None = None
    attempts: int = 5
    first_wait: float = 5.0
    max_unanswered: float = 0.0
    requests_per_minute: int | None = None
    jitter: float = 0.5
    clock: Clock = field(default=time, repr=False)

    def call(self, client: Callable, *args):
        for attempt in range(self.attempts - 1):
            try:
                return client(*args)
            except RateLimited:
                self.clock.sleep(
                    self.first_wait * 2**attempt * (1 + self.jitter * random.random())
                )
        return client(*args)

    def schedule(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        if self.requests_per_minute is not None:
            return df.repartition(
                divide_quota(
                    df.sparkSession, self.requests_per_minute, self.tasks
                ).tasks
            )
        return df.repartition(self.tasks) if self.tasks else df

    def paced(
        self, client_factory: Callable[[], Callable], df: DataFrame
    ) -> Callable[[], Callable]:
        """Wrap ``client_factory`` so that each client is rate-limited to the per-task quota for ``df``."""
        if self.requests_per_minute is None:
            return client_factory
        task_quota = divide_quota(
            df.sparkSession, self.requests_per_minute, self.tasks
        ).per_minute
        return lambda: TokenBucket(task_quota, self.clock).guard(client_factory())

    def require_answers(
        self, responses: DataFrame, **extra_aggs: Column
    ) -> dict[str, int]:
        """Raise :class:`ModelOutage` if too many rows of a stored result of :func:`ask` went unanswered.

        Otherwise return their number as ``failed_calls``, with any other ``totals`` of the rows.
        """
        unanswered = col("unanswered")
        aggs = (
            count("*"),
            F.max(when(unanswered, col("error"))),
            count_if(unanswered),
            *extra_aggs.values(),
        )
        num_calls, sample_error, num_failed, *extra_values = responses.agg(
            *aggs
        ).first()
        if num_failed > self.max_unanswered * num_calls:
            raise ModelOutageError(
                f"{num_failed} of {num_calls} calls went unanswered, for instance with {sample_error}"
            )
        return {"failed_calls": num_failed, **dict(zip(extra_aggs, extra_values))}


def run_prompts(
    df: DataFrame,
    instructions: Column,
    content: Column,
    model: ChatModel,
    policy: CallPolicy = CallPolicy(),
    schema: str | None = None,
) -> DataFrame:
    """Send one prompt per row and add ``reply``, or ``error`` if the call failed. A failure doesn't affect other rows.

    ``unanswered`` flags errors caused by the service rather than by a missing or rejected input.
    ``schema`` is a JSON Schema string that replies should conform to.
    """

    def create_client() -> Callable[[str, str], str]:
        chat = model()
        return lambda *parts: chat(Prompt(*parts, schema))

    return _call_per_row(df, [instructions, content], create_client, "reply", policy)


def prompt_digest(instructions: Column, content: Column, model: ChatModel) -> Column:
    """Return the cache key for a prompt's reply."""
    key_parts = array(
        lit(model_name(model) if is_named(model) else None), instructions, content
    )
    return sha2(to_json(key_parts), 256)


def run_prompts_cached(
    df: DataFrame,
    instructions: Column,
    content: Column,
    model: ChatModel,
    policy: CallPolicy = CallPolicy(),
    schema: str | None = None,
    earlier: DataFrame | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialized ``reply`` or ``error`` per ``prompt``, and the ``calls`` and ``failed_calls`` counts.

    ``df`` must contain only a ``prompt`` column from :func:`prompt_digest` and the columns it is derived from. Prompts
    are deduplicated, and skipped if the model is named and their ``reply`` is cached in ``earlier``. Raises
    :class:`ModelOutageError` if more calls go unanswered than ``policy`` allows.
    """
    cached = None
    if earlier is not None and is_named(model):
        cached = earlier.select("prompt", "reply").dropDuplicates(["prompt"])
        df = keyed_join(df, cached, ["prompt"], "left_anti")
    prompts = df.distinct().repartition(task_count(df.sparkSession))
    responses = run_prompts(prompts, instructions, content, model, policy, schema)
    responses = scratch_table(
        responses.select("prompt", "reply", "error", "unanswered")
    )
    metrics = policy.require_answers(responses, calls=count("*"))
    replies = responses.drop("unanswered")
    return (
        replies
        if cached is None
        else replies.unionByName(cached, allowMissingColumns=True)
    ), metrics


def require_answered(responses: DataFrame) -> DataFrame:
    """Add an assertion to an unmaterialized :func:`run_prompts` result that fails the action on any unanswered row."""
    message = concat(lit("A model call went unanswered: "), "error")
    return responses.filter(assert_true(~col("unanswered"), message).isNull())


def convert_to_text(
    df: DataFrame,
    content_col: str,
    converter: Converter,
    policy: CallPolicy = CallPolicy(1),
) -> DataFrame:
    """Replace the binary ``content_col`` with its ``text``, or with an ``error`` if it is null or corrupt."""
    return _call_per_row(df, [col(content_col)], converter, "text", policy).drop(
        content_col, "unanswered"
    )


def embed(
    df: DataFrame,
    text_col: str,
    model: EmbeddingModel,
    role: str,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Add ``vector``, the embedding of a non-null text column, in batches of ``TEXTS_PER_CALL`` texts per request.

    An index with missing vectors would silently return wrong results, so a failed or incomplete call fails the job.
    """
    model = policy.paced(model, df)

    @arrow_udf("array<double>")
    def embed_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = model()

        def embed_chunk(texts: pa.Array) -> np.ndarray:
            matrix = np.asarray(
                policy.call(client, texts.to_pylist(), role), dtype=np.float64
            )
            if (
                matrix.ndim != 2
                or len(matrix) != len(texts)
                or not np.isfinite(matrix).all()
            ):
                raise ValueError(
                    f"Expected {len(texts)} finite vectors, got an array of shape {matrix.shape}"
                )
            return matrix

        with ThreadPoolExecutor(policy.threads) as pool:
            for batch in batches:
                chunks = (
                    batch.slice(start, TEXTS_PER_CALL)
                    for start in range(0, len(batch), TEXTS_PER_CALL)
                )
                yield from_matrix(np.concatenate(list(pool.map(embed_chunk, chunks))))

    return policy.schedule(df).withColumn(
        "vector", embed_udf.asNondeterministic()(text_col)
    )


def _call_per_row(
    df: DataFrame,
    input_cols: list[Column],
    client_factory: Callable[[], Callable],
    output_col: str,
    policy: CallPolicy,
) -> DataFrame:
    limit_batch_bytes(df.sparkSession)
    client_factory = policy.paced(client_factory, df)

    @arrow_udf("struct<value: string, error: string, unanswered: boolean>")
    def call_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = client_factory()

        def try_call(*args) -> tuple[str | None, str | None, bool]:
            try:
                if None in args:
                    raise Rejected("The input is missing")
                result = policy.call(client, *args)
                if not isinstance(result, str):
                    raise TypeError(f"Expected text, got {type(result).__name__}")
                return result, None, False
            except Exception as error:
                return (
                    None,
                    f"{type(error).__name__}: {error}",
                    not isinstance(error, Rejected),
                )

        result_type = pa.struct(
            {"value": pa.string(), "error": pa.string(), "unanswered": pa.bool_()}
        )
        with ThreadPoolExecutor(policy.threads) as pool:
            for batch in chain.from_iterable(map(small_slices, batches)):
                rows = list(zip(*(column.to_pylist() for column in batch.flatten())))
                # Each thread processes a contiguous chunk, so results keep row order regardless of completion order.
                chunks = chunk_slices(len(rows), math.ceil(len(rows) / policy.threads))
                results = pool.map(
                    lambda chunk: [try_call(*args) for args in rows[chunk]], chunks
                )
                yield pa.array(list(chain.from_iterable(results)), result_type)

    input_struct = struct(
        *(column.alias(f"argument_{i}") for i, column in enumerate(input_cols))
    )
    result_df = policy.schedule(df).withColumn(
        "_outcome", call_udf.asNondeterministic()(input_struct)
    )
    fields = {output_col: "value", "error": "error", "unanswered": "unanswered"}
    return result_df.withColumns(
        {column: col("_outcome")[field] for column, field in fields.items()}
    ).drop("_outcome")
