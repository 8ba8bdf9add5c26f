"""Tests for model calls: row alignment, failure isolation, retries, and concurrency and rate limits."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, spark_partition_id

from tarnworks.models import (
    QUERY,
    NamedModel,
    RateLimited,
    Rejected,
    UnnamedModel,
    model_name,
)
from tarnworks.models.offline import HashedWordEmbedder
from tarnworks.operators.inference import CallPolicy, run_prompts, embed
from tarnworks.operators.quotas import TokenBucket, divide_quota
from tests.fakes import read_recorded_calls, fake_clock, with_call_recording
from tests.support import collect_rows


def numbered(spark, num_rows, num_partitions=1):
    return spark.range(num_rows, numPartitions=num_partitions).withColumn(
        "text", col("id").cast("string")
    )


def test_out_of_order_replies_stay_aligned_with_input_rows(spark):
    def echo(prompt):
        row_id = int(prompt.content)
        time.sleep((8 - row_id) / 100)
        if row_id == 3:
            raise OSError("connection lost")
        if row_id == 4:
            raise Rejected("too long")
        return None if row_id == 5 else f"{prompt.instructions} {row_id}"

    replies_df = run_prompts(
        numbered(spark, 8), lit("say"), col("text"), lambda: echo, CallPolicy(threads=8)
    )
    expected = [(i, f"say {i}", None, False) for i in range(8)]
    expected[3] = (3, None, "OSError: connection lost", True)
    expected[4] = (4, None, "Rejected: too long", False)
    expected[5] = (5, None, "TypeError: Expected text, got NoneType", True)
    assert collect_rows(replies_df.drop("text")) == expected


def test_concurrent_calls_are_bounded(spark):
    def make_client():
        semaphore = threading.Semaphore(3)

        def client(prompt):
            assert semaphore.acquire(blocking=False)
            time.sleep(0.005)
            semaphore.release()
            return threading.current_thread().name

        return client

    replies_df = run_prompts(
        numbered(spark, 120, 8),
        lit(""),
        col("text"),
        make_client,
        CallPolicy(threads=3, tasks=2),
    )
    workers = set(
        collect_rows(replies_df.select(spark_partition_id(), "reply", "error"))
    )
    assert len(workers) == 6 and {error for *_, error in workers} == {None}


@pytest.mark.parametrize(
    "refusals, waits", [(0, []), (4, [5, 10, 20, 40]), (5, [5, 10, 20, 40])]
)
def test_rate_limited_calls_get_five_attempts_with_exponential_backoff(refusals, waits):
    policy = CallPolicy(jitter=0, clock=fake_clock())
    attempts = []

    def client():
        attempts.append(None)
        if len(attempts) <= refusals:
            raise RateLimited()
        return "fine"

    if refusals < 5:
        assert policy.call(client) == "fine"
    else:
        with pytest.raises(RateLimited):
            policy.call(client)
    assert (policy.clock.waits, len(attempts)) == (waits, min(refusals + 1, 5))


def test_jitter_only_increases_backoff():
    def raise_rate_limited():
        raise RateLimited()

    policy = CallPolicy(clock=fake_clock())
    for _ in range(50):
        with pytest.raises(RateLimited):
            policy.call(raise_rate_limited)
    jitter_factors = np.reshape(policy.clock.waits, (50, 4)) / [5, 10, 20, 40]
    assert 1 <= jitter_factors.min() < 1.1 and 1.4 < jitter_factors.max() <= 1.5


def peak_calls_per_minute(call_times):
    call_times = np.sort(call_times)
    return (
        call_times.searchsorted(call_times + 60 - 1e-6) - np.arange(len(call_times))
    ).max()


@pytest.mark.parametrize("per_minute", [1, 7, 600])
def test_token_bucket_enforces_rate_limit_even_after_idle_periods(per_minute):
    clock = fake_clock()
    rng = random.Random(0)
    call_times = []
    bucket = TokenBucket(per_minute, clock)
    for _ in range(10):
        clock.sleep(rng.choice([0, 1, 45, 500]))
        for _ in range(rng.randint(1, 3 * per_minute)):
            bucket.take()
            call_times.append(clock.now)
    assert peak_calls_per_minute(call_times) == per_minute


def test_threads_share_one_token_bucket():
    clock = fake_clock()
    bucket = TokenBucket(30, clock)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda _: bucket.take(), range(300)))
    assert clock.now == pytest.approx(600)


def test_rate_limit_applies_across_tasks_and_retries(spark):
    clock = fake_clock()

    def make_client():
        attempts = []

        def client(prompt):
            attempts.append(str(clock.now))
            if len(attempts) < 3 and prompt.content.endswith("0"):
                raise RateLimited()
            return " ".join(attempts.pop() for _ in range(len(attempts)))

        return client

    policy = CallPolicy(
        threads=1, tasks=4, first_wait=0.1, requests_per_minute=50, clock=clock
    )
    replies_df = run_prompts(
        numbered(spark, 400, 20), lit(""), col("text"), make_client, policy
    )
    call_times = [
        float(timestamp)
        for row in replies_df.collect()
        for timestamp in row.reply.split()
    ]
    assert len(call_times) == 480 and 45 <= peak_calls_per_minute(call_times) <= 50


def test_small_quota_caps_task_count(spark):
    assert (divide_quota(spark, 3, tasks=16), divide_quota(spark, 100, tasks=16)) == (
        (3, 1),
        (16, 6),
    )
    with pytest.raises(ValueError):
        divide_quota(spark, 0)


def test_filtering_on_reply_does_not_repeat_model_calls(spark, tmp_path):
    replies_df = run_prompts(
        numbered(spark, 20, 3),
        lit(""),
        col("text"),
        with_call_recording(lambda: lambda p: p.content, tmp_path),
    )
    assert (
        len(
            replies_df.filter("error IS NULL AND reply > '5'")
            .select("reply", length("reply"))
            .collect()
        )
        == 4
    )
    assert len(read_recorded_calls(tmp_path)) == 20


def test_embedding_sends_at_most_96_texts_per_call(spark, tmp_path):
    embedded_rows = collect_rows(
        embed(
            numbered(spark, 200),
            "text",
            with_call_recording(HashedWordEmbedder, tmp_path),
            QUERY,
        )
    )
    assert sorted(
        (len(texts), role) for texts, role in read_recorded_calls(tmp_path)
    ) == [(8, QUERY), (96, QUERY), (96, QUERY)]
    assert [row[2] for row in embedded_rows] == HashedWordEmbedder()(
        [row[1] for row in embedded_rows], QUERY
    ).tolist()


def test_incomplete_embedding_reply_fails_job(spark):
    with pytest.raises(Exception, match="Expected 3 finite vectors"):
        embed(
            numbered(spark, 3), "text", lambda: lambda texts, role: [[1.0]], QUERY
        ).collect()


def test_model_name_depends_on_factory_and_arguments():
    factories = [
        dict,
        HashedWordEmbedder,
        partial(dict, model="a"),
        partial(dict, model="b"),
        partial(dict, list),
    ]
    factories += [NamedModel("small", lambda: None), NamedModel("large", lambda: None)]
    assert len(set(map(model_name, factories))) == len(factories)
    assert model_name(partial(dict, model="a")) == model_name(factories[2])


@pytest.mark.parametrize(
    "factory",
    [
        lambda: None,
        HashedWordEmbedder(),
        HashedWordEmbedder().__call__,
        partial(dict, object()),
    ],
)
def test_ambiguous_model_factories_require_explicit_name(factory):
    with pytest.raises(UnnamedModel):
        model_name(factory)
