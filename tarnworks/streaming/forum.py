"""Streaming job that updates the forum threads table as questions and answers arrive in any order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tarnworks.concurrency import run_concurrently
from tarnworks.functions.times import instant
from tarnworks.jobs import job
from tarnworks.operators.joins import key_range_filter, filter_to_batch_keys
from tarnworks.operators.upserts import KeyedTable
from tarnworks.plans.forum.threads import (
    ANSWER_SCHEMA,
    QUESTION_SCHEMA,
    DEFAULT_START_TIME,
    join_threads,
)
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Run, Store
from tarnworks.streaming.runner import start_publishing_stream, read_landing_stream
from tarnworks.workspace import scratch_table_with_count

# Most activity is on recent questions. Co-locating consecutive ids limits the partitions that a batch touches.
POSTS = KeyedTable("forum_posts", ["id"], locality="id DIV 1000")
LIVE_THREADS = KeyedTable(
    "live_threads", ["question_id"], locality="question_id DIV 1000"
)


@job
def follow_forum(
    spark: SparkSession,
    source: str,
    questions: str,
    answers: str,
    output: str,
    every: str | None = None,
    start: str | datetime = DEFAULT_START_TIME,
) -> StreamingQuery:
    """Merge new posts from the ``questions`` and ``answers`` directories into the threads table.

    A stream-stream join would need unbounded state, because an answer can arrive at any time. Instead, posts are
    appended to a table, and each micro-batch rebuilds and upserts the affected threads.
    Tags are read from ``source``, filtered to the batch's id ranges.
    """
    store = Store(spark, output)

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        new_df, row_count = scratch_table_with_count(batch_df)
        posts_df = filter_to_batch_keys(
            POSTS.around(store, new_df), new_df, ["id"], row_count
        ).unionByName(new_df)
        tags_df = scan(spark, source, "qa_tags", where=key_range_filter(new_df, "id"))
        answers_df = posts_df.filter("is_answer").withColumnRenamed("id", "parentid")
        threads_df = join_threads(
            posts_df.filter("NOT is_answer"),
            answers_df,
            filter_to_batch_keys(tags_df, new_df, ["id"], row_count),
        )
        run_concurrently(
            spark,
            lambda: POSTS.append(run, new_df),
            lambda: LIVE_THREADS.upsert(run, threads_df),
        )

    is_after_start = col("creationdate") > lit(instant(start))
    question_stream = read_landing_stream(spark, questions, QUESTION_SCHEMA).filter(
        is_after_start
    )
    answer_stream = read_landing_stream(spark, answers, ANSWER_SCHEMA).filter(
        is_after_start
    )
    post_stream = question_stream.select(
        "id", lit(False).alias("is_answer"), "title", "body"
    ).unionByName(
        answer_stream.select(
            col("parentid").alias("id"), lit(True).alias("is_answer"), "body"
        ),
        allowMissingColumns=True,
    )
    return start_publishing_stream(
        post_stream, store, "forum-posts", process_batch, every
    )
