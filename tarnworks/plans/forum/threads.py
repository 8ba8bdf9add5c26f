"""Ingest the forum data and join questions, answers and tags into one denormalized table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tarnworks.functions.text import join_and_truncate, label_or_unknown
from tarnworks.functions.times import instant
from tarnworks.jobs import job
from tarnworks.operators.joins import keyed_join
from tarnworks.sources.buckets import Join, combine_by_key, write_bucketed_tables
from tarnworks.sources.csv_files import ingest_csv
from tarnworks.sources.inputs import CATALOG_PREFIX, scan
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.store import Store
from tarnworks.sources.tables import union_with_labels

DEFAULT_START_TIME = "2016-10-19T00:00:00Z"
THREADS_TABLE = "qa_big_table"
LANGUAGES = ("javascript", "python", "c++")

QUESTION_SCHEMA = "id bigint, title string, body string, creationdate timestamp"
ANSWER_SCHEMA = "id bigint, parentid bigint, body string, creationdate timestamp"
POST_SCHEMA = "id bigint, parentid bigint, title string, body string, tag string, creationdate timestamp"
CSV_TABLES = {"questions": "qa_questions", "answers": "qa_answers", "tags": "qa_tags"}
QUESTION_KEY_COLUMNS = {"qa_questions": "id", "qa_answers": "parentid", "qa_tags": "id"}


@job
def load_forum_csvs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    namespace: str | None = None,
    split_files: bool = False,
) -> DataFrame:
    """Load the ``questions``, ``answers`` and ``tags`` CSV datasets under ``folder`` and return all stored rows.

    The other forum jobs can then use ``catalog:NAMESPACE`` as their source. With ``split_files``, each file is read by
    multiple tasks in parallel, which suits a dump with one uncompressed file per dataset.
    """
    target_namespace = Namespace(spark, namespace, output)
    dataset_paths = {table: f"{folder}/{name}" for name, table in CSV_TABLES.items()}
    ingest_csv(target_namespace, dataset_paths, ("title", "body", "tag"), split_files)

    def to_post_schema(df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(POST_SCHEMA)
        padded = df.withColumns(
            {name: lit(None) for name in schema.names if name not in df.columns}
        )
        return padded.select(
            *(col(field.name).try_cast(field.dataType) for field in schema)
        )

    return union_with_labels(
        {
            name: to_post_schema(target_namespace.table(table))
            for name, table in CSV_TABLES.items()
        },
        "dataset",
    )


def read_recent(
    spark: SparkSession, source: str, table: str, start: str | datetime
) -> DataFrame:
    """Read the posts created strictly after ``start``."""
    return scan(
        spark,
        source,
        table,
        where="creationdate > :start",
        parameters={"start": instant(start)},
    )


def join_threads(
    questions: DataFrame, answers: DataFrame, tags: DataFrame, join: Join = keyed_join
) -> DataFrame:
    """Return one row per tagged question and distinct answer body, repeating the tags for each answer with that body.

    Answers and tags are pre-aggregated before the join, so a thread never fans out to answers x tags rows.
    """
    answer_counts = answers.groupBy(
        col("parentid").alias("id"), col("body").alias("answer_text")
    )
    answer_counts = answer_counts.agg(count("*").alias("copies"))
    sorted_tags = sort_array(collect_list(struct(isnull("tag"), "tag", "count")))
    tag_counts = (
        tags.groupBy("id", "tag")
        .count()
        .groupBy("id")
        .agg(sorted_tags.alias("tag_counts"))
    )
    tagged = questions.select(
        "id", join_and_truncate("title", "body").alias("question_text")
    ).join(tag_counts, "id")
    repeated_tags = transform(
        "tag_counts",
        lambda entry: array_repeat(
            entry["tag"], (entry["count"] * col("copies")).cast("int")
        ),
    )
    return join(answer_counts, tagged, ["id"]).select(
        col("id").alias("question_id"),
        "question_text",
        "answer_text",
        flatten(repeated_tags).alias("tags"),
    )


def read_threads(
    spark: SparkSession, source: str, start: str | datetime = DEFAULT_START_TIME
) -> DataFrame:
    """Apply :func:`join_threads` to the questions and answers created after ``start``."""
    questions, answers = (
        read_recent(spark, source, table, start)
        for table in ("qa_questions", "qa_answers")
    )
    return combine_by_key(
        [questions, answers, scan(spark, source, "qa_tags")], join_threads
    )


@job
def bucket_forum(
    spark: SparkSession,
    source: str,
    namespace: str,
    output: str | None = None,
    buckets: int | None = None,
) -> None:
    """Write questions, answers and tags as tables co-bucketed by question id.

    This shuffles them once. Jobs that use ``catalog:NAMESPACE`` as their source can then join them without a shuffle.
    """
    tables = {table: scan(spark, source, table) for table in QUESTION_KEY_COLUMNS}
    write_bucketed_tables(
        Namespace(spark, namespace, output), tables, QUESTION_KEY_COLUMNS, buckets
    )


@job
def qa_bucketed_threads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str | None = None,
    start: str | datetime = DEFAULT_START_TIME,
) -> DataFrame:
    """Bucket the forum tables, then build the recent threads from the bucketed tables."""
    target_namespace = Namespace(spark, namespace, output)
    bucket_forum(spark, source, target_namespace.name, target_namespace.location)
    return read_threads(spark, CATALOG_PREFIX + target_namespace.name, start)


@job
def qa_big_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    start: str | datetime = DEFAULT_START_TIME,
) -> DataFrame:
    """Overwrite the table of recent threads, sorted by question id."""
    # Also sorting by the answer hash lets Spark split a skewed thread across several range partitions.
    sort_keys = ["question_id", xxhash64("answer_text")]
    with Store(spark, output).run() as run:
        threads = run.replace(
            THREADS_TABLE, read_threads(spark, source, start).orderBy(sort_keys)
        )
        questions_read = read_recent(spark, source, "qa_questions", start).count()
        run.report(
            questions_read=questions_read, rows_written=run.rows_written(THREADS_TABLE)
        )
    return threads.orderBy(sort_keys)


@job
def question_primary_tag(
    spark: SparkSession, source: str, start: str | datetime = DEFAULT_START_TIME
) -> DataFrame:
    """Label each question in the threads table with its alphabetically first tag, if that tag is in ``LANGUAGES``."""
    answered_ids = (
        read_recent(spark, source, "qa_answers", start)
        .select(col("parentid").alias("id"))
        .distinct()
    )
    threads = read_recent(spark, source, "qa_questions", start).join(answered_ids, "id")
    return threads.select(col("id").alias("question_id")).join(
        read_primary_tags(spark, source), "question_id"
    )


def read_primary_tags(spark: SparkSession, source: str) -> DataFrame:
    """Return ``question_id`` and ``primary_tag`` for each question with at least one tag row."""
    primary_tag = label_or_unknown(F.min("tag"), LANGUAGES).alias("primary_tag")
    return (
        scan(spark, source, "qa_tags")
        .groupBy(col("id").alias("question_id"))
        .agg(primary_tag)
    )
