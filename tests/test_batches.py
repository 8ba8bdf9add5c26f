"""Tests that Python workers hold only a few megabytes of documents at a time. All texts and files are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, lit, rpad

from tarnworks.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_batch_bytes,
    small_slices,
)
from tarnworks.models.offline import LineExtractor
from tarnworks.operators.extraction import extract_records
from tarnworks.operators.inference import run_prompts, convert_to_text
from tarnworks.plans.reports.records import REPORT_SCHEMAS
from tarnworks.sources.files import with_contents
from tests.fakes import write_folder
from tests.support import collect_rows, table


@pytest.fixture
def session(spark):
    """Return a new Spark session whose configuration is isolated from other tests."""
    return spark.newSession()


def make_long_texts(session):
    """Create a DataFrame with 30 MB of text in a single partition."""
    return session.range(300, numPartitions=1).withColumn(
        "text", rpad(col("id").cast("string"), 100_000, " ")
    )


def max_batch_bytes(df):
    @arrow_udf("bigint")
    def batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.repeat(batch.nbytes, len(batch))

    return max(size for (size,) in df.select(batch_bytes("text")).collect())


def test_slices_respect_byte_limit_and_preserve_all_values():
    texts = ["a" * (BATCH_BYTES // 3)] * 7 + [None, "", "b" * 2 * BATCH_BYTES, "c"]
    slices = list(small_slices(pa.array(texts)))
    assert pa.concat_arrays(slices).to_pylist() == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= BATCH_BYTES for chunk in slices)


def test_user_configured_batch_size_is_not_overridden(session):
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    limit_batch_bytes(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_extraction_limits_arrow_batch_size(session):
    texts_df = table(session, [(1, "Retail beat its plan")], "id int, text string")
    records_df = extract_records(
        texts_df, REPORT_SCHEMAS["plan"], LineExtractor
    ).records
    assert collect_rows(records_df) == [(1, "Retail", True, 0)]
    assert max_batch_bytes(make_long_texts(session)) < 2 * BATCH_BYTES


def test_batch_limit_applies_to_lazily_evaluated_conversion_and_inference(session):
    files_df = make_long_texts(session).select(
        "id", col("text").cast("binary").alias("content")
    )
    texts_df = convert_to_text(files_df, "content", lambda: bytes.decode)
    replies_df = run_prompts(
        texts_df,
        lit(""),
        col("text"),
        lambda: lambda prompt: f"{int(prompt.content)}:{len(prompt.content)}",
    )
    assert collect_rows(replies_df.select("id", "reply")) == [
        (i, f"{i}:100000") for i in range(300)
    ]
    assert max_batch_bytes(replies_df) < 2 * BATCH_BYTES


def test_full_file_contents_are_read_in_bounded_batches(tmp_path):
    files = {f"{i}.pdf": bytes([i]) * 500_000 for i in range(40)}
    write_folder(tmp_path, files)
    batches = list(
        with_contents(tmp_path.as_uri(), "path", [pa.record_batch({"path": [*files]})])
    )
    assert max(batch.nbytes for batch in batches) < 2 * BATCH_BYTES
    assert {
        row["path"]: row["content"] for batch in batches for row in batch.to_pylist()
    } == files
