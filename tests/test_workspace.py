"""Test cleanup of scratch tables and shuffle files."""

from pathlib import Path
from urllib.parse import urlparse

from tarnworks.concurrency import run_concurrently
from tarnworks.workspace import SHUFFLE_CLEANUP_CONF, scratch_scope, scratch_table


def file_of(rows):
    return Path(urlparse(rows.inputFiles()[0]).path)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    existing_file = file_of(scratch_table(spark.range(1)))
    with scratch_scope(spark):
        scoped_outputs = [
            scratch_table(spark.range(1)),
            *run_concurrently(spark, lambda: scratch_table(spark.range(1))),
        ]
        scoped_outputs = list(map(file_of, scoped_outputs))
        assert all(path.exists() for path in scoped_outputs)
    assert not any(path.exists() for path in scoped_outputs)
    assert (
        existing_file.exists()
        and file_of(scratch_table(spark.range(1))).parents[1]
        == existing_file.parents[1]
    )


def test_shuffle_cleanup_preserves_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    assert (
        scratch_table(spark.range(9).repartition(3), release_shuffles=True).count() == 9
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value
