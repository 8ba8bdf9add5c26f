"""Tests for reading a multiline CSV file in parallel. All files, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tarnworks.sources.csv_files import read_csv, read_split_csv
from tests.fakes import write_folder
from tests.support import assert_same_rows


def make_edge_case_csv(line_end, rng):
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        '"\n',
        '\n7,"',
        "é",
        "😀",
        "\\",
        " ",
        "\0",
        "word",
        "#",
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(["Id", "Post Body", "score", "Day", "note"])
    for row_id in range(300):
        body = "".join(
            rng.choices(tokens, k=rng.choice([0, 3, 10, 400 * (row_id % 50 == 0)]))
        )
        writer.writerow(
            [
                row_id,
                body,
                rng.choice(["", 1, 2.5]),
                "2016-10-01T12:00:00Z",
                rng.choice(["", "a\n"]),
            ]
        )
    return buffer.getvalue().encode()


@pytest.mark.parametrize("line_end, range_bytes", [("\n", 7), ("\r\n", 501)])
def test_parallel_read_matches_single_task_read(spark, tmp_path, line_end, range_bytes):
    content = make_edge_case_csv(line_end, random.Random(range_bytes))
    folder = write_folder(
        tmp_path / "a dump%20", {"one.csv": content.removesuffix(b"\r\n")}
    )
    split_df = read_split_csv(spark, folder, range_bytes=range_bytes)
    expected_df = read_csv(spark, folder)
    assert split_df.dtypes == expected_df.dtypes and split_df.count() == 300
    assert_same_rows(split_df, expected_df)
    assert split_df.select(spark_partition_id()).distinct().count() > 1


def test_handles_per_file_headers_bom_and_empty_files(spark, tmp_path):
    files = {
        "a.csv": b'\xef\xbb\xbf"Id",Zip\n1,007\n\n',
        "b.csv": b'id,zip\n2,"x\r\ny"',
    }
    files |= {"c.csv": b"ID,ZIP", "d.csv": b""}
    assert_same_rows(
        read_split_csv(spark, write_folder(tmp_path, files), ["zip"]),
        [(1, "007"), (2, "x\r\ny")],
    )
    empty_df = read_split_csv(spark, str(tmp_path / "c.csv"))
    assert (empty_df.columns, empty_df.count()) == (["id", "zip"], 0)


@pytest.mark.parametrize(
    "second, problem",
    [
        (b'id,name\n1,5" disk\n2,3" disk\n', "stray quote"),
        (b'id,name\n1,"cut off\n', "stray quote"),
        (b"name,id\nx,1\n", "one header"),
        (b"\nid,name\n1,x\n", "one header"),
        (b"id,name\n1,a,surplus\n", "MALFORMED"),
    ],
)
def test_malformed_file_raises(spark, tmp_path, second, problem):
    with pytest.raises(Exception, match=problem):
        read_split_csv(
            spark,
            write_folder(tmp_path, {"a.csv": b"id,name\n0,fine\n", "b.csv": second}),
        ).collect()
