"""Tests for scans, catalog tables, CSV files, document folders and scratch space."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tarnworks.functions.times import Period
from tarnworks.sources.csv_files import ingest_csv, read_csv
from tarnworks.sources.files import fetch_files, list_files
from tarnworks.sources.inputs import scan
from tarnworks.sources.namespace import ImportResult, Namespace
from tarnworks.workspace import new_scratch_path, get_shared_folder
from tests.support import (
    assert_same_rows,
    final_plan,
    collect_rows,
    table,
    utc,
    write_tables,
)


def test_scan_pushes_down_parameterized_filters_and_prunes_columns(spark, source):
    recent_df = scan(
        spark,
        source,
        "qa_questions",
        ["id"],
        "creationdate > :start",
        {"start": utc("2016-12-01")},
    )
    plan = final_plan(recent_df)
    assert (
        "GreaterThan(creationdate," in plan
        and "ReadSchema: struct<id:bigint,creationdate:timestamp>" in plan
    )


def test_scan_treats_timestamp_ntz_as_utc(spark, tmp_path):
    timestamp = utc("2022-11-06T01:30:00.000001")
    df = table(spark, [(timestamp.replace(tzinfo=None),), (None,)], "at timestamp_ntz")
    namespace = Namespace(spark)
    namespace.replace_tables({"t": df})
    period_filter = Period("2022-11-06T01:30", "2022-11-06T01:31").contains("at")
    for source in (write_tables(tmp_path, t=df), f"catalog:{namespace.name}"):
        assert collect_rows(scan(spark, source, "t", where=period_filter)) == [
            (timestamp,)
        ]


def test_query_resolves_unqualified_names_and_binds_parameters(spark, output):
    north = Namespace(spark, location=f"{output}/north")
    south = Namespace(spark, location=f"{output}/it's south")
    north.replace_tables({"people": table(spark, [("ann",), ("bo",)], "name string")})
    south.replace_tables({"people": table(spark, [("cy",)], "name string")})
    statement = "SELECT name FROM people WHERE name <> :name"
    assert collect_rows(north.query(statement, {"name": "bo"})) == [("ann",)]
    # Synthetic SQL injection attempt.
    assert collect_rows(south.query(statement, {"name": "x' AND '1' = '2"})) == [
        ("cy",)
    ]
    assert spark.catalog.currentDatabase() == "default"


def test_import_rejects_files_with_mismatched_schema(spark, tmp_path):
    for name, schema, row in (
        ("a", "id long, tip double", (1, 1.5)),
        ("b", "TIP double, id long", (2.5, 2)),
    ):
        table(spark, [row], schema).write.parquet(f"{tmp_path}/good/{name}")
    table(spark, [(3, "x")], "id long, tip string").write.parquet(f"{tmp_path}/bad/c")
    namespace = Namespace(spark)
    namespace.create_table_like("t", f"{tmp_path}/good/a")
    assert namespace.table("t").count() == 0
    patterns = [
        f"{tmp_path}/{pattern}"
        for pattern in ("bad/c", "good/*/*.parquet", "*/*/*.parquet")
    ]
    drifted_result, valid_result, mixed_result = namespace.import_files(
        "t", patterns, tips=F.sum("tip")
    )
    assert valid_result == ImportResult({"rows": 2, "tips": 4.0})
    assert (
        "tip is string, expected double" in drifted_result.error
        and "disagree" in mixed_result.error
    )
    assert namespace.import_files("t", patterns[:1]) == [drifted_result]
    assert_same_rows(namespace.table("t"), [(1, 1.5), (2, 2.5)])


def test_managed_tables_are_never_replaced(spark):
    namespace = Namespace(spark)
    spark.range(3).write.saveAsTable(f"{namespace.name}.precious")
    with pytest.raises(ValueError, match="would delete"):
        namespace.replace_tables({"precious": spark.range(1)})
    assert namespace.table("precious").count() == 3


def test_csv_preserves_text_and_infers_other_column_types(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "Post Id,Body,Tag,Price,Creation Date\n"
        '1," a ""b"",\r\nc\\ ",007,1.5,2016-10-01T00:00:00.000001Z\n'
        "2,é😀,,,\n".encode()
    )
    df = read_csv(spark, str(tmp_path), text_columns=["tag"])
    expected_types = {
        "post_id": "bigint",
        "body": "string",
        "tag": "string",
        "price": "double",
        "creation_date": "timestamp",
    }
    assert df.dtypes == list(expected_types.items())
    assert collect_rows(df) == [
        (1, ' a "b",\r\nc\\ ', "007", 1.5, utc("2016-10-01T00:00:00.000001")),
        (2, "é😀", "", None, None),
    ]


def test_csv_preserves_nul_characters_adjacent_to_quotes_and_newlines(spark, tmp_path):
    # Synthetic corrupted text values.
    (tmp_path / "a.csv").write_bytes(b'id,body\n1,"\0""\0"\n2,"\0\n\0"\n')
    assert collect_rows(read_csv(spark, str(tmp_path))) == [(1, '\0"\0'), (2, "\0\n\0")]


@pytest.mark.parametrize("header", ["Post Id,post_id", "ID,id"])
def test_csv_rejects_colliding_column_names(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="collide"):
        read_csv(spark, str(tmp_path))


def test_failed_csv_ingest_leaves_tables_unchanged(spark, tmp_path):
    datasets = {name: str(tmp_path / f"{name}.csv") for name in "ab"}
    for name in datasets:
        (tmp_path / f"{name}.csv").write_text("x,y\n1,2\n")
    namespace = Namespace(spark)
    for _ in range(2):
        ingest_csv(namespace, datasets)
    (tmp_path / "a.csv").write_text("x,y\n3,4\n")
    # Synthetic malformed row with an extra field.
    (tmp_path / "b.csv").write_text("x,y\n3,4,5\n")
    with pytest.raises(Exception, match="MALFORMED"):
        ingest_csv(namespace, datasets)
    assert (
        collect_rows(namespace.table("a"))
        == collect_rows(namespace.table("b"))
        == [(1, 2)]
    )


def test_list_and_fetch_files_use_exact_paths(spark, tmp_path):
    folder = tmp_path / "up loads 100%"
    files = {
        "a b.pdf": b"one",
        "x/_empty.pdf": b"",
        "x/y/[1] é#?:%20.gz": b"\x00\xff",
        "x/y/z/z/z/deep": b"!",
    }
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    (tmp_path / "outside").write_bytes(b"no")

    assert_same_rows(
        list_files(spark, str(folder)),
        [(path, len(content)) for path, content in files.items()],
    )
    requested_paths = [
        *files,
        "A B.pdf",
        "z/gone.pdf",
        "a b.pdf/under",
        "../outside",
        None,
    ]
    fetched_df = fetch_files(
        table(spark, [(path,) for path in requested_paths], "file_path string"),
        str(folder),
    )
    assert_same_rows(fetched_df, [(path, files.get(path)) for path in requested_paths])


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert new_scratch_path(spark, "x").startswith(get_shared_folder(spark) + "/x-")
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_tables_never_drops_target_table_by_name(spark, monkeypatch):
    namespace = Namespace(spark)
    statements = []
    original_sql = spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    for df in (spark.range(1), spark.range(2), spark.range(3).toDF("other")):
        namespace.replace_tables({"t": df})
        assert (
            namespace.table("t").columns == df.columns
            and namespace.table("t").count() == df.count()
        )
    assert f"DROP TABLE `{namespace.name}`.`t`" not in statements
    assert [
        table.name
        for table in spark.catalog.listTables(namespace.name)
        if not table.isTemporary
    ] == ["t"]
