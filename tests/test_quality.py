"""Tests for data quality checks, quality gates, data contracts and the data product."""

import json
from importlib import resources

import pytest
from pyspark.sql.functions import col, lit

from tarnworks.operators.data_contracts import ContractError, Descriptor, Port, Rule
from tarnworks.operators.quality import (
    QualityError,
    check_declared_schema,
    enforce_checks,
    fresh,
    no_nulls,
    run_checks,
    unique,
)
from tarnworks.plans.amounts.definitions import AMOUNT_DELIVERY_RUNS
from tarnworks.plans.amounts.deliveries import amount_delivery_runs
from tarnworks.plans.amounts.product import (
    AMOUNT_SCHEMA,
    amount_contract_report,
    amount_stats_product,
)
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store
from tests.support import (
    assert_matches_sql,
    final_plan,
    collect_rows,
    table,
    utc,
    write_tables,
)


def test_checks_count_violations_in_one_scan(spark, tmp_path):
    source = write_tables(
        tmp_path, t=table(spark, [("a", 1), ("a", 2), (None, 3)], "name string, id int")
    )
    report = run_checks(
        scan(spark, source, "t"), [no_nulls("name"), unique("name"), unique("id")]
    )
    assert collect_rows(report) == [
        ("no_nulls", "name", 1, False),
        ("unique", "name", 1, False),
        ("unique", "id", 0, True),
    ]
    assert final_plan(report).count("FileScan") == 1


@pytest.mark.parametrize(
    "days, now, passed",
    [
        (["13/02/2025", "31/01/2025"], "2025-02-13T12:00", True),
        (["13/02/2025"], "2025-02-13T00:00", True),
        (["12/02/2025"], "2025-02-13T00:00", False),
        (["13/02/2025", "14/02/2025"], "2025-02-13T12:00", False),
        (["soon", None], "2025-02-13T12:00", False),
        ([], "2025-02-13T12:00", False),
    ],
)
def test_freshness(spark, days, now, passed):
    df = table(spark, [(day,) for day in days], "day string")
    assert run_checks(df, [fresh("day", now)]).first().passed is passed


def test_enforce_checks_raises_or_warns(spark, caplog):
    df = table(spark, [(None,)], "id int")
    with pytest.raises(QualityError, match="no_nulls on id"):
        enforce_checks(df, [no_nulls("id")])
    assert enforce_checks(df, [no_nulls("id")], "report")[0].violations == 1
    assert "no_nulls on id" in caplog.text
    with pytest.raises(ValueError):
        enforce_checks(df, [no_nulls("id")], "ignore")


@pytest.mark.parametrize(
    "declared, misfits",
    [("number", 3), ("integer", 4), ("date", 4), ("boolean", 4), ("string", 0)],
)
def test_schema_check_counts_type_mismatches_in_string_column(spark, declared, misfits):
    df = table(
        spark,
        [("2",), ("2.5",), ("NaN",), ("true",), ("01/02/2025",), (None,)],
        "Value string",
    )
    report = check_declared_schema(df, {"VALUE": declared, "other": declared})
    present, missing = collect_rows(report)
    assert present == ("VALUE", declared, True, misfits, misfits == 0)
    assert missing == ("other", declared, False, None, False)


def test_schema_check_returns_one_row_per_column_when_all_are_missing(spark):
    assert collect_rows(check_declared_schema(spark.range(5), {"other": "number"})) == [
        ("other", "number", False, None, False)
    ]


@pytest.mark.parametrize(
    "stated, column",
    [
        ({"rule": "rowCount", "mustBeLessThan": "1"}, None),
        ({"rule": "freshness", "mustBeLessThan": "1", "unit": "hour"}, None),
        ({"rule": "freshness", "mustBeLessThan": "one", "unit": "day"}, None),
        ({"rule": "null", "mustBeEqualTo": "0"}, None),
        ({"rule": "null", "mustBeEqualTo": "0", "unit": "percent"}, "day"),
        ({"rule": "duplicateCount", "mustBeEqualTo": "2"}, "day"),
    ],
)
def test_unsupported_rules_raise_contract_error(stated, column):
    with pytest.raises(ContractError):
        Rule.parse(stated, column)


def test_parses_minimal_port_and_rejects_incomplete_descriptor():
    minimal_port = {
        "definition": {
            "schema": {"databaseName": "t", "tables": [{"Tip": {"type": "number"}}]}
        }
    }
    assert Port.parse(minimal_port) == Port("t", {"Tip": "number"}, [])
    with pytest.raises(ContractError, match="incomplete"):
        Descriptor.parse("{}")


def test_failed_quality_check_preserves_last_published_output(spark, tmp_path, output):
    def run_delivery(name, day, **options):
        amounts = table(
            spark, [(day, 1.0, None, 3.0, utc("2025-02-13T12:00"))], AMOUNT_SCHEMA
        )
        return amount_stats_product(
            spark,
            write_tables(tmp_path / name, trip_amounts=amounts),
            output,
            **options
        )

    assert run_delivery("fresh", "13/02/2025").first().published
    assert not run_delivery("stale", "10/02/2025").first().published
    store = Store(spark, output)
    failed_run = store.log.latest()
    assert collect_rows(store.read("amount_stats")) == [("13/02/2025", 3.0, 1.0, None)]
    assert store.inspect(failed_run, "amount_stats").first().tripdate == "10/02/2025"
    assert (
        "freshness" in failed_run.message
        and failed_run.metrics["new_rows"] == 1
        and failed_run.metrics["seconds"] > 0
    )

    lenient_descriptor = json.loads(
        resources.files("tarnworks.plans.amounts")
        .joinpath("descriptor.json")
        .read_text()
    )
    port_schema = lenient_descriptor["interfaceComponents"]["outputPorts"][0][
        "promises"
    ]["api"]["definition"]["schema"]
    port_schema["tables"][0]["quality"][0]["mustBeLessThan"] = "7"
    (tmp_path / "lenient.json").write_text(json.dumps(lenient_descriptor, indent=1))
    assert (
        run_delivery(
            "tolerated", "10/02/2025", descriptor=str(tmp_path / "lenient.json")
        )
        .first()
        .published
    )


def test_delivery_runs_resume_idempotently(spark, small_source, tmp_path, output):
    early_deliveries = scan(
        spark,
        small_source,
        "trip_amounts",
        where=col("delivered_at") < lit(utc("2025-02-01")),
    )
    assert (
        amount_delivery_runs(
            spark, write_tables(tmp_path, trip_amounts=early_deliveries), output
        ).count()
        == 5
    )
    for _ in range(2):
        assert_matches_sql(
            amount_delivery_runs(spark, small_source, output),
            AMOUNT_DELIVERY_RUNS,
            small_source,
        )


def test_contract_report_flags_duplicates_and_nulls_in_input_only(spark, tmp_path):
    amounts = [
        (day, 1.0, 1.0, 1.0, utc("2025-02-01T12:00"))
        for day in ("01/02/2025",) * 3 + ("31/01/2025", None)
    ]
    report = amount_contract_report(
        spark, write_tables(tmp_path, trip_amounts=table(spark, amounts, AMOUNT_SCHEMA))
    )
    assert report.count() == 6
    failed_checks = collect_rows(report.filter("NOT passed").drop("passed"))
    assert sorted(failed_checks) == [
        ("input", "duplicateCount", 2),
        ("input", "null", 1),
    ]
