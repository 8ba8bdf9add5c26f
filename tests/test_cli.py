"""Tests for running jobs from the command line."""

from pathlib import Path

import pytest

from tarnworks.cli import build_parser, find_jobs, main
from tarnworks.models.offline import ErraticMatcher
from tarnworks.operators.inference import CallPolicy
from tarnworks.sources.store import Store


def test_job_runs_with_cli_options(spark, source, tmp_path, output):
    save_path = str(tmp_path / "saved")
    period = "2022-12-05T00:00-05:00/2022-12-06T00:00-05:00"
    main(
        [
            "trip_waiting_times",
            "--source",
            source,
            "--output",
            output,
            "--period",
            period,
            "--save",
            save_path,
        ]
    )
    assert (
        0
        < spark.read.parquet(save_path).count()
        == Store(spark, output).read("trip_waiting_times").count()
        < 200
    )


def test_parses_model_and_policy_options():
    model = "tarnworks.models.offline:ErraticMatcher"
    argv = [
        "resolved_catalog",
        "--source",
        "x",
        "--model",
        model,
        "--policy",
        '{"tasks": 2}',
    ]
    options = build_parser().parse_args(argv)
    assert (options.model, options.policy) == (ErraticMatcher, CallPolicy(tasks=2))


def test_every_job_has_help(capsys):
    parser = build_parser()
    for argv in [[], *([name] for name in find_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*argv, "--help"])
    assert "refresh_cycle" in capsys.readouterr().out


def test_job_can_return_none(spark, output):
    Store(spark, output).replace("t", spark.range(1))
    main(["label_version", "--output", output, "--label", "checked"])
    assert Store(spark, output).resolve(label="checked").version == 1


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []


def test_fallback_to_offline_model_is_logged(spark, small_source, caplog):
    main(
        [
            "report_sentiment_counts",
            "--source",
            small_source,
            "--converter",
            "tarnworks.models.offline:PlainPdfText",
        ]
    )
    assert "No --model was given" in caplog.text and "No --converter" not in caplog.text
