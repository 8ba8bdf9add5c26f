"""Tests for the corpus pipeline and the CLI. All texts and the credential are synthetic."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from tarnworks import cli, llm
from tarnworks.sources.store import Store
from tarnworks.workspace import scratch_table
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table, write_tables

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    original = random_text(rng, 3000)
    benchmark_text = random_text(rng, 30)
    secret = "9c41e7b20a6f48d3b5e81c7a2d09f6b43e5a8c17"
    texts = {
        **{
            1: original,
            2: f"{original} more",
            3: None,
            4: "12345",
            5: "совсем другой язык",
        },
        **{
            6: f"{random_text(rng, 50)} {benchmark_text}",
            7: f'{random_text(rng, 50)} token = "{secret}"',
            8: random_text(rng, 400_000),
        },
        None: random_text(rng, 40),
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id in (5, None) else "xx",
            doc_id and "web",
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(table(spark, [*rows, rows[0]], DOCUMENT_SCHEMA))
    source = write_tables(
        tmp_path, benchmark=table(spark, [(1, benchmark_text)], BENCHMARK_SCHEMA)
    )

    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [1, 1, 2, 6, 7, 8, None],
        [1, 6, 7, 8, None],
        [1, 7, 8, None],
        [1, 7, 8, None],
    ]
    for (_, stage), expected_ids in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        input_df = docs_df
        docs_df = scratch_table(stage(spark, docs_df, source))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
        )

    redacted_rows = [
        (doc_id, texts[doc_id].replace(secret, "[REDACTED]"))
        for doc_id in expected_ids_by_stage[-1]
    ]
    assert_same_rows(
        docs_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in redacted_rows],
    )
    token_rows = collect_rows(
        tokenize(spark, docs_df, source).select("n_tokens", "packed_ids")
    )
    assert len(token_rows) == 4 and all(
        0 < n_tokens == len(packed_ids) / 4 for n_tokens, packed_ids in token_rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_all_null_row(spark, small_source, stage):
    result_df = stage(spark, table(spark, [{}], DOCUMENT_SCHEMA), small_source)
    assert len(result_df.collect()) == (
        stage is not corpus_pipeline.keep_known_languages
    )


def test_handles_empty_corpus(spark, tmp_path):
    source = write_tables(
        tmp_path,
        documents=table(spark, [], DOCUMENT_SCHEMA),
        benchmark=table(spark, [], BENCHMARK_SCHEMA),
    )
    tokens_df = corpus_pipeline.run(spark, source)
    assert (
        tokens_df.columns
        == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "packed_ids"]
        and tokens_df.isEmpty()
    )


def test_failed_run_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, output, monkeypatch
):
    stage_calls = []
    pending_errors = [ConnectionError("made up")]

    def drop_first(spark, docs, source):
        stage_calls.append("drop_first")
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, source):
        stage_calls.append("fail_once")
        if pending_errors:
            raise pending_errors.pop()
        return docs.select("text")

    def run_pipeline(input_dir, *texts):
        docs_df = table(
            spark,
            [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
            DOCUMENT_SCHEMA,
        )
        source = write_tables(
            tmp_path / input_dir,
            documents=docs_df,
            benchmark=table(spark, [], BENCHMARK_SCHEMA),
        )
        return collect_rows(
            corpus_pipeline.run_with_checkpoints(spark, source, Store(spark, output))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("second", fail_once)]
    )
    with pytest.raises(ConnectionError):
        run_pipeline("raw", "a", "b")
    assert run_pipeline("same", "a", "b") == [("b",)] and stage_calls == [
        "drop_first",
        "fail_once",
        "fail_once",
    ]
    assert run_pipeline("edited", "a", "c") == [("c",)] and stage_calls[3:] == [
        "drop_first",
        "fail_once",
    ]
    assert Store(spark, output).resolve().metrics == {"documents_kept": 1}


def test_jobs_run_from_cli_and_are_documented(spark, small_source, output):
    cli.main(
        ["embedding_neighbors", "--source", small_source, "--k", "2", "--save", output],
        [llm],
    )
    assert spark.read.parquet(output).count() == 20
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    assert [name for name in cli.find_jobs([llm]) if f"`{name}`" not in readme] == []
