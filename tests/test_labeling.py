"""Tests for text classification with user-defined labels, using fake models and responses."""

import pytest

from tarnworks.models import NamedModel, RateLimited
from tarnworks.models.offline import KeywordLabeler
from tarnworks.operators.inference import CallPolicy, ModelOutageError
from tarnworks.operators.labeling import LabelTask, label_texts
from tarnworks.plans.texts.labels import label_table
from tarnworks.sources.store import Store
from tests.fakes import read_recorded_calls, with_call_recording, with_outage
from tests.support import assert_same_rows, table, write_tables

TEXT_SCHEMA = "id int, text string"


def parrot():
    def echo(prompt):
        if prompt.content == "busy":
            raise RateLimited("slow down")
        return prompt.content

    return NamedModel("parrot", lambda: echo)


def test_maps_responses_to_labels_or_errors_and_deduplicates_prompts(spark, tmp_path):
    task = LabelTask("Which place?", ["Straße", "New York"])
    model = with_call_recording(parrot(), tmp_path)
    rows = [
        (1, "STRASSE"),
        (1, "STRASSE"),
        (None, " new york\n"),
        (3, "York"),
        (4, ""),
        (5, None),
        (6, "busy"),
    ]
    labeled = label_texts(
        table(spark, rows, TEXT_SCHEMA),
        task,
        model,
        CallPolicy(first_wait=0, max_unanswered=0.3),
    )
    expected = [
        *[(1, "STRASSE", "Straße", None, None)] * 2,
        (None, " new york\n", "New York", None, None),
        (3, "York", None, "invalid_reply", None),
        (4, None, None, "no_text", None),
        (5, None, None, "no_text", None),
        (6, None, None, "call_failed", "RateLimited: slow down"),
    ]
    assert_same_rows(labeled.drop("prompt"), expected)
    prompts = [prompt for (prompt,) in read_recorded_calls(tmp_path)]
    assert sorted(content for _, content, _ in prompts) == [
        " new york\n",
        "STRASSE",
        "York",
        *["busy"] * 5,
    ]
    assert all(
        "Which place?" in instruction and '["Straße", "New York"]' in instruction
        for instruction, _, _ in prompts
    )
    with pytest.raises(ModelOutageError):
        label_texts(
            table(spark, rows, TEXT_SCHEMA), task, model, CallPolicy(first_wait=0)
        )


def test_rerun_preserves_labels_during_outage_and_only_sends_unlabeled_texts(
    spark, tmp_path, output
):
    def run_labeling(name, texts, model, labels=("Cat", "Dog")):
        source = write_tables(
            tmp_path / name, notes=table(spark, list(enumerate(texts)), TEXT_SCHEMA)
        )
        model = with_call_recording(model, tmp_path / f"{name} calls")
        labeled = label_table(
            spark,
            source,
            output,
            "notes",
            "pets",
            "Which pet?",
            labels,
            60_000,
            model=model,
        )
        outcomes = [row.label or row.error for row in labeled.orderBy("id").collect()]
        return outcomes, len(read_recorded_calls(tmp_path / f"{name} calls"))

    assert run_labeling("first", ["a cat", "dog, cat"], KeywordLabeler) == (
        ["Cat", "Cat"],
        2,
    )
    texts = ["a cat", "dog, cat", "DOG"]
    assert run_labeling("outage", texts, with_outage(KeywordLabeler)) == (
        ["Cat", "Cat", "call_failed"],
        1,
    )
    assert Store(spark, output).resolve().metrics == {
        "labeled": 2,
        "no_text": 0,
        "call_failed": 1,
        "invalid_reply": 0,
    }
    assert run_labeling("recovery", texts, KeywordLabeler) == (["Cat", "Cat", "Dog"], 1)
    assert run_labeling("other labels", texts, KeywordLabeler, ("Dog", "Cat")) == (
        ["Cat", "Dog", "Dog"],
        3,
    )
    assert run_labeling("other model", texts, parrot(), ("Dog", "Cat")) == (
        ["invalid_reply", "invalid_reply", "Dog"],
        3,
    )


def test_unnamed_models_do_not_share_cached_labels(spark):
    texts = table(spark, [(1, "text")], TEXT_SCHEMA)
    task = LabelTask("Which?", ["a", "b"])
    previous_labels = label_texts(texts, task, lambda: lambda prompt: "a")
    assert (
        label_texts(texts, task, lambda: lambda prompt: "b", earlier=previous_labels)
        .first()
        .label
        == "b"
    )


@pytest.mark.parametrize("labels", [[], ["yes", "YES"], ["yes", " "], "yes"])
def test_rejects_invalid_or_ambiguous_labels(labels):
    with pytest.raises(ValueError):
        LabelTask("Which?", labels)
