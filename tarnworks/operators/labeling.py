"""Classify texts into user-defined labels with a language model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    try_element_at,
    upper,
    when,
)

from tarnworks.functions.text import strip
from tarnworks.models import ChatModel
from tarnworks.operators.inference import CallPolicy, run_prompts_cached, prompt_digest
from tarnworks.operators.joins import keyed_join

NO_TEXT, CALL_FAILED, INVALID_REPLY = ERRORS = (
    "no_text",
    "call_failed",
    "invalid_reply",
)


@dataclass(frozen=True)
class LabelTask:
    """A classification ``instruction`` and the ``labels`` the model must choose from."""

    instruction: str
    labels: Sequence[str]

    def __post_init__(self):
        normalized_labels = {label.strip().upper() for label in self.labels} - {""}
        if (
            isinstance(self.labels, str)
            or not normalized_labels
            or len(normalized_labels) < len(self.labels)
        ):
            raise ValueError(
                "Labels must be a list of names that differ in more than case"
            )

    @property
    def instructions(self) -> str:
        """The full instructions sent to the model. The last line lists the labels as JSON."""
        labels_json = json.dumps(list(self.labels), ensure_ascii=False)
        return f"{self.instruction}\nReply with exactly one of these labels and nothing else:\n{labels_json}"

    def label_in(self, reply: Column) -> Column:
        """Return the label, as originally spelled, that matches ``reply`` ignoring case and surrounding whitespace."""
        map_args = (
            arg
            for label in self.labels
            for arg in (upper(lit(label.strip())), lit(label))
        )
        return try_element_at(create_map(*map_args), upper(strip(reply)))


def label_texts(
    texts: DataFrame,
    task: LabelTask,
    model: ChatModel,
    policy: CallPolicy = CallPolicy(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Classify the full ``text`` of each ``id``, returning the model's ``reply`` and a ``label`` or one of ``ERRORS``.

    Null and empty texts are not sent. Duplicate texts are sent once, and skipped if an ``earlier`` result has a label
    from the same named model and task, matched on the digest in ``prompt``. ``detail`` holds a failed call's error.
    Raises ``ModelOutageError`` if more calls go unanswered than ``policy`` allows.
    """
    prompt = lit(task.instructions), col("text")
    texts = texts.select(
        "id",
        "text",
        when(col("text") != "", prompt_digest(*prompt, model)).alias("prompt"),
    )
    cached = None if earlier is None else earlier.filter(isnotnull("label"))
    replies, _ = run_prompts_cached(
        texts.dropna(subset="prompt").drop("id"), *prompt, model, policy, earlier=cached
    )
    replies = replies.withColumnRenamed("error", "detail")

    labeled = keyed_join(
        texts,
        replies.withColumn("label", task.label_in(col("reply"))),
        ["prompt"],
        "left",
    )
    error = when(isnull("prompt"), NO_TEXT).when(isnull("reply"), CALL_FAILED)
    error = error.when(isnull("label"), INVALID_REPLY)
    return labeled.select(
        "id", "reply", "label", error.alias("error"), "detail", "prompt"
    )
