"""Deterministic stub models that let every job run offline and at no cost.

The jobs use them by default. They fully exercise the jobs but do not indicate the quality of a real model.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np

from tarnworks.models import FRAGMENT_NOTICE, Prompt, Rejected

WORD_PATTERN = re.compile(rb"[a-z0-9]+")


def _words(text: str) -> list[bytes]:
    """Tokenize text into lowercase ASCII alphanumeric words. Lowercasing bytes leaves non-ASCII text unchanged."""
    return WORD_PATTERN.findall(text.encode().lower())


def _jaccard_percent(first: str, second: str) -> int:
    """Return the Jaccard similarity of the two texts' word sets as a percentage, rounded down."""
    a, b = set(_words(first)), set(_words(second))
    return 100 * len(a & b) // max(len(a | b), 1)


class WordOverlapMatcher:
    """Matches two products if the Jaccard similarity of their words is at least 60%."""

    def __call__(self, prompt: Prompt) -> str:
        pair = json.loads(prompt.content)
        return "Yes." if _jaccard_percent(pair["a"], pair["b"]) >= 60 else "No."


class ErraticMatcher:
    """Simulates a real model's inconsistency: reply wording varies with similarity, and null texts are rejected."""

    REPLIES = ((70, "Yes, they are."), (50, "YES."), (40, "yes!"), (0, "no"))

    def __call__(self, prompt: Prompt) -> str:
        pair = json.loads(prompt.content)
        if None in pair.values():
            raise Rejected("A product has no text")
        similarity = _jaccard_percent(pair["a"], pair["b"])
        return next(
            reply for threshold, reply in self.REPLIES if similarity >= threshold
        )


class PlainPdfText:
    """Extracts text lines from an uncompressed PDF. Compressed PDFs require a real converter."""

    SHOWN_LINE = re.compile(r"^\((.*)\) Tj T\*$", re.MULTILINE)
    ESCAPED = re.compile(r"\\([()\\])")

    def __call__(self, content: bytes) -> str:
        if not (content.startswith(b"%PDF-") and content.endswith(b"%%EOF\n")):
            raise ValueError(
                "The file is not a complete PDF" if content else "The file is empty"
            )
        return self.ESCAPED.sub(
            r"\1", "\n".join(self.SHOWN_LINE.findall(content.decode("latin-1")))
        )


class FigureLineReader:
    """Parses lines of the form ``statement | time_label | year | usd`` and returns them as JSON."""

    FIGURE = re.compile(
        r"^(Net income|Net product sales|Net service sales) \| ([^|\n]*) \| ([0-9]{4}) \| "
        r"\$?(\()?(,*[0-9][0-9,]*)(?(4)\))$",
        re.MULTILINE,
    )

    def __call__(self, prompt: Prompt) -> str:
        statements = [
            {
                "statement": statement,
                "time_label": label,
                "usd": int(digits.replace(",", "")) * (-1 if parenthesis else 1),
                "year": int(year),
            }
            for statement, label, year, parenthesis, digits in self.FIGURE.findall(
                prompt.content
            )
        ]
        return json.dumps({"statements": statements})


class LineExtractor:
    """Extracts records from complete lines. Supports the schemas titled ``figure`` and ``plan``."""

    AMOUNT = re.compile(r"n/a|\$?(\()?(,*[0-9][0-9,]*)(?(1)\))")
    PLAN = re.compile(r" (beat|missed) its plan")

    def __call__(self, prompt: Prompt) -> str:
        title = json.loads(prompt.schema)["properties"]["records"]["items"][
            "properties"
        ]["record"].get("title")
        parse = {"figure": self._figure, "plan": self._plan}.get(title)
        if parse is None:
            raise Rejected(f"This stand-in knows no records called {title}")
        lines = (
            []
            if prompt.instructions.endswith(FRAGMENT_NOTICE)
            else prompt.content.split("\n")
        )
        return json.dumps(
            {
                "records": [
                    {"quote": line, "record": record}
                    for line in lines
                    if (record := parse(line))
                ]
            }
        )

    def _figure(self, line: str) -> dict | None:
        fields = line.split(" | ")
        if (
            len(fields) != 4
            or not re.fullmatch("[0-9]{4}", fields[2])
            or not self.AMOUNT.fullmatch(fields[3])
        ):
            return None
        parenthesis, digits = self.AMOUNT.fullmatch(fields[3]).groups()
        usd = digits and int(digits.replace(",", "")) * (-1 if parenthesis else 1)
        return {
            "statement": fields[0],
            "time_label": fields[1],
            "year": int(fields[2]),
            "usd": usd,
        }

    def _plan(self, line: str) -> dict | None:
        match = self.PLAN.search(line)
        return match and {"unit": line[: match.start()], "beat": match[1] == "beat"}


class KeywordLabeler:
    """Returns, in uppercase, the label that occurs most often as a word in the text, or "unsure" if none occurs.

    Ties go to the label listed first.
    """

    def __call__(self, prompt: Prompt) -> str:
        labels = json.loads(prompt.instructions.rpartition("\n")[2])
        word_counts = Counter(_words(prompt.content))
        label_counts = {label: word_counts[label.encode().lower()] for label in labels}
        return (
            max(label_counts, key=label_counts.get).upper()
            if any(label_counts.values())
            else "unsure"
        )


class KeywordSentiment:
    """Classifies text as positive if "growth" occurs more often than "decline", negative if less, else neutral."""

    def __call__(self, prompt: Prompt) -> str:
        score = prompt.content.count("growth") - prompt.content.count("decline")
        return "positive" if score > 0 else "negative" if score < 0 else "neutral"


@dataclass(frozen=True)
class HashedWordEmbedder:
    """Embeds text by feature hashing: counts words in CRC-32 hash buckets and L2-normalizes the counts."""

    dimensions: int = 64

    def __call__(self, texts: list[str], role: str) -> np.ndarray:
        counts = np.zeros((len(texts), self.dimensions))
        for row, text in zip(counts, texts):
            buckets = (
                np.fromiter(map(zlib.crc32, _words(text)), np.int64) % self.dimensions
            )
            row += np.bincount(buckets, minlength=self.dimensions)
        return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


class QuotingAssistant:
    """Answers a question by quoting the first line of its context."""

    def __call__(self, prompt: Prompt) -> str:
        top_match = json.loads(prompt.content)["context"].partition("\n")[0]
        return (
            f"A similar thread says: {top_match}\n"
            if top_match
            else "No earlier thread covers this.\n"
        )
