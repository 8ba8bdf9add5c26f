"""Test BPE encoding and decoding against a reference implementation and the tokenizers library."""

import hashlib
import itertools
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from pyspark.sql.functions import col

from tarnworks.llm.backtracking import BacktrackingEncoder
from tarnworks.llm.bpe import Tokenizer
from tarnworks.llm.jobs import TOKENIZER, document_tokens, tokenized
from tarnworks.sources.inputs import scan
from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, collect_rows, evaluate_expression

# Synthetic texts covering tokenization edge cases.
TEXTS = [
    *(
        "",
        " \t\n\x0b\x1c\x85\xa0\u2003\u3000",
        "It's THEY'LL 'S ''s",
        "x=12,345.6%",
        "a\x00b",
        "</w> w</w>",
    ),
    *(
        "a<|endoftext|>b <|ENDOFTEXT|><|startoftext|>",
        "ΟΔΟΣ Σ İ ẞ ǅ",
        "e\u0301 \u0301 \u212b 한\u1112\u1161",
    ),
    *(
        "日本語のテキスト 🙂👩‍👩‍👧",
        "a" * 3001,
        "=" * 777 + "-" * 500,
        "ab" * 20_000,
        "  two  spaces \n\n end ",
    ),
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_reference_merges(word, merges):
    tokens = list(word)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(itertools.pairwise(tokens))
        if pair in ranks
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 40:
        pair = tuple(
            rng.choices(tokens, [1 / len(token) ** 3 for token in tokens], k=2)
        )
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = BacktrackingEncoder("abc", merges)
    for _ in range(200):
        word = "".join(rng.choices(tokens, k=rng.randint(1, 8)))
        assert [
            encoder.tokens[token_id] for token_id in encoder.encode(word)
        ] == apply_reference_merges(word, merges)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(1)
    characters = [
        chr(code_point)
        for code_point in (*range(0x250), *range(0x300, 0x340), *range(0x391, 0x3A1))
    ]
    texts = [
        *TEXTS,
        random_text(rng, 450_000),
        *("".join(rng.choices(characters, k=40)) for _ in range(300)),
    ]
    tokenizer = Tokenizer.read(spark, name)
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    encoded_df = documents(spark, [None, *texts]).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    actual = sorted(
        collect_rows(encoded_df.withColumn("decoded", tokenizer.decode("ids")))
    )
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(["", *texts], add_special_tokens=False)
    ]
    assert [ids for _, ids, _ in actual] == expected
    assert [text for _, _, text in actual] == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_decode_skips_invalid_token_ids(spark):
    decoded = Tokenizer.read(spark, tokenizer_path(TOKENIZER)).decode(col("value"))
    assert evaluate_expression(
        spark, decoded, [None, [], [320, None, -5, 10**6, 64]], "array<int>"
    ) == ["", "", "a</w> a"]
    assert evaluate_expression(spark, decoded, [], "array<int>") == []


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    definition = json.loads(Path(tokenizer_path(TOKENIZER)).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="Metaspace"):
        Tokenizer(json.dumps(definition | {"pre_tokenizer": {"type": "Metaspace"}}))
    with pytest.raises(ValueError, match="out of order"):
        BacktrackingEncoder("ab", [("ab", "a"), ("a", "b")])


def test_job_matches_tokenizers_library(spark, source):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(TOKENIZER))
    expected = []
    for doc_id, text in collect_rows(
        scan(spark, source, "documents", ["doc_id", "text"])
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(document_tokens(spark, source), expected)


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    tokenizer = Tokenizer.read(spark, TOKENIZER)
    first, second = collect_rows(
        tokenized(documents(spark, [(1, "said twice")] * 2), tokenizer)
    )
    assert first == second and first[1] == 2
    assert tokenized(documents(spark, []), tokenizer).collect() == []
