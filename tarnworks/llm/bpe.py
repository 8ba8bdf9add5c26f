"""Column expressions that encode text to BPE token ids and decode them, without a shuffle.

Tokenizers are loaded from files in the ``tokenizer.json`` format. Words are encoded by backtracking, and ids are
decoded through an offset table into a contiguous buffer of token bytes. Results match the ``tokenizers`` library with
``add_special_tokens=False`` and ``skip_special_tokens=False``, wherever its Unicode tables agree with Python's.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from tarnworks.llm.backtracking import BacktrackingEncoder
from tarnworks.llm.columns import let
from tarnworks.llm.texts import map_slices, map_texts
from tarnworks.sources import filesystem

ID_BYTES = 4
WORD_CACHE_SIZE = 1 << 18
MAX_CACHED_WORD_LENGTH = 64

# Default pre-tokenization pattern for byte-level tokenizers, used unless the tokenizer file defines its own.
BYTE_LEVEL_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In byte-level vocabularies, printable bytes map to themselves and all other bytes map to characters from U+0100 up.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
CHAR_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), start=0x100)
)


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Other tokenizer types are rejected."""

    def __init__(self, definition: str):
        self._definition = definition
        # Build the codec on the driver so an invalid file fails before any task starts.
        _Codec(definition)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Load a tokenizer from any file system. A bare file name is resolved against the local ``$TOKENIZER_DIR``."""
        if "/" not in path:
            path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{path}"
        return cls(filesystem.read_text(spark, path))

    def encode(self, text: Column | str) -> Column:
        """Deterministically encode the full text to token ids, recognizing special tokens. Null gives no tokens."""
        return map_texts(text, partial(_encode, self._definition), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text. Null and unknown ids are skipped, and a null array gives an empty string."""
        return _to_text(map_slices(ids, partial(_decode, self._definition), "binary"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``packed_ids`` (little-endian int32) and ``decoded``."""
        result_struct = map_texts(
            text,
            partial(_round_trip, self._definition),
            "packed_ids binary, decoded binary",
        )
        return let(
            result_struct,
            lambda result: result.withField("decoded", _to_text(result["decoded"])),
        )


class _OffsetTable:
    """Token bytes stored in one contiguous buffer, where token ``i`` spans offsets ``i`` to ``i + 1``."""

    def __init__(self, id_to_bytes: Mapping[int, bytes], separator: bytes):
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(token_bytes))]
        self._table = pa.Array.from_buffers(pa.binary(), len(token_bytes), buffers)
        self._exists = np.append(np.diff(offsets) > 0, False)
        self._separator = separator

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy().clip(-1, len(self._table))
        valid_mask = self._exists[flat_ids]
        row_offsets = np.cumsum(
            [0, *pc.list_value_length(ids).fill_null(0).to_pylist()]
        )
        row_offsets -= np.searchsorted(np.flatnonzero(~valid_mask), row_offsets)
        token_bytes = pa.ListArray.from_arrays(
            row_offsets.astype(np.int32), self._table.take(flat_ids[valid_mask])
        )
        return pc.binary_join(token_bytes, self._separator)


class _Codec:
    """Encoding and decoding tables built from a tokenizer definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = _validate_model(spec["model"])
        self._suffix = model.get("end_of_word_suffix") or ""
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_steps(spec["normalizer"], "normalizers")
        ]
        self._find_words = _build_pre_tokenizer(
            _get_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        self._special_ids = _special_ids(spec["added_tokens"], bool(self._normalizers))
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._split_at_specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split
        self._encoder, self._packed_ids = _encoder(model, self._suffix)
        self._remembered = lru_cache(WORD_CACHE_SIZE)(self._encode_word)

        # If no decoder is configured, the format joins the raw vocabulary strings with spaces.
        decoder_type = (spec["decoder"] or {}).get("type")
        _require_supported(
            decoder_type in (None, "ByteLevel"), f"the decoder {decoder_type}"
        )
        to_bytes = _token_bytes if decoder_type else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in model["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self.offset_table = _OffsetTable(id_to_bytes, b"" if decoder_type else b" ")

    def packed_ids(self, text: str) -> bytes:
        encode_cached = self._remembered
        encode_uncached = self._encode_word
        packed = []
        for index, segment in enumerate(self._split_at_specials(text)):
            if index % 2:
                packed.append(self._special_ids[segment].to_bytes(ID_BYTES, "little"))
                continue
            for normalize in self._normalizers:
                segment = normalize(segment)
            words = self._find_words(segment)
            packed += [
                (
                    encode_cached(word)
                    if len(word) <= MAX_CACHED_WORD_LENGTH
                    else encode_uncached(word)
                )
                for word in words
            ]
        return b"".join(packed)

    def _encode_word(self, word: str) -> bytes:
        tokens = self._encoder.encode(
            _bytes_to_symbols(word.encode(), bool(self._suffix))
        )
        return b"".join([self._packed_ids[token] for token in tokens])


def _encoder(model: Mapping, suffix: str) -> tuple[BacktrackingEncoder, list[bytes]]:
    """Build the encoder for a BPE model and return it with the packed vocabulary id of each of its tokens."""

    def to_symbols(token: str) -> str:
        base_token = token.removesuffix(suffix) or token
        return _bytes_to_symbols(
            _token_bytes(base_token), marks_end=base_token != token
        )

    vocab = {to_symbols(token): token_id for token, token_id in model["vocab"].items()}
    alphabet = [chr(symbol) for symbol in range(512 if suffix else 256)]
    _require_supported(
        all(symbol in vocab for symbol in alphabet),
        "a vocabulary that lacks some bytes",
    )
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    encoder = BacktrackingEncoder(
        alphabet, ((to_symbols(left), to_symbols(right)) for left, right in merge_pairs)
    )
    return encoder, [
        vocab[token].to_bytes(ID_BYTES, "little") for token in encoder.tokens
    ]


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> _Codec:
    """Return the codec, cached per worker so its tables and word cache are reused across tasks."""
    return _Codec(definition)


def _encode(definition: str, texts: pa.Array) -> pa.ListArray:
    return _unpack_ids(list(map(_get_codec(definition).packed_ids, texts.to_pylist())))


def _decode(definition: str, ids: pa.ListArray) -> pa.BinaryArray:
    return _get_codec(definition).offset_table.decode(ids)


def _round_trip(definition: str, texts: pa.Array) -> pa.StructArray:
    packed = list(map(_get_codec(definition).packed_ids, texts.to_pylist()))
    columns = [pa.array(packed, pa.binary()), _decode(definition, _unpack_ids(packed))]
    return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // ID_BYTES
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), "<i4")
    )


def _to_text(raw_bytes: Column) -> Column:
    return make_valid_utf8(raw_bytes.cast("string"))


def _token_bytes(token: str) -> bytes:
    return token.translate(CHAR_TO_BYTE).encode("latin-1")


def _bytes_to_symbols(raw_bytes: bytes, marks_end: bool) -> str:
    """Map each byte to one character. If ``marks_end`` is set, the last byte maps to a distinct end-of-word symbol."""
    return (
        raw_bytes[:-1].decode("latin-1") + chr(256 + raw_bytes[-1])
        if marks_end
        else raw_bytes.decode("latin-1")
    )


def _get_steps(section: Mapping | None, steps_key: str) -> list[Mapping]:
    if section is None:
        return []
    return section[steps_key] if section["type"] == "Sequence" else [section]


def _validate_model(model: Mapping) -> Mapping:
    _require_supported(
        model.get("type", "BPE") == "BPE", f"the model {model.get('type')}"
    )
    for option in (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    ):
        _require_supported(not model.get(option), f"the option {option}")
    return model


def _special_ids(added_tokens: list[Mapping], has_normalizer: bool) -> dict[str, int]:
    for token in added_tokens:
        is_supported = not (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
            and has_normalizer
        )
        _require_supported(
            is_supported, f"the matching options of the token {token['content']}"
        )
    return {token["content"]: token["id"] for token in added_tokens}


def _build_normalizer(step: Mapping) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The format lowercases each character independently, so sigma never takes its word-final form.
        return lambda text: text.replace(
            "\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}"
        ).lower()
    _require_supported(step["type"] == "Replace", f"the normalizer {step['type']}")
    return partial(
        _compile_pattern(step["pattern"]).sub, step["content"].replace("\\", r"\\")
    )


def _build_pre_tokenizer(steps: list[Mapping]) -> Callable[[str], list[str]]:
    step_types = [step["type"] for step in steps]
    _require_supported(
        step_types in (["ByteLevel"], ["Split", "ByteLevel"]),
        f"the pre-tokenizers {step_types}",
    )
    *splits, byte_level = steps
    _require_supported(not byte_level["add_prefix_space"], "a prefix space")
    _require_supported(
        byte_level.get("use_regex", True) != bool(splits),
        "splitting a text twice or not at all",
    )
    if not splits:
        return regex.compile(BYTE_LEVEL_WORD_PATTERN).findall
    word_pattern = _compile_pattern(splits[0]["pattern"])
    _require_supported(
        splits[0]["behavior"] == "Removed"
        and splits[0]["invert"]
        and not word_pattern.groups,
        "this way of splitting",
    )
    return word_pattern.findall


def _compile_pattern(pattern: Mapping) -> regex.Pattern:
    return regex.compile(
        pattern["Regex"] if "Regex" in pattern else regex.escape(pattern["String"])
    )


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(
            f"The tokenizer file asks for {feature}, which isn't supported"
        )
