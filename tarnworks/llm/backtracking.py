"""Backtracking byte-pair encoding (BPE) that runs in time linear in the word length.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of that pair's
text, so the encoder never has to replay merges. It takes the longest token starting at the current position, found
with an Aho-Corasick automaton, and checks it against the previous token. If the two are incompatible, it tries shorter
tokens and then backtracks. Dead-end positions are recorded and never revisited, which keeps the running time linear.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import ahocorasick

MAX_CACHED_PAIRS = 1 << 19


class BacktrackingEncoder:
    """BPE encoder for strings over ``alphabet``, defined by ``merges``, a sequence of string pairs in priority order.

    Token ids are assigned in creation order, and ``tokens`` maps each id to its string. A merge that is always
    pre-empted by earlier merges produces no token.
    """

    def __init__(self, alphabet: Sequence[str], merges: Iterable[tuple[str, str]]):
        self.tokens = list(alphabet)
        self._halves: list[tuple[int, int] | None] = [None] * len(alphabet)
        self._merged: dict[tuple[int, int], int] = {}
        token_to_id = {token: token_id for token_id, token in enumerate(alphabet)}
        undefined_tokens = set()
        for left, right in merges:
            pair = token_to_id.get(left), token_to_id.get(right)
            if None in pair:
                undefined_tokens.update(
                    part for part in (left, right) if part not in token_to_id
                )
            elif self._stay_apart(*pair):
                if left + right in undefined_tokens:
                    raise ValueError(
                        "The merges are out of order: one uses a token that a later one makes"
                    )
                self._merged[pair] = token_to_id[left + right] = len(self.tokens)
                self.tokens.append(left + right)
                self._halves.append(pair)

        self._lengths = [len(token) for token in self.tokens]
        self._shorter = [
            next(
                (
                    token_to_id[token[:end]]
                    for end in range(len(token) - 1, 0, -1)
                    if token[:end] in token_to_id
                ),
                None,
            )
            for token in self.tokens
        ]
        self._compatibility: dict[int, bool] = {}
        # Index reversed tokens, so scanning a reversed word reports matches by their start position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_id, token in enumerate(self.tokens):
            self._automaton.add_word(token[::-1], token_id)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word as a list of token ids."""
        longest_matches = self._longest_matches(word)
        lengths = self._lengths
        longest_prefix = self._shorter
        is_compatible = self._compatible
        token_ids = []
        dead_ends = set()
        remaining = len(word)
        token_id = longest_matches[remaining - 1]
        while True:
            next_remaining = remaining - lengths[token_id]
            if next_remaining not in dead_ends and (
                not token_ids or is_compatible(token_ids[-1], token_id)
            ):
                token_ids.append(token_id)
                if not next_remaining:
                    return token_ids
                remaining = next_remaining
                token_id = longest_matches[next_remaining - 1]
                continue
            while longest_prefix[token_id] is None:
                dead_ends.add(remaining)
                token_id = token_ids.pop()
                remaining += lengths[token_id]
            token_id = longest_prefix[token_id]

    def _longest_matches(self, word: str) -> list[int]:
        """Return the id of the longest token starting at each position, from the last position to the first.

        Every position has a match, and the automaton reports the longest first. Shorter matches are discarded to
        limit memory use on very long words.
        """
        matches, previous_position = [], -1
        for position, token_id in self._automaton.iter(word[::-1]):
            if position != previous_position:
                matches.append(token_id)
                previous_position = position
        return matches

    def _compatible(self, left: int, right: int) -> bool:
        """Check whether two tokens can be adjacent. Cached lazily, as a full table would have billions of entries."""
        cache_key = left * len(self.tokens) + right
        is_compatible = self._compatibility.get(cache_key)
        if is_compatible is None:
            if len(self._compatibility) >= MAX_CACHED_PAIRS:
                self._compatibility.clear()
            is_compatible = self._compatibility[cache_key] = self._stay_apart(
                left, right
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens when their combined text is encoded.

        Merges are undone in reverse order by repeatedly splitting the more recently created of the two boundary
        tokens. A cross-boundary merge takes priority if it ranks before the merge just undone; ties go to the
        leftmost merge.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if self._halves[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False
