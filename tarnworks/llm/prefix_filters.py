"""The per-task stage of a Jaccard similarity join: prefix filtering under multiple orderings, then verification.

Two sets with enough overlap share a shingle in their prefixes under any global ordering of the shingles. A pair is
therefore verified only if it passes the prefix filter under each of several orderings (Rong et al., 2013). Every
ordering starts with the shingles that are unique to one set. These can never match, so only their count is stored.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from tarnworks.llm.texts import combine_hashes

PARITY_BITS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: sets of ``shingle_words``-word shingles match at a Jaccard similarity of ``percent`` % or more.

    Candidates must pass ``orders`` prefix filters, and a task holds blocks of about ``block_shingles`` shingles.
    These two settings affect only performance, not results.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if (
            min(self.shingle_words, self.orders, self.block_shingles) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("Sizes must be positive, and percent between 1 and 100")

    def links(self, overlap, size, other_size):
        """Return whether two sets sharing ``overlap`` shingles meet the threshold. Accepts scalars or arrays."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


class ShingleSet(NamedTuple):
    """A set of ``size`` shingles. ``shingles`` lists those that also occur in other sets, rarest first.

    Sets with the same ``root`` are already known to be connected. Sets with the same ``side`` are compared in another
    task, unless ``side`` is ``None``.
    """

    number: int
    size: int
    root: int
    side: int | None
    shingles: np.ndarray


def find_similar_pairs(
    sets: list[ShingleSet], config: SimilarityConfig, every_link: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield the ids (``number``) and intersection size of each matching pair of sets.

    Unless ``every_link`` is set, pairs that are already connected are skipped, so n near-duplicates take n
    verifications.
    """
    sets = sorted(sets, key=attrgetter("size"))
    filters = PrefixFilters([shingle_set.size for shingle_set in sets], config)
    components = _ConnectedComponents(sets)
    sizes, lengths = np.array(
        [(shingle_set.size, len(shingle_set.shingles)) for shingle_set in sets]
    ).T
    bitmaps = np.array([_parity_bitmap(shingle_set.shingles) for shingle_set in sets])
    side_masks: dict[int, int] = defaultdict(int)

    for idx, probe in enumerate(sets):
        candidates = filters.admit(idx, probe.shingles) & ~components.to(idx)
        if probe.side is not None:
            candidates &= ~side_masks[probe.side]
            side_masks[probe.side] |= 1 << idx
        if not candidates:
            continue
        candidate_indices = _places(candidates)
        hamming_distances = np.bitwise_count(
            bitmaps[candidate_indices] ^ bitmaps[idx]
        ).sum(axis=1, dtype=np.int64)
        max_overlaps = (
            lengths[candidate_indices] + lengths[idx] - hamming_distances
        ) // 2
        for other_idx in candidate_indices[
            config.links(max_overlaps, sizes[candidate_indices], probe.size)
        ].tolist():
            if candidates >> other_idx & 1:
                overlap = len(
                    np.intersect1d(
                        probe.shingles, sets[other_idx].shingles, assume_unique=True
                    )
                )
                if config.links(overlap, probe.size, sets[other_idx].size):
                    yield probe.number, sets[other_idx].number, overlap
                    if not every_link:
                        candidates &= ~components.join(idx, other_idx)
                        if not candidates:
                            break


class PrefixFilters:
    """One inverted index of prefix shingles per ordering. Sets must be added in ascending order of ``sizes``.

    Posting lists are integer bitsets with one bit per set, so the filters are intersected with a bitwise AND.
    """

    def __init__(self, sizes: list[int], config: SimilarityConfig):
        self.sizes, self.percent = sizes, config.percent
        self.indexes: list[dict[int, int]] = [{} for _ in range(config.orders)]

    def admit(self, idx: int, shingles: np.ndarray) -> int:
        """Index the next set and return a bitset of earlier sets sharing a prefix shingle with it in every ordering."""
        size, percent = self.sizes[idx], self.percent
        min_overlap = -(-percent * size // 100)
        # Positional filter: a later first common shingle leaves less possible overlap, which caps the candidate's size.
        max_sizes = [
            remaining * (100 + percent) // percent - size
            for remaining in range(len(shingles), min_overlap - 1, -1)
        ]
        size_masks = [
            (1 << bisect_right(self.sizes, max_size, hi=idx)) - 1
            for max_size in max_sizes
        ]

        candidates = -1 << bisect_left(self.sizes, min_overlap)
        ordered = shingles
        for inverted_index in self.indexes:
            prefix_matches = 0
            for shingle, max_size, size_mask in zip(
                ordered[: len(max_sizes)].tolist(), max_sizes, size_masks
            ):
                postings = inverted_index.get(shingle, 0)
                prefix_matches |= postings & size_mask
                if max_size >= size:
                    inverted_index[shingle] = postings | 1 << idx
            candidates &= prefix_matches
            ordered = np.sort(combine_hashes(ordered, np.uint64(1)))
        return candidates


class _ConnectedComponents:
    """Union-find over the indices of a task's sets, with each component's members stored as a bitset."""

    def __init__(self, sets: list[ShingleSet]):
        first_idx_by_root: dict[int, int] = {}
        self.parents = [
            first_idx_by_root.setdefault(shingle_set.root, idx)
            for idx, shingle_set in enumerate(sets)
        ]
        self.members = [0] * len(sets)
        for idx, parent in enumerate(self.parents):
            self.members[parent] |= 1 << idx

    def to(self, idx: int) -> int:
        return self.members[self._top(idx)]

    def join(self, idx: int, other_idx: int) -> int:
        root, child = sorted((self._top(idx), self._top(other_idx)))
        self.parents[child] = root
        self.members[root] |= self.members[child]
        return self.members[root]

    def _top(self, idx: int) -> int:
        while self.parents[idx] != idx:
            self.parents[idx] = self.parents[self.parents[idx]]
            idx = self.parents[idx]
        return idx


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap in which each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference (Sandes et al., 2020).
    """
    flips = np.bincount((shingles % PARITY_BITS).astype(np.intp), minlength=PARITY_BITS)
    return np.packbits(flips & 1).view(np.uint64)


def _places(bitset: int) -> np.ndarray:
    packed = np.frombuffer(
        bitset.to_bytes(bitset.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
