"""The arithmetic of the pigeonhole filter in :mod:`termbook.llm.jaccard`, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termbook.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from termbook.llm.words import hash_words, hash_shingles, encode_shingles


class Segments(NamedTuple):
    """The shingle sets of selected ``texts`` in a batch, split into segments by size ``band``.

    Text ``i`` has ``counts[i]`` segments. Each signature in ``sums`` is the sum of the segment's
    position hash and shingle hashes, so deleting a shingle is a subtraction. ``homes`` maps each
    shingle to its segment.
    """

    texts: np.ndarray
    band: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    shingles: np.ndarray
    homes: np.ndarray

    @property
    def filled(self) -> np.ndarray:
        """Boolean mask of the non-empty segments."""
        return np.bincount(self.homes, minlength=len(self.sums)) > 0

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each segment belongs to."""
        return self.texts.repeat(self.counts)

    @property
    def deletions(self) -> np.ndarray:
        """For each shingle, the signature of its segment with that shingle deleted."""
        return self.sums[self.homes] - self.shingles


class IndexEntries(NamedTuple):
    """Posting list ``signatures`` and the ``texts`` that are indexed under them or probe them.

    A posting list holds segments that match its signature either exactly (``whole``) or after one
    deletion.
    """

    texts: np.ndarray
    signatures: np.ndarray
    whole: bool


@dataclass(frozen=True)
class SignatureScheme:
    """Signature scheme for matching texts with a Jaccard similarity of at least ``percent``.

    Similarity is computed on sets of ``width``-word shingles. Band ``b`` covers pairs whose larger
    set has more than ``2**(b-1)`` and at most ``2**b`` shingles.
    """

    percent: int = 80
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and width be at least 1"
            )

    def distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for two matching sets of these sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle hashes and the shingle count of each text."""
        return hash_shingles(hash_words(texts), self.width)

    def cut(self, shingles: np.ndarray, sizes: np.ndarray) -> Iterator[Segments]:
        """Segment each set for its own band, then for every higher band that may hold a match."""
        offsets = counts_to_offsets(sizes)
        text_indices = np.flatnonzero(sizes)
        band = np.frexp(sizes[text_indices] - 1)[1].astype(np.int64)
        while len(text_indices):
            # Use a third more segments than the distance requires, so probes can skip common ones.
            segment_counts = 4 * self.distance(2**band, 2**band) // 3 + 2
            band_shingles = shingles[
                concat_ranges(offsets[text_indices], sizes[text_indices])
            ]
            segment_ids = (band_shingles >> np.uint64(32)).view(np.int64) * np.repeat(
                segment_counts, sizes[text_indices]
            ) >> 32
            segment_ids += np.repeat(
                counts_to_offsets(segment_counts)[:-1], sizes[text_indices]
            )
            signatures = splitmix64(concat_ranges(band << 40, segment_counts))
            np.add.at(signatures, segment_ids, band_shingles)
            yield Segments(
                text_indices,
                band,
                segment_counts,
                signatures,
                band_shingles,
                segment_ids,
            )
            needs_next_band = self._largest_partner(sizes[text_indices]) > 2**band
            text_indices = text_indices[needs_next_band]
            band = band[needs_next_band] + 1

    def slack(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return how many non-empty segments each set can share while still ruling out a match."""
        slack = sizes.copy()
        for segments in self.cut(shingles, sizes):
            size = sizes[segments.texts]
            nonempty_counts = np.bincount(
                parent_indices(segments.counts)[segments.filled]
            )
            max_distance = self.distance(
                size, np.minimum(self._largest_partner(size), 2**segments.band)
            )
            slack[segments.texts] = np.minimum(
                slack[segments.texts], nonempty_counts - max_distance - 1
            )
        return slack

    def postings(self, texts: pa.Array) -> Iterator[IndexEntries]:
        """Yield index entries for each text's segments and their one-deletion neighbours."""
        for segments in self.cut(*self.sets(texts)):
            yield IndexEntries(segments.owners, segments.sums, whole=True)
            yield IndexEntries(
                segments.owners[segments.homes], segments.deletions, whole=False
            )

    def probes(
        self, texts: pa.Array, cost_fn: Callable[[np.ndarray, bool], np.ndarray]
    ) -> Iterator[IndexEntries]:
        """Yield each text's cheapest probes guaranteed to find all equal-sized or smaller matches.

        Each segment takes up to two units of the probe budget. The first finds identical segments.
        The second finds segments with one shingle added or removed, and includes the first's cost.
        """
        shingles, sizes = self.sets(texts)
        segments = next(self.cut(shingles, sizes))
        exact_cost = cost_fn(segments.sums, True)
        deletion_cost = np.bincount(
            segments.homes, cost_fn(segments.deletions, True), len(exact_cost)
        )
        fuzzy_cost = exact_cost + cost_fn(segments.sums, False) + deletion_cost
        cost_order = np.lexsort(
            (np.append(exact_cost, fuzzy_cost), np.tile(segments.owners, 2))
        )
        budget = self.distance(sizes, sizes)[segments.texts] + 1
        is_selected = np.zeros(len(cost_order), bool)
        is_selected[
            cost_order[
                concat_ranges(2 * counts_to_offsets(segments.counts)[:-1], budget)
            ]
        ] = True
        exact_mask, fuzzy_mask = is_selected.reshape(2, -1)
        deletion_mask = fuzzy_mask[segments.homes]
        yield IndexEntries(
            segments.owners[exact_mask], segments.sums[exact_mask], whole=True
        )
        yield IndexEntries(
            segments.owners[fuzzy_mask], segments.sums[fuzzy_mask], whole=False
        )
        yield IndexEntries(
            segments.owners[segments.homes[deletion_mask]],
            segments.deletions[deletion_mask],
            whole=True,
        )

    def connect(self, texts: pa.Array, initial_labels: np.ndarray) -> np.ndarray:
        """Return the lowest initial label in each text's connected component of verified matches.

        Similarity is verified on the actual shingles. Each text is compared only with unvisited
        texts, so a group of duplicates takes a few passes rather than one per pair.
        """
        shingles, sizes = encode_shingles(texts, self.width)
        is_shared = np.bincount(shingles)[shingles] > 1
        shingles = shingles[is_shared]
        text_indices = parent_indices(sizes)[is_shared]
        shingle_sets = np.split(
            shingles, np.searchsorted(text_indices, np.arange(1, len(sizes)))
        )
        in_current_set = np.zeros(shingles.max(initial=0) + 1, bool)
        labels = initial_labels.copy()
        unvisited = np.ones(len(sizes), bool)
        frontier = []
        while unvisited.any():
            if frontier:
                current = frontier.pop()
                in_current_set[shingle_sets[current]] = True
                overlap = np.bincount(
                    text_indices[in_current_set[shingles]], minlength=len(sizes)
                )
                in_current_set[shingle_sets[current]] = False
                matched_labels = initial_labels[
                    100 * overlap >= self.percent * (sizes + sizes[current] - overlap)
                ]
            else:
                matched_labels = label = initial_labels[unvisited].min()
            if matched_labels.size:
                neighbours = np.flatnonzero(np.isin(initial_labels, matched_labels))
                labels[neighbours], unvisited[neighbours] = label, False
                frontier.extend(neighbours)
                shingles = shingles[unvisited[text_indices]]
                text_indices = text_indices[unvisited[text_indices]]
        return labels

    def _largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent
