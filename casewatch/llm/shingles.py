"""Weighted word-shingle sets and their exact similarity.

A shingle is a word n-gram of the lowercased text. A text shorter than the shingle width, including an empty one,
yields a single shingle. A shingle that occurs n times has weight 1 + ln n, so repetition counts without dominating
the text. Similarity is the weighted Jaccard index: the sum of the minimum weights over the sum of the maximum weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewatch.llm.arrays import (
    TokenizedTexts,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)

# Floating-point tolerance for comparing weight sums, so that a similarity exactly at the threshold is a match.
EPSILON = 1e-9

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WeightedSets(NamedTuple):
    """Ragged arrays of element hashes and their positive weights. No row is empty."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def take(self, rows: np.ndarray) -> WeightedSets:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return WeightedSets(
            self.elements[indices], self.weights[indices], lengths_to_offsets(lengths)
        )


def build_shingle_sets(texts: pa.Array, width: int) -> WeightedSets:
    words = TokenizedTexts.split(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], lengths)] = hash_strings(
        words.distinct
    )[words.ids]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += word_hashes[shift : shift + len(window_hashes)]

    bounds = padded_offsets.tolist()
    shingles = np.concatenate(
        [
            np.sort(window_hashes[start : end - width + 1])
            for start, end in zip(bounds, bounds[1:])
        ]
    )
    offsets = lengths_to_offsets(np.diff(padded_offsets) - width + 1)
    is_run_start = np.zeros(len(shingles) + 1, bool)
    is_run_start[run_starts(shingles)] = is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start)
    return WeightedSets(
        splitmix64(shingles[starts[:-1]]),
        1 + np.log(np.diff(starts)),
        np.searchsorted(starts, offsets),
    )


def max_match_weight(shared_weight, total_weight, threshold: float):
    """Return the maximum weight of a set that can match one of `total_weight`, sharing at most `shared_weight`."""
    return shared_weight * ((1 + threshold) / threshold + EPSILON) - total_weight


def find_spanning_edges(
    sets: WeightedSets, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield at most one edge per row, giving the same connected components as all pairs at or above `threshold`."""
    _, elements, doc_freqs = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    sets, totals = sets._replace(elements=elements), sets.totals()
    shared_weights = np.add.reduceat(
        sets.weights * (doc_freqs[elements] > 1), sets.offsets[:-1]
    )
    rows = np.flatnonzero(
        max_match_weight(shared_weights, totals, threshold) >= threshold * totals
    )

    candidates = sets.take(rows)
    unvisited = np.ones(len(rows), bool)
    dense = np.zeros(len(doc_freqs))
    while unvisited.any():
        root = int(rows[unvisited.argmax()])
        unvisited[unvisited.argmax()] = False
        stack = [root]
        while stack and unvisited.any():
            row = stack.pop()
            row_slice = slice(sets.offsets[row], sets.offsets[row + 1])
            dense[elements[row_slice]] = sets.weights[row_slice]
            overlap = np.add.reduceat(
                np.minimum(dense[candidates.elements], candidates.weights),
                candidates.offsets[:-1],
            )
            dense[elements[row_slice]] = 0
            is_match = unvisited & (
                max_match_weight(overlap, totals[row], threshold) >= totals[rows]
            )
            stack += rows[is_match].tolist()
            yield from ((root, neighbor) for neighbor in rows[is_match].tolist())
            unvisited &= ~is_match
            if 0 < 2 * unvisited.sum() < len(rows):
                rows, unvisited = rows[unvisited], unvisited[unvisited]
                candidates = sets.take(rows)
