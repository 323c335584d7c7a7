"""DartMinHash (Christiani, 2020): MinHash signatures of weighted sets, in time nearly independent of their length.

Each element has a (weight, rank) plane populated with hashed darts following a Poisson process. A dart hits a set
if it lies below its element's weight. Each dart is assigned to one signature coordinate, and each coordinate keeps
the hit with the lowest rank. The probability that two sets agree in a coordinate then equals their weighted Jaccard
similarity.

The plane is partitioned into regions that double in height and length, and each region into areas with one expected
dart. Only areas that start below the element's weight and below a rank limit are enumerated.
"""

from __future__ import annotations

from math import exp, factorial, log

import numpy as np

from casewatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    splitmix64,
    slices,
)
from casewatch.llm.shingles import WeightedSets

# Sets are processed in batches of about this many darts and elements, so that a batch fits in the CPU cache.
_SETS_BATCH_SIZE = 1 << 16

# CDF of the Poisson distribution with mean 1, scaled to 32-bit thresholds.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([exp(-1) / factorial(count) for count in range(12)]) * 2**32
).astype(np.uint32)

_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_NO_DART = np.iinfo(np.uint64).max


def dart_minhash(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return a signature of 64-bit dart fingerprints per set, raising the rank limit until every coordinate is hit."""
    signatures = np.full((len(sets.offsets) - 1, num_hashes), _NO_DART, np.uint64)
    pending_rows = np.arange(len(signatures))
    expected_darts = num_hashes * (log(num_hashes) + 3)
    while len(pending_rows):
        for batch in slices(
            lengths_to_offsets(
                np.diff(sets.offsets)[pending_rows] + int(expected_darts)
            ),
            _SETS_BATCH_SIZE,
        ):
            signatures[pending_rows[batch]] = _find_min_rank_darts(
                sets.take(pending_rows[batch]), expected_darts, num_hashes
            )
        pending_rows = pending_rows[(signatures[pending_rows] == _NO_DART).any(axis=1)]
        expected_darts = 1.5 * expected_darts
    return signatures


def _find_min_rank_darts(
    sets: WeightedSets, expected_darts: float, num_hashes: int
) -> np.ndarray:
    """Return the lowest-rank hit per coordinate, up to the rank limit at which a set expects `expected_darts` hits."""
    rank_limits = expected_darts / sets.totals()
    rows, area_hashes, height_fractions, rank_starts, rank_lengths = _enumerate_areas(
        sets, rank_limits
    )

    draws = (area_hashes >> np.uint64(32)).astype(np.uint32)
    area_idx = np.repeat(
        np.arange(len(area_hashes)),
        sum(
            (draws >= threshold).view(np.uint8) for threshold in _POISSON_CDF_THRESHOLDS
        ),
    )
    dart_idx = (
        np.arange(len(area_idx))
        - lengths_to_offsets(np.bincount(area_idx, minlength=len(area_hashes)))[
            area_idx
        ]
    )
    dart_hashes = splitmix64(
        area_hashes[area_idx] + dart_idx.view(np.uint64) * _HASH_INCREMENT
    ).astype("<u8", copy=False)
    rank_bits = dart_hashes.view("<u4")[1::2]
    weight_bits = dart_hashes.view("<u2")[1::4]
    coordinate_bits = dart_hashes.view("<u2")[::4]
    ranks = rank_starts[area_idx] + rank_lengths[area_idx] * rank_bits / 2**32
    rows = rows[area_idx]

    # Positive doubles sort like their bit patterns. XOR the dart's hash into the low bits to distinguish darts.
    fingerprints = ranks.view(np.uint64) ^ (dart_hashes & np.uint64((1 << 24) - 1))
    fingerprints[
        (ranks > rank_limits[rows])
        | (weight_bits >= height_fractions[area_idx] * 2**16)
    ] = _NO_DART
    min_fingerprints = np.full(len(rank_limits) * num_hashes, _NO_DART, np.uint64)
    np.minimum.at(
        min_fingerprints,
        rows * num_hashes + (coordinate_bits.astype(np.int64) * num_hashes >> 16),
        fingerprints,
    )
    return min_fingerprints.reshape(-1, num_hashes)


def _enumerate_areas(
    sets: WeightedSets, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each candidate area's set index, hash, fraction of height below the weight, rank start and rank length.

    Region (v, r) starts at weight 2**v - 1 and rank 2**r - 1, and has height 2**v and length 2**r. It is a grid of
    2**r areas along the weight axis by 2**v along the rank axis.
    """
    areas = []
    rows = offsets_to_row_indices(sets.offsets)
    elements = sets.elements
    weights = sets.weights
    for v in range(int(np.log2(weights.max() + 1)) + 1):
        weight_mask = weights > 2**v - 1
        rows = rows[weight_mask]
        elements = elements[weight_mask]
        weights = weights[weight_mask]
        element_limits = rank_limits[rows]
        for r in range(int(np.log2(element_limits.max(initial=0) + 1)) + 1):
            height = 2.0 ** (v - r)
            length = 2.0 ** (r - v)
            active = np.flatnonzero(element_limits > 2**r - 1)
            scaled_weights = (weights[active] - (2**v - 1)) / height
            num_levels = np.minimum(np.ceil(scaled_weights), 2**r).astype(np.int64)
            num_columns = np.minimum(
                np.ceil((element_limits[active] - (2**r - 1)) / length), 2**v
            ).astype(np.int64)
            element_idx = np.repeat(np.arange(len(active)), num_levels * num_columns)
            area_idx = concat_ranges(0 * num_levels, num_levels * num_columns)
            column, level = (
                np.divmod(area_idx, num_levels[element_idx])
                if v
                else (np.zeros_like(area_idx), area_idx)
            )
            area_ids = ((column << r) + level + 1 << 12) + (v << 6) + r
            area_hashes = splitmix64(
                elements[active][element_idx]
                + area_ids.view(np.uint64) * _HASH_INCREMENT
            )
            rank_starts = 2**r - 1 + column * length
            areas.append(
                (
                    rows[active][element_idx],
                    area_hashes,
                    scaled_weights[element_idx] - level,
                    rank_starts,
                    np.full(len(area_hashes), length),
                )
            )
    return tuple(map(np.concatenate, zip(*areas)))
