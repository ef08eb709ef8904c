"""Word shingles for a batch of texts: exact sets, MinHash band keys and odd sketches."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldcast.llm.support.arrays import (
    RaggedArray,
    RollingHash,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    mark_run_starts,
)
from foldcast.llm.support.words import TokenizedTexts

BAND_SAMPLES = 5
SKETCH_SAMPLES = 512
SKETCH_BITS = 1024


class Shingles:
    """The word n-grams of length ``width`` in each text.

    A shorter text yields one shingle and an empty text yields none. Words are split on ASCII
    whitespace, and only A to Z are lowercased.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        self._words = TokenizedTexts.split(pc.ascii_lower(texts))
        self._width = width
        codes = self._words.codes
        counts = np.maximum(codes.lengths - width + 1, codes.lengths > 0)
        self._starts = RaggedArray(
            concat_ranges(codes.bounds[:-1], counts), lengths_to_bounds(counts)
        )
        self._ends = np.minimum(
            self._starts.values + width, np.repeat(codes.bounds[1:], counts)
        )

    def set_sizes(self) -> np.ndarray:
        """Return the exact number of distinct shingles in each text."""
        return self._starts.totals(
            mark_run_starts(np.sort(self._keys(self._starts.owners())))
        )

    def sets(self) -> tuple[RaggedArray, int]:
        """Return each text's set of shingle ids and the number of distinct shingles in the batch.

        Ids are derived from the words without hashing, so they never collide.
        """
        unique_keys, shingle_ids = np.unique(
            self._keys(np.zeros_like(self._ends)), return_inverse=True
        )
        return RaggedArray(shingle_ids, self._starts.bounds).distinct(
            len(unique_keys)
        ), len(unique_keys)

    def _keys(self, keys: np.ndarray) -> np.ndarray:
        """Append each shingle's word codes to its key as digits, reindexing to avoid overflow."""
        digits = self._words.codes.values + 1
        base = len(self._words.vocabulary) + 1
        for offset in range(self._width):
            if (int(keys.max(initial=0)) + 1) * base >= 2**63:
                keys = np.unique(keys, return_inverse=True)[1]
            positions = self._starts.values + offset
            keys = keys * base + digits.take(positions, mode="clip") * (
                positions < self._ends
            )
        return keys

    def hash_sets(self) -> RaggedArray:
        """Return each text's distinct shingles as 64-bit hashes that are stable across batches."""
        hashes, hash_idx = np.unique(self._hashes().view(np.int64), return_inverse=True)
        sets = RaggedArray(hash_idx, self._starts.bounds).distinct(len(hashes))
        return RaggedArray(hashes[sets.values], sets.bounds)

    def _hashes(self) -> np.ndarray:
        return RollingHash(self._words.hashes().values).of(
            self._starts.values, self._ends
        )

    def min_hashes(self, n_samples: int) -> np.ndarray:
        """Return one MinHash signature per text. Texts without words get all zeros."""
        hashes = (self._hashes() >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(self._starts.lengths)
        offsets = self._starts.bounds[non_empty]
        permuted = np.empty_like(hashes)

        samples = np.zeros((n_samples, len(self._starts)), np.uint32)
        for sample, multiplier in zip(
            samples, _generate_odd_multipliers(n_samples).astype(np.uint32)
        ):
            sample[non_empty] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), offsets
            )
        return samples.T

    def band_keys(self, n_bands: int) -> np.ndarray:
        """Hash each LSH band. Keys differ across bands, so they can be stored in one column."""
        n_samples = n_bands * BAND_SAMPLES
        terms = self.min_hashes(n_samples) * _generate_odd_multipliers(n_samples)
        return mix64(terms.reshape(-1, n_bands, BAND_SAMPLES).sum(axis=2)).view(
            np.int64
        )

    def odd_sketches(self) -> np.ndarray:
        """Build each text's odd sketch, a bitmap in which every MinHash sample flips one bit.

        Samples shared by two texts cancel in the XOR of their bitmaps, so all bits measure the
        few that differ. This suits high similarities (Mitzenmacher, Pagh and Pham, 2014).
        """
        samples = self.min_hashes(SKETCH_SAMPLES) + (np.arange(SKETCH_SAMPLES) << 32)
        bit_idx = (mix64(samples) % np.uint64(SKETCH_BITS)).astype(np.int64)
        bit_idx += np.arange(len(bit_idx))[:, None] * SKETCH_BITS
        flip_counts = np.bincount(bit_idx.ravel(), minlength=len(bit_idx) * SKETCH_BITS)
        return np.packbits(flip_counts.reshape(-1, SKETCH_BITS) % 2 == 1, axis=1).view(
            np.int64
        )


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1)) | np.uint64(1)


def compute_num_bands(threshold: float, miss_rate: float) -> int:
    """Return the LSH band count that misses at most ``miss_rate`` of pairs at the threshold."""
    band_miss_prob = 1 - threshold**BAND_SAMPLES
    return (
        math.ceil(math.log(miss_rate) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the sketches in ``left`` and ``right``."""
    differences = (left[:, None] ^ right).view(np.uint64)
    return np.bitwise_count(differences).sum(axis=2, dtype=np.int16)


def estimate_jaccard_similarity(distance: np.ndarray | int) -> np.ndarray:
    """Estimate the Jaccard similarity of two sets from the Hamming distance of their sketches."""
    bit_correlation = np.maximum(1 - 2 * np.asarray(distance) / SKETCH_BITS, 1e-9)
    return np.maximum(
        1 + SKETCH_BITS / (4 * SKETCH_SAMPLES) * np.log(bit_correlation), 0
    )


def compute_max_sketch_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch distance exceeded by at most ``miss_rate`` of pairs at the threshold.

    Each sample differs with probability ``1 - threshold``, flipping two random bits of the XOR.
    The distribution of the number of set bits is updated once per sample.
    """
    set_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def flip_bit(probs: np.ndarray) -> np.ndarray:
        return np.roll(probs * set_fraction, -1) + np.roll(
            probs * (1 - set_fraction), 1
        )

    probs = (set_fraction == 0).astype(float)
    for _ in range(SKETCH_SAMPLES):
        probs = threshold * probs + (1 - threshold) * flip_bit(flip_bit(probs))
    tail_probs = np.cumsum(probs[::-1])[::-1]
    return int(np.count_nonzero(tail_probs > miss_rate)) - 1
