"""Shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from switchboard.errors import ParameterError
from switchboard.llm.batches import mix_hashes, split_words

NUM_HASHES = 256
HASHES_PER_ROUND = 32
# Only 16 bits of each minimum are stored, so different values collide with probability 1/65,536.
SIGNATURE_DTYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and allowed false negative rate for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 80
    """Minimum Jaccard similarity between shingle sets, as a percentage."""
    miss_probability: float = 1e-5
    """Applied separately to LSH banding (for a pair exactly at ``percent``) and to pruning (as posterior mass)."""
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 10 <= self.percent <= 100
            or not 1e-10 <= self.miss_probability < 1
        ):
            raise ParameterError(
                "need shingle_words >= 1, percent from 10 to 100, miss_probability from 1e-10 to 1"
            )

    def band_rows(self) -> int:
        """Return the largest LSH band size that satisfies ``miss_probability``, which minimizes candidate pairs."""
        threshold = self.percent / 100
        return max(
            n
            for n in range(1, NUM_HASHES + 1)
            if (1 - threshold**n) ** (NUM_HASHES // n) <= self.miss_probability
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative number of matching hashes a pair needs to pass each pruning round.

        Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass
        at or above t equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        threshold = self.percent / 100
        round_miss_probability = self.miss_probability * HASHES_PER_ROUND / NUM_HASHES

        def get_min_matches(n: int) -> int:
            terms = (
                math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                for m in range(n)
            )
            return next(
                (
                    matches
                    for matches, mass in enumerate(accumulate(terms))
                    if mass >= round_miss_probability
                ),
                n,
            )

        return [
            get_min_matches(n)
            for n in range(HASHES_PER_ROUND, NUM_HASHES + 1, HASHES_PER_ROUND)
        ]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.index
    ]
    shingles = hashes
    for shift in range(1, width):
        shingles = mix_hashes(shingles[:-1]) + hashes[shift:]
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            short_text_shingles = (
                [xxhash.xxh3_64_intdigest(hashes[start:stop].tobytes())]
                if stop > start
                else []
            )
            sets.append(np.array(short_text_shingles, np.uint64))
    return sets


def permutation_multipliers(seed: int) -> np.ndarray:
    """Generate random odd multipliers, each of which permutes the odd 32-bit integers."""
    return np.random.default_rng(seed).integers(
        0, 1 << 32, NUM_HASHES, np.uint32
    ) | np.uint32(1)


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes | None:
    """Return the MinHash signature (the set's minimum under each permutation), or None for an empty set."""
    if not len(shingles):
        return None
    odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(NUM_HASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            min_hashes,
            (odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers).min(
                axis=0
            ),
            out=min_hashes,
        )
    return (min_hashes >> np.uint32(1)).astype(SIGNATURE_DTYPE).tobytes()


def prune_candidate_pairs(
    signatures: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    least_matches: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that pass every round. Most dissimilar pairs fail the first and skip later comparisons."""
    match_counts = np.zeros(len(left_indices), np.int64)
    for batch, min_matches in zip(
        np.split(signatures, len(least_matches), axis=1), least_matches, strict=True
    ):
        match_counts += np.count_nonzero(
            batch[left_indices] == batch[right_indices], axis=1
        )
        mask = match_counts >= min_matches
        left_indices = left_indices[mask]
        right_indices = right_indices[mask]
        match_counts = match_counts[mask]
    return left_indices, right_indices
