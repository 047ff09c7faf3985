"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) and the edit similarity they estimate.

A text is represented as a sequence of k-mers (shingles of `words_per_kmer` words). The similarity of two texts is
1 - edit distance / length of the longer sequence.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tellerlake.llm.words import GOLDEN_GAMMA, mix64, window_hashes

# Maximum number of hash values a task holds in memory at once for one text.
_MATRIX_CELLS = 2**20


@dataclass(frozen=True)
class OrderMinHash:
    """Sketches and compares texts. The default false negative rate at the threshold is about 1 in 100,000."""

    words_per_kmer: int = 5
    min_similarity: float = 0.8
    kmers_per_sketch: int = 3
    sketch_count: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_similarity <= 1
            or min(self.words_per_kmer, self.kmers_per_sketch, self.sketch_count) < 1
        ):
            raise ValueError(
                "the similarity must lie in (0, 1], and the other settings must be positive"
            )

    @cached_property
    def threshold(self) -> Fraction:
        """`min_similarity` as a fraction, so rounding never rejects a pair exactly at the threshold."""
        return Fraction(self.min_similarity).limit_denominator(10_000)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each defining a different permutation of the 64-bit integers."""
        return (
            mix64(np.arange(1, self.sketch_count + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            | 1
        )

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Return a text's k-mer hashes. A text shorter than `words_per_kmer` has one k-mer; an empty text has none."""
        return window_hashes(words, min(self.words_per_kmer, max(len(words), 1)))

    def sketches(self, kmers: np.ndarray) -> np.ndarray:
        """For each permutation, hash the `kmers_per_sketch` lowest-ranked labelled k-mers in text order."""
        if not len(kmers):
            return kmers
        labelled = label_occurrences(kmers)
        sketch_size = min(self.kmers_per_sketch, len(kmers))
        positions = np.empty((self.sketch_count, sketch_size), np.intp)
        chunk_size = max(_MATRIX_CELLS // len(kmers), 1)
        for start in range(0, self.sketch_count, chunk_size):
            ranks = self._permutations[start : start + chunk_size, None] * labelled
            for i in range(sketch_size):
                positions[start : start + chunk_size, i] = min_indices = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_indices] = 2**64 - 1
        positions.sort(axis=1)
        return window_hashes(kmers[positions], sketch_size)[:, 0] + self._permutations

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check similarity by banded alignment, widening the band from the lower bound given by k-mer overlap."""
        max_length = max(len(left), len(right))
        max_edits = (
            max_length
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )
        combined = np.sort(
            np.concatenate([label_occurrences(left), label_occurrences(right)])
        )
        band = max_length - int(np.count_nonzero(combined[1:] == combined[:-1]))
        if band > max_edits:
            return False
        left, right = _strip_common_affixes(left, right)
        while not within_edit_distance(left, right, band):
            if band == max_edits:
                return False
            band = min(2 * band + 16, max_edits)
        return True


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Give each occurrence of a k-mer a distinct hash, so that repeats are counted separately."""
    sorted_kmers = np.sort(kmers)
    if not (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        return kmers
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[np.argsort(kmers, kind="stable")] = np.arange(
        len(kmers)
    ) - np.searchsorted(sorted_kmers, sorted_kmers)
    return np.where(occurrence == 0, kmers, mix64(kmers + occurrence * GOLDEN_GAMMA))


def _strip_common_affixes(
    left: np.ndarray, right: np.ndarray
) -> tuple[list[int], list[int]]:
    for _ in range(2):
        min_length = min(len(left), len(right))
        prefix_length = np.argmax(
            np.append(left[:min_length] != right[:min_length], True)
        )
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left.tolist(), right.tolist()


def within_edit_distance(left: list, right: list, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`.

    Uses the banded bit-parallel algorithm (Hyyrö, 2003), with one bit per reachable diagonal. The band slides down the
    longer sequence, and the distance is tracked along the diagonal where the alignment must end. The bit vectors mark
    positive and negative vertical deltas (`vp`, `vn`), positive horizontal deltas (`hp`) and zero diagonal ones (`d0`).
    """
    shorter, longer = sorted((left, right), key=len)
    distance = length_diff = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    margin = (max_edits - length_diff) // 2
    band_mask = (1 << length_diff + 2 * margin + 1) - 1
    final_diagonal = 1 << length_diff + margin
    vp, vn = band_mask >> margin << margin, 0
    match_masks: dict[object, tuple[int, int]] = {}
    for column in range(-length_diff - margin, len(shorter)):
        top = column - margin
        bottom = column + length_diff + margin
        if bottom < len(longer):
            offset, bits = match_masks.get(longer[bottom], (bottom, 0))
            offset, bits = (
                (top, bits >> top - offset) if offset < top else (offset, bits)
            )
            match_masks[longer[bottom]] = (
                (offset, bits | 1 << bottom - offset) if bits else (bottom, 1)
            )
        if column < 0:
            continue
        offset, bits = match_masks.get(shorter[column], (top, 0))
        matches = bits >> top - offset if offset < top else bits << offset - top
        d0 = (((matches & vp) + vp) ^ vp | matches | vn) & band_mask
        if not d0 & final_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        hp = vn | band_mask ^ (d0 | vp)
        vp = d0 & vp | band_mask ^ (d0 >> 1 | hp)
        vn = d0 >> 1 & hp
    return True
