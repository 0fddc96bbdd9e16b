"""The gap-weighted subsequence kernel of Lodhi et al. (2002), between input words and a fixed set of landmarks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.texts import concat_ranges

DECAY = 0.7
MAX_SKIPPED = 3
DEGREE = 3
KEY_BITS = 20
# Odd multipliers, one for each character of a subsequence.
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class SubsequenceKernel:
    """Word similarity based on shared three-character subsequences, which need not be contiguous.

    Start and end markers count as characters. Each occurrence is weighted by ``DECAY`` to the power of its total gap
    length, at most ``MAX_SKIPPED``. The kernel is normalised and raised to ``DEGREE`` to suppress chance overlaps.
    """

    def __init__(self, landmarks: Sequence[str]) -> None:
        self.landmarks = list(landmarks)
        landmark_ids, keys, weights = _sparse_features(self.landmarks)
        order = np.argsort(keys, kind="stable")
        self._owners = landmark_ids[order]
        self._weights = weights[order]
        self._starts = np.searchsorted(
            keys[order], np.arange((1 << KEY_BITS) + 1)
        ).astype(np.int32)

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per word and one column per landmark."""
        word_ids, keys, weights = _sparse_features(words)
        starts = self._starts[keys]
        counts = self._starts[keys + 1] - starts
        shared = np.flatnonzero(counts)
        counts = counts[shared]
        num_landmarks = len(self.landmarks)
        entries = concat_ranges(starts[shared], counts)
        flat_indices = (
            np.repeat(word_ids[shared] * num_landmarks, counts) + self._owners[entries]
        )
        products = np.repeat(weights[shared], counts) * self._weights[entries]
        cosines = (
            np.bincount(flat_indices, products, len(words) * num_landmarks)
            .astype(np.float32)
            .reshape(len(words), num_landmarks)
        )
        return np.square(cosines) * cosines ** (DEGREE - 2)

    def nystrom_map(self) -> np.ndarray:
        """Return the projection from rows of kernel values to features whose dot products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(self(self.landmarks).astype(np.float64))
        return (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
            np.float32
        )


def _sparse_features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse feature vectors as arrays of word indices, subsequence hashes and weights."""
    code_points = np.frombuffer(
        "".join(f"^{word}$" for word in words).encode("utf-32-le"), np.uint32
    )
    word_ids = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    char_hashes = [
        (code_points * multiplier) ^ (code_points * multiplier >> 15)
        for multiplier in MULTIPLIERS
    ]
    occurrences = []
    for skipped in range(MAX_SKIPPED + 1):
        end_offset = skipped + 2
        starts = np.flatnonzero(word_ids[:-end_offset] == word_ids[end_offset:])
        endpoint_hashes = char_hashes[0][starts] + char_hashes[2][starts + end_offset]
        tag = word_ids[starts] << KEY_BITS + 4 | skipped
        for middle_offset in range(1, end_offset):
            occurrences.append(
                tag
                | (endpoint_hashes + char_hashes[1][starts + middle_offset])
                >> 32 - KEY_BITS
                << 4
            )
    packed = np.sort(np.concatenate(occurrences))
    features = packed >> 4
    is_first = np.diff(features, prepend=-1) != 0
    weights = np.bincount(
        np.cumsum(is_first) - 1, (DECAY ** np.arange(MAX_SKIPPED + 1))[packed & 15]
    )
    word_ids = features[is_first] >> KEY_BITS
    keys = features[is_first] & (1 << KEY_BITS) - 1
    return (
        word_ids,
        keys,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )
