"""A gap-weighted subsequence kernel between words and a fixed set of landmark words.

Based on Lodhi et al., "Text Classification using String Kernels" (2002). Each word is padded with
boundary markers and represented by its three-character subsequences, whose weights decay with every
skipped character. An insertion therefore downweights subsequences instead of eliminating them.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.arrays import mix64, ranges, run_start_mask, slice_texts

DECAY = 0.6
MAX_SKIPPED = 3
# Exponent applied to the cosine similarity, so words sharing only a few syllables score low.
DEGREE = 3

_BYTES_PER_STEP = 1 << 14
_BOUNDARY_MARKER = " "


class LandmarkKernel:
    """Scores words against the landmarks using an inverted index. Words must not contain spaces."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        word_idx, keys, weights = _normalized_features(landmarks)
        order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        self._keys = pd.Index(keys[order[run_starts]])
        self._starts = run_starts
        self._sizes = np.diff(run_starts, append=len(order))
        self._owners = word_idx[order]
        self._weights = weights[order]

    def rows(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the words-by-landmarks kernel matrix in batches of rows."""
        landmark_count = len(self.landmarks)
        yield np.empty((0, landmark_count))
        for chunk in slice_texts(words, _BYTES_PER_STEP):
            word_idx, keys, weights = _normalized_features(words[chunk].to_pylist())
            key_idx = self._keys.get_indexer(keys)
            matched = np.flatnonzero(key_idx >= 0)
            sizes = self._sizes[key_idx[matched]]
            postings = ranges(self._starts[key_idx[matched]], sizes)
            flat_idx = (
                np.repeat(word_idx[matched] * landmark_count, sizes)
                + self._owners[postings]
            )
            products = np.repeat(weights[matched], sizes) * self._weights[postings]
            cosines = np.bincount(
                flat_idx, products, (chunk.stop - chunk.start) * landmark_count
            )
            values = cosines
            for _ in range(DEGREE - 1):
                values = values * cosines
            yield values.reshape(chunk.stop - chunk.start, landmark_count)

    def matrix(self, words: pa.Array) -> np.ndarray:
        return np.concatenate([rows.astype(np.float32) for rows in self.rows(words)])

    def weighted_sums(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        return np.concatenate([rows @ coefficients for rows in self.rows(words)])

    def nystrom_basis(self) -> np.ndarray:
        """Return the map from kernel rows to features whose dot products approximate the kernel."""
        gram = np.concatenate(list(self.rows(pa.array(self.landmarks, pa.string()))))
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        is_significant = eigenvalues > 1e-6
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _normalized_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (word index, key, weight) for every subsequence, L2-normalized per word."""
    padded = "".join([f"{_BOUNDARY_MARKER}{word}{_BOUNDARY_MARKER}" for word in words])
    chars = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.int64)
    char_to_word = (np.cumsum(chars == ord(_BOUNDARY_MARKER)) - 1) // 2
    parts = []
    for gap in range(MAX_SKIPPED + 1):
        last = gap + 2
        starts = np.flatnonzero(char_to_word[:-last] == char_to_word[last:])
        outer_chars, word_idx = (
            chars[starts] << 42 | chars[starts + last],
            char_to_word[starts],
        )
        gaps = np.full(len(starts), gap)
        parts += [
            (word_idx, outer_chars | chars[starts + n] << 21, gaps)
            for n in range(1, last)
        ]
    word_idx, keys, gaps = map(np.concatenate, zip(*parts))

    # Sum the weights of a word's identical subsequences before squaring. A single sort groups them.
    decays = DECAY ** np.arange(MAX_SKIPPED + 1)
    packed = np.sort(
        word_idx << 44 | (mix64(keys) >> np.uint64(24)).view(np.int64) << 4 | gaps
    )
    run_starts = np.flatnonzero(run_start_mask(packed >> 4))
    totals = np.add.reduceat(decays[packed & 15], run_starts)
    norms = np.sqrt(np.bincount(packed[run_starts] >> 44, totals * totals, len(words)))
    return word_idx, keys, decays[gaps] / norms[word_idx]
