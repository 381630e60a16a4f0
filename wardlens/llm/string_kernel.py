"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) between words and a set of landmark words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.batches import counts_to_offsets, to_utf8_buffers

GAP_DECAY = 0.6
SQUARINGS = 3

_BEGIN, _END = 2, 3
_WORDS_PER_BATCH = 256


class LandmarkKernel:
    """String kernel that compares words by their ordered symbol pairs, adjacent or not.

    Start and end markers count as symbols, and each pair is weighted by ``decay`` raised to its gap length, so
    a word retains most of its pairs when a letter is inserted or deleted. The kernel is normalized to 1 for
    identical words and squared ``squarings`` times to suppress spurious similarity.
    """

    def __init__(
        self,
        landmarks: Sequence[str],
        decay: float = GAP_DECAY,
        squarings: int = SQUARINGS,
    ):
        self.landmarks = list(landmarks)
        self.decay = decay
        self.squarings = squarings
        alphabet = sorted({_BEGIN, _END, *map(ord, "".join(landmarks))})
        # Symbols and pairs not found in any landmark map to index 0, which contributes nothing to dot products.
        self._symbol_numbers = np.zeros(alphabet[-1] + 2, np.int32)
        self._symbol_numbers[alphabet] = np.arange(1, len(alphabet) + 1)
        self._base = len(alphabet) + 1
        batches = list(_batch_by_length(pa.array(landmarks, pa.string())))
        is_landmark_pair = np.zeros(self._base**2, bool)
        for _, symbols in batches:
            is_landmark_pair[self._pairs(symbols)] = True
        self._pair_numbers = (is_landmark_pair.cumsum() * is_landmark_pair).astype(
            np.int32
        )
        self._basis = np.zeros((is_landmark_pair.sum() + 1, len(landmarks)))
        for indices, symbols in batches:
            self._basis[:, indices] = self._unit_features(symbols).T

    def similarities(
        self, words: pa.StringArray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix, or its product with ``weights`` if given.

        Values are computed in double precision and returned in single precision, so a word's result does not
        depend on the other words in the batch.
        """
        result = np.empty(
            (len(words), *(self._basis if weights is None else weights).shape[1:]),
            np.float32,
        )
        for indices, symbols in _batch_by_length(words):
            kernel = self._unit_features(symbols) @ self._basis
            for _ in range(self.squarings):
                kernel *= kernel
            result[indices] = kernel if weights is None else kernel @ weights
        return result

    def nystrom_map(self) -> np.ndarray:
        """Return the matrix that projects similarities to features whose dot products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            self.similarities(pa.array(self.landmarks, pa.string())).astype(float)
        )
        is_stable = eigvals > 1e-4
        return eigvecs[:, is_stable] / np.sqrt(eigvals[is_stable])

    def _pairs(self, symbols: np.ndarray) -> np.ndarray:
        symbol_ids = self._symbol_numbers.take(symbols, mode="clip")
        first, second = np.triu_indices(symbols.shape[1], 1)
        return (symbol_ids * self._base)[:, first] + symbol_ids[:, second]

    def _unit_features(self, symbols: np.ndarray) -> np.ndarray:
        """Compute landmark pair weights for equal-length words, divided by the norm over all of each word's pairs."""
        (num_words, length), num_features = symbols.shape, len(self._basis)
        gaps = np.arange(length) - np.arange(length)[:, None] - 1
        weights = np.triu(self.decay ** np.abs(gaps), 1).astype(np.float32)
        matches = (symbols[:, :, None] == symbols[:, None, :]).astype(np.float32)
        norms = np.sqrt(np.einsum("wij,wij->w", weights @ matches, matches @ weights))
        flat_idx = (
            self._pair_numbers[self._pairs(symbols)]
            + num_features * np.arange(num_words)[:, None]
        )
        values = weights[np.triu_indices(length, 1)] / norms[:, None]
        return np.bincount(
            flat_idx.ravel(), values.ravel(), num_words * num_features
        ).reshape(num_words, num_features)


def _batch_by_length(words: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of equal-length words as row indices and code points with start and end markers."""
    code_points = np.frombuffer(
        to_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
    )
    lengths = pc.utf8_length(words).to_numpy()
    offsets = counts_to_offsets(lengths)
    for length in np.flatnonzero(np.bincount(lengths)):
        group_indices = np.flatnonzero(lengths == length)
        for indices in np.split(
            group_indices, range(_WORDS_PER_BATCH, len(group_indices), _WORDS_PER_BATCH)
        ):
            symbols = np.full((len(indices), length + 2), _END, np.int32)
            symbols[:, 0], symbols[:, 1:-1] = (
                _BEGIN,
                code_points[offsets[indices, None] + np.arange(length)],
            )
            yield indices, symbols
