"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Each text is represented by binary hashed n-gram features. Each feature is scaled by its log-count ratio between
the two classes, and a linear model with hinge loss is fitted to the scaled rows by dual coordinate descent.

N-grams are built from both words and word shapes: ``Word,`` has the shape ``Aa,``, and consecutive repeats of a
word are flagged. Shapes let the model learn all-caps text, symbols and keyword stuffing independently of vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.functions.values import SEED
from wardlens.llm.batches import (
    counts_to_offsets,
    ranges,
    split_words,
    iter_text_slices,
    to_utf8_buffers,
)
from wardlens.llm.svm import TextClassifier, fit_linear_svm, sample_labelled_texts

SAMPLE_ROWS = 4_000
SAMPLE_CHARS = 4_000_000

_WORD_GRAMS, _SHAPE_GRAMS = 2, 3
_HASH_BITS = 19
_SMOOTHING = 1.0
_COST = 10.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True, eq=False)
class QualityModel(TextClassifier):
    """NBSVM model with log-count ``ratios``, fitted ``weights`` and a ``bias``.

    Both arrays hold the word n-gram features followed by the shape n-gram features. A text that is null or has
    no words has no n-grams, so its margin equals the bias.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    saved_columns = "ratios array<float>, weights array<float>, bias double"

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        sample_rows: int = SAMPLE_ROWS,
        sample_chars: int = SAMPLE_CHARS,
    ) -> QualityModel:
        """Train on at most ``sample_rows`` texts and about ``sample_chars`` characters per class.

        See :func:`wardlens.llm.svm.sample_labelled_texts`. If there are no labelled texts, every score is 0.5.
        """
        return cls.from_texts(
            *sample_labelled_texts(documents, labels, label, sample_rows, sample_chars)
        )

    @classmethod
    def from_texts(cls, texts: pa.StringArray, labels: np.ndarray) -> QualityModel:
        """Train on in-memory texts, where a true label means high quality."""
        features = list(_extract_ngram_features(texts))
        counts = np.zeros((2, 2 << _HASH_BITS))
        for feature_groups, label in zip(features, labels):
            counts[int(label), np.concatenate(feature_groups)] += 1
        # Smooth in proportion to class size so that unseen n-grams get a log-count ratio of zero.
        class_sizes = np.bincount(labels, minlength=2)[:, None] + 1
        frequencies = counts / class_sizes + _SMOOTHING / class_sizes.min()
        ratios = np.log(frequencies[1] / frequencies[0]).astype(np.float32)
        weights, bias = fit_linear_svm(
            [_scale_features(feature_groups, ratios) for feature_groups in features],
            labels,
            len(ratios),
            _COST,
        )
        return cls(ratios, weights.astype(np.float32), bias)

    def margins(self, texts: pa.StringArray) -> np.ndarray:
        sparse_rows = (
            _scale_features(feature_groups, self.ratios)
            for feature_groups in _extract_ngram_features(texts)
        )
        return (
            np.array(
                [self.weights[indices] @ values for indices, values in sparse_rows],
                float,
            )
            + self.bias
        )

    def keep_clean(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, keeping all columns. Requires no shuffle."""
        return documents.filter(self.score("text") >= threshold)

    def _to_row(self) -> tuple:
        return self.ratios, self.weights, self.bias

    @classmethod
    def _from_row(cls, row: dict[str, Any]) -> QualityModel:
        return cls(
            np.array(row["ratios"], np.float32),
            np.array(row["weights"], np.float32),
            row["bias"],
        )


def _scale_features(
    feature_groups: tuple[np.ndarray, ...], ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scale binary features by their log-count ratios, clipping the word and shape vectors each to unit L2 norm."""
    values = [
        vector / max(np.sqrt(vector @ vector), 1)
        for vector in (ratios[indices] for indices in feature_groups)
    ]
    return np.concatenate(feature_groups), np.concatenate(values)


def _extract_ngram_features(
    texts: pa.StringArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct word n-gram and shape n-gram feature indices for each text."""
    for _, batch in iter_text_slices(texts):
        vocabulary, word_ids, offsets = split_words(batch)
        data, byte_offsets = to_utf8_buffers(vocabulary)
        word_hashes = _hash_strings(data, byte_offsets)[word_ids]
        shape_hashes = _hash_strings(*_word_shapes(data, byte_offsets))[word_ids]
        shape_hashes += _repeat_count_buckets(word_ids, offsets)
        for span in (slice(*bounds) for bounds in pairwise(offsets.tolist())):
            yield _ngram_indices(word_hashes[span], _WORD_GRAMS), _ngram_indices(
                shape_hashes[span], _SHAPE_GRAMS
            ) + (1 << _HASH_BITS)


def _ngram_indices(hashes: np.ndarray, max_n: int) -> np.ndarray:
    ngram_hashes = [hashes * _HASH_MULTIPLIER]
    for length in range(1, max_n):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + hashes[length:]) * _HASH_MULTIPLIER
        )
    indices = np.sort(
        (np.concatenate(ngram_hashes) >> (64 - _HASH_BITS)).astype(np.int32)
    )
    return np.concatenate([indices[:1], indices[1:][indices[1:] != indices[:-1]]])


def _hash_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a tabulation hash of each string. Strings must be non-empty."""
    table = np.random.default_rng(SEED).integers(
        1 << 64, size=(64, 256), dtype=np.uint64
    )
    return np.add.reduceat(table[ranges(0, np.diff(offsets)) & 63, data], offsets[:-1])


def _word_shapes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of uppercase letters to ``A``, digits to ``0`` and other letters to ``a``."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last, symbol in (
        ("A", "Z", "A"),
        ("a", "z", "a"),
        ("\x80", "\xff", "a"),
        ("0", "9", "0"),
    ):
        char_classes[ord(first) : ord(last) + 1] = ord(symbol)
    symbols = char_classes[data]
    is_run_start = symbols != np.roll(symbols, 1)
    is_run_start[offsets[:-1]] = True
    return symbols[is_run_start], counts_to_offsets(is_run_start)[offsets]


def _repeat_count_buckets(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's running repeat count, or 0 if it differs from the previous word."""
    position = np.arange(len(word_ids))
    is_run_start = np.append(word_ids != np.roll(word_ids, 1), True)
    is_run_start[offsets] = True
    return np.frexp(position - np.maximum.accumulate(position * is_run_start[:-1]))[
        1
    ].astype(np.uint64)
