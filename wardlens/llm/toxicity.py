"""A toxicity classifier based on a sentence-level SVM with a subsequence string kernel.

The kernel between two sentences sums :mod:`wardlens.llm.string_kernel` over all pairs of their words, so an insult
obfuscated with gaps or inserted characters stays similar to its normal spelling. Nystrom landmarks (Williams and
Seeger, NIPS 2000) approximate the kernel with a few hundred features. A sentence's margin is then a sum over its
words, and each distinct word in a batch is compared with the landmarks only once.

A long clean text will almost always contain a word that resembles an insult. A second, small SVM is therefore
trained on the same labels to weigh a text's most toxic sentence against the count and density of toxic sentences.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlens.functions.values import SEED
from wardlens.llm.batches import ranges
from wardlens.llm.sentences import MAX_WORD_LETTERS, Sentences
from wardlens.llm.string_kernel import LandmarkKernel
from wardlens.llm.svm import TextClassifier, fit_linear_svm, sample_labelled_texts

SAMPLE_ROWS = 4_000
SAMPLE_CHARS = 3_000_000
LANDMARKS = 256

_STEM_LETTERS = (4, 5, 6, 7, 8, MAX_WORD_LETTERS)
_PURITY = 0.9
_SENTENCE_COST, _TEXT_COST = 1.0, 3.0
_DENSE_WORDS = 60
_TOXIC_SENTENCES = 1000
_MINING_STEPS = 3
_MINED_PER_STEP = 1000


@dataclass(frozen=True, eq=False)
class SentenceModel:
    """Sentence-level SVM: a landmark ``kernel``, ``weights`` for a word's landmark similarities, and a ``bias``."""

    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, sentences: Sentences, is_toxic: np.ndarray, num_landmarks: int
    ) -> SentenceModel:
        """Fit the model on sentences, using the text-level labels in ``is_toxic``.

        Every sentence of a clean text is a negative. In a toxic text, only sentences containing its strongest
        indicator words are positives, and each is augmented with a copy that has a letter inserted into that word.
        The model is then refitted for a few rounds of hard negative mining.
        """
        in_toxic_text = is_toxic[sentences.text][sentences.sentence]
        if in_toxic_text.all() or not in_toxic_text.any():
            return cls(LandmarkKernel([]), np.empty(0, np.float32), -1.0)
        positions, indicators = _find_toxic_indicators(sentences, in_toxic_text)
        kernel = _build_landmark_kernel(
            sentences.vocabulary,
            indicators,
            sentences.words[~in_toxic_text],
            num_landmarks,
        )
        similarities = kernel.similarities(sentences.vocabulary)
        projection = kernel.nystrom_map()

        original_rows = _sum_sentence_similarities(
            sentences, similarities, sentences.sentence[positions]
        )
        insult_ids = sentences.words[positions]
        augmented_similarities = kernel.similarities(
            _augment_with_insertions(sentences.vocabulary.take(insult_ids))
        )
        toxic_rows = np.vstack(
            [
                original_rows,
                original_rows - similarities[insult_ids] + augmented_similarities,
            ]
        )

        clean_idx = np.flatnonzero(~is_toxic[sentences.text])
        mined_idx = clean_idx[:_MINED_PER_STEP]
        for _ in range(_MINING_STEPS):
            rows = (
                np.vstack(
                    [
                        toxic_rows,
                        _sum_sentence_similarities(sentences, similarities, mined_idx),
                    ]
                )
                @ projection
            )
            weights, bias = _fit_dense_svm(
                rows, np.arange(len(rows)) < len(toxic_rows), _SENTENCE_COST
            )
            model = cls(kernel, (projection @ weights).astype(np.float32), bias)
            # Duplicate sentences have the same score, so np.unique also deduplicates them.
            _, hardest_first = np.unique(
                -sentences.totals(similarities @ model.weights)[clean_idx],
                return_index=True,
            )
            mined_idx = np.union1d(
                mined_idx, clean_idx[hardest_first[:_MINED_PER_STEP]]
            )
        return model

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return the margin of each sentence."""
        return (
            sentences.totals(
                self.kernel.similarities(sentences.vocabulary, self.weights)
            )
            + self.bias
        )

    def findings(self, sentences: Sentences, num_texts: int) -> np.ndarray:
        """Compute text-level features: the maximum sentence score and the count and density of toxic sentences.

        All features are 0 for a text without words.
        """
        margins = self.margins(sentences)
        max_scores = np.zeros(num_texts)
        np.maximum.at(max_scores, sentences.text, np.tanh((margins - self.bias) / 2))
        hits = np.bincount(
            sentences.text, np.clip((margins + 0.5) / 1.5, 0, 1), num_texts
        )
        num_words = np.bincount(
            sentences.text,
            np.bincount(sentences.sentence, minlength=len(margins)),
            num_texts,
        )
        return np.column_stack(
            [
                max_scores,
                np.tanh(hits / 3),
                np.tanh(_DENSE_WORDS * hits / (num_words + _DENSE_WORDS / 2)),
            ]
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel(TextClassifier):
    """Text-level SVM that applies ``weights`` and a ``bias`` to features from the ``sentences`` model.

    Null text or text without words has all-zero features, so its margin equals the bias.
    """

    sentences: SentenceModel
    weights: np.ndarray
    bias: float

    saved_columns = (
        "landmarks array<string>, decay double, squarings int, "
        "sentence_weights array<float>, sentence_bias double, weights array<double>, bias double"
    )

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        sample_rows: int = SAMPLE_ROWS,
        sample_chars: int = SAMPLE_CHARS,
        num_landmarks: int = LANDMARKS,
    ) -> ToxicityModel:
        """Fit the model on at most ``sample_rows`` texts and about ``sample_chars`` characters per class.

        See :func:`wardlens.llm.svm.sample_labelled_texts`. If either class has no words, no text is classified as toxic.
        """
        return cls.from_texts(
            *sample_labelled_texts(
                documents, labels, label_col, sample_rows, sample_chars
            ),
            num_landmarks,
        )

    @classmethod
    def from_texts(
        cls, texts: pa.StringArray, is_toxic: np.ndarray, num_landmarks: int = LANDMARKS
    ) -> ToxicityModel:
        """Fit the model on in-memory labelled sentences or longer texts."""
        sentences = Sentences.of(texts)
        sentence_model = SentenceModel.fit(sentences, is_toxic, num_landmarks)
        if not sentence_model.kernel.landmarks:
            return cls(sentence_model, np.zeros(3), sentence_model.bias)
        return cls(
            sentence_model,
            *_fit_dense_svm(
                sentence_model.findings(sentences, len(texts)), is_toxic, _TEXT_COST
            ),
        )

    def margins(self, texts: pa.StringArray) -> np.ndarray:
        return (
            self.sentences.findings(Sentences.of(texts), len(texts)) @ self.weights
            + self.bias
        )

    def keep_clean(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose ``text`` scores below ``threshold``, preserving all columns. No shuffle is required."""
        return documents.filter(self.score("text") < threshold)

    def _to_row(self) -> tuple:
        model = self.sentences
        kernel = self.sentences.kernel
        return (
            kernel.landmarks,
            kernel.decay,
            kernel.squarings,
            model.weights,
            model.bias,
            self.weights,
            self.bias,
        )

    @classmethod
    def _from_row(cls, row: dict[str, Any]) -> ToxicityModel:
        kernel = LandmarkKernel(row["landmarks"], row["decay"], row["squarings"])
        sentence_model = SentenceModel(
            kernel, np.array(row["sentence_weights"], np.float32), row["sentence_bias"]
        )
        return cls(sentence_model, np.array(row["weights"]), row["bias"])


def _fit_dense_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    return fit_linear_svm(
        [(slice(None), row) for row in features], labels, features.shape[1], cost
    )


def _find_toxic_indicators(
    sentences: Sentences, in_toxic_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of words that indicate toxicity, and their word ids in descending order of frequency.

    A word is an indicator if its log-likelihood ratio is above chance level, or at least half the top score of the
    median toxic text. It is counted once per distinct preceding word, so duplicate texts do not inflate its score.
    Rare and common insults are interleaved so that a bounded number of positions covers them all.
    """
    vocab_size = len(sentences.vocabulary)
    bigram_keys = (
        sentences.words.astype(np.int64) * vocab_size + np.roll(sentences.words, 1)
    ) * 2 + in_toxic_text
    _, unique_idx = np.unique(bigram_keys, return_index=True)
    positions, clean_positions = (
        unique_idx[in_toxic_text[unique_idx]],
        unique_idx[~in_toxic_text[unique_idx]],
    )
    counts = (
        np.bincount(sentences.words[idx], minlength=vocab_size)
        for idx in (positions, clean_positions)
    )
    scores = _prefix_log_likelihood_ratios(sentences.vocabulary, *counts)

    text_idx = sentences.text[sentences.sentence]
    max_scores = np.full(sentences.text[-1] + 1, -np.inf)
    np.maximum.at(
        max_scores, text_idx[in_toxic_text], scores[sentences.words[in_toxic_text]]
    )
    median_max_score = np.median(max_scores[np.isfinite(max_scores)])
    threshold = min(math.log(vocab_size), median_max_score, median_max_score / 2)
    positions = positions[scores[sentences.words[positions]] >= threshold]

    word_ids, counts = np.unique(sentences.words[positions], return_counts=True)
    sort_key = ranges(1, counts) / np.sqrt(np.repeat(counts, counts))
    return (
        positions[np.argsort(sort_key, kind="stable")[:_TOXIC_SENTENCES]],
        word_ids[np.lexsort((-scores[word_ids], -counts))],
    )


def _prefix_log_likelihood_ratios(
    vocabulary: pa.StringArray, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return, for each word, the highest log-likelihood ratio that one of its prefixes is specific to toxic texts."""
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    indicator_rate = base_rate + _PURITY * (1 - base_rate)
    word_llr = toxic_counts * math.log(
        indicator_rate / base_rate
    ) + clean_counts * math.log(1 - _PURITY)
    max_llr = word_llr
    for prefix_length in _STEM_LETTERS:
        prefix_ids = (
            pc.utf8_slice_codeunits(vocabulary, 0, prefix_length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        max_llr = np.maximum(max_llr, np.bincount(prefix_ids, word_llr)[prefix_ids])
    return np.where(word_llr > 0, max_llr, word_llr)


def _build_landmark_kernel(
    vocabulary: pa.StringArray,
    indicators: np.ndarray,
    clean_word_ids: np.ndarray,
    num_landmarks: int,
) -> LandmarkKernel:
    """Build a kernel whose landmarks are toxic indicators (up to half) and the clean words most confusable with them."""
    indicators = indicators[: math.ceil(num_landmarks / 2)]
    insults = vocabulary.take(indicators).to_pylist()
    word_ids, counts = np.unique(
        clean_word_ids[~np.isin(clean_word_ids, indicators)], return_counts=True
    )
    confusion_scores = (
        LandmarkKernel(insults).similarities(vocabulary.take(word_ids)).max(axis=1)
        * counts**0.25
    )
    hard_negatives = word_ids[
        np.argsort(-confusion_scores, kind="stable")[: num_landmarks - len(insults)]
    ]
    return LandmarkKernel(insults + vocabulary.take(hard_negatives).to_pylist())


def _sum_sentence_similarities(
    sentences: Sentences, similarities: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Sum the word-to-landmark similarities of each sentence in ``indices``."""
    order = np.argsort(sentences.sentence, kind="stable")
    word_ids = sentences.words[order]
    bounds = np.searchsorted(sentences.sentence[order], [indices, indices + 1])
    return np.array(
        [
            similarities[word_ids[start:end]].sum(axis=0)
            for start, end in bounds.T.tolist()
        ]
    )


def _augment_with_insertions(words: pa.StringArray) -> pa.StringArray:
    rng = np.random.default_rng(SEED)
    augmented_words = []
    for word in words.to_pylist():
        position = rng.integers(1, max(len(word), 2))
        augmented_words.append(
            word[:position] + string.ascii_lowercase[rng.integers(26)] + word[position:]
        )
    return pa.array(augmented_words, pa.string())
