"""Split texts into sentences of lowercase words, recovering words obfuscated by spacing or punctuation."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.batches import ranges, split_words, to_utf8_buffers

MAX_SENTENCE_TOKENS = 24
MAX_WORD_LETTERS = 24

_MIN_SPELLED_LETTERS = 4
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True, eq=False)
class Sentences:
    """A batch of texts split into sentences of dictionary-encoded words.

    ``words`` holds each word's index in ``vocabulary``, ``sentence`` maps each word to its sentence, and ``text``
    maps each sentence to its input text.

    A sentence ends at ``.``, ``!``, ``?`` or a newline. Long sentences are split and consecutive duplicate words
    are skipped, so every sentence has a bounded weight. A token with non-letters between its letters yields both
    its parts and their concatenation, and a very long token yields overlapping windows. Runs of spaced-out
    single letters are also joined into words.
    """

    vocabulary: pa.StringArray
    words: np.ndarray
    sentence: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Sentences:
        """Tokenize the texts into sentences, without truncation."""
        tokens, token_ids, offsets = split_words(
            pc.replace_substring(texts, "\n", ".\n")
        )
        data, byte_offsets = to_utf8_buffers(tokens)
        starts = _sentence_starts(
            np.isin(data[byte_offsets[1:] - 1], list(b".!?"))[token_ids], offsets
        )
        sentence_ids = np.repeat(
            np.arange(len(starts), dtype=np.int32),
            np.diff(starts, append=len(token_ids)),
        )

        normalized = pc.utf8_lower(
            pc.ascii_trim(tokens, string.punctuation + string.digits)
        )
        lengths = pc.utf8_length(normalized).to_numpy()
        is_word = pc.utf8_is_alpha(normalized).to_numpy(zero_copy_only=False) & (
            lengths <= MAX_WORD_LETTERS
        )
        non_word_spans = [
            (index, index + 1)
            for index in np.flatnonzero((~is_word & (lengths > 0))[token_ids]).tolist()
        ]
        run_bounds = np.flatnonzero(
            np.diff((is_word & (lengths == 1))[token_ids], prepend=False, append=False)
        )
        recovered_words = [
            (start, word)
            for start, end in non_word_spans
            + _find_spelled_out_runs(run_bounds.reshape(-1, 2), offsets)
            for word in _candidate_words(
                "".join(
                    normalized[token_id].as_py()
                    for token_id in token_ids[start:end].tolist()
                )
            )
        ]
        word_arrays = [
            normalized.filter(is_word),
            pa.array([word for _, word in recovered_words], pa.string()),
        ]
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        regular_ids, recovered_ids = np.split(
            encoded.indices.to_numpy(), [len(word_arrays[0])]
        )
        is_run_start = token_ids != np.roll(token_ids, 1)
        is_run_start[starts] = True
        keep_mask = is_word[token_ids] & is_run_start
        return cls(
            encoded.dictionary,
            np.concatenate(
                [
                    regular_ids[
                        (is_word.cumsum(dtype=np.int32) - 1)[token_ids[keep_mask]]
                    ],
                    recovered_ids,
                ]
            ),
            np.concatenate(
                [
                    sentence_ids[keep_mask],
                    sentence_ids[[start for start, _ in recovered_words]],
                ]
            ),
            np.searchsorted(offsets, starts, "right") - 1,
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values in each sentence."""
        return np.bincount(
            self.sentence, word_values[self.words], len(self.text)
        ).astype(float)


def _sentence_starts(is_sentence_end: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_sentence_start = np.append(True, is_sentence_end)
    is_sentence_start[offsets] = True
    bounds = np.flatnonzero(is_sentence_start)
    chunk_counts = -(-np.diff(bounds) // MAX_SENTENCE_TOKENS)
    return np.repeat(bounds[:-1], chunk_counts) + MAX_SENTENCE_TOKENS * ranges(
        0, chunk_counts
    )


def _find_spelled_out_runs(
    runs: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, int]]:
    """Split runs of single letters at text boundaries and return the spans long enough to spell a word."""
    spans = []
    for start, end in runs[runs[:, 1] - runs[:, 0] >= _MIN_SPELLED_LETTERS].tolist():
        spans += pairwise(
            [
                start,
                *offsets[slice(*np.searchsorted(offsets, [start, end]))].tolist(),
                end,
            ]
        )
    return [(start, end) for start, end in spans if end - start >= _MIN_SPELLED_LETTERS]


def _candidate_words(token: str) -> list[str]:
    parts = _LETTERS_PATTERN.findall(token)
    step = MAX_WORD_LETTERS // 2
    windows = (
        word[start : start + MAX_WORD_LETTERS]
        for word in ("".join(parts), *parts)
        for start in range(0, max(len(word) - step, 1), step)
    )
    return [word for word in dict.fromkeys(windows) if len(word) > 1]
