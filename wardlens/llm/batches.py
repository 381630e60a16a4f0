"""Helpers for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Splitting or encoding a text takes roughly 20 times its size in memory.
SLICE_BYTES = 4 << 20


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield similarly sized ``(row slice, texts)`` chunks of at most ``max_bytes`` plus one text. Nulls become empty."""
    if not len(texts):
        return
    texts = texts.cast(pa.string()).fill_null("")
    end_offsets = pc.binary_length(texts).to_numpy().cumsum()
    num_slices = end_offsets[-1] // max_bytes + 1
    boundaries = (
        np.searchsorted(
            end_offsets, np.arange(1, num_slices) * end_offsets[-1] // num_slices
        )
        + 1
    )
    for start, stop in pairwise(sorted({0, *boundaries.tolist(), len(texts)})):
        yield slice(start, stop), texts[start:stop]
        # Arrow's pool would otherwise retain memory that the JVM needs, even while this worker is idle.
        pa.default_memory_pool().release_unused()


def to_utf8_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each string's start offset, followed by the final end offset."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`to_utf8_buffers`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, the word IDs, and each text's offsets into those IDs."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_id = pc.index(encoded.dictionary, "").as_py()
    if empty_id < 0:
        return encoded.dictionary, word_ids, offsets
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_positions = np.flatnonzero(word_ids == empty_id)
    vocabulary = pa.concat_arrays(
        [encoded.dictionary[:empty_id], encoded.dictionary[empty_id + 1 :]]
    )
    return (
        vocabulary,
        np.delete(word_ids - (word_ids > empty_id), empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into about ``batch_size`` rows per batch, never splitting a key across batches."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            keys = combined[key].to_numpy()
            if last_key_start := int(np.searchsorted(keys, keys[-1])):
                yield combined.slice(0, last_key_start)
            pending = [combined.slice(last_key_start)]
    yield from pending
