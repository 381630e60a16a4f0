"""Token counts per field or section that sum to the document's total token count.

Tokens can cross section boundaries, so encoding each section separately would not match what a model sees.
Instead, each document is encoded once, token character spans are interval-joined with section spans, and an
explicit rule allocates tokens that overlap multiple sections. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.values import as_column
from wardlens.llm.batches import ranges, iter_text_slices
from wardlens.llm.columns import sanitize_utf8, null_to_empty
from wardlens.llm.tokenizer import Encoder, broadcast_encoder

_SECTIONS_TYPE = "array<struct<name: string, start: long, length: long>>"
_COUNTS_SCHEMA = "doc_id long, section int, name string, start long, end long, tokens double, crossing_tokens long, doc_tokens long"


def _allocate_to_first(token: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    return np.diff(token, prepend=-1) > 0


def _allocate_to_largest(token: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    weights = np.zeros(len(token))
    weights[np.lexsort((-overlap, token))] = _allocate_to_first(token, overlap)
    return weights


def _allocate_proportionally(token: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    return overlap / np.bincount(token, overlap)[token]


# Each rule maps token-section overlaps, sorted by token and then section, to the fraction of the token allocated.
ALLOCATION_RULES: Mapping[str, Callable] = {
    "first": _allocate_to_first,
    "largest": _allocate_to_largest,
    "proportional": _allocate_proportionally,
}


def count_section_tokens(
    documents: DataFrame, sections: Column, tokenizer_file: str, rule: str = "largest"
) -> DataFrame:
    """Return one row per document section, plus one with a null ``section`` for tokens outside all sections.

    ``sections`` is an array of ``(name, start, length)`` in text order, measured in code points. A start that is
    null or precedes the end of the previous section is set to that end. Sections are truncated at the end of the
    text, and a null length gives an empty section.

    The output columns are ``doc_id``, ``section`` (zero-based), ``name``, ``start``, ``end``, ``tokens``,
    ``crossing_tokens`` (tokens that also overlap another section) and ``doc_tokens`` (the sum of the document's
    ``tokens``). ``rule`` allocates a crossing token to the ``first`` section it overlaps, to the section with the
    ``largest`` overlap (ties go to the earlier one), or to each section in ``proportional`` fractions.

    Null text and null section arrays are treated as empty. Duplicate rows and rows with null ids are counted
    normally, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"{rule!r} is none of the rules {list(ALLOCATION_RULES)}.")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)
    allocate = ALLOCATION_RULES[rule]

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                yield _count_batch(batch[row_slice], texts, encoder.value, allocate)

    input_df = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_utf8("text"),
        sections.cast(_SECTIONS_TYPE),
    )
    return input_df.toDF("doc_id", "text", "sections").mapInArrow(
        count_partition_tokens, _COUNTS_SCHEMA
    )


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    tokenizer_file: str,
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate the ``fields`` columns and apply :func:`count_section_tokens`. Nulls are treated as empty."""
    values = [null_to_empty(as_column(name).cast("string")) for name in fields]
    start = F.lit(0)
    sections = []
    for name, value in zip(fields, values):
        sections.append(_section_struct(F.lit(name), start, F.length(value)))
        start = start + F.length(value) + len(separator)
    text_df = records.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("spans"),
    )
    return count_section_tokens(text_df, F.col("spans"), tokenizer_file, rule)


def paragraph_sections(text: Column | str) -> Column:
    """Build one section per line, including its newline. The first is named ``lead`` and the rest ``body``."""

    def line_to_section(line: Column, index: Column) -> Column:
        return _section_struct(
            F.when(index == 0, "lead").otherwise("body"),
            F.lit(None),
            F.length(line) + 1,
        )

    return F.transform(F.split(text, "\n"), line_to_section)


def _section_struct(name: Column, start: Column, length: Column) -> Column:
    return F.struct(
        name.alias("name"),
        start.cast("long").alias("start"),
        length.cast("long").alias("length"),
    )


def _count_batch(
    batch: pa.RecordBatch, texts: pa.StringArray, encoder: Encoder, allocate: Callable
) -> pa.RecordBatch:
    section_counts = pc.list_value_length(batch["sections"]).fill_null(0).to_numpy()
    names, starts, lengths = batch["sections"].flatten().flatten()
    section_specs = zip(starts.to_pylist(), lengths.fill_null(0).to_pylist())
    doc_results, doc_token_counts = [], []
    for spans, count, num_chars in zip(
        encoder.spans(texts), section_counts.tolist(), pc.utf8_length(texts).to_pylist()
    ):
        bounds = _section_bounds(islice(section_specs, count), num_chars)
        doc_results.append((*bounds, *_attribute_tokens(*spans, *bounds, allocate)))
        doc_token_counts.append(len(spans[0]))

    start, end, token_counts, crossing_counts = map(np.concatenate, zip(*doc_results))
    doc_idx = np.repeat(np.arange(len(batch)), section_counts + 1)
    section_idx = ranges(0, section_counts + 1)
    is_sentinel = section_idx == section_counts[doc_idx]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": pa.array(section_idx, pa.int32(), mask=is_sentinel),
            "name": names.take(
                pa.array(np.arange(len(doc_idx)) - doc_idx, mask=is_sentinel)
            ),
            "start": pa.array(start, mask=is_sentinel),
            "end": pa.array(end, mask=is_sentinel),
            "tokens": token_counts,
            "crossing_tokens": crossing_counts,
            "doc_tokens": np.array(doc_token_counts)[doc_idx],
        }
    )


def _section_bounds(
    sections: Iterable[tuple[int | None, int]], num_chars: int
) -> np.ndarray:
    """Return ascending section starts and ends, with an empty sentinel appended for tokens outside all sections."""
    bounds, end = [], 0
    for start, length in sections:
        start = end if start is None else start
        clamped_start = min(max(start, end), num_chars)
        end = min(max(start + length, clamped_start), num_chars)
        bounds.append((clamped_start, end))
    return np.array([*bounds, (num_chars, num_chars)], np.int64).T


def _attribute_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    allocate: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join one document's tokens and sections, returning token and crossing-token counts per section."""
    first_section = np.searchsorted(ends, token_starts, "right")
    num_candidates = np.maximum(np.searchsorted(starts, token_ends) - first_section, 0)
    token, section = np.repeat(np.arange(len(first_section)), num_candidates), ranges(
        first_section, num_candidates
    )
    overlap = np.minimum(token_ends[token], ends[section]) - np.maximum(
        token_starts[token], starts[section]
    )
    token, section, overlap = (
        column[overlap > 0] for column in (token, section, overlap)
    )

    sections_per_token = np.bincount(token, minlength=len(first_section))
    is_crossing = sections_per_token[token] > 1
    weights = np.ones(len(token))
    if is_crossing.any():
        weights[is_crossing] = allocate(token[is_crossing], overlap[is_crossing])
    token_counts = np.bincount(section, weights, len(starts)).astype(float)
    token_counts[-1] = np.count_nonzero(sections_per_token == 0)
    return token_counts, np.bincount(section[is_crossing], minlength=len(starts))
