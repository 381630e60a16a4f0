"""Exact and fuzzy line-level deduplication based on edit distance.

Two lines within ``k`` edits become equal when at most ``k`` characters are deleted from each (FastSS; Bocek
et al., 2007). Each line's deletion variants are hashed and used as join keys, candidate pairs are verified by
edit distance, and the first occurrence is kept.

The number of variants grows with line length, so two lossless prefilters skip this work for most lines. Exact
duplicates are detected by digest. And since ``k`` edits leave one of ``k + 1`` segments intact, a line that
shares no segment with another cannot have a near-duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import MAX_BROADCAST_ROWS, broadcast_if_small, store
from wardlens.functions.values import quoted
from wardlens.llm.columns import (
    WHITE_SPACE,
    sanitize_utf8,
    wrap_row_in_struct,
    bind_once,
)

_DOCUMENT_KEY_COLUMNS = ["doc_key", "text_hash"]
_VARIANTS_SCHEMA = "place struct<doc_key: long, text_hash: long, line_no: int>, variant long, gaps long, is_new boolean"
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_VARIANTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LineDedup:
    """Remove duplicate and near-duplicate lines across documents.

    Text is split on line feeds and lines are trimmed before comparison. A line is removed if any earlier line,
    ordered by ``doc_id`` and then position, is identical or, when both have at least ``min_chars`` characters,
    is within ``max_edits`` insertions, deletions or substitutions. Blank lines are kept.

    Tables of duplicate keys are broadcast in joins if they have at most ``broadcast_rows`` rows.
    """

    max_edits: int = 1
    min_chars: int = 16
    broadcast_rows: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_chars:
            raise ValueError("max_edits must lie between 0 and min_chars - 1.")

    def apply(self, documents: DataFrame, count_as: str | None = None) -> DataFrame:
        """Remove duplicate lines from each row's ``text``, optionally recording their count in column ``count_as``.

        Null text stays null, and text with all lines removed becomes empty. Rows with a null ID have the lowest
        priority. Rows with the same ID and text are treated as one document and keep the same lines. Other columns
        pass through, but an existing ``count_as`` column is overwritten. Empty input produces empty output.
        """
        duplicate_positions = self.repeats(documents).select("place.*")
        lines_to_drop = duplicate_positions.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
            F.collect_set("line_no").alias("gone")
        )

        def rebuild_text(lines: Column) -> Column:
            retained_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), "gone"
            )
            return F.array_join(
                F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        is_unchanged = F.col("gone").isNull()
        text = F.when(is_unchanged, F.col("row.text")).otherwise(
            bind_once(F.split("row.text", "\n"), rebuild_text)
        )
        updated_row = F.col("row").withField("text", text)
        if count_as:
            updated_row = updated_row.withField(
                quoted(count_as), F.when(is_unchanged, 0).otherwise(F.size("gone"))
            )
        rows = wrap_row_in_struct(documents, **_document_keys()).join(
            lines_to_drop.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS, "left"
        )
        return rows.select(updated_row.alias("row")).select("row.*")

    def repeats(self, documents: DataFrame) -> DataFrame:
        """Return each duplicate line's position (``place``), an ``earlier`` match's position and their edit ``distance``.

        Positions are structs with the fields ``doc_key``, ``text_hash`` and ``line_no``.
        """
        exploded = _with_document_keys(documents).select(
            *_DOCUMENT_KEY_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        with_length = _with_line_positions(exploded).withColumn(
            "chars", F.length("line")
        )
        digest = F.when(F.col("chars") > 0, F.unhex(F.md5("line"))).alias("digest")
        segments = F.when(F.col("chars") >= self.min_chars, self._segment_keys()).alias(
            "segments"
        )
        lines = store(with_length.select("place", digest, segments)).dropna(
            subset="digest"
        )

        digest_counts = lines.groupBy("digest").agg(
            F.min("place").alias("earlier"), F.count("*").alias("copies")
        )
        duplicate_digests = broadcast_if_small(
            digest_counts.filter("copies > 1").drop("copies"), self.broadcast_rows
        )
        joined = lines.join(duplicate_digests, "digest", "left")
        is_duplicate = F.expr("(place > earlier) is true")
        exact_duplicates = joined.filter(is_duplicate).select(
            "place", "earlier", F.lit(0).alias("distance")
        )
        if not self.max_edits:
            return exact_duplicates
        candidates = self._texts_at(
            documents, self._sharing_a_segment(joined.filter(~is_duplicate))
        )
        return exact_duplicates.unionByName(self._near_copies(candidates))

    def _segment_keys(self) -> Column:
        """Hash segments of ``line`` into blocking keys. Any two lines within ``max_edits`` share at least one key.

        Segment width is based on the shorter line. Either some segment ``n`` before the last is intact and
        shifted by at most ``n`` positions, or those segments contain all the edits and the lines share a suffix.
        """
        keys = []
        for length_diff in (0, self.max_edits):
            width = F.floor((F.col("chars") - length_diff) / (self.max_edits + 1)).cast(
                "int"
            )
            keys.append(F.xxhash64(F.lit(self.max_edits), F.right("line", width)))
            for segment_no in range(self.max_edits):
                starts = (
                    segment_no * width + shift + 1
                    for shift in range(-segment_no, segment_no + 1)
                )
                keys += [
                    F.xxhash64(F.lit(segment_no), F.substr("line", start, width))
                    for start in starts
                ]
        return F.array_distinct(F.array(*keys))

    def _sharing_a_segment(self, lines: DataFrame) -> DataFrame:
        segments = lines.select("place", F.explode("segments").alias("segment"))
        shared_segments = segments.join(
            self._repeated(segments, "segment"), "segment", "left_semi"
        )
        return store(shared_segments.select("place.*").distinct())

    def _repeated(self, df: DataFrame, key: str) -> DataFrame:
        return broadcast_if_small(
            df.groupBy(key).count().filter("count > 1").select(key), self.broadcast_rows
        )

    def _texts_at(self, documents: DataFrame, positions: DataFrame) -> DataFrame:
        """Return ``place`` and ``line`` for the given positions, rescanning and splitting each document at most once."""
        line_nos_by_doc = positions.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
            F.collect_list("line_no").alias("wanted")
        )
        line_nos_by_doc = line_nos_by_doc.hint(
            "broadcast" if positions.count() <= self.broadcast_rows else "shuffle_hash"
        )

        def select_lines(lines: Column) -> Column:
            return F.transform(
                "wanted",
                lambda line_no: F.struct(
                    line_no.alias("line_no"), lines[line_no].alias("line")
                ),
            )

        matched_docs = _with_document_keys(documents).join(
            line_nos_by_doc, _DOCUMENT_KEY_COLUMNS
        )
        return store(
            _with_line_positions(
                matched_docs.select(
                    *_DOCUMENT_KEY_COLUMNS,
                    F.inline(bind_once(F.split("text", "\n"), select_lines)),
                )
            ).distinct()
        )

    def _near_copies(self, lines: DataFrame) -> DataFrame:
        """Find the distinct ``lines`` that are within ``max_edits`` of an earlier line.

        A match through a variant holds equally for all lines that produce that variant from the same deletion
        positions (``gaps``), so each line is compared only with the earliest line in each such group.
        """
        max_edits = self.max_edits
        variants = lines.mapInArrow(
            lambda batches: _variant_batches(batches, max_edits), _VARIANTS_SCHEMA
        )
        shared_keys = self._repeated(variants.filter("is_new"), "variant")
        shared_variants = store(
            variants.join(shared_keys, "variant", "left_semi").drop("is_new")
        )
        earliest = (
            shared_variants.groupBy("variant", "gaps")
            .agg(F.min("place").alias("earlier"))
            .drop("gaps")
        )
        pairs = (
            shared_variants.join(earliest, "variant")
            .filter("earlier < place")
            .select("place", "earlier")
            .distinct()
        )
        pairs_with_text = pairs.join(lines, "place").join(
            lines.toDF("earlier", "earlier_line"), "earlier"
        )

        @F.arrow_udf("int")
        def edit_distance_udf(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _bounded_edit_distance(*pair, max_edits)
                    for pair in zip(left.to_pylist(), right.to_pylist())
                ],
                pa.int32(),
            )

        scored_pairs = pairs_with_text.withColumn(
            "distance", edit_distance_udf("line", "earlier_line")
        )
        first_match = F.min(
            F.when(F.col("distance") <= max_edits, F.struct("earlier", "distance"))
        ).alias("match")
        return (
            scored_pairs.groupBy("place")
            .agg(first_match)
            .dropna(subset="match")
            .select("place", "match.*")
        )


def _document_keys() -> dict[str, Column]:
    return {
        "doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "text_hash": F.xxhash64("text"),
    }


def _with_document_keys(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text").withColumns(
        _document_keys() | {"text": sanitize_utf8("text")}
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    position = F.struct(*_DOCUMENT_KEY_COLUMNS, "line_no")
    return lines.select(
        position.alias("place"), F.btrim("line", F.lit(WHITE_SPACE)).alias("line")
    )


def _variant_batches(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield each line's deletion variants. ``is_new`` is false for duplicates caused by a run of equal characters."""

    def build_batch(
        positions: pa.Array, chunks: list[tuple[np.ndarray, ...]]
    ) -> pa.RecordBatch:
        row, variant, gaps = (
            np.concatenate(column).view(np.int64) for column in zip(*chunks)
        )
        is_new = np.append(True, (np.diff(variant) != 0) | (np.diff(row) != 0))
        return pa.record_batch(
            {
                "place": positions.take(row),
                "variant": variant,
                "gaps": gaps,
                "is_new": is_new,
            }
        )

    for batch in batches:
        chunks, num_buffered = [], 0
        for row, line in enumerate(batch["line"]):
            symbols = (
                np.frombuffer(line.as_py().encode("utf-32-le"), np.uint32).astype(
                    np.uint64
                )
                + 1
            )
            for variants, gaps in _deletion_hashes(symbols, max_edits):
                chunks.append((np.full(len(variants), row, np.int64), variants, gaps))
                if (
                    num_buffered := num_buffered + len(variants)
                ) >= _VARIANTS_PER_BATCH:
                    yield build_batch(batch["place"], chunks)
                    chunks, num_buffered = [], 0
        if num_buffered:
            yield build_batch(batch["place"], chunks)


def _deletion_hashes(
    symbols: np.ndarray, max_edits: int, start: int = 0, gap_hash: int = 0
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield polynomial hashes of variants and their deletion positions, for up to ``max_edits`` deletions from ``start`` on."""
    powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE))
    terms = symbols * powers[1:]
    shifted_terms = symbols * powers[:-1]
    if not gap_hash:
        yield terms.sum(keepdims=True), np.zeros(1, np.uint64)
    variants = terms.cumsum() - terms + shifted_terms.sum() - shifted_terms.cumsum()
    gap_hashes = np.full(len(symbols), gap_hash, np.uint64) * _HASH_BASE + np.arange(
        1, len(symbols) + 1, dtype=np.uint64
    )
    yield variants[start:], gap_hashes[start:]
    if max_edits > 1:
        for position in range(start, len(symbols)):
            yield from _deletion_hashes(
                np.delete(symbols, position),
                max_edits - 1,
                position,
                gap_hashes[position],
            )


def _bounded_edit_distance(left: str, right: str, max_edits: int) -> int:
    """Return the edit distance, or a value above ``max_edits`` if exceeded. Linear in length, unlike Spark's ``levenshtein``."""
    prefix_len = len(commonprefix([left, right]))
    left, right = left[prefix_len:], right[prefix_len:]
    if not (left and right and max_edits):
        return max(len(left), len(right))
    return 1 + min(
        _bounded_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )
