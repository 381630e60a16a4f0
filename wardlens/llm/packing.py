"""Pack documents into as few fixed-length training sequences as possible, splitting only oversized documents.

Spark counts the chunks by length, :mod:`wardlens.llm.pack_plan` turns that histogram into patterns, and each
chunk is assigned a slot by its rank among chunks of the same length. The plan is global, so packing efficiency
does not degrade with the number of partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import create_local_table, store
from wardlens.errors import UnusableData
from wardlens.functions.values import nested_literal, seeded_hash
from wardlens.llm.batches import counts_to_offsets, ranges, iter_text_slices
from wardlens.llm.columns import sanitize_utf8, wrap_row_in_struct
from wardlens.llm.pack_plan import Pattern, plan_packing
from wardlens.llm.prefix_sums import rows_per_range, with_prefix_sum
from wardlens.llm.tokenizer import broadcast_encoder

CAPACITY = 1024

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. The output columns are ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32 values). A null
    or empty text yields only ``end_id``. Duplicate rows and rows with a null id are chunked independently, and
    other columns are ignored. Empty input produces empty output.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                token_ids, offsets = encoder.value.encode(texts)
                terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    return documents.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    ).mapInArrow(tokenize_and_chunk, _CHUNKS_SCHEMA)


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, leaving no gaps between chunks.

    Duplicate rows get separate slots. Existing ``sequence_id`` and ``offset`` columns are overwritten, and other
    columns pass through. Raises ``UnusableData`` if a length is null or not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    wrapped_df = store(
        wrap_row_in_struct(
            chunks,
            length=F.col("length").cast("long"),
            serial=F.monotonically_increasing_id(),
        )
    )
    counts = dict(
        wrapped_df.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in counts:
        raise UnusableData(
            f"{counts[None]} pieces have no length between 1 and {capacity}."
        )
    histogram = np.array([counts.get(length, 0) for length in range(capacity + 1)])

    # Lengths are skewed (half of all chunks may be full), so scale the number of ranges with each length's count.
    ranges_per_length = histogram // rows_per_range(spark, int(histogram.sum())) + 1
    random_key = seeded_hash(["serial"], "pack")
    key_range = F.pmod(
        random_key,
        nested_literal(ranges_per_length.tolist(), "array<long>")[F.col("length")],
    )
    ranked_df = with_prefix_sum(
        wrapped_df, "rank", F.lit(1), ["length"], key_range, [random_key]
    )

    # The plan is safe to broadcast: it has a few slots per length, regardless of the number of chunks.
    slots_df = F.broadcast(
        create_local_table(spark, _SLOTS_SCHEMA, _iter_slots(plan_packing(histogram)))
    )
    assigned_df = ranked_df.join(slots_df, "length").filter(
        "rank >= first_rank and rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div each")
    offset = F.expr("first_offset + (rank - first_rank) % each * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    ).alias("ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id",
        token_ids,
        F.expr("parts.doc_id as doc_ids"),
        F.expr("parts.length as lengths"),
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths.astype(np.int64) // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = ranges(0, chunk_counts)
    end = (
        doc_lengths[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    length = np.minimum(end, capacity)
    buffers = [
        None,
        pa.py_buffer((token_ids.itemsize * counts_to_offsets(length)).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
        }
    )


def _iter_slots(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range, chunks per sequence, and first sequence and offset for each pattern and length."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * repeats, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
