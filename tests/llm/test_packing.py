"""Test sequence packing: the plan against its bounds, and the sequences by round-tripping the token ids."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import make_df
from wardlens.errors import UnusableData
from wardlens.llm.pack_plan import fit_repeats, full_patterns, plan_packing
from wardlens.llm.packing import chunk_documents, pack, assemble_sequences
from wardlens.llm.queries import packed_pieces, read
from wardlens.llm.tokenizer import default_tokenizer_file


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        for chunk_index, end in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def test_full_patterns_sum_to_capacity():
    assert full_patterns(5).tolist() == [
        [5, 0, 0],
        [4, 1, 0],
        [3, 2, 0],
        [3, 1, 1],
        [2, 2, 1],
    ]


def test_repeats_satisfy_least_squares_optimality_conditions():
    patterns = full_patterns(24)
    histogram = np.append(0, np.random.default_rng(0).integers(0, 500, 24))
    repeats = fit_repeats(patterns, histogram)
    length_counts = np.array(
        [np.bincount(pattern, minlength=25)[1:] for pattern in patterns]
    )
    negative_gradient = length_counts @ (histogram[1:] - repeats @ length_counts)
    assert (
        repeats.min() >= 0
        and negative_gradient.max() < 0.1
        and np.abs(negative_gradient[repeats > 0]).max() < 0.5
    )


@pytest.mark.parametrize(
    "capacity, pieces", [(1, 5), (64, 40), (1024, 10**3), (1024, 10**10), (4099, 10**5)]
)
def test_plan_assigns_each_chunk_once_with_little_padding(capacity, pieces):
    length_weights = np.append(0, np.exp(-2.5 * np.arange(capacity) / capacity))
    histogram = np.random.default_rng(0).multinomial(
        pieces, length_weights / length_weights.sum()
    )
    plan = plan_packing(histogram)
    assigned_counts = np.zeros_like(histogram)
    for pattern, repeats in plan.items():
        assert 0 < sum(pattern) <= capacity
        np.add.at(assigned_counts, list(pattern), repeats)
    assert (assigned_counts == histogram).all()
    assert (
        plan.total()
        <= math.ceil(1.005 * (histogram @ np.arange(capacity + 1)) / capacity) + 1
    )


def test_plan_outperforms_best_fit_on_adversarial_lengths():
    lengths = [51, 27, 26, 23, 23] * 600
    assert plan_packing(np.bincount(lengths, minlength=101)).total() < 1100


def test_sequences_preserve_token_ids_of_edge_case_rows(spark):
    packed_df = pack(
        chunk_documents(
            make_edge_case_documents(spark),
            default_tokenizer_file(),
            end_id=2,
            capacity=64,
        ),
        capacity=64,
    )
    actual = Counter()
    for row in assemble_sequences(packed_df).collect():
        assert len(row.ids) == 4 * sum(row.lengths) <= 4 * 64
        end_offsets = 4 * np.cumsum(row.lengths)
        actual.update(
            (doc_id, row.ids[end - 4 * n : end])
            for doc_id, n, end in zip(row.doc_ids, row.lengths, end_offsets)
        )
    assert actual == Counter(
        (chunk[0], chunk[-1]) for chunk in reference_chunks(EDGE_CASE_ROWS, 64)
    )


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    df = make_df(
        spark,
        "length int, rank string, offset string",
        [(3, "r", "old"), (3, "r", "old"), (2, None, None)],
    )
    assert sorted(pack(df, 8).collect()) == [
        (2, None, 6, 0),
        (3, "r", 0, 0),
        (3, "r", 3, 0),
    ]
    with pytest.raises(UnusableData):
        pack(df, 2)


def test_empty_input_returns_no_sequences(spark):
    assert pack(
        chunk_documents(make_documents(spark, []), default_tokenizer_file(), end_id=2)
    ).isEmpty()


def test_query_packs_all_chunks_without_gaps(spark, tiny_dir):
    packed_pdf = packed_pieces(spark, tiny_dir).toPandas().sort_values("offset")
    expected_chunks = reference_chunks(
        read(spark, tiny_dir, "documents").collect(), 1024
    )
    actual_chunks = packed_pdf[
        ["doc_id", "piece", "start", "length", "ids_crc32"]
    ].itertuples(index=False, name=None)
    assert sorted(actual_chunks) == sorted(
        (*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in expected_chunks
    )
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        packed_pdf.offset == end_offsets - packed_pdf.length
    ).all() and end_offsets.max() <= 1024
    assert packed_pdf.sequence_id.nunique() <= 1.02 * packed_pdf.length.sum() / 1024
