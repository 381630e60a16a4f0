"""Test the encoder against the reference tokenizer, and token counts against a per-token allocation."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, make_df
from wardlens.llm.queries import paragraph_token_counts, read
from wardlens.llm.token_counts import (
    ALLOCATION_RULES,
    count_field_tokens,
    count_section_tokens,
    paragraph_sections,
)
from wardlens.llm.tokenizer import Encoder, default_tokenizer_file

FRAGMENTS = [*"  \n\t\u00a0\u2003\x85\x1cé😀—", "the", "'s", "42", "<|endoftext|>"]
SECTIONED_DOCUMENTS_SCHEMA = "doc_id long, text string, spans array<struct<name: string, start: long, length: long>>"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(default_tokenizer_file())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encoder_matches_tokenizer_ids_and_offsets(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    text_array = pa.array(["sliced off", *texts])[1:]
    ids, offsets = encoder.encode(text_array)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]
    assert [list(zip(*spans)) for spans in encoder.spans(text_array)] == [
        encoding.offsets for encoding in expected
    ]


def test_full_word_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr("wardlens.llm.tokenizer._MEMORY_BYTES", 3000)
    encoder = Encoder(tokenizer.to_str())
    rng = random.Random(0)
    for text in (generate_text(rng, 100) for _ in range(20)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_spanning_sections_follow_allocation_rule(spark, tokenizer, rule):
    rng = random.Random(0)
    rows = []
    expected_tokens = Counter()
    expected_crossing = Counter()
    for doc_id in range(20):
        text = generate_text(rng, 20) + " çà 😀 internationalization"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=30))
        spans = [span for span in pairwise(boundaries) if rng.random() < 0.8]
        rows.append(
            (
                doc_id,
                text,
                [
                    {"name": "s", "start": start, "length": end - start}
                    for start, end in spans
                ],
            )
        )
        for token_start, token_end in tokenizer.encode(
            text, add_special_tokens=False
        ).offsets:
            overlaps = +Counter(
                {
                    i: min(token_end, end) - max(token_start, start)
                    for i, (start, end) in enumerate(spans)
                }
            )
            expected_crossing.update((doc_id, i) for i in overlaps if len(overlaps) > 1)
            if rule == "proportional" and overlaps:
                expected_tokens.update(
                    {
                        (doc_id, i): overlap / overlaps.total()
                        for i, overlap in overlaps.items()
                    }
                )
            else:
                expected_tokens[
                    doc_id,
                    min(
                        overlaps,
                        key=lambda i: -overlaps[i] * (rule == "largest"),
                        default=None,
                    ),
                ] += 1
    counts_df = count_section_tokens(
        make_df(spark, SECTIONED_DOCUMENTS_SCHEMA, rows),
        F.col("spans"),
        default_tokenizer_file(),
        rule,
    )
    actual = collect_by_key(counts_df, "doc_id", "section")
    assert {
        key: row.tokens for key, row in actual.items() if row.tokens
    } == pytest.approx(dict(expected_tokens))
    assert (
        +Counter({key: row.crossing_tokens for key, row in actual.items()})
        == expected_crossing
    )


def test_invalid_section_bounds_are_normalized(spark):
    bounds = [(-3, 5), (1, 3), (None, 2), (7, None), (8, 99)]
    spans = [
        None,
        *({"name": None, "start": start, "length": length} for start, length in bounds),
    ]
    documents_df = make_df(
        spark,
        SECTIONED_DOCUMENTS_SCHEMA,
        [(1, "one two three", spans), (2, "one two", None)],
    )
    counts_df = count_section_tokens(
        documents_df, F.col("spans"), default_tokenizer_file()
    ).select("start", "end", "tokens")
    expected_sections = [
        (0, 0, 0),
        (0, 2, 1),
        (2, 4, 0),
        (4, 6, 1),
        (7, 7, 0),
        (8, 13, 1),
    ]
    assert counts_df.collect() == [*expected_sections, (None, None, 0), (None, None, 2)]


def test_field_tokens_are_counted_in_concatenated_text(spark):
    documents_df = make_df(
        spark,
        "doc_id long, title string, note string, text string",
        [(1, "Hello world", None, "Bye")],
    )
    counts_df = count_field_tokens(
        documents_df, ["title", "note", "text"], default_tokenizer_file()
    ).select("name", "tokens")
    assert dict(counts_df.collect()) == {"title": 2, "note": 0, "text": 2, None: 2}


def test_section_counts_sum_to_token_total_for_edge_cases(spark, tokenizer):
    actual = count_section_tokens(
        make_edge_case_documents(spark),
        paragraph_sections("text"),
        default_tokenizer_file(),
    ).collect()
    expected = [
        (doc_id, len(tokenizer.encode(text or "")))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert [
        (row.doc_id, row.doc_tokens) for row in actual if row.section is None
    ] == expected
    assert sum(row.tokens for row in actual) == sum(count for _, count in expected)
    assert count_section_tokens(
        make_documents(spark, []), paragraph_sections("text"), default_tokenizer_file()
    ).isEmpty()


def test_paragraph_query_counts_each_token_once(spark, tiny_dir, tokenizer):
    totals_df = (
        paragraph_token_counts(spark, tiny_dir)
        .groupBy("doc_id")
        .agg(F.sum("tokens"), F.count("section"))
    )
    documents = read(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    assert set(totals_df.collect()) == {
        (doc_id, len(tokenizer.encode(text)), text.count("\n") + 1)
        for doc_id, text in documents
    }
