"""Test bottom-k sketches against the exact shingle sets they approximate."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents, make_edge_case_documents
from tests.support import collect_by_key, make_df, physical_plan
from wardlens.llm.sketches import BottomK

SKETCHES = BottomK(k=256)


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def collect_estimates(spark, pairs):
    sketches_df = make_df(spark, "a string, b string", pairs).select(
        *(SKETCHES.sketch(name).alias(name) for name in "ab")
    )
    metrics = (
        SKETCHES.resemblance("a", "b"),
        SKETCHES.containment("a", "b"),
        SKETCHES.distinct_count("a"),
    )
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (make_numbered_words(0, 24), make_numbered_words(10, 44)),
        ("Two  words", "two\nwords"),
        (None, ""),
        ("a", " "),
        ("x " * 9, "y"),
    ]
    assert collect_estimates(spark, pairs) == [
        (10 / 40, 10 / 20, 20),
        (1, 1, 1),
        (1, 1, 0),
        (0, 0, 1),
        (0, 0, 1),
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    overlapping, contained = collect_estimates(
        spark,
        [
            (make_numbered_words(0, 8004), make_numbered_words(n, 12_004))
            for n in (4000, 0)
        ],
    )
    assert overlapping == pytest.approx((1 / 3, 1 / 2, 8000), rel=0.2)
    assert contained[:2] == (pytest.approx(2 / 3, rel=0.15), 1)


def test_merged_partial_sketches_match_full_text_sketch(spark):
    texts = [
        ("parts", make_numbered_words(start, start + 504))
        for start in range(0, 2000, 500)
    ]
    df = make_df(
        spark,
        "key string, text string",
        [*texts, ("whole", make_numbered_words(0, 2004)), (None, None)],
    )
    sketches_df = df.select("key", SKETCHES.sketch("text").alias("sketch"))
    merged = collect_by_key(SKETCHES.merge_by(sketches_df, ["key"]), "key")
    assert (
        merged["parts"].sketch == merged["whole"].sketch and merged[None].sketch == []
    )
    merge_expr = F.aggregate(
        F.collect_list("sketch"), F.array().cast("array<long>"), SKETCHES.merge
    )
    assert (
        sketches_df.filter("key = 'parts'").agg(merge_expr).first()[0]
        == merged["whole"].sketch
    )


def test_sketches_edge_case_rows_without_python_udfs(spark):
    fingerprints_df = SKETCHES.fingerprints(
        make_edge_case_documents(spark).repartition(2)
    )
    assert not any(
        keyword in physical_plan(fingerprints_df) for keyword in ("Python", "Arrow")
    )
    assert sorted(len(row.sketch) for row in fingerprints_df.collect()) == [
        0,
        0,
        0,
        2,
        2,
        2,
        4,
        4,
        256,
    ]
    assert SKETCHES.fingerprints(make_documents(spark, [])).isEmpty()
