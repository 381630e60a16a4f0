"""Test weighted source mixing: targets against hand-computed values, ordering against fair queueing properties."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, make_df, physical_plan, run_sql
from wardlens.llm.mixing import Mix, cyclic_weights
from wardlens.llm.queries import source_mix
from wardlens.llm.queries_sql import SOURCE_SIZES_SQL

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with three sources of 500, 6,000 and 1,500 words."""
    sizes = [1, 3, 5, 7, 9]
    rows = [
        ("word " * size, source)
        for source, n in (("a", 20), ("b", 240), (None, 60))
        for size in sizes * n
    ]
    random.Random(0).shuffle(rows)
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )


@pytest.fixture(scope="module")
def plan(corpus):
    return (
        Mix(1.5, 2)
        .plan(corpus, cyclic_weights(corpus, (5, 4, 1)))
        .toPandas()
        .fillna({"source": "none"})
    )


def test_small_source_shortfall_is_redistributed_by_weight(plan):
    source_stats = plan.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum")
    )
    assert source_stats.target.to_dict() == pytest.approx(
        {"a": 1000, "b": 8800, "none": 2200}
    )
    assert ((source_stats.taken - source_stats.target).abs() < 9).all()
    assert 12_000 - 9 < plan.taken.sum() <= 12_000
    assert set(plan.taken / plan["size"]) == {1, 2}


def test_sources_are_interleaved_in_target_proportions(plan):
    stream = plan.explode("positions").sort_values("positions")
    assert (
        stream.positions.tolist() == (stream["size"].cumsum() - stream["size"]).tolist()
    )
    virtual_finish_times = stream.groupby("source")["size"].cumsum() / stream.target
    assert (np.diff(virtual_finish_times) >= 0).all()
    assert not stream[stream.source == "b"].doc_id[:100].is_monotonic_increasing


def test_row_order_matches_plan_after_repartitioning(corpus, plan):
    mixed_df = Mix(1.5, 2).apply(
        corpus.repartition(5), cyclic_weights(corpus, (5, 4, 1))
    )
    assert [row.doc_id for row in mixed_df.collect()] == plan.explode(
        "positions"
    ).sort_values("positions").doc_id.tolist()


def test_samples_non_empty_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    weights = make_df(
        spark,
        "source string, weight double",
        [("a", 1), ("b", 1), (None, 1), ("c", 0), ("absent", 9)],
    )
    actual = Mix(1.0, 2).apply(docs, weights).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row + CONFLICTING_COLUMN_NAMES for row in 2 * EDGE_CASE_ROWS[3:8]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows)
    plan_df = Mix(1.5, 2).plan(corpus, cyclic_weights(corpus, [1]))
    assert plan_df.select("target", "taken").collect() == [(0, 0)] * len(rows)


def test_query_avoids_python_udfs_and_approximates_targets(spark, data_dir):
    mix_df = source_mix(spark, data_dir)
    assert not any(keyword in physical_plan(mix_df) for keyword in ("Python", "Arrow"))
    mix_pdf = mix_df.toPandas()
    assert_same_rows(
        mix_pdf[["doc_id", "size", "source_size"]].to_dict("records"),
        run_sql(SOURCE_SIZES_SQL, data_dir),
    )
    source_stats = mix_pdf.groupby("source", dropna=False).agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() < source_stats["size"]
    ).all()
