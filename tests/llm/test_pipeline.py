"""Test the pipeline end to end on a small corpus that exercises every stage."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, generate_text
from tests.support import make_df
from wardlens.llm.tokenizer import default_tokenizer_file
from wardlens.sources.stages import read_stage

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
CLEAN = range(100, 200)
TOXIC = range(200, 240)
SHOUTED_COPY = 300
FOOTER = "\nRead more on the next page."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: generate_text(rng, 60) + FOOTER for doc_id in CLEAN}
    # The insults are synthetic test data.
    texts |= {
        doc_id: f"{generate_text(rng, 20)} nitwit {generate_text(rng, 20)} blockhead."
        for doc_id in TOXIC
    }
    texts[SHOUTED_COPY] = texts[150].removesuffix(FOOTER).upper()
    rows = EDGE_CASE_ROWS + [
        (doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()
    ]
    corpus = make_df(spark, "doc_id long, text string, source string", rows)
    extra_columns = F.length("text").cast("long").alias("n_chars"), *(
        F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    corpus.select("*", *extra_columns).coalesce(2).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in texts if doc_id % 5]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(path), f"{path}/out")
    return path


@pytest.fixture(scope="module")
def results(spark, folder):
    return [read_stage(spark, f"{folder}/out", name).collect() for name in STAGE_NAMES]


def test_stages_before_packing_preserve_schema(spark, folder):
    expected = spark.read.parquet(f"{folder}/documents.parquet").dtypes
    assert all(
        read_stage(spark, f"{folder}/out", name).dtypes == expected
        for name in STAGE_NAMES[:-1]
    )


def test_filter_stages_remove_toxic_and_duplicate_content(results):
    non_toxic, line_deduped, simhash_deduped, _, _ = results
    assert Counter(row.doc_id for row in non_toxic) == Counter(
        [*(row[0] for row in EDGE_CASE_ROWS), *CLEAN, SHOUTED_COPY]
    )
    assert len(line_deduped) == len(non_toxic)
    assert [row.doc_id for row in line_deduped if FOOTER in (row.text or "")] == [
        CLEAN[0]
    ]
    assert all(
        row.n_chars == len(row.text) for row in line_deduped if row.text is not None
    )
    assert Counter(row.doc_id for row in simhash_deduped) == Counter(
        [1, 4, 5, 5, None, 6, *CLEAN]
    )


def test_packed_token_ids_match_mixed_documents(results):
    *_, mixed_rows, chunks = results
    assert set(Counter(mixed_rows).values()) == {1, 2}
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter(
        (row.doc_id, token)
        for row in mixed_rows
        for token in [*tokenizer.encode(row.text).ids, 2]
    )
    actual = Counter(
        (row.doc_id, token)
        for row in chunks
        for token in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert actual == expected


def test_rerun_skips_completed_stages(spark, folder):
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    assert len(list(folder.glob("out/*/run-*"))) == len(STAGE_NAMES)


def test_empty_corpus_returns_no_chunks(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_all_stages_handle_invalid_utf8(spark, folder):
    # The text is intentionally malformed.
    invalid_utf8_expr = (
        "concat('a line that is long enough ', string(unhex('FF80')), id)"
    )
    docs = spark.range(2, numPartitions=1).selectExpr(
        "id as doc_id", f"{invalid_utf8_expr} as text", "'a' as source"
    )
    assert all(
        stage(spark, docs, str(folder)).select("doc_id").collect()
        for _, stage in corpus_pipeline.STAGES
    )
