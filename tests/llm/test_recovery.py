"""Test that results are unchanged after losing an executor's shuffle files and cached blocks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents, generate_text
from wardlens.llm.mixing import Mix, cyclic_weights
from wardlens.llm.packing import pack
from wardlens.llm.simhash import drop_near_duplicates


def simulate_executor_loss(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def mixed(rows):
    return Mix(budget=1.5, max_passes=2).apply(rows, cyclic_weights(rows, (5, 2, 1)))


def packed(rows):
    return pack(rows.withColumn("length", F.col("doc_id") % 7 + 1), capacity=16)


@pytest.mark.parametrize("operator", [drop_near_duplicates, mixed, packed])
def test_results_are_unchanged_after_executor_loss(spark, operator):
    rng = random.Random(0)
    texts = rng.choices([generate_text(rng, 30) for _ in range(60)], k=120)
    result_df = operator(
        make_documents(spark, texts)
        .withColumn("source", F.expr("string(doc_id % 3)"))
        .repartition(3)
    )
    expected = Counter(result_df.collect())
    simulate_executor_loss(spark)
    assert expected and Counter(result_df.collect()) == expected
