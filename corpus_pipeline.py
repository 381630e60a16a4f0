"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Handling of nulls, empty
texts, duplicate rows and extra columns is documented by each stage's operator. Run it with
``spark-submit corpus_pipeline.py INPUT OUTPUT``; an interrupted run resumes from its first incomplete stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import build_session, new_scratch_path
from wardlens.llm import queries
from wardlens.llm.line_dedup import LineDedup
from wardlens.llm.mixing import cyclic_weights
from wardlens.llm.packing import pack
from wardlens.llm.simhash import drop_near_duplicates
from wardlens.sources.files import Location
from wardlens.sources.stages import Stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    model = queries.toxicity_model(
        queries.read(spark, sf_dir, "documents"), queries.read(spark, sf_dir, "labels")
    )
    return model.keep_clean(docs, queries.DECISION_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear earlier in the corpus and recompute ``n_chars`` if present. No rows are dropped."""
    deduped_df = LineDedup().apply(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash group. Documents emptied by line deduplication form one group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in weighted source mix order; a document sampled twice appears twice."""
    return queries.MIX.apply(docs, cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a packed sequence."""
    return pack(queries.checksummed_pieces(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run :data:`STAGES` on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each output is written as Parquet under ``out_dir``, or a scratch directory, and read back for the next stage.
    Stages that have already completed there on the same input are skipped.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    input_paths = (
        Location(spark, f"{sf_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    docs, lineage = queries.read(spark, sf_dir, "documents"), {
        table.path: table.stamp() for table in input_paths
    }
    for name, stage in STAGES:
        stage_output = Stage(spark, out_dir, name).produce(
            lambda output: output.write_table(name, stage(spark, docs, sf_dir)),
            lineage,
            resume=True,
        )
        docs, lineage = stage_output.read_table(name), {"input": stage_output.path}
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.input, options.output)
