"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import spread
from wardlens.functions.values import predict_label
from wardlens.llm.columns import hex_digits
from wardlens.llm.embedding_dedup import embedding_groups
from wardlens.llm.line_dedup import LineDedup
from wardlens.llm.mixing import Mix, cyclic_weights
from wardlens.llm.packing import chunk_documents, pack
from wardlens.llm.quality import QualityModel
from wardlens.llm.simhash import near_duplicate_groups
from wardlens.llm.sketches import BottomK
from wardlens.llm.svm import TextClassifier
from wardlens.llm.token_counts import count_section_tokens, paragraph_sections
from wardlens.llm.tokenizer import default_tokenizer_file
from wardlens.llm.toxicity import ToxicityModel
from wardlens.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, derive_seed_hosts

DECISION_THRESHOLD = 0.3
END_OF_DOCUMENT = 2
MIX = Mix(budget=1.5, max_passes=2)
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Words that mark a host name as gambling, adult content, drug sales or link spam.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(spread(read(spark, data_dir, "documents")))
    return groups_df.select(
        "doc_id", hex_digits("fingerprint").alias("fingerprint"), "component_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return LineDedup().apply(
        read(spark, data_dir, "documents").select("doc_id", "text"),
        count_as="lines_removed",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 25% of the labels from training."""
    documents = read(spark, data_dir, "documents")
    return _score_documents(
        documents,
        toxicity_model(documents, read(spark, data_dir, "labels")),
        _is_toxicity_holdout(),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out 20% of the labels from training."""
    documents = read(spark, data_dir, "documents")
    held_out = _id_checksum() % 5 == 0
    return _score_documents(
        documents,
        QualityModel.fit(documents, read(spark, data_dir, "labels").filter(~held_out)),
        held_out,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to host reputation."""
    pages = read(spark, data_dir, "pages")
    return filter_urls(
        pages, URL_RULES, derive_seed_hosts(pages, URL_RULES, BLOCKED_HOST_WORDS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of 1.5 times the corpus size."""
    documents = read(spark, data_dir, "documents")
    plan_df = MIX.plan(documents, cyclic_weights(documents, SOURCE_WEIGHTS))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch of five-word shingles and its distinct shingle count."""
    return BottomK().fingerprints(spread(read(spark, data_dir, "documents")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    return pack(
        checksummed_pieces(spread(read(spark, data_dir, "documents"))).drop("ids")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the minimum id in its group."""
    return embedding_groups(read(spark, data_dir, "embeddings"))


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per paragraph, assigning tokens that span a boundary to the paragraph with the largest overlap."""
    documents = spread(read(spark, data_dir, "documents"))
    return count_section_tokens(
        documents, paragraph_sections("text"), default_tokenizer_file(), rule="largest"
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the model used by :func:`toxicity_scores`."""
    return ToxicityModel.fit(documents, labels.filter(~_is_toxicity_holdout()))


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into token chunks and add a CRC-32 checksum of each chunk's ``ids``."""
    return chunk_documents(
        documents, default_tokenizer_file(), END_OF_DOCUMENT
    ).withColumn("ids_crc32", F.crc32("ids"))


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string"))


def _is_toxicity_holdout() -> Column:
    return _id_checksum() % 4 == 2


def _score_documents(
    documents: DataFrame, model: TextClassifier, held_out: Column
) -> DataFrame:
    scored_df = spread(documents).select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted",
        predict_label("score", inclusive=True, threshold=DECISION_THRESHOLD),
    )
