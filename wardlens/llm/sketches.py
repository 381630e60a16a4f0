"""Document fingerprints as bottom-k sketches of word shingles (Broder 1997; Beyer et al., SIGMOD 2007).

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes: a uniform sample of the shingles
that is consistent across documents. Everything here uses the DataFrame API, and only :meth:`BottomK.merge_by`
triggers a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.columns import hex_digits, bind_once, words

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Bottom-k sketch operations. Estimates are exact below ``k`` shingles; above, error is about ``1 / sqrt(k)``."""

    k: int = 128
    shingle_words: int = 5

    def fingerprints(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``sketch`` and ``distinct_shingles`` for each row, including duplicates and null ids.

        Other columns are ignored. Empty input returns an empty DataFrame.
        """
        sketches_df = documents.select("doc_id", self.sketch("text").alias("sketch"))
        return sketches_df.withColumn(
            "distinct_shingles", self.distinct_count("sketch")
        )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of the full lowercased text.

        Text shorter than ``shingle_words`` words yields one shingle. Null text or text without words yields none.
        """

        def hash_shingles(tokens: Column) -> Column:
            first_words = F.slice(
                tokens, 1, F.greatest(F.size(tokens) - self.shingle_words + 1, F.lit(1))
            )
            offsets = range(1, self.shingle_words)
            return F.transform(
                first_words,
                lambda word, i: F.xxhash64(
                    word, *(F.get(tokens, i + n) for n in offsets)
                ),
            )

        return self._smallest(
            F.array_distinct(bind_once(words(F.lower(text)), hash_shingles))
        )

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their shingles.

        Merging the sketches of chunks that overlap by ``shingle_words - 1`` words gives exactly the full text's sketch.
        """
        return self._smallest(F.array_union(left, right))

    def merge_by(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge sketches by key. Each task emits at most ``k`` hashes per key, regardless of the key's row count."""
        hashes_df = df.select(
            F.struct(*keys).alias("key"), F.explode_outer(sketch_col).alias("hash")
        ).distinct()
        hash_rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k_by_key = (
            hashes_df.withColumn("place", hash_rank)
            .filter(F.col("place") <= self.k)
            .groupBy("key")
        )
        merged_df = bottom_k_by_key.agg(
            F.sort_array(F.collect_list("hash")).alias("merged")
        )
        return merged_df.select("key.*", F.col("merged").alias(sketch_col))

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their sketches. Return 1 if both are empty."""

        def estimate_jaccard(union_sketch: Column) -> Column:
            intersection_size = F.size(
                F.array_intersect(F.array_intersect(left, right), union_sketch)
            )
            return F.when(F.size(union_sketch) == 0, 1.0).otherwise(
                intersection_size / F.size(union_sketch)
            )

        return bind_once(self.merge(left, right), estimate_jaccard)

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of shingles in ``query`` that are also in ``reference``; 1 if ``query`` is empty.

        The result is null if ``reference`` is so much larger that no query hash falls within the range of its sketch.
        """
        max_hash = F.coalesce(F.get(reference, self.k - 1), F.lit(_MAX_HASH))
        num_in_range = bind_once(
            max_hash,
            lambda limit: F.size(F.filter(query, lambda value: value <= limit)),
        )
        fraction = F.try_divide(
            F.size(F.array_intersect(query, reference)), num_in_range
        )
        return F.when(F.size(query) == 0, 1.0).otherwise(fraction)

    def distinct_count(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles from the ``k``-th smallest hash."""
        hash_space_fraction = F.get(sketch, self.k - 1) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), hash_space_fraction),
            F.size(sketch).cast("double"),
        )

    @staticmethod
    def to_text(sketch: Column | str) -> Column:
        """Serialize the sketch as a string of 16 hexadecimal digits per hash."""
        return F.array_join(F.transform(sketch, hex_digits), "")

    def _smallest(self, distinct_hashes: Column) -> Column:
        return F.slice(F.sort_array(distinct_hashes), 1, self.k)
