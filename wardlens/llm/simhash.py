"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index maps each
(position, byte) to a posting list of fingerprints. Pairs that share at least that many posting lists become
candidates, and their Hamming distance is then verified.

A global index would have only 2,048 posting lists, each growing with the corpus. The index is therefore sharded
by anchors: sets of byte positions chosen so that every near-duplicate pair fully matches on at least one.
Identical fingerprints are indexed once, large shards are tiled, and a task emits one row per linked fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import store
from wardlens.llm.batches import ranges, rebatch_by_key
from wardlens.llm.columns import wrap_row_in_struct, null_to_empty
from wardlens.llm.components import connected_components, local_components
from wardlens.llm.tiles import assign_tiles
from wardlens.operators.relational import null_safe_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SLICE_ROWS = 256

_FINGERPRINT_BYTES = 8
_INDEX_BATCH_SIZE = 2048
_VOTE_BATCH_SIZE = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint by strict bitwise majority vote over the XXH64 hashes of the word shingles.

    ASCII letters are lowercased, and duplicate shingles each get a vote. A text with fewer than ``shingle_words``
    words forms a single shingle. A text that is null or has no words gets fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprints(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` (the group's minimum id) for each row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. All null and
    empty texts form one group. Duplicate rows are preserved. A row with a null id joins the group of a document
    with the same fingerprint, or gets a null ``component_id`` if there is none. Other columns are ignored.
    Empty input produces empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_df = store(
        documents.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("text_hash"),
            fingerprint,
        )
    )
    nodes_df = store(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components_df = connected_components(
        link_similar_fingerprints(nodes_df.dropna(), max_distance)
    )
    grouped_df = hashed_df.join(
        nodes_df.join(components_df, "node", "left"), "fingerprint"
    )
    return grouped_df.select(
        *hashed_df.columns, F.coalesce("root", "node").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each of the :func:`near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are deduplicated to one.
    """
    groups_df = near_duplicate_groups(documents, shingle_words, max_distance)
    join_keys = ["doc_id", "text_hash"]
    canonical_df = store(
        groups_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy(join_keys)
        .count()
    )
    wrapped_df = wrap_row_in_struct(
        documents, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )
    matched_df = null_safe_join(
        wrapped_df, canonical_df.drop("count").hint("shuffle_hash"), join_keys
    )
    # dropDuplicates shuffles the texts again, so only run it when there are duplicate rows.
    return (
        matched_df
        if canonical_df.filter("count > 1").isEmpty()
        else matched_df.dropDuplicates(join_keys)
    ).select("row.*")


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return ``(node, root)`` edges connecting nodes whose fingerprints differ in at most ``max_distance`` bits.

    Each ``node`` must have a distinct ``fingerprint``.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(
            "Shared bytes say too little about fingerprints that may differ in more than 3 bits."
        )
    anchored_df = nodes.select(
        "node",
        "fingerprint",
        F.explode(F.array(*_anchor_masks(max_distance))).alias("anchor"),
    )
    shard_key = F.xxhash64("anchor", F.col("fingerprint").bitwiseAND(F.col("anchor")))
    tiled_df = assign_tiles(
        anchored_df.withColumns({"shard": shard_key, "home": F.lit(True)}),
        ["shard"],
        slice_rows,
    )
    keyed_df = tiled_df.select(
        F.xxhash64("shard", "low", "high").alias("tile"),
        "anchor",
        "fingerprint",
        "node",
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _INDEX_BATCH_SIZE):
            tiles, anchors, fingerprints, node_ids = (
                column.to_numpy() for column in batch.columns
            )
            left, right, shared_bytes = _count_shared_bytes(
                tiles, anchors, fingerprints
            )
            left, right = (
                indices[shared_bytes >= _FINGERPRINT_BYTES - max_distance]
                for indices in (left, right)
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            yield pa.record_batch(
                list(
                    local_components(
                        node_ids[left[is_match]], node_ids[right[is_match]]
                    )
                ),
                names=["node", "root"],
            )

    return (
        keyed_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "node long, root long")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def _anchor_masks(max_distance: int) -> list[Column]:
    """Split the fingerprint bytes into ``max_distance + 2`` blocks and return a bit mask for each pair of blocks.

    By the pigeonhole principle, fingerprints within ``max_distance`` bits match on at least one pair.
    """
    blocks = np.array_split(np.arange(_FINGERPRINT_BYTES), max_distance + 2)
    byte_masks = (
        np.isin(np.arange(_FINGERPRINT_BYTES), np.concatenate(pair))
        for pair in combinations(blocks, 2)
    )
    return [
        F.lit((255 * mask).astype(np.uint8).view(np.int64).item()).cast("long")
        for mask in byte_masks
    ]


def _count_shared_bytes(
    tiles: np.ndarray, anchors: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that share a posting list within a tile, and each pair's number of matching bytes."""
    in_anchor = anchors.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) > 0
    row, position = np.nonzero(~in_anchor)
    byte = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[row, position]
    term = (
        np.searchsorted(tiles, tiles)[row] * _FINGERPRINT_BYTES + position
    ) * 256 + byte
    order = np.argsort(term, kind="stable")
    postings = row[order]
    list_start = np.searchsorted(term[order], term[order])
    num_preceding = np.arange(len(postings)) - list_start
    pair_keys = postings[ranges(list_start, num_preceding)] * len(
        fingerprints
    ) + np.repeat(postings, num_preceding)
    unique_pairs, shared_list_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(unique_pairs, len(fingerprints))
    return left, right, shared_list_counts + in_anchor.sum(axis=1)[left]
