"""Near-duplicate embedding detection using an exact pigeonhole join over subspaces.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``. After a random
rotation, the coordinates are split into blocks of eight, and in at least one block such a pair is within that
block's share of the distance bound. Each block is range-joined on a grid: a vector is assigned to a home cell
and probes the neighbouring cells within its search radius. A pair is verified by double-precision cosine
similarity only in the first block that finds it, so the union of candidates needs no shuffle to deduplicate.

There are no false negatives. Higher thresholds prune more candidates; near 0.9 the radius spans much of a block,
and the cost is still quadratic in the number of rows per label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import store
from wardlens.functions.values import SEED, is_finite
from wardlens.functions.vectors import from_matrix, to_matrix
from wardlens.llm.batches import counts_to_offsets
from wardlens.llm.components import connected_components, local_components
from wardlens.llm.tiles import assign_tiles
from wardlens.operators.relational import join_hot_keys

MIN_COSINE = 0.93
CELL_ROWS = 2048

_BLOCK_DIMS = 8
# Rotated coordinates are quantized to this many steps so that distances are exact in single precision.
_QUANTIZATION_STEPS = 2000
_VALUES_PER_BATCH = 1 << 20
_ROUTES_SCHEMA = "node long, pool long, rotated array<smallint>, visits array<struct<block: long, cell: long, home: boolean>>"


def embedding_groups(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest ID in the component) and ``kept`` for each row.

    Two rows are linked if they share a ``label`` and their ``embedding`` vectors have the same length and a cosine
    similarity of at least ``min_cosine``. Identical vectors, including duplicate rows, are always linked and are
    deduplicated before the search. A row has no links if its ID or label is null, or if its vector is null, empty,
    all zeros or contains a null or non-finite value. Other columns are ignored, and empty input produces empty
    output. Each task compares about ``cell_rows`` by ``cell_rows`` vectors at a time.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    is_valid_vector = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    is_valid_row = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_valid_vector,
        F.lit(False),
    )
    dedup_keys = ["label", "embedding"]
    rows = embeddings.select(F.col("vec_id").cast("long"), *dedup_keys)
    unique_vectors = (
        rows.filter(is_valid_row)
        .groupBy(dedup_keys)
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    unique_vectors = store(
        unique_vectors.withColumn("node", F.monotonically_increasing_id())
    )

    matches = store(_pigeonhole_join(unique_vectors, min_cosine, cell_rows))
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(matches.selectExpr("first_id as node", "root")).toDF(
        "first_id", "root"
    )
    components = unique_vectors.join(degrees, "node", "left").join(
        roots, "first_id", "left"
    )
    valid_rows = join_hot_keys(
        rows.filter(is_valid_row), components, dedup_keys
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + copies - 1 as n_links",
        "coalesce(root, first_id) as component_id",
    )
    invalid_rows = rows.filter(~is_valid_row).selectExpr(
        "vec_id", "0L as n_links", "vec_id as component_id"
    )
    return valid_rows.unionByName(invalid_rows).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _pigeonhole_join(
    unique_vectors: DataFrame, min_cosine: float, cell_rows: int
) -> DataFrame:
    """Return the ``links`` count, ``first_id`` and tile-local component ``root`` for each tile and matched ``node``."""
    with_width = unique_vectors.withColumn("width", F.size("embedding"))
    pool_keys = ["label", "width"]
    # Each extra grid axis at least halves the cell size but requires more probes.
    num_axes = F.least(
        F.greatest(F.ceil(F.log2(F.count("*") / cell_rows)), F.lit(1)),
        F.lit(_BLOCK_DIMS),
    )
    pools = with_width.groupBy(pool_keys).agg(
        F.min("node").alias("pool"), num_axes.alias("axes")
    )
    with_pool = join_hot_keys(with_width, pools, pool_keys).select(
        "node", "pool", "width", "axes", "embedding"
    )
    routes = store(
        with_pool.mapInArrow(
            lambda batches: _route_to_cells(batches, min_cosine), _ROUTES_SCHEMA
        )
    )

    cell_keys = ["pool", "block", "cell"]
    tile_assignments = assign_tiles(
        routes.select("node", "pool", F.inline("visits")), cell_keys, cell_rows
    )
    vectors = routes.select("node", "rotated").join(
        unique_vectors.drop("label"), "node"
    )

    def find_matches(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, min_cosine)

    tiles = tile_assignments.join(vectors, "node").groupBy(*cell_keys, "low", "high")
    return tiles.applyInArrow(
        find_matches, "node long, links long, first_id long, root long"
    )


def _search_radius(num_blocks: int, min_cosine: float) -> float:
    """Return the maximum quantized distance of a matching pair in its closest block, allowing for rounding error."""
    return (
        _QUANTIZATION_STEPS * math.sqrt((2 - 2 * min_cosine) / num_blocks)
        + math.sqrt(_BLOCK_DIMS)
        + 0.01
    )


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    rotations = {}
    for batch in batches:
        shapes = np.column_stack([batch["width"].to_numpy(), batch["axes"].to_numpy()])
        for width, num_axes in np.unique(shapes, axis=0).tolist():
            group = batch.filter((shapes == (width, num_axes)).all(axis=1))
            num_blocks = math.ceil(width / _BLOCK_DIMS)
            if width not in rotations:
                rotations[width] = np.linalg.qr(
                    np.random.default_rng(SEED).normal(
                        size=(num_blocks * _BLOCK_DIMS, width)
                    )
                ).Q.T
            chunk_size = max(
                _VALUES_PER_BATCH // (num_blocks * max(_BLOCK_DIMS, 2**num_axes)), 1
            )
            for start in range(0, len(group), chunk_size):
                chunk = group.slice(start, chunk_size)
                vectors, norms = _scale_embeddings(chunk["embedding"])
                rotated = np.rint(
                    _QUANTIZATION_STEPS * (vectors / norms[:, None]) @ rotations[width]
                ).astype(np.int16)
                probes = _probe_cells(
                    rotated.reshape(len(chunk), num_blocks, _BLOCK_DIMS)[
                        :, :, :num_axes
                    ],
                    _search_radius(num_blocks, min_cosine),
                )
                routed = chunk.select(["node", "pool"]).append_column(
                    "rotated", from_matrix(rotated)
                )
                yield routed.append_column("visits", probes)


def _probe_cells(points: np.ndarray, radius: float) -> pa.ListArray:
    """Return the home cell and any higher-numbered cells within the radius, for each vector and block.

    Two nearby vectors are each within range of the other's cell, so only one needs to be replicated.
    """
    num_axes = points.shape[2]
    cell_width = 2 * math.ceil(radius)
    cell_coords, offsets = np.divmod(points.astype(np.int64), cell_width)
    direction = np.where(2 * offsets < cell_width, -1, 1)
    boundary_dist = np.minimum(offsets + 1, cell_width - offsets)
    strides = np.random.default_rng(SEED).integers(1 << 62, size=num_axes)
    neighbour_masks = np.array(list(product((0, 1), repeat=num_axes))).T
    home_cells = (cell_coords @ strides)[:, :, None]
    cells = home_cells + (direction * strides) @ neighbour_masks
    row, block, neighbour = np.nonzero(
        (boundary_dist**2 @ neighbour_masks <= radius**2) & (cells >= home_cells)
    )
    probes = pa.StructArray.from_arrays(
        [block, cells[row, block, neighbour], neighbour == 0], ["block", "cell", "home"]
    )
    return pa.ListArray.from_arrays(counts_to_offsets(np.bincount(row)), probes)


def _link_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    nodes, ids, copies = (
        tile[name].to_numpy() for name in ("node", "first_id", "copies")
    )
    vectors, norms = _scale_embeddings(tile["embedding"])
    degrees = np.zeros(len(tile))
    partial_components = [(nodes[:0], nodes[:0])]
    for left, right in _iter_candidate_pairs(tile, min_cosine):
        is_match = (
            np.einsum("pd,pd->p", vectors[left], vectors[right])
            / (norms[left] * norms[right])
            >= min_cosine
        )
        left, right = left[is_match], right[is_match]
        degrees += np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        partial_components.append(local_components(left, right))
    rows, roots = local_components(*map(np.concatenate, zip(*partial_components)))
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids[rows])
    return pa.table(
        {
            "node": nodes[rows],
            "links": np.int64(degrees[rows]),
            "first_id": ids[rows],
            "root": min_ids[roots],
        }
    )


def _iter_candidate_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs that are within the search radius in the tile's block but not in any earlier block."""
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    nodes, slices, is_home = (
        tile[name].to_numpy() for name in ("node", "slice", "home")
    )
    blocks = (
        to_matrix(tile["rotated"])
        .reshape(len(tile), -1, _BLOCK_DIMS)
        .swapaxes(0, 1)
        .astype(np.float32, order="C")
    )
    points = blocks[block]
    squared_radius = math.floor(_search_radius(len(blocks), min_cosine) ** 2)

    left_rows = np.flatnonzero(is_home & (slices == low))
    right_rows = np.flatnonzero(slices == high)
    squared_norms = (points * points).sum(axis=1)
    in_radius = (
        points[left_rows] @ (-2 * points[right_rows].T) + squared_norms[right_rows]
        <= (squared_radius - squared_norms[left_rows])[:, None]
    )
    if low == high:
        in_radius &= ~is_home[right_rows] | (nodes[left_rows, None] < nodes[right_rows])
    pairs = np.flatnonzero(in_radius)
    chunk_size = max(_VALUES_PER_BATCH // (len(blocks) * _BLOCK_DIMS), 1)
    for start in range(0, len(pairs), chunk_size):
        row, column = np.divmod(pairs[start : start + chunk_size], len(right_rows))
        left, right = left_rows[row], right_rows[column]
        for earlier_block in blocks[:block]:
            diff = earlier_block[left] - earlier_block[right]
            outside_radius = np.einsum("pd,pd->p", diff, diff) > squared_radius
            left = left[outside_radius]
            right = right[outside_radius]
        yield left, right


def _scale_embeddings(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled by powers of two to avoid overflow or underflow when squaring."""
    vectors = to_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)
