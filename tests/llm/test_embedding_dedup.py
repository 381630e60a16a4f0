"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tests.llm.corpus import reference_components
from tests.support import INF, NAN, assert_same_rows, make_df, run_sql
from wardlens.llm.embedding_dedup import embedding_groups
from wardlens.llm.queries import embedding_duplicates
from wardlens.llm.queries_sql import EMBEDDING_GROUPS_SQL

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_embeddings(dim, min_cosine):
    """Generate clusters with similarities on both sides of the threshold, including one large cluster and duplicates."""
    rng = np.random.default_rng(dim)
    centres = rng.normal(size=(80, dim))[
        np.append(np.zeros(150, int), rng.integers(80, size=350))
    ]
    vectors = centres + rng.normal(size=centres.shape) * np.sqrt(
        1.2 * (1 / min_cosine - 1)
    )
    vectors = np.vstack([vectors, vectors[::10]]).astype(np.float32)
    return vectors, (rng.random(len(vectors)) < 0.2).astype(int)


def table(spark, vectors, labels):
    return make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())),
    )


@pytest.mark.parametrize(
    "width, min_cosine, cell_rows", [(64, 0.93, 64), (13, 0.995, 16)]
)
def test_groups_match_brute_force_cosine_similarity(
    spark, width, min_cosine, cell_rows
):
    vectors, labels = make_clustered_embeddings(width, min_cosine)
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels == labels[:, None])
        & ~np.eye(len(normalized), dtype=bool)
    )
    groups = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), group_id, vec_id == group_id)
        for vec_id, group_id in groups.items()
    ]
    assert (
        sorted(
            embedding_groups(
                table(spark, vectors, labels), min_cosine, cell_rows
            ).collect()
        )
        == expected
    )


def test_query_matches_reference_sql(spark, tmp_path):
    table(spark, *make_clustered_embeddings(32, 0.93)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_same_rows(
        embedding_duplicates(spark, str(tmp_path)),
        run_sql(EMBEDDING_GROUPS_SQL, str(tmp_path)),
    )


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)
    ]
    unmatched_rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1], 2),
        (23, [1, 1, 0], 1),
        (None, [1, 1], 1),
    ]
    matched_rows = [
        (30, [1, 1], 1),
        (30, [1, 1], 1),
        (31, [3e38, 3e38], 1),
        (32, [1e-40, 1e-40], 1),
    ]
    embeddings = make_df(
        spark, EMBEDDINGS_SCHEMA, unmatched_rows + matched_rows
    ).selectExpr("*", "0 as node", "0 as copies", "0 as kept")
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in matched_rows
    ]
    assert sorted(
        map(tuple, embedding_groups(embeddings).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(make_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
