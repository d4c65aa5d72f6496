"""Test the vector index against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from barlab.llm import neighbours
from barlab.llm.centroids import CentroidGraph
from barlab.llm.neighbours import build_index, search
from tests.llm.corpus import table, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def clustered(count, dim=16):
    """Generate clustered vectors with varying norms and heavily skewed cluster sizes."""
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(30, dim))[rng.zipf(1.5, count) % 30]
    points = (centers + rng.normal(0, 0.4, (count, dim))) * rng.uniform(
        0.5, 2, (count, 1)
    )
    return points.astype(np.float32)


def validate_and_compute_recall(neighbours_df, points, k):
    """Assert that scores and ranking are correct, then return the mean recall@k."""
    points, recalls = points.astype(np.float64), []
    for query_id, rows in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = (points * points[query_id]).sum(axis=1)
        ranked_ids = np.lexsort([np.arange(len(points)), -scores])
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert (
            rows.vec_id.tolist()
            == ranked_ids[np.isin(ranked_ids, rows.vec_id)].tolist()
        )
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        recalls.append(
            np.isin(ranked_ids[ranked_ids != query_id][:k], rows.vec_id).mean()
        )
    return np.mean(recalls)


def test_posting_lists_are_balanced_and_boundary_vectors_are_replicated():
    points = clustered(4000)
    graph = CentroidGraph.fit(points, 60)
    list_ids, assignment_mask = graph.assign(points, replicas=3, closure=1.1)
    assert np.bincount(list_ids[:, 0]).max() < 3 * len(points) / 60
    assert assignment_mask[:, 0].all() and set(assignment_mask.sum(axis=1)) == {1, 2, 3}


def test_graph_search_finds_nearest_centroid():
    points = clustered(6000)
    graph = CentroidGraph.fit(points, 300)
    nearest = np.linalg.norm(points[:300, None] - graph.centroids, axis=2).argmin(
        axis=1
    )
    assert (graph.search(points[:300], beam=8)[0][:, 0] == nearest).mean() > 0.97


@pytest.mark.parametrize("shape", ["clustered", "uniform", "a third are one vector"])
def test_recall_with_small_sample_and_tile_size(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 200)
    points = clustered(3000)
    if shape == "uniform":
        points = np.random.default_rng(9).normal(size=points.shape).astype(np.float32)
    elif shape != "clustered":
        points[::3] = 2 * points[0]
    vectors_df = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, sample_values=16 * 1000)
    neighbours_df = search(
        index, vectors_df.where("vec_id % 10 = 0"), count=10, trials=100
    )
    assert index.vectors.count() == 3000 and neighbours_df.count() == 300 * 10
    assert validate_and_compute_recall(neighbours_df, points, 10) >= 0.9


def test_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (5, None),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [float("nan"), 1.0]),
        (9, []),
    ]
    rows += [(10, [float("inf"), 1.0]), (11, [9.0, 9.0, 9.0]), (None, [9.0, 9.0])]
    vectors_df = add_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "lists list score rank floor query_id"
    )
    results = (
        search(build_index(vectors_df), vectors_df, count=20)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.query_id for row in results] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    assert results[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_empty_index_or_queries(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert search(build_index(empty_df), single_row_df, count=5).isEmpty()
    assert search(build_index(single_row_df), empty_df, count=5).isEmpty()
