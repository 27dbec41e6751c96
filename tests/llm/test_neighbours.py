import numpy as np
import pytest

from dialhouse.llm.neighbours import measure_recall, find_nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, collect_multiset

SMALL_TILE_OPTIONS = {"shard_rows": 700, "block_rows": 40, "leaf_rows": 4}


def brute_force_neighbours(points, query_ids, k):
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        neighbour_ids = (
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        )
        for rank, vec_id in zip(range(1, k + 1), neighbour_ids):
            yield query_id, rank, vec_id, float(distances[vec_id])


@pytest.mark.parametrize(
    "kind", ["spread", "grid with ties and copies", "far from the origin"]
)
def test_relaxation_of_one_matches_brute_force(make_table, kind):
    points = np.random.default_rng(7).normal(size=(1500, 4))
    points = {"spread": points, "far from the origin": 1e4 + points / 50}.get(
        kind, np.floor(points) + 0.5
    )
    points = points.astype(np.float32)
    vectors = make_table("embeddings", enumerate(points.tolist()))
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 15 = 0"), 10, 1.0, **SMALL_TILE_OPTIONS
    )
    assert collect_multiset(neighbours) == to_multiset(
        brute_force_neighbours(points, range(0, 1500, 15), 10)
    )


def test_relaxation_lowers_recall_but_respects_distance_bound(make_table):
    points = np.random.default_rng(8).normal(size=(2000, 6)).astype(np.float32)
    vectors = make_table("embeddings", enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 20 = 0")
    ground_truth = list(brute_force_neighbours(points, range(0, 2000, 20), 10))
    recalls = []
    for relaxation in (1.5, 20):
        neighbours = find_nearest_neighbours(
            vectors, queries, 10, relaxation, **SMALL_TILE_OPTIONS
        )
        rows = neighbours.orderBy("query_id", "rank").collect()
        assert all(
            row.distance <= relaxation * exact[3]
            for row, exact in zip(rows, ground_truth, strict=True)
        )
        recalls.append(measure_recall(neighbours, vectors, queries))
        true_positives = {(row.query_id, row.vec_id) for row in rows} & {
            (exact[0], exact[2]) for exact in ground_truth
        }
        assert recalls[-1] == pytest.approx(len(true_positives) / len(ground_truth))
    assert recalls[0] >= 0.95 > recalls[1]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(make_table):
    valid_rows = [
        (0, [1, 0]),
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [4, 4]),
        (2, [9, 9]),
        (3, [1, 2, 3]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ]
    vectors = make_table(
        "embeddings", [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)]
    )
    neighbours = find_nearest_neighbours(*[with_conflicting_columns(vectors)] * 2)
    assert collect_multiset(neighbours) == to_multiset(
        [
            (0, 1, 1, 0),
            (0, 2, 2, 5),
            (1, 1, 0, 0),
            (1, 2, 2, 5),
            (2, 1, 0, 5),
            (2, 2, 1, 5),
        ]
    )
