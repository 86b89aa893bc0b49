import numpy as np
import pyarrow as pa
import pytest

from periapsis.llm.neighbours import HALF_WIDTH, CollisionIndex, find_nearest_neighbours
from tests.llm.corpus import with_clashing_columns


def table(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def recall(neighbours, ids, vectors, k):
    """Return recall@k for `neighbours`, asserting that their scores and ranks are exact."""
    rows_by_query = {}
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    for row in sorted(neighbours):
        rows_by_query.setdefault(row.query_id, []).append(row)
    for query_id, rows in rows_by_query.items():
        scores = vectors.astype(float) @ vectors[index_by_id[query_id]].astype(float)
        scores[index_by_id[query_id]] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[index_by_id[row.vec_id]] for row in rows], abs=1e-11
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {index_by_id[row.vec_id] for row in rows} & set(np.argsort(-scores)[:k])
        )
    return hits / k / len(rows_by_query)


@pytest.mark.parametrize("norm_spread", [0.0, 0.5])
def test_recall_across_shards_and_blocks(spark, norm_spread):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3_000, 32))
    vectors[:1_000] = vectors[0] + 0.05 * vectors[:1_000]
    vectors *= rng.lognormal(0, norm_spread, (3_000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors = vectors.astype(np.float32)
    df = table(spark, range(3_000), list(vectors))
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), k=10, shard_size=1_600, block_size=100
    ).collect()
    assert len(neighbours) == 1_500
    assert recall(neighbours, range(3_000), vectors, 10) >= 0.95


def test_collision_counting_prunes_most_candidates():
    vectors = np.random.default_rng(1).standard_normal((8_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(8_000), vectors, 128, 42)
    index.search(np.arange(20), vectors[:20], 20)
    assert index.verified < 0.15 * 20 * 8_000


@pytest.mark.parametrize("projections", [1, 7, 128, 300])
def test_collision_counts_are_exact_with_one_vector_per_page(projections):
    vectors = np.random.default_rng(2).standard_normal((100, 8))
    radius = np.array([0.05, 0.7, 2.1])
    index = CollisionIndex(np.arange(100), vectors, projections, 42)
    projected = index.directions @ index.lifted.T
    in_bucket = (
        np.abs(projected[:, :3, None] - projected[:, None, :])
        <= HALF_WIDTH * radius[:, None]
    )
    assert np.array_equal(
        index._collisions(projected[:, :3], radius), in_bucket.sum(axis=0)
    )


def test_handles_edge_case_rows(spark):
    excluded_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [9, 9],
    ]
    vectors = [
        [1, 0],
        [2, 0],
        [2, 5],
        [2, 5],
        [-1, 0],
        [-3, 0],
        [1, 2, 3],
        *excluded_vectors,
    ]
    df = with_clashing_columns(
        table(spark, [0, 5, 4, 4, 6, 6, 7, *range(10, 16), None], vectors)
    )
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id IS NULL OR vec_id = 0 OR vec_id >= 7")
    ).collect()
    assert sorted(neighbours) == [(0, 1, 4, 2.0), (0, 2, 5, 2.0), (0, 3, 6, -1.0)]
    assert (
        find_nearest_neighbours(df.limit(0), df).isEmpty()
        and find_nearest_neighbours(df, df.limit(0)).isEmpty()
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    df = table(spark, range(500), [[0.3, 0.4, 0.1]] * 500)
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id = 1"), k=3, shard_size=100
    ).collect()
    assert [row.vec_id for row in sorted(neighbours)] == [0, 2, 3]


@pytest.mark.parametrize("shard_size", [40, 8_192])
def test_deduplicates_neighbours_by_id(spark, shard_size):
    rows = [(7, [100.0 + step, 1.0]) for step in range(200)] + [
        (n, [float(n), 1.0]) for n in (1, 2, 3)
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id = 1"), k=3, shard_size=shard_size
    )
    assert neighbours_df.orderBy("rank").select("vec_id", "score").collect() == [
        (7, 300),
        (3, 4),
        (2, 3),
    ]
