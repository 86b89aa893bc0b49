"""Nearest neighbour search by query-aware collision counting (Huang et al., "Query-Aware LSH", 2015).

Each random projection stores the vectors in a sorted array. A query centres a window on its own
projection in every array, and a vector collides with it once for each window it falls in. Vectors that
reach the collision threshold are verified by exact scoring. The windows expand in place (virtual
rehashing) until `k` verified vectors lie within the search radius. An extra coordinate reduces maximum
inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches
one shard for one block, so nothing is broadcast or collected. The shards' top results are merged per query.
"""

from math import ceil, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periapsis.llm import arrays
from periapsis.llm.frames import prepare_workers

# Window half-width as a multiple of the radius, and the radius's maximum growth factor per iteration.
HALF_WIDTH, GROWTH = 1.5, 1.1

# Sorted arrays are read in whole pages. Each page has a bitset of all preceding vectors, so the members
# of any window are the difference of two bitsets.
_PAGES = 128
# Number of shard vectors used to estimate a query's initial radius.
_PROBES = 64
_QUERIES_PER_BATCH = 32


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 128,
    shard_size: int = 8_192,
    block_size: int = 8_192,
    seed: int = 42,
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each query, excluding the query's own id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The result has `query_id`, a
    1-based `rank`, `vec_id` and the exact double-precision `score`. Ties go to the smaller id. If there are
    fewer than `k` candidates, all are returned. More `projections` mean fewer false positives to verify.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite
    component. Vectors are only compared with queries of the same dimension. Rows are deduplicated, and an
    id with several vectors gets its highest score. If either input is empty, the result is empty.
    """
    if min(k, projections, shard_size, block_size) < 1:
        raise ValueError("k, projections, shard_size and block_size must be positive.")
    prepare_workers(vectors.sparkSession)
    num_shards = vectors.count() // shard_size + 1
    num_blocks = queries.count() // block_size + 1

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if shard.num_rows and block.num_rows:
            index, (ids, query_vectors) = CollisionIndex(
                *_to_ids_and_matrix(shard), projections, seed
            ), _to_ids_and_matrix(block)
            for start in range(0, len(ids), _QUERIES_PER_BATCH):
                batch = slice(start, start + _QUERIES_PER_BATCH)
                results.append(index.search(ids[batch], query_vectors[batch], k))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    group_keys = ("shard", "block", "dimension")
    grouped_vectors = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy(*group_keys)
    grouped_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy(*group_keys)
    candidates = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each distinct valid vector to a `partition_col` value and replicate it for every `replica_col` value."""
    vectors = df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    return vectors.distinct().selectExpr(
        "*",
        "size(embedding) AS dimension",
        f"pmod(xxhash64(vec_id, embedding), {num_partitions}) AS {partition_col}",
        f"explode(sequence(0L, {num_replicas - 1}L)) AS {replica_col}",
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        table.num_rows, -1
    )


class CollisionIndex:
    """LSH index over the sorted projections of one shard. Input vectors must be sorted by id."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ) -> None:
        self.ids, self.vectors = ids, vectors
        self.ids_repeat = not arrays.run_start_mask(ids).all()
        self.verified = 0
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self.scale = norms.max()
        self.lifted = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.directions = _random_projections(projections, self.lifted.shape[1], seed)
        projected = self.directions @ self.lifted.T
        order = np.argsort(projected, axis=1)
        page = np.arange(len(ids)) // ceil(len(ids) / _PAGES)
        # The arrays are concatenated, with their values shifted far enough apart that no window spans two of them.
        self.shifts = (
            np.arange(projections)[:, None]
            * 2
            * (sqrt(self.lifted.shape[1]) + 2 * GROWTH * HALF_WIDTH)
        )
        values = np.take_along_axis(projected, order, axis=1) + self.shifts
        is_page_start = arrays.run_start_mask(page)
        self.page_firsts = values[:, is_page_start].ravel()
        self.page_lasts = values[:, np.roll(is_page_start, -1)].ravel()
        page_bitsets = np.zeros((projections, page[-1] + 2, ceil(len(ids) / 64)), "<u8")
        bits = np.uint64(1) << (order % 64).astype(np.uint64)
        np.add.at(
            page_bitsets, (np.arange(projections)[:, None], page + 1, order // 64), bits
        )
        self.before_page = np.bitwise_or.accumulate(page_bitsets, axis=1).reshape(
            -1, page_bitsets.shape[2]
        )
        # Allow a vector exactly at the radius to fall one standard deviation below its expected collision count.
        collision_prob = erf(HALF_WIDTH / sqrt(2))
        self.threshold = int(
            projections * collision_prob
            - sqrt(projections * collision_prob * (1 - collision_prob))
        )

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of the top `k` verified vectors for each query."""
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        lifted = np.pad(queries / norms[:, None], ((0, 0), (0, 1)))
        centres = self.directions @ lifted.T
        is_self_match = ids[:, None] == self.ids
        probe_cosines = np.where(
            is_self_match[:, :_PROBES], -1, lifted @ self.lifted[:_PROBES].T
        )
        radius = np.maximum(
            _cosine_to_euclidean(probe_cosines.max(axis=1)) / GROWTH, 0.05
        )
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(ids)
        kth_distance = np.full(len(ids), np.inf)
        visited = is_self_match
        active = np.arange(len(ids))
        while len(active):
            # No two points on the unit sphere are more than 2 apart.
            covers_all = radius[active] >= 2
            is_candidate = (
                self._collisions(centres[:, active], radius[active]) >= self.threshold
            )
            is_candidate[covers_all] = True
            for query_idx, is_new in zip(active, is_candidate & ~visited[active]):
                top_k[query_idx] = _, scores = self._verify(
                    queries[query_idx], np.flatnonzero(is_new), *top_k[query_idx], k
                )
                if len(scores) == k:
                    kth_distance[query_idx] = _cosine_to_euclidean(
                        scores[-1] / norms[query_idx] / self.scale
                    )
            visited[active] |= is_candidate
            active = active[(kth_distance[active] > radius[active]) & ~covers_all]
            radius = np.minimum(radius * GROWTH, kth_distance)
        rows, scores = zip(*top_k)
        return (
            np.repeat(ids, list(map(len, rows))),
            self.ids[np.concatenate(rows)],
            np.concatenate(scores),
        )

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score `candidates` exactly, merge them with the verified `rows` and return the top `k`, deduplicated by id."""
        self.verified += len(candidates)
        # A matrix product could round identical vectors differently, which would break their tie.
        exact_scores = np.einsum(
            "ij,j->i", self.vectors.take(candidates, axis=0), query
        )
        rows = np.concatenate([rows, candidates])
        scores = np.concatenate([scores, exact_scores])
        order = np.lexsort((rows, -scores))
        if self.ids_repeat:
            order = order[
                np.sort(np.unique(self.ids[rows[order]], return_index=True)[1])
            ]
        return rows[order[:k]], scores[order[:k]]

    def _collisions(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections in which the vector falls in the query's window."""
        projection_idx = np.arange(len(centres))[:, None]
        start_page = (
            self.page_lasts.searchsorted(self.shifts + centres - HALF_WIDTH * radius)
            + projection_idx
        )
        end_page = (
            self.page_firsts.searchsorted(
                self.shifts + centres + HALF_WIDTH * radius, "right"
            )
            + projection_idx
        )
        return _positional_popcount(
            self.before_page[end_page] ^ self.before_page[start_page]
        )[:, : len(self.ids)]


def _positional_popcount(bitsets: np.ndarray) -> np.ndarray:
    """Count the set bits at each position along the first axis, summing halves with a bit-sliced adder."""
    bit_planes, count_type = [bitsets], np.min_scalar_type(len(bitsets))
    while len(bit_planes[0]) > 1:
        bit_planes = (
            [np.pad(plane, ((0, 1), (0, 0), (0, 0))) for plane in bit_planes]
            if len(bit_planes[0]) % 2
            else bit_planes
        )
        (left, right), *higher_planes = (np.split(plane, 2) for plane in bit_planes)
        bit_planes, carry = [left ^ right], left & right
        for left, right in higher_planes:
            partial_sum = left ^ right
            bit_planes.append(partial_sum ^ carry)
            carry = left & right | partial_sum & carry
        bit_planes.append(carry)
    unpacked = (
        np.unpackbits(plane[0].view(np.uint8), axis=1, bitorder="little")
        for plane in bit_planes
    )
    return sum(
        bits * count_type.type(2**exponent)
        for exponent, bits in zip(range(len(bitsets).bit_length()), unpacked)
    )


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _random_projections(count: int, dimension: int, seed: int) -> np.ndarray:
    """Draw random directions on which a unit vector has variance 1. Orthogonality reduces collision count variance."""
    rng = np.random.default_rng(seed)
    basis_size = min(count, dimension)
    bases = [
        np.linalg.qr(rng.standard_normal((dimension, basis_size))).Q.T
        for _ in range(ceil(count / basis_size))
    ]
    return np.vstack(bases)[:count] * sqrt(dimension)
