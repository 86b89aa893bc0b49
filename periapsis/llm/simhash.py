"""Group near-duplicates with SimHash (Charikar, 2002), using a grid range join on per-segment popcounts.

Each fingerprint is split into equal segments whose popcounts are its grid coordinates. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance. Points within the threshold share a cell once each is expanded to its neighbours within half the
threshold. The range join thus becomes an equi-join on cells, filtered by the bound and the exact distance.

Exact duplicates share a fingerprint and enter the grid once. The grid is fine enough to spread a large
cluster of near-duplicates over many cells, and adaptive query execution splits any remaining skewed cell.

Sort-merge joins are used where both sides grow with the corpus. Spark would otherwise estimate a side from
its file size, which is far below the memory needed to broadcast it.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from periapsis.llm.frames import (
    DOCUMENT_KEY,
    Workspace,
    as_bytes,
    document_key,
    unique_column_name,
    prepare_workers,
    with_computed_columns,
)
from periapsis.operators.components import find_connected_components
from periapsis.operators.keyed import lookup

SEED = 42
LINKS_PER_TASK = 1_000_000
_SHINGLES_PER_BATCH = 65_535


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add `fingerprint`, a long whose bits are those set in over half the XXH64 hashes of the word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle` words forms a single shingle. Null texts and texts without words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(text, shingle) for text in texts.to_pylist()
                ),
                "<i8",
            )
        ]

    return with_computed_columns(
        docs, as_bytes(), compute_fingerprints, "fingerprint long"
    )


def _compute_fingerprint(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, segments: int = 32
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `group` and `component_id` for each input row.

    Fingerprints that differ in at most `distance` bits are connected. `group` is the minimum fingerprint and
    `component_id` the minimum id in the connected component. Null and empty texts form one group with fingerprint 0.
    Duplicate rows each get a result. Rows with a null id are grouped normally but do not supply a `component_id`.
    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    workspace = Workspace(docs.sparkSession)
    doc_fingerprints = workspace.keep(
        with_fingerprints(docs.select(*document_key(), "text"), shingle).drop("text")
    )
    distinct_fingerprints = workspace.keep(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    with Workspace(docs.sparkSession) as graph_workspace:
        roots = _find_connected_components(
            graph_workspace.keep(
                find_near_duplicate_pairs(distinct_fingerprints, distance, segments)
            ),
            graph_workspace,
        )
        grouped = distinct_fingerprints.join(
            roots.hint("merge"), F.col("fingerprint") == F.col("high"), "left"
        )
        grouped = workspace.keep(
            grouped.selectExpr(
                "fingerprint", "doc_id", "coalesce(low, fingerprint) AS group"
            )
        )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labelled = lookup(
        grouped.drop("doc_id"), component_ids.hint("merge"), ["group"], "inner"
    )
    return lookup(doc_fingerprints, labelled.hint("merge"), ["fingerprint"], "inner")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, segments: int = 32
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group from `group_near_duplicates`.

    Ties on id are broken by the smallest text hash, and only one copy of a duplicate row is kept. All
    columns are preserved, regardless of name.
    """
    groups = group_near_duplicates(docs, shingle, distance, segments)
    *join_keys, row_number_col = (
        unique_column_name(docs, name) for name in ("id_hash", "text_hash", "copy")
    )
    representatives = groups.groupBy("group").agg(
        F.min(F.struct(F.isnull("doc_id"), *DOCUMENT_KEY)).alias("first")
    )
    representatives = representatives.selectExpr(
        "xxhash64(first.doc_id)", "first.text_hash"
    ).toDF(*join_keys)
    # Spark deduplicates within each task before the shuffle. Hashes are never null, so the join can reuse that shuffle.
    keyed = docs.withColumns(
        dict(zip(join_keys, (F.xxhash64("doc_id"), F.xxhash64(as_bytes()))))
    )
    numbered = keyed.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
    )
    return (
        numbered.filter(F.col(row_number_col) == 1)
        .join(representatives.hint("merge"), join_keys)
        .drop(*join_keys, row_number_col)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, distance: int, segments: int = 32
) -> DataFrame:
    """Return all pairs `high` > `low` of distinct `fingerprint` values that differ in at most `distance` bits.

    More `segments` give fewer false candidates but more cells per fingerprint. With 32 segments and a distance
    of 2, a fingerprint expands to about 49 cells, and two random ones share a cell with probability 2e-11.
    """
    if segments not in (2, 4, 8, 16, 32) or distance < 0:
        raise ValueError(
            "segments must be 2, 4, 8, 16 or 32, and distance must not be negative."
        )
    high_cells = _expand_to_neighbour_cells(
        fingerprints, (distance + 1) // 2, segments
    ).withColumnRenamed("fingerprint", "high")
    low_cells = _expand_to_neighbour_cells(
        fingerprints, distance // 2, segments
    ).withColumnRenamed("fingerprint", "low")
    coordinate_pairs = zip(
        _segment_popcounts_sql("high", segments),
        _segment_popcounts_sql("low", segments),
    )
    manhattan_sql = " + ".join(
        f"abs({left} - {right})" for left, right in coordinate_pairs
    )
    # Force a sort-merge join: Spark's size estimate ignores that each fingerprint explodes into dozens of cells.
    candidates = high_cells.join(low_cells.hint("merge"), "cell").filter(
        f"high > low AND {manhattan_sql} <= {distance}"
    )
    return (
        candidates.filter(f"bit_count(high ^ low) <= {distance}")
        .select("high", "low")
        .distinct()
    )


def _segment_popcounts_sql(column: str, segments: int) -> list[str]:
    width = 64 // segments
    return [
        f"bit_count(shiftright({column}, {axis * width}) & {2**width - 1}L)"
        for axis in range(segments)
    ]


def _expand_to_neighbour_cells(
    fingerprints: DataFrame, radius: int, segments: int
) -> DataFrame:
    """Pair each fingerprint with every `cell` within `radius` steps. A cell id encodes one coordinate per digit."""
    base = 64 // segments + 1
    cell_sql = " + ".join(
        f"{count} * {base**axis}L"
        for axis, count in enumerate(_segment_popcounts_sql("fingerprint", segments))
    )
    steps_sql = ", ".join(
        f"struct({base**axis}L, {delta})"
        for axis in range(segments)
        for delta in (-1, 1)
    )
    cells = fingerprints.selectExpr("fingerprint", f"{cell_sql} AS cell")
    for hop in range(radius):
        neighbours = cells.selectExpr(
            "*", f"inline(array(struct(1L, 0), {steps_sql})) AS (unit, move)"
        )
        neighbours = neighbours.filter(
            f"(cell DIV unit) % {base} + move BETWEEN 0 AND {base - 1}"
        )
        cells = neighbours.selectExpr("fingerprint", "cell + unit * move AS cell")
        cells = cells.distinct() if hop else cells
    return cells


def _find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each connected fingerprint (`high`) to the minimum fingerprint in its component (`low`).

    Connected fingerprints usually share their leading bits, so the edges are first range-partitioned and
    contracted locally. This leaves few edges and iterations for the global algorithm.
    """
    prepare_workers(edges.sparkSession)
    partitioned = edges.repartitionByRange(
        edges.count() // LINKS_PER_TASK + 1, "low", "high"
    )
    return find_connected_components(
        workspace.keep(partitioned.mapInArrow(_contract_edges, "high long, low long")),
        workspace,
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the minimum node of its local component."""
    endpoints = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = parent != np.arange(len(nodes))
    yield pa.record_batch([nodes[non_root], nodes[parent[non_root]]], ["high", "low"])
