"""A log-structured index of sparse suffix arrays that finds long matches as document batches are added.

A full suffix array is several times larger than its text, so only suffixes at minimizers are stored
(Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). Each window of `length`
bytes is represented by the suffix whose prefix (`head`, up to `MAX_PREFIX_BYTES` bytes) has the smallest
hash of those inside the window. Equal windows select equal prefixes, so no duplicate is missed, and
adjacent windows usually select the same suffix. The arrays are sorted by that prefix only.

Each array is a bucketed, sorted table, so comparing or merging two is a sort-merge join that needs no
shuffle or sort. Level sizes double like the digits of a binary counter (Bentley and Saxe, 1980): after
n batches there are about log n levels, and each entry has been rewritten at most that many times.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.llm import arrays
from periapsis.llm.frames import (
    DOCUMENT_KEY,
    SHUFFLE_CLEANUP_CONF,
    Workspace,
    as_bytes,
    document_key,
    prepare_workers,
    union,
)
from periapsis.operators.keyed import lookup
from periapsis.session import overriding
from periapsis.sources.scratch import ScratchDirectory

MAX_PREFIX_BYTES = 64
BUCKET_BYTES = 128 << 20

# A suffix represents `windows` consecutive windows. The first begins at byte `start` of the document, `lead`
# bytes before the suffix. In periodic text the same run repeats back to back, `copies` times in total.
LOCATION_COLUMNS = (*DOCUMENT_KEY, "start", "lead", "windows")

_CHUNK_SIZE = 1 << 16
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def prefix_length(length: int) -> int:
    """Return the length of the prefix that suffixes are sorted by to find duplicates of `length` bytes."""
    return min(MAX_PREFIX_BYTES, (length + 1) // 2)


def sample_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """Return the minimizer suffixes of all `length`-byte windows, with `LOCATION_COLUMNS`, `copies` and `head`."""
    prepare_workers(docs.sparkSession)
    prefix_bytes = prefix_length(length)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.get_bytes_and_offsets(batch["data"])
            runs = _find_window_runs(data, offsets, length)
            for chunk_start in range(0, runs.shape[1], _CHUNK_SIZE):
                row, start, lead, windows, copies = runs[
                    :, chunk_start : chunk_start + _CHUNK_SIZE
                ]
                prefixes = np.lib.stride_tricks.sliding_window_view(data, prefix_bytes)[
                    start + lead
                ]
                prefixes = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(prefix_bytes), len(row), [None, pa.py_buffer(prefixes)]
                )
                columns = [
                    *batch.select(DOCUMENT_KEY).take(row).columns,
                    start - offsets[row],
                    lead,
                    windows,
                    copies,
                ]
                yield pa.record_batch(
                    [*columns, prefixes.cast(pa.binary())],
                    [*LOCATION_COLUMNS, "copies", "head"],
                )

    long_fields = ", ".join(
        f"{name} long" for name in (*LOCATION_COLUMNS[1:], "copies")
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {long_fields}, head binary"
    return docs.select(*document_key(), as_bytes().alias("data")).mapInArrow(
        sample_partition, schema
    )


def _find_window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the runs of windows that share a suffix, as five rows: text index, start, lead, windows and copies."""
    if len(data) < length:
        return np.empty((5, 0), np.int64)
    change_points, suffixes = _find_minimizers(data, length)
    start = np.union1d(change_points, offsets[offsets < len(data)])
    row = np.searchsorted(offsets, start, "right") - 1
    lead = suffixes[np.searchsorted(change_points, start, "right") - 1] - start
    windows = (
        np.minimum(np.append(start[1:], len(data)), offsets[row + 1] - length + 1)
        - start
    )
    row, start, lead, windows = runs = np.stack([row, start, lead, windows])[
        :, windows > 0
    ]

    is_new = (
        arrays.run_start_mask(row)
        | arrays.run_start_mask(lead)
        | arrays.run_start_mask(windows)
    )
    text = data.tobytes()
    repeat_candidates = np.flatnonzero(~is_new)
    is_new[repeat_candidates] = [
        text[pos - period : pos + length - 1] != text[pos : pos + period + length - 1]
        for pos, period in zip(start[repeat_candidates], windows[repeat_candidates])
    ]
    return np.vstack(
        [runs[:, is_new], np.diff(np.flatnonzero(is_new), append=len(is_new))]
    )


def _find_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer changes and its new positions. Ties select the leftmost."""
    prefix_bytes = prefix_length(length)
    num_candidates = length - prefix_bytes + 1
    chunks = []
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = arrays.hash_ngrams(
            data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1], prefix_bytes
        )
        minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        change_points = np.flatnonzero(arrays.run_start_mask(minima))
        chunks.append(
            np.stack([change_points, minima[change_points] & 0x7FFFFFFF]) + chunk_start
        )
    change_points, suffixes = np.hstack(chunks)
    is_distinct = arrays.run_start_mask(suffixes)
    return change_points[is_distinct], suffixes[is_distinct]


@dataclass
class IndexLevel:
    """A suffix array covering `batches` batches. Equal prefixes are aggregated into one entry with a `copies` count."""

    entries: DataFrame
    batches: int
    storage: ExitStack


class SuffixIndex:
    """A multi-level suffix index. Levels are dropped on context exit; matches last as long as `workspace`.

    All levels have the same bucket count: one per shuffle partition, or more if `expected_bytes` requires it.
    """

    def __init__(self, workspace: Workspace, expected_bytes: int = 0) -> None:
        self.spark = workspace.spark
        self._results = workspace
        target_buckets = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            expected_bytes // BUCKET_BYTES,
        )
        self.buckets = min(
            target_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        self.levels: list[IndexLevel] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a materialised `sample_suffixes` batch and return the new or existing suffixes found to share a prefix.

        The result has `LOCATION_COLUMNS` and `copies`. An existing suffix may be returned again for a later batch.
        """
        with overriding(self.spark, _BUCKET_ORDERING_CONF | SHUFFLE_CLEANUP_CONF):
            # Defer compaction until just before a scan, to avoid an unused merge after the last batch.
            while (
                len(self.levels) > 1
                and self.levels[-1].batches == self.levels[-2].batches
            ):
                self.levels.append(self._merge(self.levels.pop(), self.levels.pop()))
            location_aggs = (F.max(name).alias(name) for name in LOCATION_COLUMNS)
            deduplicated = suffixes.groupBy("head").agg(
                *location_aggs, F.sum("copies").alias("copies")
            )
            self.levels.append(
                self._store(deduplicated.repartition(self.buckets, "head"), 1)
            )
            *older_levels, new_level = self.levels
            matches = [
                _find_matches_within_batch(suffixes, new_level),
                *(find_cross_level_matches(new_level, level) for level in older_levels),
            ]
            return self._results.keep(union(matches).coalesce(self.buckets))

    def _merge(self, left: IndexLevel, right: IndexLevel) -> IndexLevel:
        with left.storage, right.storage:
            merged = _join_levels(left, right, "full").selectExpr(
                "head",
                *(
                    f"coalesce(one.{name}, other.{name}) AS {name}"
                    for name in LOCATION_COLUMNS
                ),
                "coalesce(one.copies, 0) + coalesce(other.copies, 0) AS copies",
            )
            return self._store(merged, left.batches + right.batches)

    def _store(self, entries: DataFrame, num_batches: int) -> IndexLevel:
        with ExitStack() as storage:
            scratch_dir = storage.enter_context(ScratchDirectory(self.spark))
            writer = entries.write.bucketBy(self.buckets, "head").sortBy("head")
            writer.saveAsTable(
                scratch_dir.name, "parquet", path=scratch_dir.path, compression="zstd"
            )
            storage.callback(self.spark.sql, f"DROP TABLE {scratch_dir.name}")
            return IndexLevel(
                self.spark.table(scratch_dir.name), num_batches, storage.pop_all()
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self.levels:
            self.levels.pop().storage.close()


def find_cross_level_matches(left: IndexLevel, right: IndexLevel) -> DataFrame:
    """Return the suffixes whose prefix is unique within their own level but also occurs in the other."""
    sides = (
        F.struct(*(f"{side}.{name}" for name in (*LOCATION_COLUMNS, "copies")))
        for side in ("one", "other")
    )
    return (
        _join_levels(left, right, "inner")
        .select(F.inline(F.array(*sides)))
        .filter("copies = 1")
    )


def _join_levels(left: IndexLevel, right: IndexLevel, how: str) -> DataFrame:
    return (
        left.entries.alias("one")
        .hint("merge")
        .join(right.entries.alias("other"), "head", how)
    )


def _find_matches_within_batch(suffixes: DataFrame, level: IndexLevel) -> DataFrame:
    """Return the suffixes whose prefix repeats within the batch. Hash collisions only add harmless false positives."""
    duplicate_hashes = level.entries.filter("copies > 1").selectExpr(
        "xxhash64(head) AS head"
    )
    hashed = suffixes.selectExpr(*LOCATION_COLUMNS, "copies", "xxhash64(head) AS head")
    return lookup(hashed, duplicate_hashes, ["head"], "left_semi").drop("head")
