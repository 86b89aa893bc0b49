"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

1. Add batches of documents to a `SuffixIndex`, which returns the sampled suffixes with a duplicate prefix.
2. Extract the snippet around each suffix. Collapse identical snippets, whose windows are all duplicates.
3. Sort distinct snippets with the same prefix by the bytes after and before the suffix start. The longest
   common prefixes of neighbours in both orders identify exactly which candidate windows are unique.
4. Merge the remaining windows into spans and remove them from their documents.

A passage quoted by many documents produces a skewed group of distinct snippets with the same prefix. Such a
group is split by window offset. Windows at nearby offsets share a longer substring, which gives a more
selective group key (`core`). At a single offset the key covers the whole window and the group collapses to one row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.llm import arrays
from periapsis.llm.frames import (
    DOCUMENT_KEY,
    Workspace,
    as_bytes,
    let_sql,
    union,
    with_findings,
)
from periapsis.llm.suffix_index import SuffixIndex, prefix_length, sample_suffixes
from periapsis.operators.keyed import lookup
from periapsis.sources.inputs import estimate_size_bytes

_FAN_OUT = 7
_SNIPPETS_PER_BATCH = 1024


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, batches: int = 4, group_limit: int = 500
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs elsewhere in the corpus.

    Adds `removed`, the maximal removed spans as byte offsets `start` and exclusive `end`, and `kept`, the
    remaining bytes. `kept` is binary because a span can end inside a character. All occurrences are removed,
    including the first, and overlapping occurrences count. The result does not depend on `batches`, the number
    of indexing batches, or on `group_limit`, the maximum number of snippets a task compares per group.

    Null text is treated as empty, and texts under `length` bytes are kept in full. Every row is a document
    regardless of its id, so identical rows are duplicates of each other. Empty input returns an empty result.
    Texts are never truncated. Other columns are preserved, but an existing `removed` or `kept` is overwritten.
    """
    if min(length, batches, group_limit) < 1:
        raise ValueError("length, batches and group_limit must be positive.")
    with Workspace(docs.sparkSession) as workspace:
        matches = _find_matching_suffixes(docs, length, batches, workspace)
        groups = _group_snippets(
            _extract_snippets(docs, matches, length), length, group_limit, workspace
        )
        candidates = matches.selectExpr(
            *DOCUMENT_KEY,
            "start",
            "start + windows * copies AS end",
            "false AS cleared",
        )
        window_ranges = candidates.unionByName(
            _find_unique_windows(groups, length).withColumn("cleared", F.lit(True))
        )
        findings = window_ranges.selectExpr(
            *DOCUMENT_KEY, "struct(start, end, cleared) AS finding"
        )
        findings = Workspace(docs.sparkSession).keep(findings)

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def compute_removed_spans(window_ranges: pa.Array) -> pa.Array:
        spans = [
            _compute_duplicate_spans(doc_ranges, length)
            for doc_ranges in window_ranges.to_pylist()
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    gaps_sql = """zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(data))),
        (since, until) -> string(substring(data, int(since) + 1, int(until - since))))"""
    remaining_sql = let_sql(
        "spans",
        "removed",
        let_sql("data", "kept", f"binary(array_join({gaps_sql}, ''))"),
    )
    annotated = with_findings(docs, findings, "removed")
    annotated = annotated.withColumns(
        {
            "removed": compute_removed_spans.asNondeterministic()("removed"),
            "kept": as_bytes(),
        }
    )
    return annotated.withColumn("kept", F.expr(remaining_sql))


def _find_matching_suffixes(
    docs: DataFrame, length: int, batches: int, workspace: Workspace
) -> DataFrame:
    """Sample suffixes in one pass over the texts, index them in batches and return the matches."""
    spark = docs.sparkSession
    suffixes = sample_suffixes(docs, length).withColumn(
        "batch", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(batches))
    )
    with Workspace(spark) as staging:
        suffixes.write.parquet(staging.path, partitionBy="batch")
        staged = spark.read.schema(suffixes.schema).parquet(staging.path)
        with SuffixIndex(workspace, estimate_size_bytes(staged)) as index:
            return union(
                [
                    index.add(staged.filter(F.col("batch") == batch))
                    for batch in range(batches)
                ]
            )


def _extract_snippets(docs: DataFrame, matches: DataFrame, length: int) -> DataFrame:
    """Extract the snippet (`piece`) covered by the windows of each matched suffix."""
    findings = matches.selectExpr(
        *DOCUMENT_KEY, "struct(start, lead, windows, copies) AS finding"
    )
    snippets_sql = f"""transform(found, match -> struct(match.start, match.lead, match.copies,
        substring(bytes, int(match.start) + 1, int(match.windows) + {length - 1}) AS piece))"""
    matched = with_findings(
        docs.select("doc_id", "text"), findings, "found"
    ).withColumn("data", as_bytes())
    return matched.selectExpr(
        "doc_id", "xxhash64(data) AS text_hash", "data", "found"
    ).selectExpr(
        *DOCUMENT_KEY,
        f"inline({let_sql('bytes', 'data', snippets_sql)}) AS (start, lead, copies, piece)",
    )


def _group_snippets(
    snippets: DataFrame, length: int, group_limit: int, workspace: Workspace
) -> DataFrame:
    """Deduplicate snippets and add a `core` key so that equal windows share a group of at most `group_limit` rows."""
    max_lead = length - prefix_length(length)
    width = 1
    groups = []
    while width <= max_lead:
        width *= _FAN_OUT
    while True:
        location_aggs = (F.max(name).alias(name) for name in (*DOCUMENT_KEY, "start"))
        deduplicated = snippets.groupBy("piece", "lead").agg(
            *location_aggs, F.sum("copies").alias("copies")
        )
        lead_range_sql = f"least({width - 1}, {max_lead} - lead + lead % {width})"
        core_sql = f"substring(piece, int(lead % {width}) + 1, int({length} - {lead_range_sql}))"
        snippets = workspace.keep(
            deduplicated.withColumn(
                "core", F.expr(f"xxhash64({width}, lead DIV {width}, {core_sql})")
            )
        )
        if width == 1:
            return union([*groups, snippets])
        skewed_keys = workspace.keep(
            snippets.groupBy("core")
            .count()
            .filter(F.col("count") > group_limit)
            .select("core")
        )
        if skewed_keys.isEmpty():
            return union([*groups, snippets])
        groups.append(lookup(snippets, skewed_keys, ["core"], "left_anti"))
        width //= _FAN_OUT
        snippets = _split(
            lookup(snippets, skewed_keys, ["core"], "left_semi"), length, width
        )


def _split(snippets: DataFrame, length: int, width: int) -> DataFrame:
    """Split snippets into parts whose windows all have their `lead` in the same block of `width` values."""
    min_lead_sql = f"(lead + {length} - length(piece))"
    blocks = snippets.selectExpr(
        "*", f"explode(sequence({min_lead_sql} DIV {width}, lead DIV {width})) AS block"
    )
    bounds = (
        f"least(lead, (block + 1) * {width} - 1) AS high",
        f"greatest({min_lead_sql}, block * {width}) AS low",
    )
    return blocks.selectExpr("*", *bounds).selectExpr(
        *DOCUMENT_KEY,
        "start + lead - high AS start",
        "high AS lead",
        "copies",
        f"substring(piece, int(lead - high) + 1, int(high - low) + {length}) AS piece",
    )


def _find_unique_windows(snippets: DataFrame, length: int) -> DataFrame:
    """Return the start offsets of windows that occur only once, as [`start`, `end`) ranges."""

    def compare_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            group_keys = batch["core"].to_numpy()
            copies = batch["copies"].to_numpy()
            candidates = batch.filter(np.isin(group_keys, group_keys[copies == 1]))
            if candidates.num_rows:
                row, start, end = _find_unique_runs(candidates, length)
                doc_keys = candidates.select(DOCUMENT_KEY).take(row).columns
                yield pa.record_batch(
                    [*doc_keys, start, end], [*DOCUMENT_KEY, "start", "end"]
                )

    schema = snippets.selectExpr(*DOCUMENT_KEY, "start", "start AS end").schema
    return (
        snippets.repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(compare_snippets, schema)
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by `core` into small batches without splitting any group."""
    pending = []
    for batch in batches:
        for offset in range(0, batch.num_rows, _SNIPPETS_PER_BATCH):
            rows = pa.concat_batches(
                [*pending, batch.slice(offset, _SNIPPETS_PER_BATCH)]
            )
            group_keys = rows["core"].to_numpy()
            last_group_start = np.searchsorted(group_keys, group_keys[-1])
            yield rows.slice(0, last_group_start)
            pending = [rows.slice(last_group_start)]
    yield from pending


def _find_unique_runs(
    snippets: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each run of windows that occur exactly once in `snippets`."""
    data, offsets = arrays.get_bytes_and_offsets(snippets["piece"])
    start, lead, copies = (
        snippets[name].to_numpy() for name in ("start", "lead", "copies")
    )
    # Pad with one extra lead value so that no run crosses from one snippet into the next.
    leads = np.arange(lead.max() + 2)
    num_snippets = len(lead)
    padded_windows = sliding_window_view(np.pad(data, length), length)
    forward_classes = _prefix_classes(
        padded_windows[offsets[:-1] + lead + length], length - leads
    )
    backward_classes = _prefix_classes(padded_windows[offsets[:-1] + lead, ::-1], leads)

    in_snippet = (leads <= lead[:, None]) & (
        leads >= (lead + length - np.diff(offsets))[:, None]
    )
    window_ids = (
        (leads * num_snippets + forward_classes) * num_snippets + backward_classes
    )[in_snippet]
    _, inverse, occurrences = np.unique(
        window_ids, return_inverse=True, return_counts=True
    )
    is_unique = np.zeros_like(in_snippet)
    is_unique[in_snippet] = occurrences[inverse] == 1
    run_starts, run_ends = arrays.runs((is_unique & (copies == 1)[:, None]).ravel())
    row, min_lead = np.divmod(run_starts, len(leads))
    end = (start + lead)[row] - min_lead + 1
    return row, end - (run_ends - run_starts), end


def _prefix_classes(strings: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Return a class id per string and depth. Ids are equal exactly when the strings match up to that depth."""
    width = strings.shape[1]
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel())
    mismatches = strings[order[1:]] != strings[order[:-1]]
    lcp_lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    classes = np.zeros((len(strings), len(depths)), np.int32)
    classes[order[1:]] = np.cumsum(
        lcp_lengths[:, None] < depths, axis=0, dtype=np.int32
    )
    return classes


def _compute_duplicate_spans(
    window_ranges: list[dict], length: int
) -> list[tuple[int, int]]:
    """Return the byte spans covered by candidate windows that were not found to be unique.

    Unique (`cleared`) ranges lie inside candidate ranges, so each boundary toggles between duplicate and unique.
    """
    bounds = sorted(
        window_range[field]
        for window_range in window_ranges
        for field in ("start", "end")
    )
    spans = []
    for start, end in zip(bounds[::2], bounds[1::2]):
        if start < end:
            extends_previous = spans and start <= spans[-1][1]
            spans.append(
                (spans.pop()[0] if extends_previous else start, end + length - 1)
            )
    return spans
