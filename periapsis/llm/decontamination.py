"""Find exact and fuzzy matches of benchmark passages in documents by q-gram filtering (after Rasmussen et al., 2006).

Benchmark items are split into overlapping passages. If a passage of n characters occurs with at most k
edits, at least n + 1 - (k + 1) q of its q-grams are intact (the q-gram lemma), and they lie on k + 1
adjacent diagonals. Shared q-grams are counted in every such band, and only bands that reach this
threshold are aligned. The filter has no false negatives.

The benchmark is indexed in size-limited blocks, with long items split into chunks across them. Each block's
index is broadcast and matched against all documents. With a single block the documents are not shuffled; with
multiple blocks, only the leaks are materialized and then joined back to the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.llm import arrays
from periapsis.llm.frames import (
    DOCUMENT_KEY,
    Workspace,
    document_key,
    as_valid_text,
    union,
    with_computed_columns,
    with_findings,
)

LEAKS_SCHEMA = "array<struct<item_id: long, start: int, end: int, edits: int>>"

# The Unicode categories of letters, marks and numbers.
_MATCHED_UNICODE_CATEGORIES = "LMN"

_MAX_CHUNK_LENGTH = 1 << 14
_CHARACTERS_PER_BATCH = 1 << 18
_HITS_AT_ONCE = 1 << 21
_ALIGNMENTS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection thresholds. Lengths count lowercased characters, with non-alphanumeric runs as one space.

    Passages are sliding windows of `passage` characters, `stride` apart, with the last aligned to the item's end.
    A shorter item is a single passage. Items under `shortest` characters are skipped as too common to prove a leak.
    One edit is allowed per `characters_per_edit` characters. `gram`, the q-gram size, only affects performance.
    """

    passage: int = 96
    stride: int = 32
    characters_per_edit: int = 12
    shortest: int = 24
    gram: int = 9

    def __post_init__(self) -> None:
        if not (
            0 < self.gram < self.characters_per_edit
            and 0 < self.stride
            and 0 < self.shortest <= self.passage
        ):
            raise ValueError(
                "Needed: 0 < gram < characters_per_edit, 0 < stride and 0 < shortest <= passage."
            )
        if self.intact_grams(np.arange(self.shortest, self.passage + 1)).min() < 1:
            raise ValueError("With so long a gram, a match could have no intact one.")

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance per passage, capped for very short ones so a q-gram always stays intact."""
        return np.maximum(
            np.minimum(lengths // self.characters_per_edit, lengths // self.gram - 1), 0
        )

    def intact_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - (self.edits(lengths) + 1) * self.gram


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_characters: int = 2_000_000,
) -> DataFrame:
    """Add a `leaks` column with one struct per `benchmark` item (`item_id`, `text`) that has a passage in the text.

    Each struct holds the `item_id`, the minimum `edits` of any matching passage, and the code point span
    [`start`, `end`) from the item's first match to its last. Each offset is accurate to within the edit distance.
    Leaks are sorted by id.

    Null and empty texts in either input never match. Items with the same id, including null, are treated as one.
    Documents are processed independently, including duplicates. An empty benchmark produces no leaks, and empty
    `docs` produces an empty result. Each pass indexes at most `block_characters` characters of the benchmark;
    this limit doesn't affect which leaks are found.
    Texts and items are never truncated. An existing `leaks` column is replaced; other columns are preserved.
    """
    if block_characters < config.passage:
        raise ValueError("block_characters must have room for one passage.")
    workspace = Workspace(docs.sparkSession)
    chunks = workspace.keep(
        _chunk_benchmark(benchmark, config, min(block_characters, _MAX_CHUNK_LENGTH))
    )
    blocks = _partition_into_blocks(chunks, block_characters)

    def broadcast_index(block: DataFrame) -> Broadcast:
        return docs.sparkSession.sparkContext.broadcast(
            PassageIndex(block.toArrow(), config)
        )

    def with_leaks(df: DataFrame, index: Broadcast) -> DataFrame:
        return with_computed_columns(
            df,
            as_valid_text(),
            lambda texts: [index.value.leaks(texts)],
            f"leaks {LEAKS_SCHEMA}",
        )

    if len(blocks) <= 1:
        return with_leaks(docs, broadcast_index(chunks)).withColumn(
            "leaks", F.sort_array("leaks")
        )
    keyed_docs = docs.select(*document_key(), "text")
    block_leaks = []
    for index in map(broadcast_index, blocks):
        block_leaks.append(
            workspace.keep(
                with_leaks(keyed_docs, index).selectExpr(*DOCUMENT_KEY, "inline(leaks)")
            )
        )
        index.unpersist()
    merged_leak = F.expr(
        "struct(item_id, min(start) AS start, max(end) AS end, min(edits) AS edits) AS finding"
    )
    return with_findings(
        docs,
        union(block_leaks).groupBy(*DOCUMENT_KEY, "item_id").agg(merged_leak),
        "leaks",
    )


def _chunk_benchmark(
    benchmark: DataFrame, config: MatchConfig, max_length: int
) -> DataFrame:
    """Normalize the benchmark items and split them into deduplicated chunks (`item_id`, `text`).

    Chunks overlap so that together they produce exactly the passages of the original item. Each chunk is either
    a single passage or at most `max_length` characters long.
    """
    step = (max(max_length - config.passage, 0) // config.stride + 1) * config.stride

    def chunk_item(text: str) -> list[str]:
        last_start = max(len(text) - config.passage, 0)
        starts = (
            range(0, last_start + config.stride, step)
            if len(text) >= config.shortest
            else ()
        )
        return [
            text[min(start, last_start) : start + step - config.stride + config.passage]
            for start in starts
        ]

    def chunk_batch(texts: pa.Array) -> list:
        symbols, _, offsets = _normalize_texts(texts)
        joined = symbols.tobytes().decode("utf-32-le").replace("\0", " ")
        return [
            [
                chunk_item(joined[start:end].removesuffix(" "))
                for start, end in pairwise(offsets)
            ]
        ]

    items = with_computed_columns(
        benchmark.select("item_id", "text"),
        as_valid_text(),
        chunk_batch,
        "pieces array<string>",
    )
    return items.selectExpr(
        "bigint(item_id) AS item_id", "explode(pieces) AS text"
    ).distinct()


def _partition_into_blocks(chunks: DataFrame, max_characters: int) -> list[DataFrame]:
    """Hash-partition the chunks, increasing the number of blocks until no block exceeds `max_characters`."""
    num_blocks = 1
    while True:
        block_expr = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_sizes = dict(
            chunks.groupBy(block_expr).agg(F.sum(F.length("text"))).collect()
        )
        largest_size = max(block_sizes.values(), default=0)
        if largest_size <= max_characters:
            return [chunks.filter(block_expr == block_id) for block_id in block_sizes]
        num_blocks = num_blocks * largest_size // max_characters + 1


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points (0 for a space), their positions in the original text, and per-text offsets.

    Every non-empty normalized text ends with a trailing space.
    """
    code_points, offsets = arrays.to_lowercase_code_points(
        texts, _MATCHED_UNICODE_CATEGORIES
    )
    is_word_char = code_points != 0
    indices = np.flatnonzero(is_word_char | np.roll(is_word_char, 1))
    normalized_offsets = indices.searchsorted(offsets)
    return (
        code_points[indices],
        indices - np.repeat(offsets[:-1], np.diff(normalized_offsets)),
        normalized_offsets,
    )


class PassageIndex:
    """An inverted index from hashed q-grams to passage positions, for one block of normalized benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self.matching = config
        self.symbols, offsets = arrays.to_lowercase_code_points(
            items["text"].combine_chunks(), _MATCHED_UNICODE_CATEGORIES
        )
        item_lengths = np.diff(offsets) - 1
        last_starts = np.maximum(item_lengths - config.passage, 0)
        passage_counts = np.where(
            item_lengths >= config.shortest, -(-last_starts // config.stride) + 1, 0
        )
        row = np.repeat(np.arange(len(item_lengths)), passage_counts)
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self.ids = ids.dictionary
        self.items = ids.indices.to_numpy()[row]
        self.starts = offsets[row] + np.minimum(
            arrays.concat_ranges(0, passage_counts) * config.stride, last_starts[row]
        )
        self.lengths = (item_lengths - last_starts)[row]
        self.budgets, self.bounds = config.edits(self.lengths), config.intact_grams(
            self.lengths
        )

        gram_counts = self.lengths - config.gram + 1
        self.bits = int(np.clip(np.log2(gram_counts.sum() + 1) + 5, 10, 24))
        slots = self._slots(self.symbols)[
            arrays.concat_ranges(self.starts, gram_counts)
        ]
        # Adding a text position to an entry gives the passage in the high 32 bits and the diagonal in the low 32.
        entries = (
            (np.repeat(np.arange(len(gram_counts)), gram_counts) << 32)
            + config.passage
            - arrays.concat_ranges(0, gram_counts)
        )
        self.entries = entries[np.argsort(slots)]
        self.directory = arrays.lengths_to_offsets(
            np.bincount(slots, minlength=1 << self.bits)
        ).astype(np.int32)
        self.filled = np.diff(self.directory) > 0

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        symbols, positions, offsets = _normalize_texts(texts)
        matches = [np.empty((5, 0), np.int64)]
        for passage, diagonal in self._bands(symbols):
            # A band that crosses a text boundary is aligned separately within each text it overlaps.
            first_row = np.maximum(offsets.searchsorted(diagonal, "right") - 1, 0)
            num_rows = (
                np.minimum(offsets.searchsorted(diagonal + self._reach()), len(texts))
                - first_row
            )
            bands = np.vstack(
                [
                    np.repeat([passage, diagonal], num_rows, axis=1),
                    arrays.concat_ranges(first_row, num_rows),
                ]
            )
            for i in range(0, bands.shape[1], _ALIGNMENTS_PER_BATCH):
                matches.append(
                    _merge_matches_per_item(
                        self._matches(
                            symbols, offsets, *bands[:, i : i + _ALIGNMENTS_PER_BATCH]
                        )
                    )
                )
        row, item, start, end, edits = _merge_matches_per_item(np.hstack(matches))
        counts = np.bincount(row, minlength=len(texts))
        ids = self.ids.take(item)
        return arrays.build_struct_lists(
            counts,
            item_id=ids,
            start=positions[start],
            end=positions[end - 1] + 1,
            edits=edits,
        )

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        return (
            arrays.hash_ngrams(symbols, self.matching.gram) * arrays.HASH_MULTIPLIER_32
        ) >> (32 - self.bits)

    def _reach(self) -> int:
        """Return a strict upper bound on the length of a match, in characters."""
        return 2 * self.matching.passage

    def _bands(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and lowest diagonal of bands that meet the q-gram threshold, one text window at a time."""
        windows = [
            (start, _CHARACTERS_PER_BATCH)
            for start in range(0, len(symbols), _CHARACTERS_PER_BATCH)
        ]
        while windows and len(self.entries):
            start, size = windows.pop()
            slots = self._slots(symbols[start : start + size + self._reach()])
            positions = np.flatnonzero(self.filled.take(slots))
            entry_starts = self.directory.take(slots[positions])
            counts = self.directory.take(slots[positions] + 1) - entry_starts
            if counts.sum() > _HITS_AT_ONCE and size > self._reach():
                windows += [(start, size // 2), (start + size // 2, size // 2)]
                continue
            hits = np.sort(
                self.entries.take(arrays.concat_ranges(entry_starts, counts))
                + np.repeat(positions, counts)
            )
            # Hits are sorted, so a band has at least t hits iff the t-th hit from its start is still within it.
            min_hits = self.bounds.min()
            first = np.flatnonzero(
                hits[min_hits - 1 :] - hits[: max(len(hits) - min_hits + 1, 0)]
                <= self.budgets.max()
            )
            passage = hits[first] >> 32
            last = first + self.bounds[passage] - 1
            meets_threshold = (last < len(hits)) & (
                hits.take(last, mode="clip") - hits[first] <= self.budgets[passage]
            )
            bands = np.unique(hits[first[meets_threshold]])
            yield bands >> 32, (bands & 0xFFFFFFFF) - self.matching.passage + start

    def _matches(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
        row: np.ndarray,
    ) -> np.ndarray:
        """Run a vectorized banded alignment and return the row, item, start, end and edits of each match."""
        max_edits = self.budgets.max()
        lengths = self.lengths[passage]
        infinity = 1 << 20
        band_offsets = np.arange(2 * max_edits + 1, dtype=np.int32)[:, None]
        positions = (
            diagonal - max_edits + np.arange(lengths.max() + len(band_offsets))[:, None]
        )
        in_bounds = (positions >= offsets[row]) & (positions < offsets[row + 1] - 1)
        text = np.where(
            in_bounds, symbols.take(positions, mode="clip").astype(np.int32), -1
        )
        costs = np.zeros((len(band_offsets), len(passage)), np.int32)
        for i in range(lengths.max()):
            passage_symbols = self.symbols.take(self.starts[passage] + i, mode="clip")
            substitution = costs + (text[i : i + len(band_offsets)] != passage_symbols)
            deletion = np.vstack([costs[1:] + 1, np.full_like(costs[:1], infinity)])
            with_insertions = (
                np.minimum.accumulate(np.minimum(substitution, deletion) - band_offsets)
                + band_offsets
            )
            costs = np.where(i < lengths, with_insertions, costs)
        edits = costs.min(axis=0)
        end = diagonal - max_edits + lengths + costs.argmin(axis=0)
        start = np.maximum(end - lengths, offsets[row])
        end = np.minimum(end, offsets[row + 1] - 1)
        return np.stack([row, self.items[passage], start, end, edits])[
            :, edits <= self.budgets[passage]
        ]


def _merge_matches_per_item(matches: np.ndarray) -> np.ndarray:
    """Aggregate matches by row and item, taking the minimum start, maximum end and minimum edits."""
    row, item, start, end, edits = matches[:, np.lexsort(matches[1::-1])]
    first = np.flatnonzero(arrays.run_start_mask(row) | arrays.run_start_mask(item))
    aggregates = (
        np.minimum.reduceat(start, first),
        np.maximum.reduceat(end, first),
        np.minimum.reduceat(edits, first),
    )
    return np.stack([row[first], item[first], *aggregates])
