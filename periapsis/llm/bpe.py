"""Byte-pair encoding (BPE) using a precompiled lexicon of the corpus's most frequent words.

The first pass counts all words. The most frequent are encoded once and compiled into a transducer, which every
executor memory-maps. The second pass splits texts into words, looks up the distinct ones, and applies BPE merges
only to words missing from the lexicon. Token ids match the tokenizers library regardless of the lexicon's contents.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from periapsis.llm import arrays
from periapsis.llm.frames import (
    BATCH_BYTES,
    Workspace,
    select_top_words,
    prepare_workers,
    as_valid_text,
    with_computed_columns,
)
from periapsis.llm.transducer import Transducer, compile_transducer
from periapsis.sources import files
from periapsis.sources.scratch import ScratchDirectory

MAX_LEXICON_WORD_LENGTH = 64

# The normalizers and pre-tokenizer pattern that a supported tokenizer must use.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Fast path for most whitespace-delimited chunks: Latin letters (stable across Unicode versions), then punctuation.
_SIMPLE_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-į]*)(?P<marks>[!-&(-/:;=?@]*)$"

_NO_MERGE = 1 << 62


class Vocabulary:
    """A lowercase, byte-level BPE vocabulary with an end-of-word suffix, parsed from a tokenizers JSON file."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        self._definition = definition
        _validate_tokenizer_spec(spec)
        ids = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (ids | self.special).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.large_string()
        )
        self._inner, self._final = np.array(
            [[ids[symbol + end] for symbol in _byte_symbols()] for end in ("", suffix)]
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._pairs = pd.Index([ids[left] << 32 | ids[right] for left, right in merges])
        self._merged = np.array([ids[left + right] for left, right in merges])
        special_pattern = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self._around_specials = re.compile(f"({special_pattern or '(?!)'})").split
        self._normalize = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        self._split = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "removed", invert=True
        ).pre_tokenize_str

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text chunk into normalized words and special tokens."""
        parts = pc.extract_regex(chunks, _SIMPLE_WORD_PATTERN)
        num_chunks = len(chunks)
        needs_fallback = parts.is_null()
        candidates = pa.concat_arrays(
            [pc.utf8_lower(parts.field("letters")), parts.field("marks")]
        ).fill_null("")
        non_empty = pc.binary_length(candidates).to_numpy().reshape(2, num_chunks).T > 0
        words = candidates.take(
            np.arange(2 * num_chunks).reshape(2, num_chunks).T[non_empty]
        )
        word_lists = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(non_empty.sum(axis=1)).astype(np.int32), words
        )
        return _replace_lists_by_mask(
            word_lists,
            needs_fallback,
            map(self._odd_words, chunks.filter(needs_fallback).to_pylist()),
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word or special token."""
        is_special = pc.is_in(words, pa.array(self.special, pa.string()))
        needs_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(words), MAX_LEXICON_WORD_LENGTH)
        )
        id_lists = self._merge_side_by_side(pc.if_else(needs_fallback, ".", words))
        return _replace_lists_by_mask(
            id_lists,
            needs_fallback,
            map(self._odd_ids, words.filter(needs_fallback).to_pylist()),
        )

    def _merge_side_by_side(self, words: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE merges. Each pass merges every word's lowest-ranked pair, leftmost on ties.

        Symbols are stored as linked lists in a single array, whose last element is a word-boundary sentinel.
        """
        data, offsets = arrays.get_bytes_and_offsets(words)
        sentinel = len(data)
        last_pos = offsets[1:] - 1
        positions = np.arange(len(data) + 1)
        ids = np.append(self._inner[data], -1)
        prev_pos = positions - 1
        next_pos = np.minimum(positions + 1, sentinel)
        ids[last_pos], prev_pos[offsets[:-1]], next_pos[last_pos] = (
            self._final[data[last_pos]],
            sentinel,
            sentinel,
        )

        def get_merge_keys(left: np.ndarray) -> np.ndarray:
            rank = self._pairs.get_indexer(ids[left] << 32 | ids[next_pos[left]])
            return np.where(rank < 0, _NO_MERGE, rank << 32 | left)

        merge_keys = get_merge_keys(positions)
        while (best := np.minimum.reduceat(merge_keys, offsets[:-1])).min(
            initial=_NO_MERGE
        ) < _NO_MERGE:
            rank, pos = np.divmod(best[best < _NO_MERGE], 1 << 32)
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos], merge_keys[right_pos] = (
                self._merged[rank],
                -1,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            merge_keys[pos], merge_keys[prev_pos[pos]] = get_merge_keys(
                pos
            ), get_merge_keys(prev_pos[pos])
        token_offsets = arrays.lengths_to_offsets(ids >= 0)[offsets]
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), ids[ids >= 0].astype(np.int32)
        )

    def _odd_words(self, chunk: str) -> list[str]:
        words = []
        for part in self._around_specials(chunk):
            words += (
                [part]
                if part in self.special
                else (word for word, _ in self._split(self._normalize(part)))
            )
        return words

    def _odd_ids(self, word: str) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        symbols = word.encode().decode("latin-1").translate(_byte_symbols())
        return [token.id for token in self._by_heap.tokenize(symbols)]

    @cached_property
    def _by_heap(self) -> models.Model:
        """The library's heap-based BPE model, used for very long words where one pass per merge is quadratic."""
        return Tokenizer.from_str(self._definition).model


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ValueError for an unsupported tokenizer, which would otherwise produce incorrect token ids."""
    match spec:
        case {
            "normalizer": {"normalizers": steps},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {
                "type": "BPE",
                "end_of_word_suffix": str(),
                "continuing_subword_prefix": None | "",
            },
            "decoder": None,
        } if (steps, pattern) == (_NORMALIZERS, _WORD_PATTERN):
            return
    raise ValueError(
        "Only lower-case, byte-level BPE with word ends and without a decoder is supported."
    )


@cache
def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table. Printable bytes map to themselves; space and the rest start at U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Codec:
    """Names of the two files that Spark distributes to every executor, including executors added later."""

    vocabulary_file: str
    lexicon_file: str


def compile_codec(
    docs: DataFrame, tokenizer_path: str | Path, lexicon_size: int = 150_000
) -> Codec:
    """Build a codec from a local tokenizer file and up to `lexicon_size` of the most frequent words in `docs`."""
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_bytes()
    vocabulary = Vocabulary(definition.decode())
    scratch = ScratchDirectory(spark)
    prepare_workers(spark)

    def distribute_file(suffix: str, content: bytes) -> str:
        name = f"{scratch.name}.{suffix}"
        files.write_bytes(spark, f"{scratch.path}/{name}", content)
        spark.sparkContext.addFile(files.qualify_path(spark, f"{scratch.path}/{name}"))
        return name

    vocabulary_file = distribute_file("json", definition)
    word_counts = _count_words(docs, vocabulary_file).where(
        F.octet_length("word") <= MAX_LEXICON_WORD_LENGTH
    )
    with Workspace(spark) as workspace:
        top_words = (
            select_top_words(word_counts, lexicon_size, workspace)
            .toArrow()["word"]
            .combine_chunks()
        )
    lexicon = compile_transducer(
        dict(
            zip(
                top_words.to_pylist(),
                map(tuple, vocabulary.merge(top_words).to_pylist()),
            )
        )
    )
    return Codec(vocabulary_file, distribute_file("lexicon", lexicon))


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add a `token_ids` column without a shuffle. Special tokens in the text are encoded, but none are inserted.

    Null, empty or blank text produces an empty array. Texts and words are never truncated. Rows are processed
    independently, including duplicates, and empty input produces an empty result.
    An existing `token_ids` column is replaced; other columns are preserved.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        vocabulary = _load_vocabulary(codec.vocabulary_file)
        words, word_indices = _split(texts, vocabulary)
        lexicon_ids = _load_lexicon(codec.lexicon_file).lookup(words)
        merged_ids = vocabulary.merge(words.filter(lexicon_ids.is_null()))
        return [
            _expand_indices(
                word_indices,
                _replace_lists_by_mask(lexicon_ids, lexicon_ids.is_null(), merged_ids),
            )
        ]

    return with_computed_columns(
        docs, as_valid_text(), encode_batch, "token_ids array<int>"
    )


def decode(token_ids: Column | str, codec: Codec) -> Column:
    """Decode each id array to space-separated tokens. Unknown and null ids are skipped; a null array returns null."""

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        id_to_token = _load_vocabulary(codec.vocabulary_file).tokens
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = id_to_token.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_token)))
        )
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        offsets = arrays.lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
        token_lists = pa.LargeListArray.from_arrays(
            offsets, tokens.drop_null(), mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )

    return decode_batch(token_ids)


@lru_cache(maxsize=1)
def _load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(SparkFiles.get(name)).read_text("utf-8"))


@lru_cache(maxsize=1)
def _load_lexicon(name: str) -> Transducer:
    return Transducer(SparkFiles.get(name))


def _count_words(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Return partial word counts (`word`, `uses`), aggregated within each batch of texts."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in arrays.split_by_bytes(batch["text"], BATCH_BYTES):
                words, word_indices = _split(texts, _load_vocabulary(vocabulary_file))
                yield pa.record_batch(
                    [words, np.bincount(word_indices.values.to_numpy())],
                    ["word", "uses"],
                )

    return docs.select(as_valid_text().alias("text")).mapInArrow(
        count_per_batch, "word string, uses long"
    )


def _split(texts: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words and, for each text, a list of indices into them.

    Words never span whitespace, so each distinct whitespace-delimited chunk is pre-tokenized only once.
    """
    chunks, chunk_indices = _dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    words, word_indices = _dictionary_encode_lists(vocabulary.words(chunks))
    return words, _expand_indices(chunk_indices, word_indices)


def _dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    encoded = lists.flatten().dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(lists.offsets, encoded.indices)


def _replace_lists_by_mask(
    lists: pa.ListArray, mask: pa.BooleanArray, replacements: Iterable
) -> pa.ListArray:
    """Replace the lists selected by `mask` with `replacements`, in order."""
    indices = np.arange(len(lists))
    masked_indices = np.flatnonzero(mask)
    indices[masked_indices] = len(lists) + np.arange(len(masked_indices))
    return pa.concat_arrays([lists, pa.array(replacements, lists.type)]).take(indices)


def _expand_indices(
    index_lists: pa.ListArray, replacements: pa.ListArray
) -> pa.ListArray:
    """Replace each index `i` in `index_lists` with the elements of `replacements[i]`."""
    nested = replacements.take(index_lists.values)
    return pa.ListArray.from_arrays(
        nested.offsets.take(index_lists.offsets), nested.values
    )
