"""Word-level language identification for texts that may contain code-switching.

A conditional random field (CRF) labels each word from its prefixes, suffixes, character n-grams and its
rank in each language's lexicon. Learned transitions use neighbouring words to disambiguate words shared
between languages. Lexicons are built from all labelled documents. The weights are fitted on a bounded
sample, whose passages are shuffled into code-switched sequences because labels are only document-level.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from periapsis.llm import arrays
from periapsis.llm.crf import LinearChainCRF, SequenceBatch
from periapsis.llm.frames import (
    BATCH_BYTES,
    Workspace,
    select_top_words,
    prepare_workers,
    as_valid_text,
    with_computed_columns,
)

UNDETERMINED = "und"

# Limits the size of the broadcast model, which takes about 1 MB per language.
MAX_LANGUAGES = 256

_HASH_BITS = 18
_GRAMS, _AFFIXES = 3, 4
_RANK_BANDS = 4
_LONGEST_PASSAGE, _SEQUENCE_WORDS = 32, 100
_MAX_SAMPLED_WORD_LENGTH = 1_000


@dataclass
class LanguageModel:
    """The sorted languages, each language's word hashes by descending frequency, and the fitted CRF."""

    languages: list[str]
    lexicons: list[np.ndarray]
    field: LinearChainCRF | None = None

    def chains(
        self, words: pa.DictionaryArray, is_sequence_start: np.ndarray
    ) -> SequenceBatch:
        """Extract the affix, n-gram and lexicon rank features of `words` as a batch of CRF sequences."""
        code_points, offsets = _code_points(words.dictionary)
        lengths = np.diff(offsets)
        word_idx = np.repeat(np.arange(len(lengths)), lengths)
        position = arrays.concat_ranges(0, lengths)
        features, ngrams = [], np.zeros_like(code_points)
        for size in range(1, _AFFIXES + 1):
            # Hash the n-gram of `size` characters ending at each position.
            ngrams = (
                np.roll(ngrams ^ (ngrams >> 15), 1) + code_points + size
            ) * arrays.HASH_MULTIPLIER_32
            eligible = np.flatnonzero(lengths >= size)
            features += [
                (ngrams[offsets[eligible] + size - 1] + 1, eligible),
                (ngrams[offsets[eligible + 1] - 1] + 2, eligible),
            ]
            if size <= _GRAMS:
                in_word = position >= size - 1
                features.append((ngrams[in_word], word_idx[in_word]))
        features = [
            ((hashes * arrays.HASH_MULTIPLIER_32) >> (32 - _HASH_BITS), indices)
            for hashes, indices in features
        ]
        hashes = _hash_words(words.dictionary)
        for lang_idx, lexicon in enumerate(self.lexicons):
            rank = (
                pc.index_in(hashes, value_set=pa.array(lexicon))
                .fill_null(-1)
                .to_numpy()
            )
            matched = np.flatnonzero(rank >= 0)
            band = np.minimum(
                np.log10(rank[matched] + 1).astype(np.int64), _RANK_BANDS - 1
            )
            features.append(
                ((1 << _HASH_BITS) + lang_idx * _RANK_BANDS + band, matched)
            )
        return SequenceBatch(
            words.indices.to_numpy(),
            is_sequence_start,
            *map(np.concatenate, zip(*features)),
        )


def fit_language_model(
    labelled_df: DataFrame,
    lexicon_size: int = 5_000,
    docs_per_language: int = 200,
    passages_per_doc: int = 6,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null `lang` and at least one letter in `text`.

    Each lexicon holds up to `lexicon_size` of the most frequent words across all rows of its language. The
    CRF is fitted on at most `docs_per_language` rows per language, sampled by text hash. Each contributes
    `passages_per_doc` passages of up to 32 words from random positions. The model is independent of row order.
    Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    prepare_workers(labelled_df.sparkSession)
    docs = labelled_df.select(
        F.col("lang").cast("string"), as_valid_text().alias("text")
    )
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    docs = docs.withColumn("seed", F.xxhash64("text"))
    seed_rows = (
        _select_sample_seeds(docs, docs_per_language)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(seed_rows) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    if not seed_rows:
        return LanguageModel([], [])
    languages = [row.lang for row in seed_rows]
    model = LanguageModel(languages, _build_lexicons(docs, languages, lexicon_size))
    sample = (
        _sample_passages(docs, seed_rows, passages_per_doc)
        .toArrow()
        .sort_by([("order", "ascending"), ("lang", "ascending")])
    )
    words = sample["words"].combine_chunks()
    labels = np.repeat(
        pc.index_in(sample["lang"], pa.array(languages)).to_numpy(),
        words.value_lengths(),
    )
    sequences = model.chains(
        words.flatten().dictionary_encode(),
        np.arange(len(labels)) % _SEQUENCE_WORDS == 0,
    )
    model.field = LinearChainCRF.fit(
        sequences, labels, (1 << _HASH_BITS) + len(languages) * _RANK_BANDS
    )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label each word's language using the forward-backward algorithm, without a shuffle. Only `text` is read.

    Adds `lang_pred`, the language with the highest expected share of words (ties go to the first in sort
    order); `score`, that share; and `lang_spans`, the runs of same-language words as `start`, exclusive
    `end` (in code points) and `lang`. Texts that are null or contain no letters get 'und', score 0 and no
    spans, as do all texts if the model has no languages. Rows are processed independently, including
    duplicates, and empty input returns an empty result.
    Texts are never truncated. Existing columns are preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"
    batch_bytes = BATCH_BYTES // max(4, len(model.languages))
    return with_computed_columns(
        docs,
        as_valid_text(),
        lambda texts: _predict_languages(texts, broadcast_model.value),
        schema,
        batch_bytes,
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> list:
    words, row_idx, starts, ends = _tokenize(texts)
    if not model.field or not len(words):
        return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
    languages = pa.array([*model.languages, UNDETERMINED])
    is_text_start = arrays.run_start_mask(row_idx)
    posteriors = model.field.posteriors(model.chains(words, is_text_start))
    word_counts = np.bincount(row_idx, minlength=len(texts))
    shares = np.round(
        [
            np.bincount(row_idx, probs, len(texts)) / np.maximum(word_counts, 1)
            for probs in posteriors
        ],
        9,
    )
    labels = posteriors.argmax(axis=0)
    is_span_start = is_text_start | arrays.run_start_mask(labels)
    span_counts = np.bincount(row_idx[is_span_start], minlength=len(texts))
    is_span_end = np.roll(is_span_start, -1)
    spans = arrays.build_struct_lists(
        span_counts,
        start=starts[is_span_start],
        end=ends[is_span_end],
        lang=languages.take(labels[is_span_start]),
    )
    return [
        languages.take(
            np.where(word_counts > 0, shares.argmax(axis=0), len(model.languages))
        ),
        shares.max(axis=0),
        spans,
    ]


def _tokenize(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into lowercase UTF-32 words, returned with their row indices and start and end offsets.

    A word is a run of letters and combining marks that contains at least one letter.
    """
    code_points, offsets = arrays.to_lowercase_code_points(texts, "LM")
    in_word = code_points != 0
    starts, ends = arrays.runs(in_word)
    buffers = [
        None,
        pa.py_buffer(4 * arrays.lengths_to_offsets(ends - starts)),
        pa.py_buffer(code_points.compress(in_word)),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    code_points, word_offsets = _code_points(words.dictionary)
    letters = arrays.fold_table(
        "L", int(code_points.max(initial=0)) // 0x10000 + 1
    ).take(code_points)
    if not letters.all():
        has_letter = np.logical_or.reduceat(letters != 0, word_offsets[:-1])[
            words.indices.to_numpy()
        ]
        words = words.filter(has_letter).dictionary_decode().dictionary_encode()
        starts = starts[has_letter]
        ends = ends[has_letter]
    row_idx = np.repeat(np.arange(len(texts)), np.diff(starts.searchsorted(offsets)))
    return words, row_idx, starts - offsets[row_idx], ends - offsets[row_idx]


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.get_bytes_and_offsets(words)
    return data.view(np.uint32), offsets // 4


def _hash_words(words: pa.Array) -> np.ndarray:
    code_points, offsets = _code_points(words)
    mixed = (
        code_points + (arrays.concat_ranges(0, np.diff(offsets)) << 21)
    ) * 0x5851F42D4C957F2D
    return np.add.reduceat((mixed ^ (mixed >> 29)) * 0x2545F4914F6CDD1D, offsets[:-1])


def _build_lexicons(
    docs: DataFrame, languages: list[str], lexicon_size: int
) -> list[np.ndarray]:
    """Return each language's top word hashes, pre-aggregating counts per batch and task before the shuffle."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in arrays.split_by_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], language)), BATCH_BYTES
                ):
                    words = _tokenize(texts)[0]
                    hashes = _hash_words(words.dictionary)
                    counts = np.bincount(words.indices.to_numpy())
                    yield pa.record_batch(
                        [pa.repeat(language, len(hashes)), hashes, counts],
                        ["lang", "word", "uses"],
                    )

    word_counts = docs.select("lang", "text").mapInArrow(
        count_words, "lang string, word long, uses long"
    )
    with Workspace(docs.sparkSession) as workspace:
        top_words = select_top_words(
            word_counts, lexicon_size, workspace, "lang"
        ).toArrow()
    top_words = top_words.sort_by([("uses", "descending"), ("word", "ascending")])
    return [
        top_words.filter(pc.equal(top_words["lang"], language))["word"].to_numpy()
        for language in languages
    ]


def _select_sample_seeds(docs: DataFrame, num_buckets: int) -> DataFrame:
    """Select the `seeds` of each language's sampled texts by taking the minimum seed in each hash bucket."""
    min_seeds = docs.groupBy("lang", F.pmod("seed", F.lit(num_buckets))).agg(
        F.min("seed").alias("seed")
    )
    return min_seeds.groupBy("lang").agg(F.collect_list("seed").alias("seeds"))


def _sample_passages(
    docs: DataFrame, seed_rows: list[Row], passages_per_doc: int
) -> DataFrame:
    """Sample passages with their `lang`, `words` and a random sort key, `order`, for concatenating them."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, row_idx, starts, ends = _tokenize(batch["text"])
            words = pc.binary_slice(
                words.dictionary_decode(), 0, 4 * _MAX_SAMPLED_WORD_LENGTH
            ).cast(pa.binary())
            seeds = batch["seed"].to_numpy().view(np.uint64)
            draws = np.hstack(
                [
                    np.random.default_rng(seed).random((3, passages_per_doc))
                    for seed in seeds
                ]
            )
            passage_rows = np.repeat(np.arange(batch.num_rows), passages_per_doc)
            doc_start = row_idx.searchsorted(passage_rows)
            doc_end = row_idx.searchsorted(passage_rows, "right")
            start = doc_start + (draws[0] * (doc_end - doc_start)).astype(np.int64)
            length = np.minimum(
                1 + (draws[1] * _LONGEST_PASSAGE).astype(np.int64), doc_end - start
            )
            offsets = arrays.lengths_to_offsets(length).astype(np.int32)
            passages = pa.ListArray.from_arrays(
                offsets, words.take(arrays.concat_ranges(start, length))
            )
            yield pa.record_batch(
                [batch["lang"].take(passage_rows), draws[2], passages],
                ["lang", "order", "words"],
            )

    sample_keys = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist([row.asDict() for row in seed_rows])
    )
    sample_keys = sample_keys.select("lang", F.explode("seeds").alias("seed"))
    sampled_docs = docs.join(
        F.broadcast(sample_keys), ["lang", "seed"], "left_semi"
    ).distinct()
    return sampled_docs.mapInArrow(
        extract_passages, "lang string, order double, words array<binary>"
    )
