"""Queries that run each corpus operator on its full table with production parameters. Each takes (spark, data_dir)."""

import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periapsis.llm import arrays, bpe, tables
from periapsis.llm.decontamination import find_leaks
from periapsis.llm.frames import as_bytes
from periapsis.llm.html_text import extract_main_text
from periapsis.llm.language import fit_language_model, identify_languages
from periapsis.llm.neighbours import find_nearest_neighbours
from periapsis.llm.pii import detect_pii, fit_pii_model
from periapsis.llm.pii_examples import generate_example_sentences
from periapsis.llm.pii_formats import STRICT_FORMATS
from periapsis.llm.sentence_dedup import remove_repeated_sentences
from periapsis.llm.sharding import assign_shards
from periapsis.llm.simhash import group_near_duplicates
from periapsis.llm.suffix_dedup import remove_repeated_substrings


def default_tokenizer_path() -> Path:
    """Return the path of the BPE vocabulary with end-of-word markers, under TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removal counts and a digest of the remainder."""
    return remove_repeated_substrings(
        tables.read(spark, data_dir, "documents"), length=400
    ).select(
        "doc_id",
        F.length(as_bytes()).cast("long").alias("n_bytes"),
        (F.length(as_bytes()) - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = tables.read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = tables.read_repartitioned(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict-format PII matches, and all spans as `kind:start:end`."""
    model = fit_pii_model(generate_example_sentences(spark))
    format_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    strict_spans = (
        f"filter(personal_data, span -> span.kind IN {tuple(STRICT_FORMATS)})"
    )
    return detect_pii(
        tables.read_repartitioned(spark, data_dir, "documents"), model
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(personal_data, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in STRICT_FORMATS
        ),
        f"sha2({format_spans_sql(strict_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('personal_data')} AS spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(tables.read_repartitioned(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-sentence spans across the documents, keeping the first occurrence."""
    deduplicated_docs = remove_repeated_sentences(
        tables.read_repartitioned(spark, data_dir, "documents"), span=3
    )
    return deduplicated_docs.select(
        "doc_id", "text", F.size("removed").cast("long").alias("n_removed")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    docs = tables.read_repartitioned(spark, data_dir, "documents")
    benchmark = tables.read(spark, data_dir, "benchmark")
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "leaks.item_id AS item_ids",
        "array_min(leaks.edits) AS fewest_edits",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = group_near_duplicates(
        tables.read_repartitioned(spark, data_dir, "documents"), shingle=3, distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and one of 256 shards."""
    return assign_shards(tables.read(spark, data_dir, "documents"), shards=256).select(
        "doc_id", "slot", "shard"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.flatten().to_numpy().astype("<u4")
        offsets = arrays.lengths_to_offsets(token_ids.value_lengths().to_numpy())
        return pa.array(
            [
                sha256(flat_ids[start:end]).hexdigest()
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    docs = tables.read_repartitioned(spark, data_dir, "documents")
    codec = bpe.compile_codec(docs, default_tokenizer_path())
    return bpe.encode(docs, codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids", codec), 256).alias("decoded_sha256"),
    )
