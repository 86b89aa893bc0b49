"""Turn raw documents into training tokens: language ID, deduplication, decontamination, PII redaction and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All but the
last preserve the columns of `docs`. Every stage returns an empty result for empty input.
Texts are never truncated. Extra columns may have any name and contain nulls; they pass through
unchanged. Duplicate rows are treated identically, and the second stage keeps one of them.
"""

from argparse import ArgumentParser
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periapsis.llm import bpe, tables
from periapsis.llm.decontamination import find_leaks
from periapsis.llm.frames import Workspace
from periapsis.llm.language import fit_language_model, identify_languages
from periapsis.llm.pii import detect_pii, fit_pii_model, redact
from periapsis.llm.pii_examples import generate_example_sentences
from periapsis.llm.queries import default_tokenizer_path
from periapsis.llm.simhash import drop_near_duplicates
from periapsis.session import build_session

MIN_LANGUAGE_SHARE = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one language accounts for at least `MIN_LANGUAGE_SHARE` of the words.

    The model is trained on rows with a `lang` label and scores both labelled and unlabelled rows.
    Null texts and texts with no letters are dropped. If no row has a `lang`, all other texts are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(_wrap_as_struct(docs), model)
        .filter(F.col("score") >= MIN_LANGUAGE_SHARE)
        .select("doc.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group, also dropping exact duplicate rows."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts are kept."""
    return (
        find_leaks(_wrap_as_struct(docs), tables.read(spark, sf_dir, "benchmark"))
        .filter("size(leaks) = 0")
        .select("doc.*")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` for redacted texts. No rows are dropped."""
    redacted = redact(
        detect_pii(
            _wrap_as_struct(docs), fit_pii_model(generate_example_sentences(spark))
        )
    )
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars",
            F.when(F.size("personal_data") > 0, length).otherwise(F.col("doc.n_chars")),
        )
    return redacted.select(doc.alias("doc")).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for each document. A null text has no tokens."""
    encoded = bpe.encode(docs, bpe.compile_codec(docs, default_tokenizer_path()))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each output is kept in shared storage until the next is written."""
    docs = tables.read_repartitioned(spark, sf_dir, "documents")
    previous_workspace = nullcontext()
    for _, stage in PIPELINE_STAGES:
        workspace = Workspace(spark)
        with previous_workspace:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        previous_workspace = workspace
    return docs


def _wrap_as_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and the full row as a `doc` struct, so operators can't overwrite input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
