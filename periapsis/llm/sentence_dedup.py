"""Deduplicate passages using a sliding window of sentences (based on Raffel et al., 2020).

Each sentence n-gram is hashed to 128 bits. An aggregation finds the first occurrence of each duplicate
n-gram, so an n-gram shared by millions of documents is reduced to one row per task before the shuffle.
The n-grams are joined to those first occurrences, and only sentence indices are joined back to the texts.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.llm.frames import (
    DOCUMENT_KEY,
    Workspace,
    document_key,
    let_sql,
    with_findings,
)
from periapsis.operators.keyed import lookup

# A sentence ends at a line break, at a CJK terminator, or where whitespace follows ".", "!" or "?" and any closing
# quotes. Full matches include surrounding whitespace, so concatenating them restores the text; group 1 excludes it.
_SENTENCE_TERMINATOR = r"[.!?]++[\x22\x27)\]”’»]*+"
SENTENCE_PATTERN = rf"\G\s*+(?=\S)((?:[^.!?。！？\r\n]++|{_SENTENCE_TERMINATOR}(?=\S))*+(?:{_SENTENCE_TERMINATOR}|[。！？]++)?)\s*+"

_NGRAM_HASH_COLUMNS = ("run_high", "run_low")


def remove_repeated_sentences(
    docs: DataFrame, span: int = 3, long_run: int = 200
) -> DataFrame:
    """Remove sentences covered by a previously seen n-gram of `span` sentences.

    A shorter n-gram also counts once it reaches `long_run` characters, as in sparsely punctuated text.
    Occurrences are ordered by document id, then by position. N-grams are computed on the original input
    and compared ignoring spaces and line breaks around sentences. Replaces `text` with the remaining
    sentences and adds `removed`, the zero-based indices of the removed sentences.

    Null texts and texts too short to form an n-gram are unchanged. Null ids sort first, and different
    texts with the same id are ordered by hash. Rows with the same id and text count as one document,
    and each receives its result. Empty input returns an empty result.
    Texts are never truncated. Other columns are preserved, but an existing `removed` is overwritten.
    """
    if span < 1:
        raise ValueError("span must be positive.")
    with Workspace(docs.sparkSession) as workspace:
        duplicates = _find_duplicate_ngrams(
            workspace.keep(_hash_sentence_ngrams(docs, span, long_run))
        )
        duplicate_spans = duplicates.selectExpr(
            *DOCUMENT_KEY, "struct(position, sentences) AS finding"
        )
        findings = Workspace(docs.sparkSession).keep(duplicate_spans)
    removed_sql = "flatten(transform(removed, run -> sequence(run.position, run.position + run.sentences - 1)))"
    annotated = with_findings(docs, findings, "removed").withColumn(
        "removed", F.array_distinct(F.expr(removed_sql))
    )
    remaining_sql = "array_join(transform(array_except(sequence(0, size(parts) - 1), removed), n -> parts[n]), '')"
    return annotated.withColumn(
        "text",
        F.expr(
            f"if(size(removed) = 0, text, {let_sql('parts', _sentences_sql(0), remaining_sql)})"
        ),
    )


def _sentences_sql(group: int) -> str:
    return f"regexp_extract_all(coalesce(text, ''), r'{SENTENCE_PATTERN}', {group})"


def _hash_sentence_ngrams(docs: DataFrame, span: int, long_run: int) -> DataFrame:
    """Return one row per n-gram with its document key, start `position`, number of `sentences` and hash."""
    trimmed_sql = f"transform({_sentences_sql(1)}, sentence -> rtrim(sentence))"
    digests_sql = f"transform({trimmed_sql}, part -> struct(xxhash64(1, part) high, xxhash64(2, part) low, length(part) size))"
    windows_sql = let_sql(
        "parts",
        digests_sql,
        f"transform(parts, (part, n) -> slice(parts, n + 1, {span}))",
    )
    windows = docs.select(*document_key(), "text").selectExpr(
        *DOCUMENT_KEY, f"posexplode({windows_sql}) AS (position, ahead)"
    )
    cumulative_sizes = accumulate(
        (f"get(ahead, {n}).size" for n in range(span)), "{} + {}".format
    )
    min_count_cases = " ".join(
        f"WHEN {size} >= {long_run} THEN {count}"
        for count, size in enumerate(cumulative_sizes, 1)
    )
    ngrams = windows.selectExpr(
        "*",
        f"explode(array({span}, nullif(CASE {min_count_cases} END, {span}))) AS sentences",
    )
    hash_exprs = (
        f"xxhash64(slice(ahead.{half}, 1, sentences)) AS run_{half}"
        for half in ("high", "low")
    )
    return ngrams.filter("sentences <= size(ahead)").selectExpr(
        *DOCUMENT_KEY, "position", "sentences", *hash_exprs
    )


def _find_duplicate_ngrams(ngrams: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each n-gram."""
    location = F.struct(*DOCUMENT_KEY, "position")
    first_seen = ngrams.groupBy(*_NGRAM_HASH_COLUMNS).agg(
        F.min(location).alias("first"), F.count("*").alias("occurrences")
    )
    return lookup(
        ngrams, first_seen.filter("occurrences > 1"), _NGRAM_HASH_COLUMNS, "inner"
    ).filter(location != F.col("first"))
