"""Detect and redact PII with candidate patterns and boosted trees, entirely in Spark SQL.

Matches of the four strict formats are always reported. Looser patterns generate additional, overlapping
candidate spans. Boosted trees score each candidate from its format and context, and it is accepted if its
calibrated probability reaches the threshold for its kind. The trees are compiled into the same expression
as the patterns, so each text is processed map-side, with no shuffle, join or Python on the executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.llm.boosting import BoostedTrees, find_best_threshold
from periapsis.llm.frames import let_sql
from periapsis.llm.pii_formats import (
    AFTER,
    BEFORE,
    STRICT_FORMATS,
    FEATURES,
    CANDIDATE_PATTERNS,
    PREFILTER_PATTERN,
)

_TEXT_SQL = "make_valid_utf8(coalesce(string(text), ''))"
_FEATURES_SQL = f"array({', '.join(FEATURES.values())})"


@dataclass(frozen=True)
class PiiModel:
    """Calibrated boosted trees and the probability threshold for each candidate kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_pii_model(
    labelled_df: DataFrame, max_candidates: int = 20_000, beta: float = 1.5
) -> PiiModel:
    """Fit on `text` and its ground-truth `spans` (`kind`, `start`, `end`), e.g. from `generate_example_sentences`.

    A candidate is positive if it covers a ground-truth span of the same kind. At most `max_candidates` are
    sampled by hash: two thirds train the trees, and the rest are held out for calibration and threshold
    selection, which weights recall `beta` times as much as precision.
    """
    label_sql = "exists(spans, span -> hit.kind = span.kind AND hit.start <= span.start AND hit.end >= span.end) IS TRUE"
    candidates = labelled_df.selectExpr(
        "spans", f"explode({let_sql('whole', _TEXT_SQL, _candidates_sql())}) AS hit"
    )
    features_df = candidates.selectExpr(
        "xxhash64(hit) AS lot", f"{_FEATURES_SQL} AS features", f"{label_sql} AS label"
    )
    sample = features_df.orderBy("lot", "label").limit(max_candidates).collect()
    if not sample:
        raise ValueError("The labelled texts hold no candidates to learn from.")
    features = np.array([row.features for row in sample])
    labels = np.array([row.label for row in sample])
    held_out = np.array([row.lot % 3 == 0 for row in sample])
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = trees.probabilities(features)
    thresholds = {}
    for kind in CANDIDATE_PATTERNS:
        kind_mask = held_out & (features[:, list(FEATURES).index(kind)] == 1)
        thresholds[kind] = find_best_threshold(
            probabilities[kind_mask], labels[kind_mask], beta
        )
    return PiiModel(trees, thresholds)


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `personal_data`: spans with `kind`, `start` and exclusive `end` in code points, and `probability`.

    Every strict-format match is included with probability 1. Candidate spans contained in another span are
    dropped. Spans are sorted by start, with ties broken by the declaration order of their kinds. Null or
    empty texts have no spans, and runtime is roughly linear in text length. Rows are processed
    independently, including duplicates, and empty input returns an empty result.
    Texts are never truncated. Existing columns are preserved unless an output column has the same name.
    """
    strict_matches = ", ".join(
        f"filter({_matches_sql(kind, pattern)}, hit -> {predicate})"
        for kind, (pattern, predicate) in STRICT_FORMATS.items()
    )
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {threshold!r}D"
        for kind, threshold in model.thresholds.items()
    )
    scored_spans = f"transform({_candidates_sql()}, hit -> {_span_sql(let_sql('features', _FEATURES_SQL, model.trees.sql('features')))})"
    accepted_spans = f"filter({scored_spans}, span -> span.probability >= CASE span.kind {threshold_cases} END)"
    all_spans = f"sort_array(concat(transform(concat({strict_matches}), hit -> {_span_sql('1D')}), {accepted_spans}))"
    detection_sql = let_sql(
        "whole",
        _TEXT_SQL,
        f"if(whole RLIKE r'{PREFILTER_PATTERN}', {all_spans}, array())",
    )

    filtered_spans = f"filter(spans, (span, n) -> span.rank < {len(STRICT_FORMATS)} OR n = 0 OR span.end > reach[n - 1])"
    sorted_spans = f"sort_array(transform({filtered_spans}, span -> struct(span.start, span.rank, span AS span))).span"
    output_spans = f"transform({sorted_spans}, span -> struct(span.kind, span.start, span.end, span.probability))"
    postprocess_sql = let_sql(
        "spans",
        "personal_data",
        let_sql("reach", _prefix_scan_sql("greatest", "spans.end"), output_spans),
    )
    return docs.withColumn("personal_data", F.expr(detection_sql)).withColumn(
        "personal_data", F.expr(postprocess_sql)
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the `personal_data` spans in `text` with placeholders such as [EMAIL], merging overlapping spans.

    Texts without spans, including nulls, are unchanged.
    """
    # Fixed-width UTF-32 allows random access. Prepend a byte order mark so decoding keeps any in the text itself.
    slice_sql = "decode(concat(X'0000FEFF', substring(wide, 4 * {0} + 1, 4 * ({1} - {0}))), 'UTF-32')".format
    prev_end = "if(n = 0, 0, reach[n - 1])"
    segment_sql = f"if(span.start < {prev_end}, '', concat({slice_sql(prev_end, 'span.start')}, '[', upper(span.kind), ']'))"
    suffix_sql = slice_sql("element_at(reach, -1)", "int(length(wide) DIV 4)")
    redacted_sql = f"concat(array_join(transform(spans, (span, n) -> {segment_sql}), ''), {suffix_sql})"
    redacted_sql = let_sql(
        "wide",
        f"encode({_TEXT_SQL}, 'UTF-32')",
        let_sql("reach", _prefix_scan_sql("greatest", "spans.end"), redacted_sql),
    )
    return docs.withColumn(
        "text",
        F.expr(
            let_sql(
                "spans", "personal_data", f"if(size(spans) = 0, text, {redacted_sql})"
            )
        ),
    )


def _candidates_sql() -> str:
    return f"concat({', '.join(_matches_sql(kind, pattern) for kind, pattern in CANDIDATE_PATTERNS.items())})"


def _matches_sql(kind: str, pattern: str) -> str:
    """Build SQL for the matches of `pattern` in the text `whole`, with their offsets and surrounding context.

    Offsets are prefix sums of match and gap lengths, since seeking to a position in UTF-8 takes a linear scan.
    """
    ends_sql = _prefix_scan_sql(
        "try_add", "transform(values, (value, n) -> length(gaps[n]) + length(value))"
    )
    hits_sql = f"""transform(values, (value, n) -> struct(
        '{kind}' AS kind, {[*STRICT_FORMATS, *CANDIDATE_PATTERNS].index(kind)} AS rank, value AS value,
        ends[n] - length(value) AS start, ends[n] AS end,
        substring(gaps[n], -{BEFORE}) AS before, substring(gaps[n + 1], 1, {AFTER}) AS after))"""
    bound_hits_sql = let_sql(
        "gaps", f"split(whole, r'{pattern}')", let_sql("ends", ends_sql, hits_sql)
    )
    return let_sql(
        "values",
        f"regexp_extract_all(whole, r'{pattern}', 0)",
        f"if(size(values) = 0, array(), {bound_hits_sql})",
    )


def _span_sql(probability: str) -> str:
    """Build SQL for the span struct of `hit`. Spans sort by start, then by descending length."""
    return f"struct(hit.start, -hit.end AS shortness, hit.rank, hit.kind, hit.end, {probability} AS probability)"


def _prefix_scan_sql(function: str, array_sql: str) -> str:
    """Build SQL for an array's prefix scan under a binary function, in log n passes with a doubling stride."""
    step = f"(total, at) -> if(at < shiftleft(1, pass), total, {function}(total, totals[at - shiftleft(1, pass)]))"
    passes = "sequence(0, int(log2(size(numbers) + 1)))"
    return let_sql(
        "numbers",
        array_sql,
        f"aggregate({passes}, numbers, (totals, pass) -> transform(totals, {step}))",
    )
