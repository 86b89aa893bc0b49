"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from periapsis.llm.boosting import BoostedTrees, find_best_threshold
from periapsis.llm.pii import detect_pii, fit_pii_model, redact
from periapsis.llm.pii_examples import generate_example_sentences
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match, is_valid in matches
            if is_valid(match[0])
        ),
        key=lambda span: span[1],
    )


def to_span_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_example_sentences(spark))


def test_rule_based_detection_matches_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"@.._-+ ( )\né😀a0",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "0007",
        "4111111111111111",
    ]
    fragments += ["0" * 14, "+1 555 010 0199"]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(1_500)),
    ]
    for row in collect_sorted(detect_pii(documents(spark, texts), model)):
        actual = [
            span
            for span in to_span_tuples(row["personal_data"])
            if span[0] in REFERENCE_RULES
        ]
        assert actual == find_reference_spans(row["text"]), row["text"]


def test_redaction_uses_context_and_handles_edge_case_rows(spark, model):
    redactions = {
        "Please call me on 555-010-0199 today.": "Please call me on [OTHER_PHONE] today.",
        "She was born on 12/03/1984.": "She was born on [BIRTH_DATE].",
        "My password: hunter2x!": "My password: [PASSWORD]",
        'set token = "0f3a9c1b7d2e4f6a8b0c1d3e5f7a9b2c4d6e8f01" now': 'set token = "[SECRET]" now',
        "﻿😀 jo [at] example [dot] org, é@x jo@example.org": "﻿😀 [MASKED_EMAIL], é@x [EMAIL]",
        "+1 (555) 010-0199 4111111111111111 end": "[OTHER_PHONE] [OTHER_CARD] end",
        "my card 4111111111111112 has a typo": "my card [OTHER_CARD] has a typo",
        "root@10.0.0.1!": "[EMAIL]!",
        "é a@b.co " * 20_000: "é [EMAIL] " * 20_000,
    }
    unchanged = [
        None,
        "",
        "Your order 555-010-0199 has shipped.",
        "It was released 12/03/1984, version 2.0.",
        generate_text(1, 999),
    ]
    unchanged += ["in commit 0f3a9c1b7d2e4f6a8b0c1d3e5f7a9b2c4d6e8f01", "Note: nothing"]
    unchanged += ["a" * 300_000 + " @ " + "1 " * 100_000]
    unchanged += [
        "a bare 4111111111111112 fails its checksum",
        "SPDX-License-Identifier: Apache-2.0",
    ]
    texts = [*redactions, *unchanged, "x@y.zz", "x@y.zz"]
    docs = with_clashing_columns(
        documents(spark, texts, [*range(len(texts) - 2), None, None])
    )
    rows = collect_sorted(redact(detect_pii(docs, model)))
    assert [row["text"] for row in rows] == [
        *redactions.values(),
        *unchanged,
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert_input_columns_preserved(rows[0], "personal_data")
    assert collect_sorted(redact(detect_pii(documents(spark, []), model))) == []


def test_held_out_accuracy_without_python_udfs_or_shuffles(spark, model):
    training_texts = {row.text for row in generate_example_sentences(spark).collect()}
    detected_df = detect_pii(generate_example_sentences(spark, 10_000), model)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|RDD",
        detected_df._jdf.queryExecution().executedPlan().toString(),
    )
    held_out = [
        row
        for row in detected_df.toArrow().to_pylist()
        if row["text"] not in training_texts
    ]
    assert (
        np.mean([bool(row["personal_data"]) for row in held_out if row["spans"]]) > 0.97
    )
    false_positives = [
        {span["kind"] for span in row["personal_data"]} - set(REFERENCE_RULES)
        for row in held_out
        if not row["spans"]
    ]
    assert np.mean(list(map(bool, false_positives))) < 0.03


def test_boosted_trees_are_calibrated_and_sql_matches_numpy(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (9_000, 4))
    true_probabilities = np.where((features[:, 0] > 1) ^ (features[:, 1] > 3), 0.9, 0.2)
    labels = rng.random(9_000) < true_probabilities
    trees = BoostedTrees.fit(features[:6_000], labels[:6_000], 3, 3).calibrated(
        features[6_000:], labels[6_000:]
    )
    assert np.abs(trees.probabilities(features) - true_probabilities).mean() < 0.03
    assert (
        0.25 < find_best_threshold(trees.probabilities(features), labels, beta=1) < 0.85
    )
    scored = (
        spark.createDataFrame(pa.table({"x": features[:200].tolist()}))
        .selectExpr(trees.sql("x"))
        .collect()
    )
    assert [row[0] for row in scored] == pytest.approx(
        trees.probabilities(features[:200])
    )
