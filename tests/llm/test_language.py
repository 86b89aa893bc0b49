from itertools import pairwise, product

import numpy as np
import pytest

from periapsis.llm import crf
from periapsis.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    assert_input_columns_preserved,
    documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = [*SYLLABLES] * 30
    texts = [
        generate_text(seed, 80, lang) + " de" * 9 for seed, lang in enumerate(languages)
    ]
    return documents(
        spark, [*texts, None, "123", "unlabelled"], lang=[*languages, "xx", "yy", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_clashing_columns(labelled))


@pytest.mark.parametrize("lane", [2, 128])
def test_forward_backward_matches_brute_force(monkeypatch, lane):
    monkeypatch.setattr(crf, "_LANE", lane)
    rng = np.random.default_rng(0)
    words = np.array([0, 1, 2, 1, 3, 0, 2, 2, 3])
    crf_model = crf.LinearChainCRF(rng.normal(size=(3, 4)), 3 * rng.normal(size=(3, 3)))
    posteriors = np.zeros((3, 9))
    transitions = np.zeros((3, 3))
    for positions in (range(7), range(7, 8), range(8, 9)):
        paths = list(product(range(3), repeat=len(positions)))
        potentials = np.exp(
            [
                crf_model.weights[p, words[positions]].sum()
                + crf_model.transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, potentials / potentials.sum()):
            posteriors[path, positions] += probability
            for transition in pairwise(path):
                transitions[transition] += probability
    actual = crf_model.expectations(
        crf.SequenceBatch(
            words, np.isin(np.arange(9), [0, 7, 8]), np.arange(4), np.arange(4)
        )
    )
    assert np.allclose(actual[0], posteriors, atol=1e-12) and np.allclose(
        actual[1], transitions, atol=1e-12
    )


def test_identifies_language_of_unseen_texts(spark, model):
    languages = [*SYLLABLES] * 40
    docs = documents(
        spark,
        [
            generate_text(1_000 + seed, 4, lang).title()
            for seed, lang in enumerate(languages)
        ],
    )
    assert [
        row["lang_pred"] for row in collect_sorted(identify_languages(docs, model))
    ] == languages


def test_detects_code_switching_and_labels_ambiguous_words_by_context(spark, model):
    segments = [
        f"{generate_text(seed, size, lang)} de {generate_text(9, 6, lang)}"
        for seed, size, lang in [(1, 30, "bb"), (2, 6, "cc")]
    ]
    [row] = collect_sorted(
        identify_languages(documents(spark, [" ".join(segments)]), model)
    )
    boundary = len(segments[0])
    spans = [tuple(span.values()) for span in row["lang_spans"]]
    assert spans == [
        (0, boundary, "bb"),
        (boundary + 1, boundary + 1 + len(segments[1]), "cc"),
    ]
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(37 / 50, abs=0.02))


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 + 3 ́ 😀",
        generate_text(1, 200_000, "cc"),
        "ka" * 200_000,
        "𐐀 漢",
        "verkeit",
        "verkeit",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 5, None, None])
    )
    rows = collect_sorted(identify_languages(docs, model))
    assert (
        model.languages == ["aa", "bb", "cc"]
        and rows.pop(5)["lang_pred"] in model.languages
    )
    assert [row["lang_pred"] for row in rows] == [
        "und",
        "und",
        "und",
        "cc",
        "aa",
        "bb",
        "bb",
    ]
    assert all(row["score"] == 0 for row in rows[:3]) and all(
        0.5 < row["score"] <= 1 for row in rows[3:]
    )
    assert_input_columns_preserved(rows[0], "lang_pred", "score")
    assert collect_sorted(identify_languages(documents(spark, []), model)) == []


def test_model_is_independent_of_row_order(labelled, model):
    refitted_model = fit_language_model(labelled.orderBy("text").repartition(3))
    assert np.array_equal(refitted_model.field.weights, model.field.weights)


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0)), ("aa", ("aa", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, label, expected):
    docs = documents(spark, ["kaki"], lang=[label])
    [row] = collect_sorted(identify_languages(docs, fit_language_model(docs)))
    assert (row["lang_pred"], row["score"]) == expected
