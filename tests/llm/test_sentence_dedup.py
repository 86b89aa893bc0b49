import random
from itertools import combinations

import pytest

from periapsis.llm.sentence_dedup import remove_repeated_sentences
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)


@pytest.mark.parametrize("long_run", [12, 22, 200])
def test_matches_brute_force(spark, long_run):
    rng = random.Random(0)
    sentence_pool = ["One.", "Is it 2.5?", 'He said "no!"', "Four, five.", "Été…!"]
    separators = [" ", "\n", "  "]
    corpus = [
        [
            rng.choice(sentence_pool) + rng.choice(separators)
            for _ in range(rng.randint(0, 9))
        ]
        for _ in range(80)
    ]
    seen, expected = set(), []
    for sentences in corpus:
        removed_indices, trimmed = set(), tuple(map(str.strip, sentences))
        for start, end in combinations(range(len(sentences) + 1), 2):
            run = trimmed[start:end]
            if len(run) == 3 or (
                len(run) < 3 and len("".join(run[:-1])) < long_run <= len("".join(run))
            ):
                removed_indices |= set(range(start, end)) if run in seen else set()
                seen.add(run)
        retained_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        expected.append((retained_text, sorted(removed_indices)))
    rows = collect_sorted(
        remove_repeated_sentences(
            documents(spark, map("".join, corpus)), long_run=long_run
        )
    )
    assert [(row["text"], row["removed"]) for row in rows] == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    passage = "First here. Second here. Third here."
    texts = [
        None,
        "",
        " \n",
        "A. B.",
        "A. B.",
        f"{long_text} {passage} Own end.",
        "x" * 300_000 + "." * 300_000 + "x",
    ]
    texts += ["a\nb\nc\nd\na\nb\nc", "P. Q. R.", "P. Q. R.", "P. Q. R.", passage]
    docs = with_clashing_columns(documents(spark, texts, [*range(8), 8, 8, 9, None]))
    rows = collect_sorted(remove_repeated_sentences(docs))
    expected = [
        *texts[:5],
        f"{long_text} Own end.",
        texts[6],
        "a\nb\nc\nd\n",
        "P. Q. R.",
        "P. Q. R.",
        "",
        passage,
    ]
    assert [row["text"] for row in rows] == expected
    assert_input_columns_preserved(rows[0], "removed")


def test_handles_empty_input(spark):
    assert collect_sorted(remove_repeated_sentences(documents(spark, []))) == []
