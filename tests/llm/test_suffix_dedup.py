import random
from collections import Counter

import numpy as np
import pytest

from periapsis.llm import arrays
from periapsis.llm.frames import Workspace
from periapsis.llm.suffix_dedup import remove_repeated_substrings
from periapsis.llm.suffix_index import (
    SuffixIndex,
    find_cross_level_matches,
    sample_suffixes,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)


def brute_force_dedup(texts, length):
    """Map each text to its removed spans and retained bytes after dropping all repeated `length`-byte substrings."""
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            duplicate_mask[i : i + length] |= substring_counts[data[i : i + length]] > 1
        spans = [
            {"start": start, "end": end}
            for start, end in zip(*arrays.runs(duplicate_mask))
        ]
        results[text] = spans, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
    return results


def assert_matches_brute_force(rows, texts, length):
    expected = brute_force_dedup(texts, length)
    assert Counter(row["text"] for row in rows) == Counter(texts)
    for row in rows:
        assert (row["removed"], row["kept"]) == expected[row["text"]], row["doc_id"]


def test_handles_edge_case_rows_and_length_boundaries(spark):
    shared = generate_text(1, 200)
    accented = generate_text(2, 90, "cc")
    repeated = generate_text(3, 80)
    texts = [
        *(
            None,
            "",
            "short",
            generate_text(4, 40_000) + shared[:700],
            repeated + " | " + repeated,
        ),
        *(
            f"<{shared[700:1099]}>",
            f"[{shared[700:1099]}]",
            f"<{generate_text(5, 90)[:400]}>",
            generate_text(5, 90)[:400],
        ),
        *(
            "é" + accented + "é",
            "ĩ" + accented + "è",
            "a" * 400,
            "b" * 401,
            "xyz" * 50_000,
            "\0" * 500 + "end",
        ),
        *(
            generate_text(6, 100),
            generate_text(6, 100),
            generate_text(7, 100),
            shared[:500],
            shared[100:600],
        ),
    ]
    ids = [*range(15), 20, 20, 20, None, None]
    rows = collect_sorted(
        remove_repeated_substrings(with_clashing_columns(documents(spark, texts, ids)))
    )
    assert_matches_brute_force(rows, texts, 400)
    assert [len(row["kept"]) for row in rows[5:9]] == [401, 401, 2, 0]
    assert_input_columns_preserved(rows[0], "removed", "kept")


def test_splits_skewed_groups_without_losing_matches(spark):
    rng = random.Random(0)
    shared = "".join(rng.choices("abc", k=40))
    make_padding = lambda: "".join(rng.choices("ab", k=rng.randint(0, 30)))
    texts = [
        make_padding()
        + shared[rng.randint(0, 9) : rng.randint(20, 40)]
        + make_padding()
        for _ in range(400)
    ]
    rows = collect_sorted(
        remove_repeated_substrings(
            documents(spark, texts), length=24, batches=2, group_limit=2
        )
    )
    assert_matches_brute_force(rows, texts, 24)


def test_handles_empty_input_and_rejects_zero_length(spark):
    assert (
        collect_sorted(remove_repeated_substrings(documents(spark, []), batches=1))
        == []
    )
    with pytest.raises(ValueError):
        remove_repeated_substrings(documents(spark, []), length=0)


def test_index_levels_double_in_size_and_join_without_shuffle(spark):
    texts = [generate_text(seed, 100) for seed in (0, 1, 2, 3, 0)]
    with SuffixIndex(Workspace(spark)) as index:
        level_sizes, matched_ids = [], []
        for doc_id, text in enumerate(texts):
            matches_df = index.add(
                sample_suffixes(documents(spark, [text], [doc_id]), 400)
            )
            matched_ids.append({row.doc_id for row in matches_df.collect()})
            level_sizes.append([level.batches for level in index.levels])
        plan = (
            find_cross_level_matches(*index.levels)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert matched_ids == [set(), set(), set(), set(), {0, 4}]
    assert "SortMergeJoin" in plan and "Exchange" not in plan
