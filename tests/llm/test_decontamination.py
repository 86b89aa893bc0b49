import random

import numpy as np
import pyarrow as pa
import pytest

from periapsis.llm import arrays, decontamination
from periapsis.llm.decontamination import MatchConfig, PassageIndex, find_leaks
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)


def make_benchmark_df(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from `passage` to any substring of `text`, evaluating the full DP table."""
    text_chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.minimum(
            costs + 1, np.append(costs[0] + 1, costs[:-1] + (text_chars != char))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def corrupt_text(rng, text, num_edits):
    """Apply `num_edits` random deletions, substitutions or insertions to produce synthetic noisy text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "c" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [50, 1 << 21])
def test_candidate_filter_has_no_false_negatives(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    noise = lambda size: "".join(rng.choices("abcd", k=size))
    items = [noise(20), noise(33), noise(40), noise(65), "ab" * 25]
    texts = [
        noise(n // 20 * 9) + corrupt_text(rng, item, n % 10) + noise(n % 3)
        for n in range(40)
        for item in items
    ]
    texts += [items[2][:20], items[2][20:], ""]
    config = MatchConfig(
        passage=40, stride=15, characters_per_edit=8, shortest=16, gram=4
    )
    actual = PassageIndex(pa.table({"item_id": range(5), "text": items}), config).leaks(
        pa.array(texts)
    )
    for text, leaks in zip(texts, actual.to_pylist(), strict=True):
        expected = {}
        for item_id, item in enumerate(items):
            starts = {
                min(start, max(len(item) - 40, 0)) for start in range(0, len(item), 15)
            }
            edits = min(
                min_substring_edit_distance(item[start : start + 40], text)
                for start in starts
            )
            expected |= {item_id: edits} if edits <= min(len(item), 40) // 8 else {}
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected, text


@pytest.mark.parametrize("block_characters", [400, 1_000_000])
def test_handles_edge_case_rows(spark, block_characters):
    item_a = generate_text(1, 39, "cc")
    item_b = generate_text(2, 30, "bb")
    long_text = generate_text(3, 200_000)
    benchmark_df = make_benchmark_df(
        spark,
        [item_a, item_a, item_b, None, "", "ka", item_a],
        [7, 7, None, 1, 2, 3, 9],
    )
    reformatted = item_a.upper().replace(" ", ",\n ")
    texts = [
        None,
        "",
        long_text,
        f"{long_text} 😀 {item_a} ka",
        reformatted,
        corrupt_text(random.Random(0), item_b, 5),
        item_a[:60],
        item_a,
        item_a,
    ]
    docs = with_clashing_columns(documents(spark, texts, [*range(7), None, None]))
    rows = collect_sorted(
        find_leaks(
            docs, with_clashing_columns(benchmark_df), block_characters=block_characters
        )
    )
    ids = [[leak["item_id"] for leak in row["leaks"]] for row in rows]
    assert ids == [[], [], [], [7, 9], [7, 9], [None], [], [7, 9], [7, 9]]
    assert rows[3]["leaks"][0] == {
        "item_id": 7,
        "start": len(long_text) + 3,
        "end": len(long_text) + 3 + len(item_a),
        "edits": 0,
    }
    assert_input_columns_preserved(rows[0], "leaks")


@pytest.mark.parametrize(
    ("characters", "block_characters"), [(130, 96), (520, 300), (40_000, 1_000_000)]
)
def test_long_item_is_fully_searched_with_bounded_broadcast_size(
    spark, monkeypatch, characters, block_characters
):
    item = generate_text(4, characters).replace(".", "")[:characters].strip()
    texts = [
        item,
        item[-96:],
        *(item[start : start + 110] for start in range(0, len(item), 13)),
    ]
    expected = (
        PassageIndex(pa.table({"item_id": [0], "text": [item]}), MatchConfig())
        .leaks(pa.array(texts))
        .to_pylist()
    )
    block_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(index):
        block_sizes.append(
            len(np.unique(arrays.concat_ranges(index.starts, index.lengths)))
        )
        return original_broadcast(index)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, [item.upper()]),
        block_characters=block_characters,
    )
    assert [row["leaks"] for row in collect_sorted(leaks_df)] == expected
    assert expected[0] and expected[1] and not expected[-1]
    assert max(block_sizes) <= block_characters


def test_deduplicates_leaks_by_item_id(spark):
    item_a = generate_text(1, 30)
    item_b = generate_text(2, 30, "bb")
    leaks_df = find_leaks(
        documents(spark, [f"{item_a} {item_b}"]),
        make_benchmark_df(spark, [item_a, item_b], [5, 5]),
    )
    assert [leak["item_id"] for leak in collect_sorted(leaks_df)[0]["leaks"]] == [5]


def test_handles_empty_inputs(spark):
    assert (
        collect_sorted(
            find_leaks(
                documents(spark, []), make_benchmark_df(spark, [generate_text(1, 30)])
            )
        )
        == []
    )
    assert (
        collect_sorted(
            find_leaks(
                documents(spark, [generate_text(1, 30)]), make_benchmark_df(spark, [])
            )
        )[0]["leaks"]
        == []
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        MatchConfig(gram=12)
    with pytest.raises(ValueError, match="block_characters"):
        find_leaks(
            documents(spark, []),
            make_benchmark_df(spark, ["x" * 101]),
            block_characters=95,
        )
