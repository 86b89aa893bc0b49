import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from periapsis.llm import simhash
from periapsis.session import overriding
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)
from tests.measuring import executed_plans


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints):
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2 and labels[i] != labels[
            j
        ]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 100)
    words = generate_text(0, 1_000).split()
    overlapping_texts = [
        " ".join(words[offset : offset + 700])
        for offset in random.Random(0).sample(range(150), 150)
    ]
    edge_cases = [
        None,
        "",
        " \t",
        "One",
        "oNE",
        "É",
        "é",
        "a b c",
        "a\x0bb\x1cc",
        "a b",
        "x y z " * 30_000,
        "a b c d",
    ]
    texts = [
        *edge_cases,
        *overlapping_texts,
        *(generate_text(seed, 50) for seed in range(1, 30)),
    ]
    rows = collect_sorted(simhash.group_near_duplicates(documents(spark, texts)))
    fingerprints = list(map(fingerprint, texts))
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == find_connected_components(
        fingerprints
    )
    assert any(
        (fingerprints[row["doc_id"]] ^ fingerprints[row["component_id"]]).bit_count()
        > 4
        for row in rows
    )


@pytest.mark.parametrize(("distance", "segments"), [(0, 32), (1, 4), (2, 32), (3, 8)])
def test_finds_all_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(1)
    fingerprints = {0, -1, -(2**63)}
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        for _ in range(25):
            flipped = centre ^ sum(
                1 << bit
                for bit in rng.sample([0, 1, 2, 3, 30, 31, 62, 63], rng.randint(0, 3))
            )
            fingerprints.add(flipped - (flipped >> 63 << 64))
    expected = [
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    pairs_df = simhash.find_near_duplicate_pairs(
        spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)})),
        distance,
        segments,
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_dedup_keeps_one_row_per_group(spark):
    texts = [
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(1, 60).upper(),
        generate_text(2, 60),
        generate_text(1, 60),
        generate_text(3, 60),
        None,
        "",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [5, 5, 7, 7, None, None, 8, 9])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    rows = collect_sorted(deduplicated_df)
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (5, texts[0]),
        (7, texts[3]),
        (8, None),
        (None, texts[5]),
    ]
    assert deduplicated_df.columns == docs.columns
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            deduplicated_df.select("*")._jdf.queryExecution().executedPlan().toString()
        )
    assert (
        plan.count("Exchange hashpartitioning(id_hash") == 2
    ), "one shuffle for each side"
    assert_input_columns_preserved(rows[0])


def test_grouping_does_not_broadcast(spark):
    docs = documents(spark, [generate_text(seed % 5, 40) for seed in range(10)])
    with executed_plans(spark) as plans:
        rows = collect_sorted(simhash.group_near_duplicates(docs))
    assert [row["component_id"] for row in rows] == [*range(5)] * 2
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_handles_empty_input(spark):
    assert collect_sorted(simhash.group_near_duplicates(documents(spark, []))) == []
