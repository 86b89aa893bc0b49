from collections import Counter

import pytest

from periapsis.llm.sharding import (
    assign_shards,
    build_lookup_table,
    slot_permutation,
    write_shards,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    collect_sorted,
    with_clashing_columns,
)


def test_assigns_slots_round_robin_in_preference_order():
    free_slots, expected = set(range(13)), {}
    for i in range(13):
        expected[
            preferred_slot := next(
                slot for slot in slot_permutation(i % 3, 13) if slot in free_slots
            )
        ] = (i % 3)
        free_slots.remove(preferred_slot)
    assert dict(enumerate(build_lookup_table([2, 0, 1], 13))) == expected


def test_shards_are_balanced_and_shard_removal_remaps_few_slots():
    before = build_lookup_table(range(100), 65_537)
    after = build_lookup_table([n for n in range(100) if n != 37], 65_537)
    assert set(Counter(before).values()) == {655, 656}
    assert sum(old not in (new, 37) for old, new in zip(before, after)) < 0.01 * 65_537


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), ([1, 1], 7), (range(8), 7), ([0], 9), ([0], 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_parameters(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_edge_case_rows_using_lookup_table(spark):
    docs = documents(
        spark,
        [None, "", "x" * 1_000_000, "a", "a", "b", "c"],
        [0, 1, -2, 3, 3, None, None],
    )
    rows = collect_sorted(assign_shards(with_clashing_columns(docs), 5, slots=503))
    lookup_table = build_lookup_table(range(5), 503)
    assert len(rows) == 7 and all(
        row["shard"] == lookup_table[row["slot"]] for row in rows
    )
    assert len({(row["doc_id"], row["slot"]) for row in rows}) == 5
    assert_input_columns_preserved(rows[0], "slot", "shard")
    assert collect_sorted(assign_shards(documents(spark, []), 5)) == []


def test_uses_broadcast_join_and_writes_balanced_shards(spark, tmp_path):
    sharded_df = assign_shards(spark.range(4_000).toDF("doc_id"), [3, 5, 8, 13])
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "ExistingRDD" not in plan
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    row_counts = dict(
        spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().collect()
    )
    assert (
        set(row_counts) == {3, 5, 8, 13}
        and sum(row_counts.values()) == 4_000
        and max(row_counts.values()) < 1_100
    )
