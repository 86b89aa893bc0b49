"""Test bulk loading of staged runs against a sequential, in-memory reference implementation."""

from random import Random

import pytest

from periapsis.operators import runs, summary
from periapsis.plans import loading, summaries
from periapsis.records import APPROACH_KEY
from periapsis.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    collect_multiset,
    day,
    collect_dicts,
    list_data_files,
    make_df,
    make_load_run,
    minute,
    make_record,
)
from tests.odd_tables import generate_edge_case_record
from tests.stops import stopped_in_commit


def simulate_sequential_runs(table_rows, staged_records, load_runs, merge):
    """Apply runs in queue order and return the final rows and each run's (deleted, total) row counts."""
    run_counts = {}
    for run in sorted(load_runs, key=lambda run: (run["queued_at"], run["run_id"])):
        batch = [row for row in staged_records if row["run_id"] == run["run_id"]]
        if not batch:
            continue
        existing_keys = collect_multiset(table_rows, *APPROACH_KEY) if merge else {}
        retained_rows = [
            row for row in table_rows if row["observation_date"] != run["run_date"]
        ]
        deleted_count = len(table_rows) - len(retained_rows)
        table_rows = retained_rows + [
            row
            for row in batch
            if row["observation_date"] == run["run_date"]
            or tuple(map(row.get, APPROACH_KEY)) not in existing_keys
        ]
        run_counts[run["run_id"]] = (deleted_count, len(table_rows))
    return table_rows, run_counts


def generate_scenario(seed):
    rng = Random(seed)
    days = [day(offset) for offset in range(5)]

    def generate_row():
        return generate_edge_case_record(rng) | {
            "neo_id": rng.choice(["1", None]),
            "observation_date": rng.choice([*days, None]),
        }

    staged_records = [
        generate_row() | {"record_id": i, "run_id": rng.randrange(9)} for i in range(50)
    ]
    load_runs = [
        make_load_run(run_id, rng.choice(days[:4]), queued_at=minute(rng.randrange(3)))
        for run_id in range(1, 11)
    ]
    return [generate_row() for _ in range(25)], staged_records, load_runs


def make_staged_batches(spark, staged_records, load_runs):
    return runs.build_staged_batches(
        make_df(spark, "staged_records", staged_records),
        make_df(spark, "load_runs", load_runs),
    )


def make_staged_records(run_id, *rows):
    return [
        row | {"run_id": run_id, "record_id": 100 * run_id + i}
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_append_matches_sequential_runs(spark, warehouse, seed):
    initial_rows, staged_records, load_runs = generate_scenario(seed)
    expected, run_counts = simulate_sequential_runs(
        initial_rows, staged_records, load_runs, merge=False
    )
    initial_df = make_df(spark, "observations", initial_rows)
    batches = make_staged_batches(spark, staged_records, load_runs)
    warehouse.observations.append(initial_df)
    loading.append_runs(warehouse.observations, batches)
    assert collect_multiset(
        warehouse.observations.read(full_scan=True)
    ) == collect_multiset(expected)

    audit = collect_dicts(runs.audit_runs(batches, initial_df))
    assert {
        run["run_id"]: (run["deleted_rows"], run["table_rows_after"]) for run in audit
    } == run_counts
    for run in audit:
        assert run["surviving_rows"] == sum(
            row.get("run_id") == run["run_id"] for row in expected
        )


@pytest.mark.parametrize("seed", range(3))
def test_merge_matches_sequential_runs_and_is_idempotent(spark, warehouse, seed):
    initial_rows, staged_records, load_runs = generate_scenario(seed)
    expected, _ = simulate_sequential_runs(
        initial_rows, staged_records, load_runs, merge=True
    )
    warehouse.observations.append(make_df(spark, "observations", initial_rows))
    for _ in range(2):
        loading.merge_runs(
            warehouse.observations,
            make_staged_batches(spark, staged_records, load_runs),
        )
        assert collect_multiset(
            warehouse.observations.read(full_scan=True)
        ) == collect_multiset(expected)


def test_invalid_record_quarantines_entire_batch(spark, warehouse):
    warehouse.observations.append(
        make_df(spark, "observations", [make_record(neo_id="old")])
    )
    valid_batch = make_staged_records(1, make_record(neo_id="good"))
    invalid_batch = make_staged_records(
        2, make_record(neo_id="fine"), make_record(miss_distance_km=-1.0)
    )
    loading.publish_valid_batches(
        warehouse,
        make_staged_batches(
            spark, valid_batch + invalid_batch, [make_load_run(1), make_load_run(2)]
        ),
    )
    assert collect_multiset(
        warehouse.observations.read(full_scan=True)
    ) == collect_multiset(valid_batch)
    assert collect_multiset(warehouse.held_batches.read()) == collect_multiset(
        invalid_batch
    )


def test_upsert_is_idempotent_and_preserves_other_partitions(spark, warehouse):
    table = warehouse.observations
    other_rows = [make_record(neo_id=None), make_record(observation_date=day(1))]
    table.append(
        make_df(spark, "observations", [make_record(), make_record(), *other_rows])
    )
    files_before = list_data_files(table, day(1))
    updated_row = make_record(name="revised", ingestion_timestamp=minute(-5))
    null_key_row = make_record(epoch_close_approach=None)
    for _ in range(2):
        assert loading.upsert(
            warehouse,
            make_df(
                spark,
                "staged_records",
                make_staged_records(1, updated_row, null_key_row),
            ),
        ) == {DAY}
        assert collect_multiset(table.read(full_scan=True)) == collect_multiset(
            [updated_row, *other_rows]
        )
        assert collect_multiset(warehouse.keyless_records.read()) == collect_multiset(
            [null_key_row]
        )
    assert list_data_files(table, day(1)) == files_before


def test_refresh_rewrites_changed_partitions_and_drops_empty_ones(spark, warehouse):
    table = warehouse.observations
    summary_table = warehouse.daily_summary
    table.append(
        make_df(
            spark,
            "observations",
            [
                make_record(observation_date=date)
                for date in (DAY, day(1), day(2), None)
            ],
        )
    )
    summaries.refresh_summary(warehouse)
    summaries.refresh_sketches(warehouse)
    files_before = list_data_files(summary_table, day(2))

    other_date_records = make_staged_records(
        1, make_record(observation_date=day(1)), make_record(observation_date=None)
    )
    summaries.refresh_existing_summaries(
        warehouse,
        loading.append_runs(
            table, make_staged_batches(spark, other_date_records, [make_load_run(1)])
        ),
    )
    columns = summaries.read_summary(warehouse).columns
    assert collect_multiset(summary_table.read(), *columns) == collect_multiset(
        summary.daily_summary(table.read(full_scan=True)), *columns
    )
    assert (
        summary_table.dates()
        == warehouse.daily_sketches.dates()
        == {day(1), day(2), None}
    )
    assert list_data_files(summary_table, day(2)) == files_before


def test_refresh_detects_direct_sql_changes(spark, warehouse):
    table = warehouse.observations
    summary_table = warehouse.daily_summary
    table.append(
        make_df(
            spark,
            "observations",
            [make_record(observation_date=day(offset)) for offset in range(3)],
        )
    )
    summaries.refresh_summary(warehouse)
    files_before = list_data_files(summary_table, day(1))

    spark.sql(
        f"INSERT INTO {table.name} SELECT * FROM {table.name} WHERE observation_date = '{DAY}'"
    )
    spark.sql(f"TRUNCATE TABLE {table.name} PARTITION (observation_date = '{day(2)}')")
    stale_dates = collect_multiset(
        summaries.find_stale_dates(table, summary_table), "observation_date", "cause"
    )
    assert stale_dates == {(DAY, "changed"): 1, (day(2), "emptied"): 1}
    summaries.refresh_summary(warehouse)
    assert collect_multiset(
        summary_table.read(), "observation_date", "total_observations"
    ) == {(DAY, 2): 1, (day(1), 1): 1}
    assert list_data_files(summary_table, day(1)) == files_before
    assert summaries.find_stale_dates(table, summary_table).isEmpty()


def test_commit_after_refresh_is_detected_without_reading_data_files(
    spark, warehouse, tmp_path
):
    table = warehouse.observations
    table.append(
        make_df(
            spark, "observations", [make_record(), make_record(observation_date=None)]
        )
    )
    [data_file] = list_data_files(table, DAY)
    uncommitted_file = tmp_path / "part-slow.parquet"
    uncommitted_file.write_text(
        "made up for the test: not Parquet, so reading it would fail"
    )
    summaries.refresh_summary(warehouse)
    uncommitted_file.rename(data_file.with_name(uncommitted_file.name))
    assert summaries.find_stale_dates(table, warehouse.daily_summary).collect() == [
        (DAY, "changed")
    ]


def test_upsert_interrupted_during_commit_loses_no_rows(spark, warehouse):
    table = warehouse.observations
    other_row = make_record(neo_id="2")
    updated_row = make_record(name="new")
    appended_row = make_record(neo_id="3")
    table.append(make_df(spark, "observations", [make_record(), other_row]))
    with stopped_in_commit(table, DAY):
        loading.upsert(
            warehouse,
            make_df(spark, "staged_records", make_staged_records(1, updated_row)),
        )
    assert table.read(DAY, DAY).isEmpty()
    reopened_table = Warehouse(
        spark, warehouse.location, "after_the_upsert"
    ).observations
    reopened_table.append(make_df(spark, "observations", [appended_row]))
    assert collect_multiset(reopened_table.read(DAY, DAY)) == collect_multiset(
        [other_row, updated_row, appended_row]
    )
