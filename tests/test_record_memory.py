"""Test that records per task stay bounded when loads aggregate, join and write. All records are synthetic."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from periapsis import session
from periapsis.plans import catchup, ingest, lake, maintenance
from periapsis.queries.common import create_seeded_warehouse
from tests.builders import (
    NOON,
    make_arrow_table,
    collect_multiset,
    day,
    make_document,
    make_entry,
    make_df,
    payload,
    make_record,
)
from tests.measuring import shuffle_shares

TASK_RECORDS = 200
DAYS = [day(offset) for offset in range(20)]
RECORDS_PER_DAY = 80
TOTAL_RECORDS = len(DAYS) * RECORDS_PER_DAY
STORED_RECORDS = [
    make_record(neo_id=f"{date}/{i}", observation_date=date)
    for date in DAYS
    for i in range(RECORDS_PER_DAY)
]


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Configure too few shuffle partitions for the data and check that each job restores the session config."""
    monkeypatch.setattr(session, "RECORDS_PER_TASK", TASK_RECORDS)
    with session.overriding(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        settings_before = spark.conf.getAll
        yield
        assert spark.conf.getAll == settings_before


def feed_of(on):
    entries = [
        make_entry({"orbit_class": f"class {i}"}, f"{on}/{i}", on)
        for i in range(RECORDS_PER_DAY)
    ]
    return make_document(f"{on}.json", payload(*entries), on)


def assert_task_sizes_bounded(task_sizes):
    assert sum(task_sizes) >= TOTAL_RECORDS and max(task_sizes) <= 3 * TASK_RECORDS


def test_overlapping_contexts_keep_partitions_scaled_until_last_exit(spark):
    large_context = session.scale_partitions(spark, 50 * TASK_RECORDS)
    small_context = session.scale_partitions(spark, 20 * TASK_RECORDS)
    large_context.__enter__()
    with pytest.raises(ZeroDivisionError), small_context:
        assert int(spark.conf.get(session.SHUFFLE_PARTITIONS_KEY)) > 50
        large_context.__exit__(None, None, None)
        assert int(spark.conf.get(session.SHUFFLE_PARTITIONS_KEY)) > 20
        raise ZeroDivisionError
    assert spark.conf.get(session.SHUFFLE_PARTITIONS_KEY) == "1"


def test_load_report_distinct_counts_have_bounded_task_sizes(spark, warehouse):
    lake.upsert_documents(warehouse, make_df(spark, "raw_feeds", map(feed_of, DAYS)))
    with shuffle_shares(spark, "is_own#") as task_sizes:
        result = ingest.load_days(warehouse, DAYS, NOON, check=False)
    assert [report.unique_neos for report in result.reports] == [RECORDS_PER_DAY] * len(
        DAYS
    )
    assert_task_sizes_bounded(task_sizes)


def test_resumed_backfill_finds_missing_rows_with_bounded_task_sizes(spark, warehouse):
    last_date = day(len(DAYS))
    warehouse.observations.append(make_df(spark, "observations", STORED_RECORDS))
    duplicates_payload = payload(
        *(make_entry(neo_id=f"{date}/0", on=date) for date in DAYS)
    )
    lake.upsert_documents(
        warehouse,
        make_df(
            spark, "raw_feeds", [make_document("late", duplicates_payload, last_date)]
        ),
    )
    with shuffle_shares(spark, "replicaterows") as task_sizes:
        catchup.resume_backfill(
            warehouse, make_df(spark, "load_runs", []), last_date, last_date, NOON
        )
    assert collect_multiset(
        warehouse.observations.read(full_scan=True)
    ) == collect_multiset(STORED_RECORDS + STORED_RECORDS[::RECORDS_PER_DAY])
    assert_task_sizes_bounded(task_sizes)


def test_backfill_verification_has_bounded_task_sizes(spark, warehouse):
    lake.upsert_documents(warehouse, make_df(spark, "raw_feeds", map(feed_of, DAYS)))
    with shuffle_shares(spark, "is_owed") as task_sizes:
        ingest.backfill(warehouse, clock=NOON)
    assert collect_multiset(
        warehouse.observations.read(full_scan=True)
    ) == collect_multiset(STORED_RECORDS)
    assert_task_sizes_bounded(task_sizes)


def test_per_run_change_counts_have_bounded_task_sizes(spark, warehouse):
    warehouse.observations.append(make_df(spark, "observations", STORED_RECORDS))
    duplicates_payload = payload(
        *(make_entry(neo_id=f"{date}/0", on=date) for date in DAYS)
    )
    lake.upsert_documents(
        warehouse,
        make_df(
            spark,
            "raw_feeds",
            [make_document("late", duplicates_payload, day(len(DAYS)))],
        ),
    )
    with shuffle_shares(spark, "leaves#") as task_sizes:
        catchup.backfill_with_run_checks(warehouse, clock=NOON)
    assert collect_multiset(
        warehouse.run_checks.read(), "duplicate_violations", "table_rows"
    ) == {(20, TOTAL_RECORDS + 20): 1}
    assert_task_sizes_bounded(task_sizes)


def test_daily_ingest_duplicate_check_has_bounded_task_sizes(spark, warehouse):
    warehouse.observations.append(
        make_df(spark, "observations", STORED_RECORDS + STORED_RECORDS[:7])
    )
    with shuffle_shares(spark, "duplicates AS check_name") as task_sizes:
        assert ingest.run_daily_ingest(
            warehouse, DAYS[0], clock=NOON
        ).failed_checks == {"duplicates": 7}
    assert_task_sizes_bounded(task_sizes)


def test_add_feed_column_has_bounded_task_sizes(spark, warehouse):
    table = warehouse.observations
    table.append(make_df(spark, "observations", STORED_RECORDS))
    with shuffle_shares(spark, "observations_spare") as task_sizes:
        maintenance.add_feed_column(
            table, make_df(spark, "raw_feeds", map(feed_of, DAYS)), "orbit_class"
        )
    expected = {
        (f"{date}/{i}", f"class {i}"): 1
        for date in DAYS
        for i in range(RECORDS_PER_DAY)
    }
    assert (
        collect_multiset(table.read(full_scan=True), "neo_id", "orbit_class")
        == expected
    )
    assert_task_sizes_bounded(task_sizes)


def test_seeding_skewed_partition_has_bounded_task_sizes(spark, tmp_path):
    rows = [
        make_record(name=sha256(str(i).encode()).hexdigest())
        for i in range(TOTAL_RECORDS)
    ]
    pq.write_table(
        make_arrow_table("observations", rows),
        tmp_path / "observations.parquet",
        50,
        write_statistics=False,
    )
    with shuffle_shares(spark, "REBALANCE") as task_sizes:
        table = create_seeded_warehouse(
            spark, str(tmp_path), "observations"
        ).observations
    assert collect_multiset(table.read(full_scan=True)) == collect_multiset(rows)
    assert_task_sizes_bounded(task_sizes)
