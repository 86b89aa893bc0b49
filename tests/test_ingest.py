"""The daily job, and catch-ups that are stopped. The broken documents are made up for these tests."""

import pytest

from periapsis.plans import (
    catchup,
    checks,
    ingest,
    json_import,
    lake,
    loading,
    maintenance,
    summaries,
)
from periapsis.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    NOON,
    collect_multiset,
    day,
    make_document,
    make_entry,
    list_data_files,
    make_df,
    make_load_run,
    minute,
    payload,
    make_record,
)
from tests.stops import stopped

EXISTING_RECORD = make_record(neo_id="old")


def seed_warehouse(spark, warehouse, rows, documents):
    warehouse.observations.append(make_df(spark, "observations", rows))
    lake.upsert_documents(warehouse, make_df(spark, "raw_feeds", documents))


def ids_by_date(warehouse):
    return collect_multiset(
        warehouse.observations.read(full_scan=True), "neo_id", "observation_date"
    )


def test_a_day_is_loaded_verified_checked_and_summarised(spark, warehouse):
    seed_warehouse(
        spark,
        warehouse,
        [EXISTING_RECORD],
        [
            make_document(
                "a",
                payload(make_entry(), make_entry(), make_entry(neo_id="2", on=day(1))),
            )
        ],
    )
    summaries.refresh_summary(warehouse)
    result = ingest.run_daily_ingest(warehouse, DAY, clock=NOON)
    assert result.reports == [ingest.LoadReport(DAY, "loaded", 3, 2, 1, 2, 1234567.25)]
    assert result.failed_checks == {"duplicates": 1}
    assert ids_by_date(warehouse) == {("1001", DAY): 2, ("2", day(1)): 1}
    assert set(
        collect_multiset(
            warehouse.daily_summary.read(), "observation_date", "total_observations"
        )
    ) == {(DAY, 2), (day(1), 1)}


@pytest.mark.parametrize(
    ("status", "texts"),
    [
        ("missing", []),
        ("empty", [payload()]),
        ("failed", [payload(make_entry()), payload(None)]),
    ],
)
def test_a_day_that_does_not_load_deletes_nothing(spark, warehouse, status, texts):
    seed_warehouse(
        spark,
        warehouse,
        [EXISTING_RECORD],
        [make_document(text, text) for text in texts],
    )
    before = list_data_files(warehouse.observations, DAY)
    assert ingest.run_daily_ingest(warehouse, DAY).reports[0].status == status
    assert list_data_files(warehouse.observations, DAY) == before
    assert warehouse.feed_quarantine.read().count() == (status == "failed")


@pytest.mark.parametrize(
    ("load", "copies"), [(loading.append_runs, 2), (loading.merge_runs, 1)]
)
def test_a_rerun_repeats_other_dates_unless_it_merges(spark, warehouse, load, copies):
    seed_warehouse(
        spark,
        warehouse,
        [],
        [
            make_document(
                "a", payload(make_entry(), make_entry(on=day(1)), make_entry(on=None))
            )
        ],
    )
    for _ in range(2):
        ingest.load_days(warehouse, [DAY], load=load)
    assert ids_by_date(warehouse) == {
        ("1001", DAY): 1,
        ("1001", day(1)): copies,
        ("1001", None): copies,
    }


def test_a_load_that_loses_rows_fails_its_verification(spark, warehouse):
    seed_warehouse(spark, warehouse, [], [make_document("a", payload(make_entry()))])
    with pytest.raises(ingest.LoadVerificationError):
        ingest.run_daily_ingest(warehouse, DAY, load=lambda table, batches: set())


def test_a_repaired_day_leaves_the_quarantine(spark, warehouse):
    for text, rejects in (("{", 1), (payload(make_entry()), 0)):
        seed_warehouse(spark, warehouse, [], [make_document("a", text)])
        ingest.backfill(warehouse)
        assert warehouse.feed_quarantine.read().count() == rejects


def test_rebuilding_twice_gives_the_same_table(spark, warehouse):
    seed_warehouse(
        spark,
        warehouse,
        [make_record(observation_date=day(5))],
        [make_document("a", payload(make_entry(on=None), None))],
    )
    for _ in range(2):
        ingest.rebuild(warehouse)
        assert ids_by_date(warehouse) == {("1001", None): 1}
        assert warehouse.observations.dates() == {None}


def test_an_empty_lake_does_not_wipe_the_table(spark, warehouse):
    seed_warehouse(spark, warehouse, [EXISTING_RECORD], [])
    with pytest.raises(ValueError, match="lake is empty"):
        ingest.rebuild(warehouse)
    assert ids_by_date(warehouse) == {("old", DAY): 1}


def test_failed_checks_are_stored_before_they_are_raised(spark, warehouse):
    rows = make_df(
        spark,
        "observations",
        [make_record(absolute_magnitude_h=None, estimated_diameter_max_meters=-1.0)],
    )
    checks.run_suite(warehouse, rows, day(1))
    with pytest.raises(checks.QualityCheckError):
        checks.run_suite(warehouse, rows, day(1), fail=True)
    failed = ["required_fields", "non_negative", "diameter_order", "load_present"]
    assert collect_multiset(warehouse.quality_violations.read(), "check_name") == {
        (name,): 1 for name in failed
    }
    assert collect_multiset(warehouse.quality_reports.read(), "passed") == {
        (False,): 4,
        (True,): 1,
    }


@pytest.mark.parametrize(
    ("table", "method", "when"),
    [
        ("step_in_progress", "overwrite", "before"),
        ("observations", "overwrite", "before"),
        ("observations", "append", "before"),
        ("observations", "append", "after"),
        ("load_reports", "overwrite", "after"),
        ("step_in_progress", "clear", "after"),
    ],
)
def test_a_catchup_ends_the_same_wherever_it_was_stopped(
    spark, warehouse, table, method, when
):
    stray = [make_entry(on=None), make_entry(on=None), make_entry(on=day(-1))]
    documents = [
        make_document(
            str(offset),
            payload(
                make_entry(on=day(offset)),
                make_entry(neo_id="early", on=day(2)),
                *stray,
            ),
            day(offset),
        )
        for offset in range(4)
    ]
    # The table already has a row that can't be told from one that the catch-up appends.
    seed_warehouse(
        spark,
        warehouse,
        [EXISTING_RECORD, make_record(observation_date=None)],
        documents,
    )
    load_runs = make_df(
        spark,
        "load_runs",
        [
            make_load_run(1, day(3), state="success"),
            make_load_run(2, day(3), state="failed"),
        ],
    )

    with stopped(getattr(warehouse, table), method, when):
        catchup.resume_backfill(
            warehouse, load_runs, DAY, day(3), NOON, days_per_step=2
        )
    catchup.resume_backfill(warehouse, load_runs, DAY, day(3), minute(5))

    own_dates = {("1001", day(offset)): 1 for offset in range(3)}
    assert ids_by_date(warehouse) == own_dates | {
        ("early", day(2)): 1,
        ("1001", day(-1)): 3,
        ("1001", None): 7,
    }
    assert catchup.resume_backfill(warehouse, load_runs, DAY, day(3)).reports == []


JOBS = {
    "daily": lambda warehouse: ingest.run_daily_ingest(warehouse, DAY),
    "backfill": ingest.backfill,
    "resume": lambda warehouse: catchup.resume_backfill(
        warehouse, make_df(warehouse.spark, "load_runs", []), DAY, day(1)
    ),
    "rebuild": ingest.rebuild,
}


@pytest.mark.parametrize("job", JOBS)
def test_every_job_checks_the_whole_table(spark, warehouse, job):
    bad = make_record(observation_date=day(-9), miss_distance_km=-1.0)
    seed_warehouse(
        spark,
        warehouse,
        [bad],
        [make_document("a", payload(make_entry({"absolute_magnitude_h": None})))],
    )
    expected = {"required_fields": 1} | (
        {} if job == "rebuild" else {"non_negative": 1}
    )
    assert JOBS[job](warehouse).failed_checks == expected
    stored = warehouse.quality_reports.read_dates([DAY]).filter(
        "scope = 'table' AND NOT passed"
    )
    assert dict(stored.select("check_name", "violations").collect()) == expected


@pytest.mark.parametrize("job", JOBS)
def test_every_job_notices_a_lost_row(spark, warehouse, monkeypatch, job):
    seed_warehouse(
        spark,
        warehouse,
        [],
        [
            make_document(
                "a", payload(make_entry(), make_entry(on=None), make_entry(on=None))
            )
        ],
    )
    append = warehouse.observations.append
    monkeypatch.setattr(
        warehouse.observations, "append", lambda rows: append(rows.distinct())
    )
    with pytest.raises(ingest.LoadVerificationError):
        JOBS[job](warehouse)
    assert warehouse.load_reports.read().isEmpty()


def test_a_ranged_check_is_stored_beside_the_whole_one(spark, warehouse):
    seed_warehouse(
        spark, warehouse, [make_record(), make_record(observation_date=None)], []
    )
    assert checks.check_table(warehouse, DAY) == {"required_fields": 1}
    assert checks.check_table(warehouse, DAY, first=DAY) == {}
    reports = collect_multiset(warehouse.quality_reports.read(), "scope", "passed")
    assert reports == {("table", False): 1, ("table", True): 4, (f"{DAY}..", True): 5}
    assert warehouse.quality_violations.read().count() == 1


@pytest.mark.parametrize("job", ["daily", "resume"])
def test_an_added_column_survives_a_reload_in_a_new_session(spark, warehouse, job):
    classed = [
        make_entry({"orbit_class": value}, neo_id)
        for neo_id, value in (("old", "inner"), (None, ""), ("odd", 5))
    ]
    seed_warehouse(
        spark,
        warehouse,
        [EXISTING_RECORD],
        [
            make_document(
                "a", payload(*classed, make_entry({"orbit_class": "outer"}, on=None))
            )
        ],
    )
    maintenance.add_feed_column(
        warehouse.observations, lake.read_documents(warehouse), "orbit_class"
    )
    reopened = Warehouse(spark, warehouse.location, f"reopened_for_{job}")
    JOBS[job](reopened)
    stored = collect_multiset(
        reopened.observations.read(full_scan=True), "neo_id", "orbit_class"
    )
    assert stored == {
        ("old", "inner"): 1,
        (None, ""): 1,
        ("odd", None): 1,
        ("1001", "outer"): 1,
    }


def test_an_empty_file_fails_its_day_and_every_file_is_reported(
    spark, warehouse, tmp_path
):
    good = payload(make_entry(on=day(1)))
    texts = {
        f"{DAY}.json": "",
        f"{DAY} b.json": good,
        f"{day(1)}.json": good,
        "2025-02-30.json": good,
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    seed_warehouse(spark, warehouse, [EXISTING_RECORD], [])
    json_import.load_folder(warehouse, str(tmp_path))
    assert ids_by_date(warehouse) == {("old", DAY): 1, ("1001", day(1)): 1}
    assert set(warehouse.file_reports.read().collect()) == {
        (f"{DAY}.json", DAY, 0, 1, 0, "failed", 1),
        (f"{DAY} b.json", DAY, len(good), 0, 1, "failed", 1),
        (f"{day(1)}.json", day(1), len(good), 0, 1, "loaded", 1),
        ("2025-02-30.json", None, len(good), 0, 1, "undated", None),
    }
