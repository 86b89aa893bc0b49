"""Tests for landing, versioning and archiving documents. The malformed responses are synthetic."""

from itertools import groupby
from random import Random

import pytest

from periapsis.operators.feed import INVALID_JSON_REASON
from periapsis.plans import lake
from periapsis.sources.inputs import repartition_small_scan
from tests.builders import (
    DAY,
    collect_multiset,
    day,
    collect_dicts,
    make_document,
    list_data_files,
    make_df,
    minute,
    make_response,
)
from tests.measuring import measured
from tests.stops import stopped


def seed_documents(spark, warehouse, *documents):
    lake.upsert_documents(warehouse, make_df(spark, "raw_feeds", documents))


def test_landing_upserts_by_file_name_and_reports_skipped_responses(spark, warehouse):
    seed_documents(spark, warehouse, make_document("a", "0"), make_document("b", "0"))
    seed_documents(
        spark,
        warehouse,
        make_document("c", "0", day(1)),
        make_document("d", "0", day(2)),
    )
    original_files = list_data_files(warehouse.lake, DAY, day(1), day(2))
    responses = [
        make_response(1, "a", "1"),
        make_response(2, "a", " 2 ", fetched_at=minute(1)),
        make_response(3, "a", "{"),
        make_response(4, "b", "4", http_status=503),
        make_response(5, "c", "5"),
        make_response(6, "e", "6", run_date=day(3)),
    ]
    for _ in range(2):
        lake.land_responses(warehouse, make_df(spark, "feed_responses", responses))
        assert sorted(
            collect_multiset(
                lake.read_documents(warehouse), "file_name", "run_date", "payload"
            ).elements()
        ) == [
            ("a", DAY, " 2 "),
            ("b", DAY, "0"),
            ("c", DAY, "5"),
            ("d", day(2), "0"),
            ("e", day(3), "6"),
        ]
        reasons = collect_multiset(
            warehouse.unlanded_responses.read(), "response_id", "reason"
        )
        assert reasons == {
            (1, "superseded"): 1,
            (3, INVALID_JSON_REASON): 1,
            (4, "status 503"): 1,
        }
    assert all(file.exists() for file in original_files)
    assert lake.list_run_dates(warehouse) == [DAY, day(2), day(3)]

    current_documents = collect_multiset(
        lake.read_documents(warehouse), "file_name", "payload"
    )
    unaffected_files = list_data_files(warehouse.lake, day(2))
    lake.purge(warehouse, [day(offset) for offset in range(4)])
    assert (
        collect_multiset(warehouse.lake.read(), "file_name", "payload")
        == current_documents
    )
    assert list_data_files(warehouse.lake, day(2)) == unaffected_files
    assert day(1) not in warehouse.lake.dates() and not warehouse.superseded.dates()


@pytest.mark.parametrize("table", ["superseded", "lake"])
def test_interrupted_landing_leaves_no_visible_changes(spark, warehouse, table):
    seed_documents(spark, warehouse, make_document("a", "1"), make_document("b", "1"))
    with stopped(getattr(warehouse, table), "append"):
        seed_documents(
            spark, warehouse, make_document("a", "2"), make_document("b", "2", day(1))
        )
    assert lake.list_run_dates(warehouse) == [DAY]
    seed_documents(spark, warehouse, make_document("a", "3"))
    assert collect_multiset(lake.read_documents(warehouse), "file_name", "payload") == {
        ("a", "3"): 1,
        ("b", "1"): 1,
    }


def test_document_is_current_in_only_one_storage_tier(spark, warehouse):
    seed_documents(spark, warehouse, make_document("a", "1"), make_document("b", "1"))
    lake.archive(warehouse, as_of=day(31))
    seed_documents(spark, warehouse, make_document("a", "22", day(1)))
    assert collect_multiset(lake.read_documents(warehouse, [DAY]), "file_name") == {
        ("b",): 1
    }
    assert sorted(lake.build_tier_report(warehouse).collect()) == [
        (DAY, "archive", 1, 1),
        (day(1), "standard", 1, 2),
    ]
    documents_df = lake.read_documents(warehouse)
    assert (
        "hashpartitioning"
        not in documents_df._jdf.queryExecution().executedPlan().toString()
    )
    with measured(spark) as metrics:
        repartition_small_scan(documents_df)
    assert not metrics


def test_hot_key_versions_are_sequential_across_slices_and_runs(spark, warehouse):
    rng = Random(0)
    payloads = (
        [rng.choice("0001") for _ in range(300)]
        + ["1"] * 300
        + [rng.choice("01") for _ in range(300)]
    )
    responses = [make_response(i, "hot", payload) for i, payload in enumerate(payloads)]
    landed_df = make_df(spark, "raw_feeds", [make_document("hot", "0")])

    lake.record_versions(
        warehouse, landed_df, make_df(spark, "feed_responses", responses[:450])
    )
    original_files = list_data_files(warehouse.raw_versions, DAY)
    for _ in range(2):
        lake.record_versions(
            warehouse, landed_df, make_df(spark, "feed_responses", responses)
        )

    stored_rows = collect_dicts(warehouse.raw_versions.read().orderBy("version"))
    expected = [payload for payload, _ in groupby(["0", *payloads])]
    assert [(row["version"], row["payload"]) for row in stored_rows] == list(
        enumerate(expected, 1)
    )
    assert original_files < list_data_files(warehouse.raw_versions, DAY)


@pytest.mark.parametrize("when", ["before", "after"])
def test_archive_can_be_retried_after_crash(spark, warehouse, when):
    seed_documents(
        spark, warehouse, make_document("old", "{"), make_document("new", "{}", day(1))
    )
    with stopped(warehouse.lake, "drop_dates", when):
        lake.archive(warehouse, as_of=day(31))
    lake.archive(warehouse, as_of=day(31))
    assert collect_multiset(warehouse.archive.read(), "file_name", "payload") == {
        ("old", "{"): 1
    }
    assert collect_multiset(warehouse.lake.read(), "file_name") == {("new",): 1}


def test_document_can_be_upserted_for_archived_run_date(spark, warehouse):
    seed_documents(spark, warehouse, make_document("a", "1"), make_document("b", "1"))
    lake.archive(warehouse, as_of=day(31))
    seed_documents(spark, warehouse, make_document("a", "2"))
    expected = {("a", "2"): 1, ("b", "1"): 1}
    assert (
        collect_multiset(lake.read_documents(warehouse, [DAY]), "file_name", "payload")
        == expected
    )
    lake.archive(warehouse, as_of=day(31))
    assert (
        collect_multiset(warehouse.archive.read(), "file_name", "payload") == expected
    )
