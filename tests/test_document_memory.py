"""Tests for per-task payload size when writing or joining documents. All documents are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from periapsis.operators import responses
from periapsis.plans import ingest, lake
from periapsis.session import overriding
from periapsis.sources import inputs
from periapsis.sources import table as tables
from tests.builders import (
    DAY,
    make_arrow_table,
    collect_multiset,
    day,
    make_document,
    list_data_files,
    make_df,
    make_response,
)
from tests.measuring import executed_plans

TASK_BYTES = 100_000
TEXT = "{}".ljust(1_000)
DOCUMENTS = [
    *(make_document(f"hot {i}", TEXT) for i in range(500)),
    make_document("quiet", TEXT, day(1)),
]


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "TEXT_BYTES_PER_TASK", TASK_BYTES)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def assert_hot_date_is_split(table):
    payload_sizes_df = table.read_dates([DAY]).selectExpr(
        "input_file_name() AS file", "octet_length(payload) AS size"
    )
    bytes_per_file = [
        size for _, size in payload_sizes_df.groupBy("file").sum("size").collect()
    ]
    assert (
        sum(bytes_per_file) == 500 * len(TEXT)
        and max(bytes_per_file) < 1.5 * TASK_BYTES
    )


def assert_texts_are_sorted_only_for_writing(plans):
    sort_keys = re.findall(
        r"\) Sort.*\nInput.*payload#.*\nArguments: \[(\w+)", "\n".join(plans)
    )
    assert set(sort_keys) == {"run_date"}


def test_version_writes_limit_bytes_per_task(spark, warehouse):
    landed_df = make_df(spark, "raw_feeds", DOCUMENTS)
    responses_df = make_df(spark, "feed_responses", [make_response(1, "hot 1", TEXT)])
    with executed_plans(spark) as plans:
        lake.record_versions(warehouse, landed_df, responses_df)
    assert_texts_are_sorted_only_for_writing(plans)
    assert_hot_date_is_split(warehouse.raw_versions)
    assert len(list_data_files(warehouse.raw_versions, day(1))) == 1


def test_lake_and_archive_writes_limit_bytes_per_task(spark, warehouse):
    documents_with_nulls = [
        make_document("no text", None, day(2)),
        make_document("no date", TEXT, None),
    ]
    lake.upsert_documents(warehouse, make_df(spark, "raw_feeds", DOCUMENTS))
    assert_hot_date_is_split(warehouse.lake)
    assert len(list_data_files(warehouse.lake, day(1))) == 1
    warehouse.archive.append(warehouse.lake.read().filter("file_name = 'hot 1'"))
    with executed_plans(spark) as plans:
        lake.archive(warehouse, as_of=day(31))
    assert_texts_are_sorted_only_for_writing(plans)
    assert_hot_date_is_split(warehouse.archive)
    warehouse.lake.append(make_df(spark, "raw_feeds", documents_with_nulls))
    columns = ("file_name", "run_date", "payload")
    assert collect_multiset(warehouse.lake.read(), *columns) == collect_multiset(
        [DOCUMENTS[-1], *documents_with_nulls], *columns
    )


def test_landing_and_report_joins_do_not_sort_payloads(spark, warehouse):
    landed_df = make_df(spark, "raw_feeds", DOCUMENTS)
    lake.upsert_documents(warehouse, landed_df)
    with executed_plans(spark) as plans:
        lake.land_responses(
            warehouse,
            make_df(
                spark,
                "feed_responses",
                [make_response(1, "hot 1", "1"), make_response(2, "new", "22")],
            ),
        )
        report = collect_multiset(
            responses.landing_report(landed_df, lake.read_documents(warehouse)),
            "action",
            "payload_bytes",
        )
    assert report == {("kept", len(TEXT)): 500, ("replaced", 1): 1, ("added", 2): 1}
    assert_texts_are_sorted_only_for_writing(plans)


def test_reading_highly_compressed_documents_limits_bytes_per_task(
    spark, warehouse, tmp_path
):
    pq.write_table(
        make_arrow_table("raw_feeds", DOCUMENTS),
        tmp_path / "raw_feeds.parquet",
        10,
        write_statistics=False,
    )
    landed_df = inputs.read(spark, str(tmp_path), "raw_feeds")
    original_conf = spark.conf.getAll
    lake.upsert_documents(
        warehouse, landed_df.selectExpr("*", "spark_partition_id() AS response_id")
    )
    stored_df = warehouse.lake.read()
    assert (
        max(collect_multiset(stored_df, "response_id").values()) * len(TEXT)
        < 2 * TASK_BYTES
    )
    assert collect_multiset(stored_df, *landed_df.columns) == collect_multiset(
        DOCUMENTS, *landed_df.columns
    )
    assert spark.conf.getAll == original_conf


def test_quarantine_writes_limit_bytes_per_task(spark, warehouse):
    # Synthetic input: every document for this run date is truncated.
    truncated_payload = "{".ljust(len(TEXT))
    documents = [make_document(f"cut {i}", truncated_payload) for i in range(500)]
    lake.upsert_documents(warehouse, make_df(spark, "raw_feeds", documents))
    lake.quarantine_rejects(warehouse, ingest.parse_days(warehouse, [DAY]), [DAY])
    quarantined_df = warehouse.feed_quarantine.read().selectExpr(
        "*", "input_file_name() AS file"
    )
    assert (
        max(collect_multiset(quarantined_df, "file").values()) * len(truncated_payload)
        < 1.5 * TASK_BYTES
    )
    assert collect_multiset(
        quarantined_df, "file_name", "raw_content"
    ) == collect_multiset(documents, "file_name", "payload")
