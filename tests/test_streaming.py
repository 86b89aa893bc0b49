"""Streams that fail in the middle of a micro-batch and are restarted. Broken input is made up for these tests."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest

from periapsis.session import overriding
from periapsis.sources.inputs import SCHEMAS
from periapsis.streaming import feeds, messages, runner, summary
from tests.builders import (
    DAY,
    make_arrow_table,
    collect_multiset,
    day,
    collect_dicts,
    make_document,
    make_entry,
    minute,
    payload,
    make_record,
    make_response,
)
from tests.measuring import measured
from tests.stops import stopped, stopped_in_commit


@pytest.fixture
def run_with_failures(spark, warehouse, tmp_path):
    """Deliver increments to a job, which fails once in each, just after it has written to a table."""

    def run(job, source, increments, table, method="append"):
        for number, rows in enumerate(increments):
            pq.write_table(
                make_arrow_table(source, rows), tmp_path / f"{number}.parquet"
            )
            start = partial(
                job,
                warehouse,
                runner.watch_folder(spark, str(tmp_path), SCHEMAS[source]),
            )
            with stopped(table, method):
                start().awaitTermination()
            start().awaitTermination()

    return run


def make_message(message_id, published, changes=None):
    return {
        "message_id": message_id,
        "published_at": minute(published),
        "payload": json.dumps(make_entry(changes)),
    }


FIRST_MESSAGE = make_message(1, 10, {"name": "first"})
NON_HAZARDOUS_MESSAGE = make_message(
    2, 20, {"name": "harmless", "is_potentially_hazardous_asteroid": False}
)
LATE_MESSAGE = make_message(
    3, -100_000, {"name": "late", "a.miss_distance.astronomical": 0.001}
)
MALFORMED_MESSAGE = make_message(4, 29, {"name": None})
DELIVERIES = [
    [FIRST_MESSAGE, FIRST_MESSAGE, NON_HAZARDOUS_MESSAGE, MALFORMED_MESSAGE],
    [LATE_MESSAGE, FIRST_MESSAGE, MALFORMED_MESSAGE],
]


def test_documents_are_appended_once(warehouse, run_with_failures):
    increments = [
        [make_document("a", payload(make_entry(), make_entry(), None))],
        [make_document("b", payload(make_entry())), make_document("c", "{")],
    ]
    run_with_failures(
        feeds.ingest_documents, "raw_feeds", increments, warehouse.streamed_records
    )
    assert collect_multiset(warehouse.streamed_records.read(), "file_name") == {
        ("a",): 2,
        ("b",): 1,
    }
    assert collect_multiset(
        warehouse.streamed_rejects.read(), "file_name", "level"
    ) == {("a", "entry"): 1, ("c", "document"): 1}


def test_only_the_latest_fetch_of_a_file_has_rows(warehouse, run_with_failures):
    rows = payload(make_entry())
    increments = [
        [
            make_response(5, "late", rows),
            make_response(2, "emptied", rows),
            make_response(3, "moved", rows),
            make_response(8, "void", "{}"),
        ],
        [
            make_response(1, "late", rows),
            make_response(6, "emptied", "[]"),
            make_response(7, "moved", rows, run_date=day(1)),
            make_response(4, "void", rows),
            make_response(9, "late", rows, http_status=None),
        ],
    ]
    run_with_failures(
        feeds.reload_files, "feed_responses", increments, warehouse.reloaded_records
    )
    stored = collect_multiset(
        feeds.read_reloaded_rows(warehouse), "file_name", "response_id", "run_date"
    )
    assert stored == {("late", 5, DAY): 1, ("moved", 7, day(1)): 1}
    assert collect_multiset(
        warehouse.reload_rejects.read(), "response_id", "level"
    ) == {(6, "document"): 1, (9, "response"): 1}
    assert collect_multiset(
        feeds.read_reloaded_rows(warehouse, DAY, DAY), "file_name"
    ) == {("late",): 1}
    feeds.compact_reloads(warehouse, [DAY, day(1)])
    assert (
        collect_multiset(
            warehouse.reloaded_records.read(), "file_name", "response_id", "run_date"
        )
        == stored
    )


def test_messages_count_once_however_late(warehouse, run_with_failures):
    run_with_failures(
        messages.ingest_messages,
        "object_messages",
        DELIVERIES,
        warehouse.message_ledger,
    )
    assert collect_multiset(warehouse.message_records.read(), "message_id") == {
        (1,): 1,
        (2,): 1,
        (3,): 1,
    }
    assert collect_multiset(
        warehouse.message_quarantine.read(), "message_id", "raw_content"
    ) == {(4, MALFORMED_MESSAGE["payload"]): 1}


def test_a_late_older_message_overwrites_nothing(warehouse, run_with_failures):
    table = warehouse.latest_approaches
    run_with_failures(
        messages.track_latest_approaches, "object_messages", DELIVERIES, table
    )
    assert collect_multiset(messages.latest_approaches(warehouse), "name") == {
        ("harmless",): 1
    }
    with stopped_in_commit(table, DAY):
        messages.compact_latest(warehouse, [DAY])
    messages.compact_latest(warehouse, [DAY])
    assert collect_multiset(table.read(), "name") == {("harmless",): 1}


def test_an_alert_is_raised_once_and_then_updated(warehouse, run_with_failures):
    run_with_failures(
        messages.raise_hazard_alerts,
        "object_messages",
        DELIVERIES,
        warehouse.alert_evidence,
    )
    [alert] = collect_dicts(warehouse.hazard_alerts.read())
    assert tuple(alert.values()) == (
        "1001",
        DAY,
        minute(-100_000),
        minute(10),
        2,
        0.001,
    )


def test_windows_count_every_delivery_and_each_message_once(
    warehouse, run_with_failures
):
    run_with_failures(
        messages.watch_quality, "object_messages", DELIVERIES, warehouse.delivery_ledger
    )
    windows = collect_multiset(
        warehouse.quality_windows.read(),
        "window_start",
        "deliveries",
        "messages",
        "malformed_messages",
    )
    assert windows == {(minute(0), 6, 3, 1): 1, (minute(-100_020), 1, 1, 0): 1}


def test_the_summary_counts_each_row_once(warehouse, run_with_failures):
    increments = [
        [make_record(miss_distance_km=1.0)] * 3,
        [make_record(miss_distance_km=5.0), make_record(observation_date=None)],
    ]
    run_with_failures(
        summary.summarise_rows,
        "observations",
        increments,
        warehouse.streamed_summary,
        "overwrite",
    )
    columns = (
        "observation_date",
        "total_observations",
        "unique_neos",
        "avg_miss_distance_km",
    )
    assert collect_multiset(warehouse.streamed_summary.read(), *columns) == {
        (DAY, 4, 1, 2.0): 1,
        (None, 1, 1, 1234567.25): 1,
    }


@pytest.mark.parametrize(
    "job",
    [
        feeds.reload_files,
        messages.ingest_messages,
        messages.track_latest_approaches,
        messages.watch_quality,
    ],
)
def test_work_for_one_record_does_not_grow_with_the_stored_day(
    spark, warehouse, tmp_path, job
):
    source = "feed_responses" if job is feeds.reload_files else "object_messages"

    def deliver(*numbers):
        if job is feeds.reload_files:
            rows = [
                make_response(
                    number, str(number // 2), payload(make_entry(neo_id=str(number)))
                )
                for number in numbers
            ]
        else:
            rows = [
                make_message(number, 0, {"id": str(number // 2)}) for number in numbers
            ]
        pq.write_table(
            make_arrow_table(source, rows), tmp_path / f"{numbers[0]}.parquet"
        )
        with measured(spark) as work, overriding(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            job(
                warehouse, runner.watch_folder(spark, str(tmp_path), SCHEMAS[source])
            ).awaitTermination()
        return work

    on_empty_day = deliver(1)
    deliver(*range(2, 6_000, 2))
    on_full_day = deliver(3_001)
    assert 0 < on_full_day["written"] <= 1.1 * on_empty_day["written"]
    assert 0 < on_full_day["shuffled"] <= 1.1 * on_empty_day["shuffled"] + 1_000
