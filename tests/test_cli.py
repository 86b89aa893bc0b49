"""End-to-end tests for the CLI as invoked by a scheduler."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from periapsis import cli
from periapsis.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    make_arrow_table,
    collect_multiset,
    day,
    make_document,
    make_entry,
    list_data_files,
    payload,
    make_response,
)
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command against the test warehouse and returns its exit code."""
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        tmp_path.name,
    ]
    return lambda *args: cli.main([*map(str, args), *warehouse_args])


def test_json_files_are_imported_and_loaded(run, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / f"{DAY}.json").write_text(payload(make_entry()))
    assert run("import-json", "--folder", tmp_path / "feed") == 0
    assert run("daily", "--date", DAY) == 0
    assert run("daily", "--date", day(1)) == 1
    assert [run("check", "--date", DAY), run("check", "--date", day(1))] == [0, 1]
    assert run("sql", "--statement", "SELECT * FROM observations") == 1
    statement = f"SELECT neo_id FROM observations WHERE observation_date = '{DAY}'"
    assert run("sql", "--statement", statement, "--output", tmp_path / "result") == 0
    assert pq.read_table(tmp_path / "result").to_pylist() == [{"neo_id": "1001"}]


def test_write_commands_keep_daily_summary_in_sync(spark, run, tmp_path):
    write_tables(tmp_path, generate_edge_case_tables(seed=2))
    records_args = ["--records", tmp_path / "staged_records.parquet"]
    runs_args = ["--runs", tmp_path / "load_runs.parquet"]
    responses_args = ["--responses", tmp_path / "feed_responses.parquet"]
    assert run("summarise") == 0
    for command in (
        ["migrate", "--observations", tmp_path / "observations.parquet"],
        ["import-documents", "--documents", tmp_path / "raw_feeds.parquet"],
        ["record-versions", *responses_args],
        ["land", *responses_args],
        ["archive", "--as-of", day(3), "--keep-days", 1],
        ["resume", *runs_args, "--first", DAY, "--last", day(3)],
        ["backfill", "--lenient", "--merge"],
        ["load-staged", *records_args, *runs_args],
        ["add-column", "--key", "orbit_class"],
        ["upsert", *records_args],
        ["deduplicate"],
        ["compact", "--first", DAY, "--last", day(3)],
        ["compact", "--table", "lake", "--first", DAY, "--last", day(3)],
        ["expire", "--as-of", DAY, "--keep-days", 3],
        ["rebuild"],
    ):
        # The edge-case tables fail the quality checks that run after a load from the lake.
        assert run(*command) == (
            command[0] in ("resume", "backfill", "rebuild")
        ), command
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), tmp_path.name)
        daily_counts_df = (
            warehouse.observations.read(full_scan=True)
            .groupBy("observation_date")
            .count()
        )
        summary_counts = collect_multiset(
            warehouse.daily_summary.read(), "observation_date", "total_observations"
        )
        assert summary_counts == collect_multiset(
            daily_counts_df, *daily_counts_df.columns
        ), command


def test_record_versions_includes_archived_documents(spark, run, tmp_path):
    write_tables(
        tmp_path,
        {
            "raw_feeds": [make_document("a", "1")],
            "feed_responses": [make_response(1, "a", "2")],
        },
    )
    assert run("import-documents", "--documents", tmp_path / "raw_feeds.parquet") == 0
    assert run("archive", "--as-of", day(9), "--keep-days", 1) == 0
    assert (
        run("record-versions", "--responses", tmp_path / "feed_responses.parquet") == 0
    )
    versions_table = Warehouse(
        spark, str(tmp_path / "warehouse"), tmp_path.name
    ).raw_versions
    assert collect_multiset(versions_table.read(), "version", "payload") == {
        (1, "1"): 1,
        (2, "2"): 1,
    }


def test_create_table_validates_and_applies_schema_file(spark, run, tmp_path):
    specs = {
        spec["spec_name"]: spec["spec"]
        for spec in generate_edge_case_tables(seed=0)["schema_specs"]
    }
    for name in ("plain", "repeated"):
        (tmp_path / f"{name}.json").write_text(
            json.dumps(json.loads(specs[name]), indent=2)
        )
    with pytest.raises(ValueError, match="a name is repeated"):
        run("create-table", "--schema", tmp_path / "repeated.json")
    assert run("create-table", "--schema", tmp_path / "plain.json") == 0
    table = Warehouse(spark, str(tmp_path / "warehouse"), tmp_path.name).observations
    assert all(field.required for field in table.layout.fields)


def test_warehouse_state_persists_across_processes(run, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / f"{DAY}.json").write_text(
        payload(make_entry(), make_entry(on=day(1)))
    )
    assert run("load-json", "--folder", tmp_path / "feed") == 0
    command = [sys.executable, "-m", "periapsis", "--master", "local[2]", "backfill"]
    command += ["--warehouse", tmp_path / "warehouse"]
    # The second load appends the next day's row again, which fails the duplicates check.
    result = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1 and "{'duplicates': 1}" in result.stderr
    stored_rows = pq.read_table(tmp_path / "warehouse" / "observations").to_pylist()
    assert collect_multiset(stored_rows, "observation_date") == {
        (str(DAY),): 1,
        (str(day(1)),): 2,
    }


def test_stream_resumes_after_table_compaction(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in "ab":
        pq.write_table(
            make_arrow_table("raw_feeds", [make_document(name, payload(make_entry()))]),
            tmp_path / "inbox" / name,
        )
        assert run("stream", "--job", "documents", "--folder", tmp_path / "inbox") == 0
        assert (
            run("compact", "--table", "streamed_records", "--first", DAY, "--last", DAY)
            == 0
        )
    table = Warehouse(
        spark, str(tmp_path / "warehouse"), tmp_path.name
    ).streamed_records
    assert (
        collect_multiset(table.read(), "file_name"),
        len(list_data_files(table, DAY)),
    ) == ({("a",): 1, ("b",): 1}, 1)


def test_query_writes_result_to_parquet(spark, data_root, tmp_path):
    output = tmp_path / "result"
    assert (
        cli.main(
            [
                "query",
                "quality_suite",
                "--data",
                str(data_root / "sf0.001"),
                "--output",
                str(output),
            ]
        )
        == 0
    )
    assert pq.read_table(output).num_rows == 5
