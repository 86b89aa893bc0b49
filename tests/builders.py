"""Builders for small test inputs. All IDs, names, URLs and values are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from periapsis.records import RECORD_COLUMNS
from periapsis.sources.inputs import SCHEMAS
from periapsis.sources.table import Table

DAY = date(2025, 10, 28)
NOON = datetime(2025, 10, 29, 12, tzinfo=UTC)
ABSENT = object()

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def minute(offset: int) -> datetime:
    return NOON + timedelta(minutes=offset)


def make_record(**overrides: Any) -> dict:
    """Build the flat record corresponding to `make_entry()`, with optional overrides."""
    return {
        "neo_id": "1001",
        "neo_reference_id": "1001",
        "name": "(2025 AA)",
        "observation_date": DAY,
        "epoch_close_approach": 1761609600000,
        "absolute_magnitude_h": 22.5,
        "estimated_diameter_min_meters": 84.0,
        "estimated_diameter_max_meters": 188.0,
        "is_potentially_hazardous": True,
        "is_sentry_object": False,
        "relative_velocity_kmh": 45000.5,
        "miss_distance_km": 1234567.25,
        "miss_distance_astronomical": 0.00825,
        "miss_distance_lunar": 3.2116,
        "orbiting_body": "Earth",
        "nasa_jpl_url": "https://orbits.example/1001",
        "ingestion_timestamp": NOON,
    } | overrides


def make_entry(
    overrides: dict[str, Any] | None = None, neo_id: str = "1001", on: date | None = DAY
) -> dict:
    """Build a valid feed entry. `overrides` maps dotted paths ('a' is the approach) to values, or ABSENT to delete."""
    approach = {
        "close_approach_date": on and on.isoformat(),
        "epoch_date_close_approach": 1761609600000,
        "relative_velocity": {"kilometers_per_hour": "45,000.5"},
        "miss_distance": {
            "kilometers": "1,234,567.25",
            "astronomical": "0.00825",
            "lunar": "3.2116",
        },
        "orbiting_body": "Earth",
    }
    entry = {
        "id": neo_id,
        "neo_reference_id": "1001",
        "name": " (2025 AA) ",
        "absolute_magnitude_h": 22.5,
        "is_potentially_hazardous_asteroid": True,
        "is_sentry_object": False,
        "nasa_jpl_url": "https://orbits.example/1001",
        "estimated_diameter": {
            "meters": {"estimated_diameter_min": 84.0, "estimated_diameter_max": 188}
        },
        "close_approach_data": [approach],
    }
    for path, value in (overrides or {}).items():
        *parents, key = path.split(".")
        node = entry
        for parent in parents:
            node = approach if parent == "a" else node[parent]
        if value is ABSENT:
            del node[key]
        else:
            node[key] = value
    return entry


def payload(*entries: Any) -> str:
    return json.dumps(
        {
            "element_count": len(entries),
            "near_earth_objects": {DAY.isoformat(): entries},
        },
        indent=2,
    )


def make_document(file_name: str, payload: str, run_date: date = DAY) -> dict:
    return {
        "file_name": file_name,
        "run_date": run_date,
        "landed_at": NOON,
        "payload": payload,
    }


def make_response(
    response_id: int, file_name: str, payload_text: str | None, **overrides: Any
) -> dict:
    return {
        "response_id": response_id,
        "file_name": file_name,
        "run_date": DAY,
        "fetched_at": minute(response_id),
        "http_status": 200,
        "payload": payload_text,
    } | overrides


def make_load_run(run_id: int, run_date: date = DAY, **overrides: Any) -> dict:
    return {
        "run_id": run_id,
        "run_date": run_date,
        "run_type": "scheduled",
        "queued_at": minute(run_id),
        "state": "queued",
    } | overrides


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[sql_type] for name, sql_type in columns}),
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of an input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_multiset(rows: DataFrame | Iterable[dict], *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, using the flat record's columns by default."""
    records = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(row[name] for name in columns or RECORD_COLUMNS) for row in records
    )


def list_data_files(table: Table, *days: date | None) -> set[Path]:
    """Return the paths of a table's data files for the given dates."""
    file_rows = (
        table.read_dates(days).selectExpr("input_file_name()").distinct().collect()
    )
    return {Path(urlparse(row[0]).path) for row in file_rows}
