"""Generate edge-case input tables from small value pools to combine ties, duplicates, nulls and malformed JSON.

All content, including the corrupted text, is synthetic test data.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from periapsis.operators.schema_specs import SPEC_TYPES
from periapsis.records import RECORD_FIELDS
from periapsis.sources.inputs import SCHEMAS
from tests.builders import (
    ABSENT,
    DAY,
    make_arrow_table,
    day,
    make_document,
    make_entry,
    make_load_run,
    minute,
    payload,
    make_response,
)

IDS = ["1", "2", " 2", "", "É", "z", "😀", "￮", None]
DATES = [
    DAY,
    DAY,
    *map(day, range(-6, 4)),
    day(30),
    day(39),
    date(2022, 11, 30),
    date(1969, 12, 31),
    None,
]
RUN_DATES = [DAY, day(1), day(2), day(3), day(12), day(30), day(39)]
EPOCHS = [1761609600000, 1761609600, -1, None]
NUMBERS = [None, 0.0, -3.5, 1.0, 25.0, 140.0, 1000.0, 384400.0]
FLAGS = [True, False, None]
STATES = ["success", "failed", "queued"]
ENTRY_CHANGES = [
    {},
    {"orbit_class": "inner"},
    {"orbit_class": "Outer"},
    {"orbit_class": 3},
    {"absolute_magnitude_h": None},
    {"name": ABSENT, "a.orbiting_body": ABSENT},
    {"a.miss_distance.kilometers": "1000.5"},
    {"a.miss_distance.astronomical": 0.05},
    {"a.miss_distance.astronomical": "-0.01"},
    {"a.epoch_date_close_approach": None},
    {"is_potentially_hazardous_asteroid": None},
    {"estimated_diameter.meters.estimated_diameter_max": ABSENT},
    {"close_approach_data": None},
    {"close_approach_data": ABSENT},
    {"close_approach_data": [{}]},
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice
    payloads = [
        payload(*(_generate_entry(rng) for _ in range(rng.randrange(6))))
        for _ in range(12)
    ]
    malformed_payloads = [
        "[]",
        payload(make_entry({"name": None}), _generate_entry(rng)),
        payloads[0][:-1],
    ]
    documents = [
        make_document(f"f{i}", choice(payloads), choice(RUN_DATES)) for i in range(20)
    ]
    documents += [
        make_document(f"bad{i}", payload, day(2))
        for i, payload in enumerate(malformed_payloads)
    ]
    documents += [make_document("empty", "{}", day(4))]
    messages = [
        {
            "message_id": i,
            "published_at": minute(choice([0, 29, 30, 720, 3000])),
            "payload": _generate_message(rng),
        }
        for i in range(80)
    ]
    return {
        "observations": rng.choices(
            [generate_edge_case_record(rng) for _ in range(250)], k=300
        ),
        "raw_feeds": documents,
        "feed_responses": [
            make_response(
                i,
                f"f{rng.randrange(12, 24)}",
                choice([*payloads, None, "<html>"]),
                run_date=choice(RUN_DATES),
                fetched_at=minute(rng.randrange(-2, 3)),
                http_status=choice([200, 200, 200, 500, None]),
            )
            for i in range(60)
        ],
        "staged_records": [
            generate_edge_case_record(rng)
            | {"record_id": i, "run_id": rng.randrange(10)}
            for i in range(200)
        ],
        "object_messages": rng.choices(messages, k=160),
        "load_runs": [
            make_load_run(
                i,
                choice(RUN_DATES),
                queued_at=minute(choice([0, 1])),
                state=choice(STATES),
            )
            for i in range(1, 13)
        ],
        "schema_specs": [
            {"spec_name": name, "spec": spec} for name, spec in _specs().items()
        ],
    }


def generate_edge_case_record(rng: Random) -> dict:
    values_by_type = {
        "string": IDS,
        "date": DATES,
        "bigint": EPOCHS,
        "double": NUMBERS,
        "boolean": FLAGS,
    }
    values_by_column = {
        "name": ["", "a", "B"],
        "orbiting_body": ["Earth", "Earth", " earth", "Mars", "VÉNUS", "", " ", None],
        "ingestion_timestamp": [
            minute(0),
            minute(720),
            minute(720) - timedelta(microseconds=1),
        ],
    }
    return {
        field.name: rng.choice(
            values_by_column.get(field.name) or values_by_type[field.type]
        )
        for field in RECORD_FIELDS
    }


def _generate_entry(rng: Random) -> dict:
    entry = make_entry(
        rng.choice(ENTRY_CHANGES), rng.choice(IDS), rng.choice([*RUN_DATES, None])
    )
    if entry.get("close_approach_data") and rng.random() < 0.3:
        revised_approach = entry["close_approach_data"][0] | {"relative_velocity": {}}
        entry["close_approach_data"] = [*entry["close_approach_data"], revised_approach]
    return entry


def _generate_message(rng: Random) -> str | None:
    valid_json = json.dumps(_generate_entry(rng))
    return rng.choice(
        [valid_json] * 12 + [None, "null", "[]", valid_json[:-1], valid_json + "x"]
    )


def _specs() -> dict[str, str]:
    spec_types = {sql_type: name for name, sql_type in SPEC_TYPES.items()}
    base_fields = [
        {"name": field.name, "type": spec_types[field.type], "mode": "REQUIRED"}
        for field in RECORD_FIELDS
    ]
    special_char_field = {
        "name": "a `b`.c",
        "type": "FLOAT",
        "mode": "NULLABLE",
        "description": "it's ${x}\\n\n%_",
    }
    specs = {
        "plain": base_fields,
        "Odd name!": [
            special_char_field,
            *reversed(base_fields[1:]),
            base_fields[0] | {"type": "INTEGER", "description": 5},
        ],
        "cased": [
            *base_fields,
            special_char_field | {"name": "NAME"},
            special_char_field | {"name": "Observation_Date"},
            special_char_field | {"name": ""},
        ],
        "no date": base_fields[:3] + base_fields[4:],
        "no body": base_fields[:14],
        "repeated": base_fields + base_fields[:1],
        "lower case": [*base_fields, special_char_field | {"mode": "nullable"}],
        "numbered": [*base_fields, special_char_field | {"name": 5}],
        "with null": [*base_fields, None],
        "empty": [],
        "object": {},
    }
    return {name: json.dumps(spec) for name, spec in specs.items()} | {
        "cut": json.dumps(base_fields)[:-1]
    }
