"""Small query tests with hand-computed results, covering nulls, ties and boundaries. All input is synthetic."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime

import pytest

from periapsis.queries.registry import QUERIES
from periapsis.records import FEED_COLUMNS
from tests.builders import (
    DAY,
    NOON,
    day,
    collect_dicts,
    make_document,
    make_entry,
    make_load_run,
    minute,
    payload,
    make_record,
    make_response,
)
from tests.odd_tables import write_tables

OCTOBER = date(2025, 10, 1)
NOVEMBER = date(2025, 11, 1)
MIDNIGHT = 1761609600000
DAY_MS = 86_400_000
COLUMN_ALIASES = {
    "on": "observation_date",
    "epoch": "epoch_close_approach",
    "magnitude": "absolute_magnitude_h",
    "least": "estimated_diameter_min_meters",
    "size": "estimated_diameter_max_meters",
    "hazard": "is_potentially_hazardous",
    "sentry": "is_sentry_object",
    "speed": "relative_velocity_kmh",
    "km": "miss_distance_km",
    "au": "miss_distance_astronomical",
    "lunar": "miss_distance_lunar",
    "body": "orbiting_body",
    "loaded": "ingestion_timestamp",
}
NULL_MEASUREMENTS = dict.fromkeys(
    ["least", "size", "speed", "km", "au", "lunar", "hazard", "sentry", "body"]
)


def make_row(neo_id="a", **overrides):
    return make_record(
        neo_id=neo_id,
        **{COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()},
    )


def make_approach_entry(neo_id, miss_distance_km, approach_date=DAY):
    return make_entry(
        {"a.miss_distance.kilometers": miss_distance_km}, neo_id, approach_date
    )


def at(day_offset, *time_parts):
    return datetime(*day(day_offset).timetuple()[:3], *time_parts, tzinfo=UTC)


def make_schema_spec(*fields):
    return json.dumps(
        [dict(zip(("name", "type", "mode"), field.split())) for field in fields]
    )


@dataclass
class Case:
    """Input tables and the expected rows for the `shown` columns. A list input is used as `observations`."""

    given: list | dict
    expected: list[tuple]
    shown: str = "*"
    where: str = "true"


CASES = {
    "daily_summary_exact": Case(
        [
            make_row(
                "a", km=-2.0, lunar=1.0, least=1.0, size=10.0, speed=0.0, sentry=True
            ),
            make_row(
                "a",
                km=8.0,
                lunar=4.0,
                least=2.0,
                size=30.0,
                speed=7.0,
                hazard=False,
                body="Mars",
            ),
            make_row("A", **NULL_MEASUREMENTS | {"body": "earth", "sentry": False}),
            make_row(None, on=None, **NULL_MEASUREMENTS),
        ],
        [
            (
                DAY,
                3,
                2,
                1,
                1,
                1,
                2,
                -2,
                8,
                3,
                6,
                1,
                4,
                2.5,
                1,
                30,
                20,
                1.5,
                0,
                7,
                3.5,
                1,
                1,
            ),
            (None, 1, 0, 0, 0, 0, 0, *[None] * 14, 0, 0),
        ],
    ),
    "quality_suite": Case(
        [make_row(None, on=None, size=-1.0)] * 3
        + [make_row("", on=day(1), magnitude=0.0, **NULL_MEASUREMENTS)],
        [
            ("required_fields", 3),
            ("non_negative", 3),
            ("diameter_order", 3),
            ("duplicates", 1),
            ("load_present", 1),
        ],
        "check_name violations",
    ),
    "check_required_fields": Case(
        [
            make_row("", magnitude=0.0),
            make_row(None, on=None, magnitude=None),
            *[make_row(magnitude=None)] * 2,
        ],
        [
            (None, "neo_id,observation_date,absolute_magnitude_h"),
            *[("a", "absolute_magnitude_h")] * 2,
        ],
        "neo_id missing_fields",
    ),
    "check_negative_measurements": Case(
        [
            make_row(magnitude=-1.0, epoch=-1, km=0.0, au=-0.0),
            make_row("b", on=None, least=None, size=-1.0, lunar=-0.1),
        ],
        [("b", "estimated_diameter_max_meters,miss_distance_lunar")],
        "neo_id negative_fields",
    ),
    "check_diameter_order": Case(
        [
            make_row(least=5.0, size=5.0),
            make_row(size=None),
            *[make_row("b", on=None, least=0.0, size=-2.0)] * 2,
        ],
        [("b", 2)] * 2,
        "neo_id excess_meters",
    ),
    "check_duplicate_objects": Case(
        [
            make_row(),
            make_row(epoch=None, loaded=minute(3)),
            make_row(),
            make_row(" a"),
            make_row(on=day(1)),
            *[make_row(None, on=None)] * 2,
        ],
        [("a", DAY, 3, 2, NOON, minute(3)), (None, None, 2, 1, NOON, NOON)],
    ),
    "check_load_present": Case(
        {
            "observations": [make_row(), make_row(on=None)],
            "load_runs": [
                *(make_load_run(1), make_load_run(9, day(1), queued_at=NOON)),
                *(
                    make_load_run(2, day(1)),
                    make_load_run(3, day(1), queued_at=minute(2), state="success"),
                ),
            ],
        },
        [(day(1), 3, 3, "success")],
    ),
    "check_distance_units": Case(
        [
            make_row("within", km=384_400.0, lunar=1.009, au=0.0),
            make_row("beyond", km=384_400.0, lunar=1.011, au=None),
            make_row("sign", km=-384_400.0, lunar=-1.0, au=0.00257),
            make_row("default", km=0.0),
        ],
        [("beyond", False, True), ("sign", True, False)],
        "neo_id astronomical_mismatch lunar_mismatch",
    ),
    "check_epoch_matches_date": Case(
        [
            *(
                make_row(epoch=MIDNIGHT + DAY_MS - 1),
                make_row(epoch=None),
                make_row(on=None),
                make_row("next", epoch=MIDNIGHT + DAY_MS),
            ),
            *(
                make_row("before 1970", on=date(1970, 1, 1), epoch=-1),
                make_row(None, on=date(1970, 1, 3), epoch=2 * 86_400),
            ),
        ],
        [("next", 1, False), ("before 1970", -1, False), (None, -2, True)],
        "neo_id day_offset looks_like_seconds",
    ),
    "check_spec_modes": Case(
        {
            "observations": [make_row(None, body="", on=None, magnitude=None)] * 2,
            "schema_specs": [
                {"spec_name": "cut", "spec": "["},
                {
                    "spec_name": "usable",
                    "spec": make_schema_spec(
                        *(
                            "observation_date DATE NULLABLE",
                            "orbiting_body STRING REQUIRED",
                            "neo_id STRING REQUIRED",
                        ),
                        *(
                            "is_potentially_hazardous BOOLEAN NULLABLE",
                            "is_sentry_object BOOLEAN NULLABLE",
                        ),
                        *(
                            "absolute_magnitude_h INTEGER REQUIRED",
                            "Name STRING REQUIRED",
                        ),
                    ),
                },
            ],
        },
        [
            *[
                ("observation_date", 2, "ok"),
                ("orbiting_body", 0, "ok"),
                ("neo_id", 2, "has_nulls"),
            ],
            *[
                ("absolute_magnitude_h", 2, "type_differs"),
                ("Name", None, "not_in_table"),
                ("name", 0, "not_in_spec"),
            ],
        ],
        "column_name null_rows status",
        "column_name RLIKE '^(o|a|neo_id|.ame)'",
    ),
    "quality_scorecard": Case(
        [
            make_row(),
            make_row(size=-1.0),
            make_row("b", magnitude=None),
            make_row("c", **NULL_MEASUREMENTS),
            make_row(on=None),
            make_row(on=day(1)),
        ],
        [
            (DAY, 4, 1, 1, 1, 2, 1, 0.25, False),
            (None, 1, 1, 0, 0, 0, 0, 0, False),
            (day(1), 1, 0, 0, 0, 0, 1, 1, True),
        ],
    ),
    "column_profile": Case(
        [
            make_row("a", km=-2.0, au=1.0),
            make_row("A", km=0.0, au=None, body="earth"),
            make_row(None, km=2.0, au=None, body=None),
        ],
        [
            ("neo_id", 3, 1, 2, None, None, None, None, None),
            ("miss_distance_km", 3, 0, 3, 1, -2, 2, 0, 2),
            ("miss_distance_astronomical", 3, 2, 1, 0, 1, 1, 1, None),
            ("orbiting_body", 3, 1, 2, 1, None, None, None, None),
        ],
        where="column_name RLIKE 'neo_id|_km$|astro|body'",
    ),
    "feed_header_audit": Case(
        {
            "raw_feeds": [
                make_document(
                    "mixed",
                    payload(
                        make_entry(),
                        make_entry(),
                        None,
                        make_entry({"close_approach_data": []}),
                    ),
                ),
                *(
                    make_document("bare", "{}"),
                    make_document("text", '{"element_count": "0"}'),
                    make_document("cut", "{"),
                ),
            ]
        },
        [
            ("mixed", DAY, True, 4, 1, 4, True, 1, 1, 2),
            ("bare", DAY, True, 0, 0, 0, True, 0, 0, 0),
            ("text", DAY, True, None, 0, 0, False, 0, 0, 0),
            ("cut", DAY, False, *[None] * 7),
        ],
    ),
    "objects_without_approach": Case(
        {
            "raw_feeds": [
                make_document(
                    "a",
                    payload(
                        *(
                            make_entry({"close_approach_data": approaches})
                            for approaches in (None, [], [{}])
                        ),
                        {},
                        {"name": 1},
                    ),
                )
            ]
        },
        [
            (1, "1001", "(2025 AA)", "null"),
            (2, "1001", "(2025 AA)", "empty"),
            (4, None, "", "absent"),
        ],
        "entry_position neo_id name cause",
    ),
    "feed_field_presence": Case(
        {
            "raw_feeds": [
                make_document(
                    "a",
                    payload(
                        {
                            "id": None,
                            "close_approach_data": [{}, {"close_approach_date": ""}],
                        }
                    ),
                )
            ]
        },
        [("neo_id", 0, 2, 0), ("observation_date", 1, 0, 1)]
        + [
            (name, 2, 0, 0)
            for name in FEED_COLUMNS
            if name not in ("neo_id", "observation_date")
        ],
        "column_name absent_rows null_rows given_rows",
    ),
    "feed_off_date_rows": Case(
        {
            "raw_feeds": [
                make_document(
                    "a",
                    payload(
                        make_entry(),
                        *[make_entry(on=day(1))] * 2,
                        make_entry(on=day(2)),
                        make_entry(None, None, None),
                    ),
                ),
                *(
                    make_document("b", payload(make_entry()), day(1)),
                    make_document("c", payload(make_entry(), None), day(2)),
                ),
            ]
        },
        [
            *[
                (DAY, day(1), 2, 1, 1, "deleted"),
                (DAY, day(2), 1, 1, 2, "kept"),
                (DAY, None, 1, 0, None, "kept"),
            ],
            *[(day(1), DAY, 1, 1, -1, "kept"), (day(2), DAY, 1, 1, -2, "not_loaded")],
        ],
    ),
    "feed_revisions": Case(
        {
            "raw_feeds": [
                make_document(
                    "a",
                    payload(
                        make_approach_entry("same", 1000),
                        make_approach_entry("gone", 1),
                        make_approach_entry(None, 5),
                    ),
                )
            ],
            "feed_responses": [
                *(
                    make_response(1, "a", payload()),
                    make_response(3, "a", "{"),
                    make_response(4, "new", payload(make_entry())),
                ),
                make_response(
                    2,
                    "a",
                    payload(
                        *[make_approach_entry("same", "1,000")] * 2,
                        make_approach_entry("come", 2),
                        *[make_approach_entry(None, 6)] * 2,
                    ),
                ),
            ],
        },
        [
            ("gone", "removed", 1, 0, 1, None),
            ("come", "added", 0, 1, None, 2),
            (None, "revised", 1, 2, 5, 6),
        ],
        "neo_id change old_rows new_rows old_miss_distance_km new_miss_distance_km",
    ),
    "reconcile_raw_with_table": Case(
        {
            "raw_feeds": [
                make_document(
                    "a",
                    payload(
                        make_approach_entry("a", 10),
                        make_approach_entry("a", 99),
                        make_approach_entry("b", 10),
                        make_approach_entry(None, 10),
                    ),
                ),
                make_document("b", payload(make_approach_entry("raw", 1)), day(1)),
            ],
            "observations": [
                make_row("a", km=11.0),
                make_row("b", km=11.5),
                make_row(None, km=None),
                make_row("table"),
                make_row(on=day(5)),
            ],
        },
        [(DAY, 5, 4, 1, 1, 3, 2), (day(1), 0, 0, 0, 0, 0, 0)],
    ),
    "trace_row_lineage": Case(
        {
            "raw_feeds": [
                make_document(
                    "old",
                    payload(
                        make_approach_entry("a", 1),
                        make_approach_entry("a", 1),
                        make_approach_entry(None, 1),
                    ),
                ),
                *(
                    make_document(name, payload(make_approach_entry("a", 2)))
                    | {"landed_at": minute(1)}
                    for name in ("y", "x")
                ),
            ],
            "observations": [
                make_row("a", km=1.0),
                make_row("a", km=3.0),
                make_row(None, km=1.0),
                make_row("b", km=1.0),
            ],
        },
        [
            ("identical", 4, "old", 1),
            ("differs", 4, "x", 1),
            ("identical", 1, "old", 3),
            ("untraced", 0, None, None),
        ],
        "lineage source_entries file_name entry_position",
    ),
    "catchup_quality_reports": Case(
        {
            "observations": [
                make_row("a", km=-1.0),
                make_row("a", on=day(2)),
                make_row(None, on=None),
            ],
            "raw_feeds": [
                *(
                    make_document(
                        "0",
                        payload(
                            make_approach_entry("a", 1),
                            make_approach_entry("a", 1, day(2)),
                        ),
                    ),
                    make_document("1", "{", day(1)),
                ),
                *(
                    make_document("2", payload(make_approach_entry("a", -1)), day(2)),
                    make_document("3", payload(), day(3)),
                ),
            ],
        },
        [
            (DAY, "loaded", 1, 0, 0, 1, 0, False, 4, 1, 2),
            (day(1), "failed", *[None] * 8, 0),
            (day(2), "loaded", 1, 1, 0, 1, 1, False, 3, 0, 0),
            (day(3), "empty", 1, 1, 0, 1, 1, False, 3, 0, 0),
        ],
    ),
    "summary_trend": Case(
        [
            make_row(on=date(2025, 8, 25), km=-9.0),
            make_row(on=date(2025, 8, 26), km=-1.0),
        ]
        + [make_row(on=date(2025, 9, 1), **NULL_MEASUREMENTS)],
        [
            (date(2025, 9, 1), 1, 0, None, 2, 0.5, -1),
            (date(2025, 9, 7), 0, 0, None, 1, 0, None),
            (date(2025, 9, 8), 0, 0, None, 0, None, None),
        ],
        where="string(observation_date) RLIKE '09-0[178]'",
    ),
    "monthly_summary_rollup": Case(
        [
            *(
                make_row(km=0.0, size=1.0, speed=3.0),
                make_row(km=0.0, size=2.0, speed=3.0),
                make_row(on=None),
            ),
            *(
                make_row(on=day(3), km=9.0, size=6.0, speed=-3.0, sentry=True),
                make_row(None, on=day(3), **NULL_MEASUREMENTS),
            ),
            make_row(on=day(4), **NULL_MEASUREMENTS),
        ],
        [
            (OCTOBER, 2, 4, 1, 3, 1, 0, 6, 3, 3, 1, DAY),
            (NOVEMBER, 1, 1, 1, 0, 0, *[None] * 5, NOVEMBER),
        ],
    ),
    "verify_loads": Case(
        {
            "observations": [
                make_row(km=1234.5, hazard=None),
                make_row(None, **NULL_MEASUREMENTS),
                make_row(on=None),
                make_row(on=day(2)),
            ],
            "load_runs": [make_load_run(1), make_load_run(2), make_load_run(3, day(1))],
        },
        [(DAY, 2, 1, 1234.5, 0, "1234.50 km"), (day(1), 0, 0, None, None, None)],
    ),
    "daily_volumes": Case(
        [
            make_row(on=day(25)),
            *(make_row(neo_id, on=day(26)) for neo_id in ("a", "a", None)),
            make_row(on=day(99), hazard=None),
        ],
        [(date(2025, 11, 23), 3, 1, 3), (day(99), 1, 1, 0)],
    ),
    "hazardous_on_date": Case(
        [
            make_row(),
            make_row(),
            make_row("b", hazard=None),
            make_row("c", hazard=False),
            make_row("d", on=None),
            make_row("e", on=day(1)),
        ],
        [tuple(make_row().values())] * 2,
    ),
    "ingestion_lag": Case(
        [
            *(
                make_row(loaded=ingested_at)
                for ingested_at in (
                    at(-1, 23, 59),
                    at(0),
                    at(0, 9),
                    at(1, 23, 59),
                    at(2),
                )
            ),
            make_row(on=day(5)),
        ],
        [(DAY, 5, 1, 3, 1, 2, 4, at(2)), (day(5), 1, 1, 0, 0, -4, 1, NOON)],
    ),
    "hazard_breakdown": Case(
        [
            make_row(km=-1.0, size=2.0, speed=3.0),
            make_row(None, **NULL_MEASUREMENTS | {"hazard": True, "sentry": False}),
        ],
        [
            (hazard, sentry, body, hazard is None, sentry is None, all_bodies, *metrics)
            for hazard in (True, None)
            for sentry in (False, None)
            for body, all_bodies, *metrics in (
                ("Earth", False, 1, 1, -1, 2, 3),
                (None, False, 1, 0, None, None, None),
                (None, True, 2, 1, -1, 2, 3),
            )
        ],
    ),
    "size_distribution": Case(
        [
            *(
                make_row(size=size)
                for size in (None, 0.0, -1.0, 24.9, 25.0, 139.9, 140.0, 1000.0)
            ),
            make_row(on=None),
        ],
        [
            (OCTOBER, name, count, 1, count, count / 8)
            for name, count in {
                "unknown": 3,
                "small": 1,
                "medium": 2,
                "large": 1,
                "very_large": 1,
            }.items()
        ],
    ),
    "orbiting_body_distribution": Case(
        [
            make_row(),
            make_row(body=" EARTH ", hazard=None),
            make_row(body=None),
            make_row(body=" "),
            make_row(body="VÉNUS"),
            make_row(on=None),
        ],
        [
            (OCTOBER, "earth", 2, 1, 2, 0.4),
            (OCTOBER, "unknown", 2, 2, 1, 0.4),
            (OCTOBER, "vénus", 1, 1, 1, 0.2),
        ],
    ),
    "closest_approaches_per_day": Case(
        [
            *(make_row(neo_id, km=5.0, hazard=None) for neo_id in "dcbaZ"),
            make_row("a", km=9.0),
            make_row("b", km=0.0),
        ]
        + [
            make_row("near", km=1.0),
            make_row(None, km=0.5),
            make_row("undated", on=None),
        ],
        [
            (1, "near", 1, True),
            (2, "Z", 5, False),
            (3, "a", 5, True),
            (4, "b", 5, False),
            (5, "c", 5, False),
        ],
        "position neo_id miss_distance_km hazardous",
    ),
    "sentry_watchlist": Case(
        [
            *(
                make_row(sentry=True),
                make_row(sentry=True, on=day(2)),
                make_row(on=day(3), km=7.0, size=900.0),
                make_row("never"),
            ),
            *(
                make_row(
                    "b",
                    on=observation_date,
                    sentry=flag,
                    km=0.0,
                    size=-1.0,
                    hazard=None,
                )
                for observation_date, flag in [(DAY, True), (DAY, False)]
            ),
            make_row("b", on=day(1), **NULL_MEASUREMENTS),
        ],
        [
            ("a", DAY, day(2), 2, False, 7, 900, True),
            ("b", DAY, DAY, 1, True, None, None, False),
        ],
    ),
    "object_catalog": Case(
        [
            *(
                make_row(name="x", magnitude=1.0, km=0.0),
                make_row(name="x", magnitude=None, size=3.0, km=4.0),
                make_row(None),
            ),
            *(
                make_row(on=None, loaded=minute(9)),
                make_row(on=day(-1), loaded=minute(9)),
            ),
            *[make_row("b", name="y", on=None, epoch=None, **NULL_MEASUREMENTS)] * 2,
        ],
        [
            ("a", "x", None, 3, True, day(-1), DAY, 3, 4),
            ("b", "y", 22.5, None, None, None, None, 1, None),
        ],
    ),
    "hazard_status_history": Case(
        [
            make_row(on=day(offset), hazard=flag)
            for offset, flag in zip(
                [0, 0, 5, 6, 7, 9], [True, False, True, None, False, True]
            )
        ],
        [
            ("a", 1, True, DAY, day(5), day(7), 2),
            ("a", 2, False, day(7), day(7), day(9), 1),
        ]
        + [("a", 3, True, day(9), day(9), None, 1)],
    ),
    "new_objects_per_day": Case(
        [
            make_row(hazard=None),
            make_row(on=day(2)),
            *[make_row("b", on=day(2))] * 2,
            make_row(None, on=day(1)),
            make_row("c", on=None),
        ],
        [(DAY, 1, 1, 0, 0, 1), (day(2), 2, 1, 1, 1, 2)],
    ),
    "measurement_outliers": Case(
        [
            make_row(body=None, km=km, speed=None)
            for km in (-4.0, 1.0, 5.0, 5.0, 5.0, 14.5, None)
        ]
        + [make_row(km=1e9)]
        + [
            make_row(body="Mars", speed=speed)
            for speed in (-4.0, 1.0, 5.0, 5.0, 5.0, 14.0)
        ],
        [(None, "miss_distance_km", 14.5, -7, 14)],
        "orbiting_body measurement measured_value lower_fence upper_fence",
    ),
    "approx_rolling_unique_objects": Case(
        [
            make_row(),
            make_row(on=day(6)),
            make_row("b", on=day(7)),
            make_row(None, on=day(30)),
            make_row(on=None),
        ],
        [
            (DAY, 1, 1, 1, 1),
            (day(6), 2, 2, 1, 1),
            (day(7), 2, 3, 2, 2),
            (day(30), 1, 3, 0, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected cases, run concurrently because one small job leaves most cores idle."""

    def run_case(name, input_dir):
        case = CASES[name]
        write_tables(
            input_dir,
            (
                case.given
                if isinstance(case.given, dict)
                else {"observations": case.given}
            ),
        )
        return collect_dicts(
            QUERIES[name](spark, str(input_dir))
            .filter(case.where)
            .select(*case.shown.split())
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_example"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp("example"))
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_example(results, name):
    assert Counter(tuple(row.values()) for row in results[name].result()) == Counter(
        CASES[name].expected
    )
