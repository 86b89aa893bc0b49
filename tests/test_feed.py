"""What the loader makes of absent keys, nulls and wrong values. The broken JSON is made up for these tests."""

import json
import re
from random import Random

from periapsis.functions.json_values import parse_json
from periapsis.operators import feed, feed_drift
from periapsis.records import FEED_COLUMNS
from periapsis.session import overriding
from periapsis.sources import json_files
from tests.builders import (
    ABSENT,
    DAY,
    collect_multiset,
    day,
    collect_dicts,
    make_document,
    make_entry,
    make_df,
    payload,
    make_record,
)
from tests.measuring import measured

MIN_DIAMETER_PATH = "estimated_diameter.meters.estimated_diameter_min"
VELOCITY_PATH = "a.relative_velocity.kilometers_per_hour"
ZERO_DIAMETERS = {
    "estimated_diameter_min_meters": 0.0,
    "estimated_diameter_max_meters": 0.0,
}
ZERO_DISTANCES = {
    "miss_distance_km": 0.0,
    "miss_distance_astronomical": 0.0,
    "miss_distance_lunar": 0.0,
}

# A path, the value put there, and the columns that then differ from the plain record.
ACCEPTED_CASES = [
    ("unknown", {"name": None}, {}),
    ("id", ABSENT, {"neo_id": None}),
    ("id", None, {"neo_id": None}),
    ("id", " 7 ", {"neo_id": " 7 "}),
    ("name", ABSENT, {"name": ""}),
    ("name", "\t Ré 🪐 x　\n", {"name": "Ré 🪐 x"}),
    ("name", "null", {"name": "null"}),
    ("absolute_magnitude_h", ABSENT, {"absolute_magnitude_h": 0.0}),
    ("absolute_magnitude_h", None, {"absolute_magnitude_h": None}),
    ("absolute_magnitude_h", -3, {"absolute_magnitude_h": -3.0}),
    ("absolute_magnitude_h", 0.1 + 0.2, {"absolute_magnitude_h": 0.1 + 0.2}),
    ("is_potentially_hazardous_asteroid", ABSENT, {"is_potentially_hazardous": False}),
    ("is_sentry_object", None, {"is_sentry_object": None}),
    ("nasa_jpl_url", ABSENT, {"nasa_jpl_url": ""}),
    ("nasa_jpl_url", None, {"nasa_jpl_url": None}),
    ("estimated_diameter", ABSENT, ZERO_DIAMETERS),
    ("estimated_diameter.meters", {}, ZERO_DIAMETERS),
    (MIN_DIAMETER_PATH, " +1.5E2 ", {"estimated_diameter_min_meters": 150.0}),
    (MIN_DIAMETER_PATH, 1e-30, {"estimated_diameter_min_meters": 1e-30}),
    (MIN_DIAMETER_PATH, 10**25, {"estimated_diameter_min_meters": 1e25}),
    (VELOCITY_PATH, 45000.5, {}),
    (VELOCITY_PATH, "-5", {"relative_velocity_kmh": -5.0}),
    ("a.relative_velocity", ABSENT, {"relative_velocity_kmh": 0.0}),
    ("a.miss_distance", ABSENT, ZERO_DISTANCES),
    ("a.close_approach_date", ABSENT, {"observation_date": None}),
    ("a.close_approach_date", None, {"observation_date": None}),
    ("a.close_approach_date", "", {"observation_date": None}),
    ("a.close_approach_date", "2025-10-29", {"observation_date": day(1)}),
    ("a.epoch_date_close_approach", None, {"epoch_close_approach": None}),
    ("a.epoch_date_close_approach", -1, {"epoch_close_approach": -1}),
    ("a.orbiting_body", ABSENT, {}),
    ("a.orbiting_body", None, {"orbiting_body": None}),
    ("a.orbiting_body", "", {"orbiting_body": ""}),
]
REJECTED_CASES = [
    (path, value)
    for path, values in {
        "id": [7, 7.5, True, ["7"], {}],
        "name": [None, 7],
        "absolute_magnitude_h": ["22.5", True, [1]],
        "is_sentry_object": ["true", 0],
        "estimated_diameter": [None, [], "x"],
        "estimated_diameter.meters": [None, 5],
        MIN_DIAMETER_PATH: [None, "1,000", True, "NaN", "Infinity", "0x10", [1]],
        VELOCITY_PATH: [None, "", "fast", "1_000", "1d", "5\n", "٣"],
        "a.relative_velocity": [None],
        "a.miss_distance": [None, "1"],
        "a.miss_distance.lunar": ["1,000.5"],
        "a.close_approach_date": [
            "2025-13-01",
            "2025-02-29",
            "2025-1-1",
            "2025-10-28 12:00",
            " ",
            20251028,
            False,
        ],
        "a.epoch_date_close_approach": ["1", 1.5, 1.0, 10**30],
        "a.orbiting_body": [3],
        "close_approach_data": [
            {},
            "",
            0,
            [None],
            [[]],
            [{}, 5],
            [{}, {"miss_distance": None}],
        ],
    }.items()
    for value in values
]
MALFORMED_DOCUMENTS = [
    "",
    "<html></html>",
    payload(make_entry())[:-10],
    "{} x",
    "{}{}",
    "{}]",
    "{},1",
    "{},1]",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": 01}',
    "[]",
    "null",
    '"{}"',
    '{"near_earth_objects": null}',
    '{"near_earth_objects": []}',
    '{"near_earth_objects": {"a": [], "b": null}}',
    '{"near_earth_objects": {"a": {}}}',
]


def parse(spark, texts):
    """The records and the rejects of each text."""
    documents = make_df(
        spark,
        "raw_feeds",
        (make_document(str(number), text) for number, text in enumerate(texts)),
    )
    parsed = feed.parse_documents(documents.repartition(2))
    outcomes = [([], []) for _ in texts]
    for side, rows in enumerate(
        (feed.records(parsed, "file_name"), feed.select_rejects(parsed))
    ):
        for row in collect_dicts(rows):
            outcomes[int(row["file_name"])][side].append(row)
    return outcomes


def test_accepted_values(spark):
    outcomes = parse(
        spark, [payload(make_entry({path: value})) for path, value, _ in ACCEPTED_CASES]
    )
    for (path, value, changes), (rows, rejects) in zip(ACCEPTED_CASES, outcomes):
        assert (collect_multiset(rows, *FEED_COLUMNS), rejects) == (
            collect_multiset([make_record(**changes)], *FEED_COLUMNS),
            [],
        ), (path, value)


def test_a_refused_value_rejects_its_entry_and_no_other(spark):
    bad_entries = [make_entry({path: value}) for path, value in REJECTED_CASES] + [
        None,
        5,
        "{}",
        [],
    ]
    for bad, (rows, rejects) in zip(
        bad_entries, parse(spark, [payload(make_entry(), bad) for bad in bad_entries])
    ):
        assert collect_multiset(rows, *FEED_COLUMNS) == collect_multiset(
            [make_record()], *FEED_COLUMNS
        ), bad
        assert [(reject["level"], reject["entry_position"]) for reject in rejects] == [
            ("entry", 2)
        ], bad
        assert json.loads(rejects[0]["raw_content"]) == bad


def test_malformed_documents_are_kept_whole(spark):
    for text, (rows, rejects) in zip(
        MALFORMED_DOCUMENTS, parse(spark, MALFORMED_DOCUMENTS)
    ):
        assert (
            rows,
            [(reject["level"], reject["raw_content"]) for reject in rejects],
        ) == ([], [("document", text)])


def test_empty_input_is_not_malformed(spark):
    texts = [" {} \n", '{"near_earth_objects": {}}', payload()]
    texts += [
        payload(make_entry({"close_approach_data": value}))
        for value in (ABSENT, None, [])
    ]
    assert parse(spark, texts) == [([], [])] * len(texts)


def test_an_entry_without_approaches_is_still_checked(spark):
    [(_, rejects)] = parse(
        spark,
        [payload(make_entry({MIN_DIAMETER_PATH: "abc", "close_approach_data": []}))],
    )
    assert [reject["reason"] for reject in rejects] == [
        f"{MIN_DIAMETER_PATH} is not a number or decimal text"
    ]


def test_the_last_of_repeated_keys_counts(spark):
    listed = '[{"name": null, "name": "b", "id": "1", "id": null, "close_approach_data": [{}, {}]}]'
    [(rows, rejects)] = parse(
        spark,
        [
            f'{{"near_earth_objects": 1, "near_earth_objects": {{"d": 1, "d": {listed}}}}}'
        ],
    )
    assert (collect_multiset(rows, "name", "neo_id"), rejects) == ({("b", None): 2}, [])


def test_valid_json_is_what_a_standard_parser_takes(spark):
    random = Random(0)
    source = r'{"a": [1, -0.5e+3, true, null, "x\n\u00e9"], "b": {"c": ""}}'
    pieces = [
        *"{}[],:\"\\/'0-+.eEux \t\n\x00\x0b\x0c\x7f\u00a0\ufeff",
        "",
        "",
        "NaN",
        "Infinity",
        "//",
        "/**/",
    ]
    texts = []
    for _ in range(5000):
        text = random.choice([source, source, "10", "true", '"s"'])
        for _ in range(random.randint(1, 2)):
            at = random.randint(0, len(text))
            text = text[:at] + random.choice(pieces) + text[at + random.randrange(2) :]
        texts.append(text)

    def is_standard(text):
        try:
            # Python would take NaN and Infinity, which `int` refuses.
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    judged = parse_json(
        make_df(
            spark, "raw_feeds", (make_document("a", text) for text in texts)
        ).repartition(2),
        "payload",
    )
    assert set(collect_multiset(judged.drop("parsed"), "payload", "is_json")) == {
        (text, is_standard(text)) for text in texts
    }


def test_doubles_survive_the_trip_through_json_exactly(spark):
    random = Random(0)
    values = [
        random.uniform(-1, 1) * 10.0 ** random.randint(-40, 40) for _ in range(2000)
    ]
    entries = [
        make_entry(
            {
                "absolute_magnitude_h": value,
                MIN_DIAMETER_PATH: value,
                VELOCITY_PATH: f"{value:,}",
            }
        )
        for value in values
    ]
    [(rows, _)] = parse(spark, [payload(*entries)])
    columns = (
        "absolute_magnitude_h",
        "estimated_diameter_min_meters",
        "relative_velocity_kmh",
    )
    assert set(collect_multiset(rows, *columns)) == {(value,) * 3 for value in values}


def test_schema_drift_follows_any_depth(spark):
    nested = 1
    for _ in range(40):
        nested = {"k": [nested]}
    documents = [
        make_document("a", payload(nested, nested, 5)),
        make_document("b", payload(nested), day(3)),
        make_document("c", "{"),
    ]
    found = {
        row["path"]: row
        for row in collect_dicts(
            feed_drift.schema_drift(make_df(spark, "raw_feeds", documents))
        )
    }
    assert len(found) == 80
    assert tuple(found[".".join(["k[]"] * 40)].values())[1:] == (
        "number",
        3,
        2,
        DAY,
        day(3),
    )


def test_schema_drift_takes_any_key_and_stays_in_the_jvm(spark):
    documents = make_df(
        spark,
        "raw_feeds",
        [make_document("a", payload({"\ud800": None, "": {"a b": [True, "1", {}]}}))],
    )
    drift = feed_drift.schema_drift(documents)
    elements = {(".a b[]", json_type) for json_type in ("boolean", "string", "object")}
    assert set(collect_multiset(drift, "path", "json_type")) == {
        ("?", "null"),
        ("", "object"),
        (".a b", "array"),
        *elements,
    }
    assert not re.search(
        "Python|Arrow|Pandas", drift._jdf.queryExecution().executedPlan().toString()
    )


def test_json_beyond_the_limits_of_the_parser_is_rejected_as_such(spark):
    def documents(digits, key, levels, text):
        values = [
            "1" * digits,
            f'{{"{"k" * key}": 0}}',
            "[" * levels + "]" * levels,
            f'"{"x" * text}"',
        ]
        return make_df(
            spark,
            "raw_feeds",
            [make_document("a", f'{{"unknown": {value}}}') for value in values],
        )

    assert collect_multiset(
        feed.parse_documents(documents(1_000, 50_000, 998, 10_000_000)), "reason"
    ) == {(None,): 4}
    beyond = feed.parse_documents(documents(1_001, 50_001, 999, 21_000_000)).select(
        "reason"
    )
    assert collect_multiset(beyond, "reason") == {
        ("not valid JSON, or beyond the limits of the parser",): 4
    }


def test_plain_json_files_are_read_by_their_dated_names(spark, tmp_path):
    folder = tmp_path / "feed [é] 2024-01-01"
    (folder / "2025-10-29").mkdir(parents=True)
    files = [
        ("2025-10-28.json", DAY, payload(make_entry())),
        ("notes.txt", None, "no feed"),
    ]
    files += [
        ("2025-10-29/a b+é%20.json", day(1), "{}"),
        ("2025-10-29/漢 +%.json", day(1), ""),
    ]
    files += [
        ("2025-10-29/_a.json", day(1), "[]"),
        ("2025-10-29/_b=1.json", day(1), "1"),
        (".notes", None, ""),
    ]
    for name, _, text in files:
        (folder / name).write_text(text)
    columns = ("file_name", "run_date", "payload")
    assert collect_multiset(
        json_files.read_documents(spark, str(folder)), *columns
    ) == dict.fromkeys(files, 1)
    # With this limit, opening the first file would fail.
    with overriding(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        assert set(
            collect_multiset(
                json_files.read_documents(spark, str(folder), day(1), day(1)), *columns
            )
        ) == set(files[1:])


def test_small_json_files_share_their_tasks(spark, tmp_path):
    texts = {f"{DAY} {number}.json": "{}" * (number % 3) for number in range(3_000)}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    with overriding(spark, {"spark.sql.files.minPartitionNum": "4"}), measured(
        spark
    ) as work:
        found = collect_multiset(
            json_files.read_documents(spark, str(tmp_path)), "file_name", "payload"
        )
    assert found == dict.fromkeys(texts.items(), 1)
    assert work["tasks"] < 40
