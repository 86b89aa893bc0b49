"""Test queries against their SQL definitions on sample and edge-case tables, and check row counts on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from periapsis.queries.registry import QUERIES
from tests.comparing import DEFINITIONS, assert_matches_definition
from tests.odd_tables import generate_edge_case_tables, write_tables

CASES = [(tables, name) for tables in ("sample", "odd") for name in DEFINITIONS] + [
    ("empty", name) for name in QUERIES
]
# These queries return rows even for empty input: one per check, column or calendar date.
EMPTY_INPUT_ROW_COUNTS = {
    "quality_suite": 5,
    "column_profile": 17,
    "catchup_load_reports": 41,
    "summary_trend": 91,
}


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_tables(edge_case_dir, generate_edge_case_tables(seed=1))
    write_tables(empty_dir, {})
    return {"sample": data_root / "sf0.01", "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def started(request, spark, folders):
    """Yield futures for the selected cases, run concurrently because one small job leaves most cores idle."""

    def check_query(tables, name):
        if tables == "empty":
            assert len(
                QUERIES[name](spark, str(folders[tables])).collect()
            ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        else:
            assert_matches_definition(spark, name, folders[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(check_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(started, tables, name):
    started[tables, name].result()


def test_daily_volumes_are_sorted_by_date_descending(spark, folders):
    days = [
        row.observation_date
        for row in QUERIES["daily_volumes"](spark, str(folders["sample"])).collect()
    ]
    assert len(days) > 1
    assert days == sorted(days, reverse=True)
