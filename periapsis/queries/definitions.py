"""Reference definitions of the queries, written in DuckDB SQL over views named after the input tables.

The library never runs this SQL. It is an independent implementation that the tests use for
expected results. `sql/<query>.sql` defines a query; each `$name` placeholder expands to the common
table expressions (CTEs) in `sql/shared/<name>.sql`.
"""

from pathlib import Path
from string import Template

SQL_FOLDER = Path(__file__).with_name("sql")

# Columns that are approximate in the query but exact in its reference SQL.
ESTIMATED_COLUMNS = {
    "daily_summary": ("unique_neos",),
    "refresh_daily_summary": ("unique_neos",),
    "feed_to_daily_summary": ("unique_neos",),
    "stream_daily_summary": ("unique_neos",),
    "approx_unique_objects_rollup": ("unique_neos", "hazardous_neos"),
    "approx_rolling_unique_objects": ("unique_neos_7d", "unique_neos_30d"),
}
# Free-text and wall-clock timestamp columns that the reference SQL omits.
SQL_OMITTED_COLUMNS = {
    "feed_rejects": ("reason",),
    "stream_feed_ingest": ("ingestion_timestamp",),
}


def load_sql_definitions(exact_only: bool = True) -> dict[str, str]:
    """Load the available reference SQL by query name. By default, skip queries with estimated or omitted columns."""
    excluded_queries = (ESTIMATED_COLUMNS | SQL_OMITTED_COLUMNS) if exact_only else {}
    return {
        path.stem: _read_sql_file(path)
        for path in sorted(SQL_FOLDER.glob("*.sql"))
        if path.stem not in excluded_queries
    }


def expand_shared_ctes(sql: str) -> str:
    """Replace the `$name` placeholders in `sql` with the shared CTEs."""
    template = Template(sql.strip())
    shared_ctes = {
        name: _read_sql_file(SQL_FOLDER / "shared" / f"{name}.sql")
        for name in template.get_identifiers()
    }
    return template.safe_substitute(shared_ctes)


def _read_sql_file(path: Path) -> str:
    return expand_shared_ctes(path.read_text(encoding="utf-8"))
