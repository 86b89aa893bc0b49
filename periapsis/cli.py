"""Command-line interface for schedulers, with one subcommand per job. Exits with status 1 if the job fails."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from periapsis.functions.dates import date_range
from periapsis.operators import runs
from periapsis.plans import (
    catchup,
    checks,
    ingest,
    json_import,
    lake,
    layouts,
    loading,
    maintenance,
    summaries,
)
from periapsis.queries.registry import QUERIES
from periapsis.session import build_session
from periapsis.sources import inputs
from periapsis.sources.table import DateFilterRequired, WrongLayout
from periapsis.sources.warehouse import Warehouse
from periapsis.streaming import feeds, messages, runner, summary

# Maps each streaming job to its function and the input table that defines its schema.
STREAMS = {
    "documents": (feeds.ingest_documents, "raw_feeds"),
    "reloads": (feeds.reload_files, "feed_responses"),
    "messages": (messages.ingest_messages, "object_messages"),
    "latest": (messages.track_latest_approaches, "object_messages"),
    "alerts": (messages.raise_hazard_alerts, "object_messages"),
    "quality": (messages.watch_quality, "object_messages"),
    "summary": (summary.summarise_rows, "observations"),
}

# Tables that retain superseded rows until compaction, mapped to the function that purges those rows.
PURGE_HANDLERS = {
    "lake": lake.purge,
    "archive": lake.purge,
    "reloaded_records": feeds.compact_reloads,
    "latest_approaches": messages.compact_latest,
}

OPTIONS = {
    "date": {"type": date.fromisoformat, "help": "execution date, YYYY-MM-DD"},
    "first": {"type": date.fromisoformat, "help": "first date of the range"},
    "last": {"type": date.fromisoformat, "help": "last date of the range"},
    "as-of": {
        "type": date.fromisoformat,
        "help": "the date from which ages are counted",
    },
    "keep-days": {"type": int, "help": "greatest age that stays"},
    "schema": {"help": "JSON schema file with the table's columns"},
    "folder": {"help": "folder of input files"},
    "observations": {"help": "Parquet files of flat records"},
    "documents": {"help": "Parquet files of feed documents"},
    "responses": {"help": "Parquet files of the feed service's responses"},
    "records": {"help": "Parquet files of staged records"},
    "runs": {"help": "Parquet files of the scheduler's runs"},
    "table": {
        "default": "observations",
        "help": "one of the warehouse's partitioned tables",
    },
    "key": {"help": "key of the feed's entries"},
    "statement": {"help": "Spark SQL, in which the warehouse's tables need no prefix"},
    "output": {
        "help": "new folder for the whole result as Parquet; without it, the first rows are shown"
    },
    "job": {"choices": STREAMS},
    "every": {"help": "keep running at this interval, such as '30 minutes'"},
    "merge": {
        "action": "store_true",
        "help": "add rows of other dates only if new, so that a re-run is harmless",
    },
    "lenient": {
        "action": "store_true",
        "help": "leave out malformed input instead of failing its day",
    },
    "gate": {
        "action": "store_true",
        "help": "hold back batches that fail a quality check",
    },
    "full-scan": {
        "action": "store_true",
        "help": "allow reading the table without a date filter",
    },
    "recreate": {
        "action": "store_true",
        "help": "drop a table with the wrong layout, losing its rows",
    },
}

Job = Callable[[Warehouse, Namespace], bool | None]
COMMANDS: dict[str, tuple[Job, Sequence[str], Sequence[str]]] = {}


def command(
    needs: Sequence[str] = (), takes: Sequence[str] = ()
) -> Callable[[Job], Job]:
    """Register a subcommand with required (`needs`) and optional (`takes`) `OPTIONS`. Jobs return False on failure."""

    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = (job, needs, takes)
        return job

    return register


@command(takes=["schema", "recreate"])
def create_table(warehouse: Warehouse, args: Namespace) -> None:
    """Ensure that the partitioned, clustered table exists."""
    table = warehouse.observations
    if args.schema:
        table = warehouse.table(
            "observations", layouts.layout_from_file(warehouse.spark, args.schema)
        )
    print(layouts.ensure_layout(table, args.recreate))


@command(needs=["observations"])
def migrate(warehouse: Warehouse, args: Namespace) -> None:
    """Populate the empty table from an unpartitioned one."""
    source_df = inputs.read_with_schema(
        warehouse.spark, args.observations, "observations"
    )
    summaries.refresh_existing_summaries(
        warehouse, maintenance.migrate(warehouse.observations, source_df)
    )


@command(needs=["folder"], takes=["date"])
def import_json(warehouse: Warehouse, args: Namespace) -> bool:
    """Import plain JSON files with date-stamped names into the raw lake."""
    return json_import.import_folder(warehouse, args.folder, args.date, args.date) == 0


@command(needs=["folder"], takes=["first", "last"])
def load_json(warehouse: Warehouse, args: Namespace) -> bool:
    """Import plain JSON files, load and check their dates, and report on every file."""
    result = json_import.load_folder(warehouse, args.folder, args.first, args.last)
    return (
        _is_successful(result)
        and warehouse.file_reports.read().filter("status = 'undated'").isEmpty()
    )


@command(needs=["documents"])
def import_documents(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert a table of documents into the raw lake."""
    lake.upsert_documents(
        warehouse, inputs.read_with_schema(warehouse.spark, args.documents, "raw_feeds")
    )


@command(needs=["responses"])
def land(warehouse: Warehouse, args: Namespace) -> None:
    """Land the latest usable response for each file in the raw lake."""
    lake.land_responses(warehouse, _read_responses(warehouse, args))


@command(needs=["responses"])
def record_versions(warehouse: Warehouse, args: Namespace) -> None:
    """Add the lake's documents and the responses to the version history. Run this before landing."""
    lake.record_versions(
        warehouse, lake.read_documents(warehouse), _read_responses(warehouse, args)
    )


@command(needs=["date"], takes=["responses", "merge"])
def daily(warehouse: Warehouse, args: Namespace) -> bool:
    """Land, load, verify and run quality checks for one date."""
    responses = _read_responses(warehouse, args) if args.responses else None
    result = ingest.run_daily_ingest(
        warehouse, args.date, responses, load=_select_loader(args)
    )
    return _is_successful(result)


@command(takes=["first", "last", "merge", "lenient"])
def backfill(warehouse: Warehouse, args: Namespace) -> bool:
    """Load and verify a date range from the raw lake, then run quality checks on the table."""
    result = ingest.backfill(
        warehouse,
        args.first,
        args.last,
        strict=not args.lenient,
        load=_select_loader(args),
    )
    return _is_successful(result)


@command(takes=["first", "last"])
def backfill_checked(warehouse: Warehouse, args: Namespace) -> bool:
    """Backfill a date range and store the table's quality check results after each date."""
    return _is_successful(
        catchup.backfill_with_run_checks(warehouse, args.first, args.last)
    )


@command(needs=["runs", "first", "last"])
def resume(warehouse: Warehouse, args: Namespace) -> bool:
    """Load the dates that have no successful run. Safe to interrupt and restart."""
    load_runs = inputs.read_with_schema(warehouse.spark, args.runs, "load_runs")
    return _is_successful(
        catchup.resume_backfill(warehouse, load_runs, args.first, args.last)
    )


@command()
def rebuild(warehouse: Warehouse, args: Namespace) -> bool:
    """Rebuild the table from the raw lake, replacing all rows."""
    return _is_successful(ingest.rebuild(warehouse))


@command(needs=["responses"])
def run_all(warehouse: Warehouse, args: Namespace) -> bool:
    """Land all responses, load all dates, run quality checks and publish the summary."""
    result = ingest.run_pipeline(warehouse, _read_responses(warehouse, args))
    return _is_successful(result)


@command(needs=["records", "runs"], takes=["merge", "gate"])
def load_staged(warehouse: Warehouse, args: Namespace) -> None:
    """Load staged batches in run order."""
    batches = runs.build_staged_batches(
        _read_staged_records(warehouse, args),
        inputs.read_with_schema(warehouse.spark, args.runs, "load_runs"),
    )
    if args.gate:
        affected_dates = loading.publish_valid_batches(
            warehouse, batches, _select_loader(args)
        )
    else:
        affected_dates = _select_loader(args)(warehouse.observations, batches)
    summaries.refresh_existing_summaries(warehouse, affected_dates)


@command(needs=["records"])
def upsert(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert staged records into the table, keyed by approach."""
    summaries.refresh_existing_summaries(
        warehouse, loading.upsert(warehouse, _read_staged_records(warehouse, args))
    )


@command(needs=["date"], takes=["first", "last"])
def check(warehouse: Warehouse, args: Namespace) -> bool:
    """Run the five quality checks on a date range, or on the whole table."""
    return not checks.check_table(warehouse, args.date, args.first, args.last)


@command()
def summarise(warehouse: Warehouse, args: Namespace) -> None:
    """Build the daily summary and sketches, or refresh their stale dates. Later loads keep them current."""
    summaries.refresh_summary(warehouse)
    summaries.refresh_sketches(warehouse)


@command(needs=["as-of", "keep-days"])
def expire(warehouse: Warehouse, args: Namespace) -> None:
    """Drop table partitions older than the retention period."""
    summaries.refresh_existing_summaries(
        warehouse,
        maintenance.drop_expired_partitions(
            warehouse.observations, args.as_of, args.keep_days
        ),
    )


@command(needs=["as-of", "keep-days"])
def archive(warehouse: Warehouse, args: Namespace) -> None:
    """Move raw lake partitions older than the retention period to the archive."""
    lake.archive(warehouse, args.as_of, args.keep_days)


@command()
def deduplicate(warehouse: Warehouse, args: Namespace) -> None:
    """Keep only the most recently loaded row for each approach."""
    summaries.refresh_existing_summaries(
        warehouse, maintenance.deduplicate(warehouse.observations)
    )


@command(needs=["first", "last"], takes=["table"])
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Purge superseded rows and compact small files in a date range. Run only while no stream writes to the table."""
    days = date_range(args.first, args.last)
    if args.table in PURGE_HANDLERS:
        PURGE_HANDLERS[args.table](warehouse, days)
    maintenance.compact(getattr(warehouse, args.table), days)


@command(needs=["key"])
def add_column(warehouse: Warehouse, args: Namespace) -> None:
    """Add a string column and backfill it from the raw lake. Later loads also populate it."""
    maintenance.add_feed_column(
        warehouse.observations, lake.read_documents(warehouse), args.key
    )


@command(needs=["job", "folder"], takes=["every"])
def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job, table = STREAMS[args.job]
    stream_df = runner.watch_folder(warehouse.spark, args.folder, inputs.SCHEMAS[table])
    job(warehouse, stream_df, args.every).awaitTermination()


@command(needs=["statement"], takes=["full-scan", "output"])
def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL statement against the warehouse."""
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    _write_or_show(warehouse.sql(args.statement, args.full_scan), args.output)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("periapsis").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "query":
        _write_or_show(QUERIES[args.name](spark, args.data), args.output)
        return 0
    try:
        return int(
            args.run(Warehouse(spark, args.warehouse, args.database), args) is False
        )
    except (DateFilterRequired, WrongLayout) as error:
        logging.error("%s", error)
        return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="periapsis", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the warehouse"
        )
        subparser.add_argument(
            "--database", default="periapsis", help="its name in Spark's catalog"
        )
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of input tables."
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    query_parser.add_argument("--output", **OPTIONS["output"])
    return parser


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _read_responses(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return inputs.read_with_schema(warehouse.spark, args.responses, "feed_responses")


def _read_staged_records(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return inputs.read_with_schema(warehouse.spark, args.records, "staged_records")


def _select_loader(args: Namespace) -> loading.Loader:
    return loading.merge_runs if args.merge else loading.append_runs


def _is_successful(result: ingest.LoadResult) -> bool:
    return all(report.has_run for report in result.reports) and not result.failed_checks
