"""Load the warehouse table from a folder of plain JSON files and report the outcome for each file."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.operators import feed
from periapsis.plans import ingest, lake
from periapsis.records import DATE_COLUMN
from periapsis.sources import json_files
from periapsis.sources.inputs import repartition_small_scan
from periapsis.sources.scratch import ScratchDirectory
from periapsis.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_folder(
    warehouse: Warehouse,
    folder: str,
    first: date | None = None,
    last: date | None = None,
) -> int:
    """Land the files dated `first` through `last` in the raw lake and return the number of undated files."""
    with ScratchDirectory(warehouse.spark) as scratch:
        documents = json_files.read_documents(
            warehouse.spark, folder, first, last, scratch
        )
        return _land_dated_documents(warehouse, documents).get(None, 0)


def load_folder(
    warehouse: Warehouse,
    folder: str,
    first: date | None = None,
    last: date | None = None,
    clock: datetime | None = None,
) -> ingest.LoadResult:
    """Import the files, load and check their dates, and write each file's outcome to `file_reports`.

    An empty file counts as malformed, so the load for its date fails before anything is deleted. Files
    without a date are not loaded and get the status 'undated'.
    """
    with ScratchDirectory(warehouse.spark) as scratch:
        documents = json_files.read_documents(
            warehouse.spark, folder, first, last, scratch
        )
        days = sorted(filter(None, _land_dated_documents(warehouse, documents)))
        parsed = scratch.keep(ingest.parse_days(warehouse, days))
        result = ingest.load_parsed(warehouse, parsed, days, clock)
        parsed_undated = feed.parse_documents(
            repartition_small_scan(documents.filter("run_date IS NULL"))
        )
        all_parsed = parsed.unionByName(parsed_undated, allowMissingColumns=True)
        warehouse.file_reports.overwrite(
            _build_file_reports(warehouse, documents, all_parsed, days)
        )
    return result


def _land_dated_documents(
    warehouse: Warehouse, documents: DataFrame
) -> dict[date | None, int]:
    """Land the documents that have a run date and return document counts by run date (`None` for undated)."""
    lake.upsert_documents(warehouse, documents.filter("run_date IS NOT NULL"))
    counts = dict(documents.groupBy("run_date").count().collect())
    if None in counts:
        log.warning(
            "%d files are left out because their path starts with no date.",
            counts[None],
        )
    return counts


def _build_file_reports(
    warehouse: Warehouse, documents: DataFrame, parsed: DataFrame, days: list[date]
) -> DataFrame:
    count_aggs = F.count("reason").alias("reject_count"), F.count("approach_no").alias(
        "flat_rows"
    )
    partition_counts = (
        warehouse.observations.read_dates(days)
        .groupBy(F.col(DATE_COLUMN).alias("execution_date"))
        .count()
    )
    load_reports = warehouse.load_reports.read_dates(days).join(
        partition_counts, "execution_date", "left"
    )
    load_reports = load_reports.selectExpr(
        "execution_date AS run_date", "status", "zeroifnull(count) AS final_date_rows"
    )
    file_sizes = documents.selectExpr(
        "file_name", "run_date", "octet_length(payload) AS file_bytes"
    )
    file_reports = file_sizes.join(
        parsed.groupBy("file_name").agg(*count_aggs), "file_name"
    ).join(load_reports, "run_date", "left")
    return file_reports.fillna("undated", ["status"])
