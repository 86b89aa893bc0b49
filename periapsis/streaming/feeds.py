"""Streaming jobs for whole feed documents."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from periapsis.functions.dates import Dates, collect_distinct_dates
from periapsis.operators import feed, responses
from periapsis.operators.keyed import get_latest_per_key, filter_by_keys
from periapsis.session import run_concurrently
from periapsis.sources.inputs import repartition_small_scan
from periapsis.sources.scratch import ScratchDirectory
from periapsis.sources.warehouse import Warehouse
from periapsis.streaming import runner


def ingest_documents(
    warehouse: Warehouse, documents: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append records from incoming documents to `streamed_records` exactly once, and quarantine malformed input."""
    table = warehouse.streamed_records
    quarantine = warehouse.streamed_rejects

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDirectory(warehouse.spark) as scratch:
            parsed_df = scratch.keep(
                feed.parse_documents(repartition_small_scan(batch_df))
            ).withColumn("batch_id", F.lit(batch_id))
            records_df = feed.records(
                parsed_df,
                "file_name",
                "run_date",
                "batch_id",
                "now() AS ingestion_timestamp",
            )
            run_concurrently(
                warehouse.spark,
                lambda: table.append(records_df),
                lambda: quarantine.append(feed.select_rejects(parsed_df, "batch_id")),
            )

    return runner.start(
        documents,
        warehouse.checkpoint("streamed_records"),
        process_batch,
        every,
        [table, quarantine],
    )


def reload_files(
    warehouse: Warehouse, responses_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track the rows of each file's latest valid response, regardless of arrival order, for `read_reloaded_rows`.

    A micro-batch only appends its own rows and logs its fetches, so its cost is independent of the stored
    data. Readers filter out superseded fetches, and `compact_reloads` deletes their rows.
    """
    table = warehouse.reloaded_records
    fetch_log = warehouse.applied_fetches
    quarantine = warehouse.reload_rejects

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDirectory(warehouse.spark) as scratch:
            validated_df = scratch.keep(
                responses.validate_responses(
                    repartition_small_scan(batch_df)
                ).withColumn("batch_id", F.lit(batch_id))
            )
            parsed_df = scratch.keep(
                feed.parse_documents(responses.filter_valid_responses(validated_df))
            )
            run_concurrently(
                warehouse.spark,
                lambda: table.append(
                    feed.records(
                        parsed_df, "file_name", "run_date", "response_id", "batch_id"
                    )
                ),
                lambda: fetch_log.append(
                    responses.filter_valid_responses(validated_df).select(
                        *fetch_log.declared.columns
                    )
                ),
                lambda: quarantine.append(_build_rejects(validated_df, parsed_df)),
            )

    return runner.start(
        responses_df,
        warehouse.checkpoint("reloaded_records"),
        process_batch,
        every,
        [table, fetch_log, quarantine],
    )


def read_reloaded_rows(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Read the rows of each file's latest valid fetch, optionally within a range of run dates."""
    superseded_df = _find_superseded_fetches(
        warehouse, warehouse.applied_fetches.read(first, last)
    )
    return _exclude_fetches(
        warehouse.reloaded_records.read(first, last), superseded_df
    ).drop("batch_id")


def compact_reloads(warehouse: Warehouse, days: Dates) -> None:
    """Delete superseded fetches for the given run dates: first their rows, then their fetch log entries."""
    fetch_log = warehouse.applied_fetches
    fetch_log.finish_rewrite()
    with ScratchDirectory(warehouse.spark) as scratch:
        superseded_df = scratch.keep(
            _find_superseded_fetches(warehouse, fetch_log.read_dates(days))
        )
        affected_dates = collect_distinct_dates(superseded_df, "run_date")
        for table in (warehouse.reloaded_records, fetch_log):
            table.rewrite(
                affected_dates, lambda df: _exclude_fetches(df, superseded_df)
            )


def _find_superseded_fetches(warehouse: Warehouse, fetches_df: DataFrame) -> DataFrame:
    """Return the fetches in `fetches_df` whose file has a later fetch under any run date."""
    candidates_df = filter_by_keys(
        warehouse.applied_fetches.read(), fetches_df, "file_name"
    )
    return _exclude_fetches(
        fetches_df,
        get_latest_per_key(candidates_df, ["file_name"], responses.FETCH_ORDER),
    )


def _exclude_fetches(df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    return df.join(fetches_df.select("response_id"), "response_id", "left_anti").select(
        *df.columns
    )


def _build_rejects(validated_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Union the invalid responses with the malformed documents and entries from valid responses."""
    passthrough_columns = ("response_id", "batch_id")
    invalid_df = validated_df.filter("reason IS NOT NULL").selectExpr(
        "file_name",
        "run_date",
        "'response' AS level",
        "reason",
        "payload AS raw_content",
        *passthrough_columns
    )
    return feed.select_rejects(parsed_df, *passthrough_columns).unionByName(
        invalid_df, allowMissingColumns=True
    )
