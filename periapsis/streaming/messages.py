"""Streaming jobs for messages that contain one feed entry each and are delivered at least once.

A message or its duplicate can arrive arbitrarily late, so no watermark could safely evict Spark's
deduplication state. These jobs therefore avoid the state store and keep their state in tables
partitioned by day, from which a micro-batch reads only the affected partitions. Shuffle and write
volume scale with the size of the micro-batch, not the size of the stored partition.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from periapsis.functions.dates import Dates, collect_distinct_dates, utc_date
from periapsis.operators import approaches, feed, quality
from periapsis.operators.keyed import get_latest_per_key, filter_by_keys
from periapsis.records import APPROACH_KEY, DATE_COLUMN, HAS_OBJECT_AND_DATE
from periapsis.session import run_concurrently
from periapsis.sources.inputs import repartition_small_scan
from periapsis.sources.scratch import ScratchDirectory
from periapsis.sources.table import Table
from periapsis.sources.warehouse import Warehouse
from periapsis.streaming import runner

REVISION_ORDER = ("published_at", "message_id", "approach_no")
WINDOW_COUNT_COLUMNS = (
    "deliveries",
    "messages",
    "malformed_messages",
    "approach_rows",
    "required_rows",
    "negative_rows",
    "diameter_rows",
)


def ingest_messages(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each message's rows to `message_records` exactly once, and malformed messages to `message_quarantine`."""
    table = warehouse.message_records
    ledger = warehouse.message_ledger
    quarantine = warehouse.message_quarantine

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_ids_df = _find_processed_ids(
            ledger, batch_df, _get_publication_dates(batch_df)
        )
        new_messages_df = (
            _deduplicate_messages(batch_df, batch_id)
            .join(processed_ids_df, "message_id", "left_anti")
            .drop("deliveries")
        )
        with ScratchDirectory(warehouse.spark) as scratch:
            parsed_df = scratch.keep(feed.parse_messages(new_messages_df))
            records_df = feed.records(
                parsed_df, "message_id", "approach_no", "published_at", "batch_id"
            )
            per_message_df = parsed_df.filter("approach_no IS NULL OR approach_no = 1")
            run_concurrently(
                warehouse.spark,
                lambda: table.append(records_df),
                lambda: quarantine.append(
                    per_message_df.filter("reason IS NOT NULL").select(
                        *quarantine.declared.columns
                    )
                ),
                lambda: ledger.append(per_message_df.select(*ledger.declared.columns)),
            )

    return runner.start(
        messages,
        warehouse.checkpoint("message_records"),
        process_batch,
        every,
        [table, ledger, quarantine],
    )


def track_latest_approaches(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the most recently published row for each approach, to be read with `latest_approaches`.

    A micro-batch appends its own latest revisions without reading the table. Selecting the latest is idempotent
    and order-independent, so readers and `compact_latest` can finish deduplicating, and retries are safe.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDirectory(warehouse.spark) as scratch:
            records_df = scratch.keep(
                feed.records(
                    feed.parse_messages(repartition_small_scan(batch_df)),
                    *REVISION_ORDER,
                )
            )
            warehouse.latest_approaches.append(
                _get_latest_revisions(records_df.filter(approaches.HAS_KEY))
            )

    return runner.start(
        messages, warehouse.checkpoint("latest_approaches"), process_batch, every
    )


def latest_approaches(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return the latest revision of each approach, optionally within a date range."""
    return _get_latest_revisions(warehouse.latest_approaches.read(first, last))


def compact_latest(warehouse: Warehouse, days: Dates) -> None:
    """Delete superseded revisions for the given dates, rewriting only the partitions that contain any."""
    table = warehouse.latest_approaches
    table.finish_rewrite()
    table.rewrite(
        collect_distinct_dates(
            approaches.find_duplicate_keys(table.read_dates(days)), DATE_COLUMN
        ),
        _get_latest_revisions,
    )


def raise_hazard_alerts(
    warehouse: Warehouse,
    messages: DataFrame,
    every: str | None = None,
    within_au: float = 0.05,
) -> StreamingQuery:
    """Maintain one alert in `hazard_alerts` per hazardous object and date with an Earth approach within `within_au`.

    Qualifying messages are stored in `alert_evidence`, where duplicates do not affect an alert's
    aggregates. A later non-hazardous revision does not retract an alert.
    """
    evidence = warehouse.alert_evidence
    alert_condition = f"""{HAS_OBJECT_AND_DATE} AND is_potentially_hazardous AND orbiting_body = 'Earth'
        AND miss_distance_astronomical > 0 AND miss_distance_astronomical <= {within_au!r}D"""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hazardous_df = feed.records(
            feed.parse_messages(repartition_small_scan(batch_df)),
            "message_id",
            "published_at",
        ).filter(alert_condition)
        columns = (
            "neo_id",
            DATE_COLUMN,
            "message_id",
            "published_at",
            "miss_distance_astronomical AS distance",
        )
        with ScratchDirectory(warehouse.spark) as scratch:
            new_evidence_df = scratch.keep(hazardous_df.selectExpr(*columns).distinct())
            affected_dates = collect_distinct_dates(new_evidence_df, DATE_COLUMN)
            evidence.append(new_evidence_df)
        warehouse.hazard_alerts.overwrite(
            evidence.read_dates(affected_dates)
            .groupBy("neo_id", DATE_COLUMN)
            .agg(
                F.min("published_at").alias("first_published_at"),
                F.max("published_at").alias("last_published_at"),
                F.count_distinct("message_id").alias("messages"),
                F.min("distance").alias("closest_astronomical"),
            )
        )

    return runner.start(
        messages, warehouse.checkpoint("hazard_alerts"), process_batch, every
    )


def watch_quality(
    warehouse: Warehouse,
    messages: DataFrame,
    every: str | None = None,
    window_minutes: int = 30,
) -> StreamingQuery:
    """Count deliveries, messages, rejects and failed row checks per publication-time window in `quality_windows`."""
    if 24 * 60 % window_minutes:
        raise ValueError("Windows must divide the day evenly.")
    ledger = warehouse.delivery_ledger
    increments = warehouse.window_increments
    window_start = F.window("published_at", f"{window_minutes} minutes").start.alias(
        "window_start"
    )
    is_first_row = "coalesce(approach_no, 1) = 1"
    is_new_row = "is_repeat IS NULL AND approach_no IS NOT NULL"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = _get_publication_dates(batch_df)
        processed_ids_df = _find_processed_ids(ledger, batch_df, days).withColumn(
            "is_repeat", F.lit(True)
        )
        with ScratchDirectory(warehouse.spark) as scratch:
            deduplicated_df = _deduplicate_messages(batch_df, batch_id).join(
                processed_ids_df, "message_id", "left"
            )
            parsed_df = scratch.keep(feed.parse_messages(deduplicated_df))
            counts_df = parsed_df.groupBy("published_on", "batch_id", window_start).agg(
                F.expr(f"sum(if({is_first_row}, deliveries, 0)) AS deliveries"),
                F.expr(f"count_if(is_repeat IS NULL AND {is_first_row}) AS messages"),
                F.expr(
                    "count_if(is_repeat IS NULL AND reason IS NOT NULL) AS malformed_messages"
                ),
                F.expr(f"count_if({is_new_row}) AS approach_rows"),
                *quality.row_check_counts(among=is_new_row),
            )
            new_messages_df = parsed_df.filter(
                f"is_repeat IS NULL AND {is_first_row}"
            ).select(*ledger.declared.columns)
            run_concurrently(
                warehouse.spark,
                lambda: ledger.append(new_messages_df),
                lambda: increments.append(counts_df),
            )
        windows = increments.read_dates(days).groupBy("published_on", "window_start")
        warehouse.quality_windows.overwrite(
            windows.agg(*(F.sum(name).alias(name) for name in WINDOW_COUNT_COLUMNS))
        )

    return runner.start(
        messages,
        warehouse.checkpoint("quality_windows"),
        process_batch,
        every,
        [ledger, increments],
    )


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return get_latest_per_key(rows, APPROACH_KEY, REVISION_ORDER)


def _find_processed_ids(ledger: Table, batch_df: DataFrame, days: Dates) -> DataFrame:
    """Return the batch's message IDs already in the ledger. The ledger is filtered to them before any shuffle."""
    return filter_by_keys(
        ledger.read_dates(days).select("message_id"), batch_df, "message_id"
    )


def _get_publication_dates(batch_df: DataFrame) -> Dates:
    """Return the batch's publication dates. Redeliveries are exact copies, so no other ledger partition can match."""
    return collect_distinct_dates(
        batch_df.withColumn("published_on", utc_date("published_at")), "published_on"
    )


def _deduplicate_messages(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Return one row per message with its `deliveries` count. Duplicates are combined map-side, before the shuffle."""
    return (
        batch_df.groupBy("message_id")
        .agg(
            F.first("published_at").alias("published_at"),
            F.first("payload").alias("payload"),
            F.count("*").alias("deliveries"),
        )
        .withColumns(
            {"published_on": utc_date("published_at"), "batch_id": F.lit(batch_id)}
        )
    )
