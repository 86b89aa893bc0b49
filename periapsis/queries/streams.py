"""Run the streaming jobs by replaying an input table in increments, restarting the job after each one."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from periapsis.sources import inputs
from periapsis.sources.warehouse import Warehouse
from periapsis.streaming import feeds, messages, runner, summary


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from all documents, each appended exactly once on arrival."""
    return (
        _replay_into_warehouse(spark, data_dir, "raw_feeds", feeds.ingest_documents)
        .streamed_records.read()
        .drop("batch_id")
    )


def stream_feed_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from each file's latest valid fetch."""
    return feeds.read_reloaded_rows(
        _replay_into_warehouse(spark, data_dir, "feed_responses", feeds.reload_files)
    )


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from well-formed messages, deduplicating redeliveries."""
    return (
        _replay_into_warehouse(
            spark, data_dir, "object_messages", messages.ingest_messages
        )
        .message_records.read()
        .drop("batch_id")
    )


def stream_latest_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published state of each approach."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, "object_messages", messages.track_latest_approaches
    )
    return messages.latest_approaches(warehouse).drop("approach_no")


def stream_hazard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per hazardous object and date with a close approach to Earth."""
    return _replay_into_warehouse(
        spark, data_dir, "object_messages", messages.raise_hazard_alerts
    ).hazard_alerts.read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count message deliveries, duplicates, rejects and failed checks in 30-minute windows."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, "object_messages", messages.watch_quality
    )
    return warehouse.quality_windows.read().drop("published_on")


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary, updated incrementally from a stream of observations."""
    return _replay_into_warehouse(
        spark, data_dir, "observations", summary.summarise_rows
    ).streamed_summary.read()


def _replay_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    runner.replay(inputs.read(spark, data_dir, table), partial(job, warehouse))
    return warehouse
