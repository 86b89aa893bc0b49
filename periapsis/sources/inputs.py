"""Readers for the input tables: `<name>.parquet` in one data directory, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from periapsis.records import RECORD_FIELDS
from periapsis.session import apply_sql_defaults

_RECORD_DDL = ", ".join(f"{field.name} {field.type}" for field in RECORD_FIELDS)

SCHEMAS = {
    "observations": _RECORD_DDL,
    "staged_records": f"record_id bigint, run_id bigint, {_RECORD_DDL}",
    "raw_feeds": "file_name string, run_date date, landed_at timestamp, payload string",
    "feed_responses": (
        "response_id bigint, file_name string, run_date date, fetched_at timestamp, http_status int, payload string"
    ),
    "object_messages": "message_id bigint, published_at timestamp, payload string",
    "load_runs": "run_id bigint, run_date date, run_type string, queued_at timestamp, state string",
    "schema_specs": "spec_name string, spec string",
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table `table_name` from `data_dir`."""
    return read_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at `path` with the schema of the input table `table_name`."""
    apply_sql_defaults(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, since compressed JSON is small on disk but expensive to process.

    The scan is returned unchanged if it has more than one full split per core or at least one file per core.
    Both checks use the query plan, so no Spark job is triggered.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    max_split_bytes = (
        scan_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )
    has_enough_splits = (
        estimate_size_bytes(scan_df) > num_cores * max_split_bytes
        or len(scan_df._jdf.inputFiles()) >= num_cores
    )
    return scan_df if has_enough_splits else scan_df.repartition(num_cores)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a plain scan, this is the total size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
