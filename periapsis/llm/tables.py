"""Readers for the corpus tables, stored as `<name>.parquet` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from periapsis.session import apply_sql_defaults
from periapsis.sources.inputs import repartition_small_scan


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings`, `pages` or `benchmark` table."""
    apply_sql_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to use every core, even if it is a single small file."""
    return repartition_small_scan(read(spark, data_dir, name))
