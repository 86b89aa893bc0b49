"""Scratch space for intermediate results, in the cluster's shared checkpoint directory.

DataFrames reused by several steps are materialized there as Parquet. This truncates their lineage, survives
executor loss, and gives downstream steps column pruning and accurate size statistics for join planning.
"""

import atexit
import tempfile
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import count
from typing import Self
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from periapsis.session import is_local, apply_sql_defaults
from periapsis.sources import files

CLEANUP_THREADS = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="periapsis-"))
    return sc.getCheckpointDir()


class ScratchDirectory:
    """A unique temporary directory, deleted when its `with` block exits or otherwise at process exit."""

    def __init__(self, spark: SparkSession) -> None:
        apply_sql_defaults(spark)
        self.spark = spark
        self.name = f"periapsis_{uuid4().hex}"
        self.path = f"{get_checkpoint_dir(spark)}/{self.name}"
        self._system, self._place = files.resolve_hadoop_path(spark, self.path)
        self._numbers = count(1)
        atexit.register(self._remove_at_exit)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        output_path = f"{self.path}/result-{next(self._numbers)}"
        df.write.parquet(output_path)
        return df.sparkSession.read.schema(df.schema).parquet(output_path)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory."""
        source, target = (
            files.resolve_hadoop_path(self.spark, f"{self.path}/{subpath}")[1]
            for subpath in (name, new_name)
        )
        if not self._system.rename(source, target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        atexit.unregister(self._remove_at_exit)
        # Most file systems delete a directory one file at a time, so delete its children in parallel.
        statuses = (
            list(self._system.listStatus(self._place))
            if self._system.exists(self._place)
            else []
        )
        with ThreadPoolExecutor(CLEANUP_THREADS) as pool:
            list(
                pool.map(
                    lambda status: self._system.delete(status.getPath(), True), statuses
                )
            )
        self._system.delete(self._place, True)

    def _remove_at_exit(self) -> None:
        # The JVM may already have shut down.
        with suppress(Py4JError, ConnectionError):
            self._system.delete(self._place, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` so that a lazy result can read it multiple times without recomputing it."""
    return ScratchDirectory(df.sparkSession).keep(df)
