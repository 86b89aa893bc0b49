"""SparkSession setup. Jobs accept any session and apply the defaults below to configs the caller has not set."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from secrets import randbits
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary, WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static configs, which can only be set before the session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job compiles several hundred generated classes, and a stream needs the same ones for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_DEFAULTS = {
    # Keep the last value of a duplicate JSON key. Spark has no per-call option for this.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Stop Spark from substituting this process's properties for `${...}` in column names.
    "spark.sql.variable.substitute": "false",
    # An append commits all task output under this attempt ID, so a fixed ID would include a crashed app's output.
    "mapreduce.job.application.attempt.id": str(randbits(31)),
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # A small partition can still span hundreds of dates, whose files a single task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Hash-aggregate ten years of daily sketches; by default Spark falls back to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A row can hold a whole feed document, so the default batch of 4,096 rows can take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Unlike Spark's default, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "16",
    # Listing local directories on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # With cluster-sized partitions, a skewed date would run on one core while the others sit idle.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}

RECORDS_PER_TASK = 250_000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Approximate shuffle size of one flattened record. Spark splits skewed dates and join keys by shuffle bytes only.
SHUFFLED_RECORD_BYTES = 64
SPLIT_SIZE_KEYS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

_configured_sessions: WeakSet[SparkSession] = WeakSet()
# Per session: the active partition-sizing contexts, and the ExitStack that restores the config when the last exits.
_active_overrides: WeakKeyDictionary[SparkSession, tuple[list[Callable], ExitStack]] = (
    WeakKeyDictionary()
)
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("periapsis").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_sql_defaults(spark)
    return spark


def apply_sql_defaults(spark: SparkSession) -> None:
    """Apply the library's SQL defaults once per session, preserving any values the caller has set."""
    if spark in _configured_sessions:
        return
    for key, value in get_sql_defaults(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _configured_sessions.add(spark)


def get_sql_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default SQL configs for a local or cluster session."""
    if is_local(spark):
        return SQL_DEFAULTS | LOCAL_DEFAULTS
    if spark.conf.get("spark.sql.shuffle.partitions", None):
        return SQL_DEFAULTS
    # The default 200 shuffle partitions would leave most of a cluster idle. AQE coalesces any excess.
    num_partitions = max(2048, 4 * spark.sparkContext.defaultParallelism)
    return SQL_DEFAULTS | {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL configs within a `with` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def min_scan_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Split scans in a `with` block into at least `min_partitions`, even for small files. Row groups are not split."""
    return _shared_overrides(
        spark,
        lambda: _scan_settings(spark, min_partitions) if min_partitions > 1 else {},
    )


def scale_partitions(spark: SparkSession, records: int) -> AbstractContextManager[None]:
    """Run scans and shuffles in a `with` block with at least one task per `RECORDS_PER_TASK` records.

    A task buffers everything it aggregates or sorts. Spark uses a fixed partition count and coalesces by compressed
    size, so the data per task would otherwise grow with the table. Hot keys are still combined map-side.
    """
    return _shared_overrides(
        spark, lambda: _task_settings(spark, records // RECORDS_PER_TASK + 1)
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Errors are raised only after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _shared_overrides(
    spark: SparkSession, get_settings: Callable[[], Mapping[str, str]]
) -> Iterator[None]:
    """Like `overriding`, but for contexts that overlap across threads: all overrides apply until the last exits."""
    with _overrides_lock:
        active_contexts, exit_stack = _active_overrides.setdefault(
            spark, ([], ExitStack())
        )
        exit_stack.enter_context(overriding(spark, get_settings()))
        active_contexts.append(get_settings)
    try:
        yield
    finally:
        with _overrides_lock:
            active_contexts.remove(get_settings)
            if not active_contexts:
                exit_stack.close()


def _scan_settings(spark: SparkSession, min_partitions: int) -> dict[str, str]:
    min_partitions = max(
        min_partitions,
        int(
            spark.conf.get(MIN_SCAN_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        ),
    )
    return {
        MIN_SCAN_PARTITIONS_KEY: str(min_partitions),
        "spark.sql.files.openCostInBytes": "1k",
    }


def _task_settings(spark: SparkSession, tasks: int) -> dict[str, str]:
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    if tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return {}
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    bytes_per_task = RECORDS_PER_TASK * SHUFFLED_RECORD_BYTES
    return _scan_settings(spark, tasks) | {
        SHUFFLE_PARTITIONS_KEY: str(max(tasks, shuffle_partitions)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        **{
            key: str(min(bytes_per_task, parse_bytes(spark.conf.get(key))))
            for key in SPLIT_SIZE_KEYS
        },
    }
