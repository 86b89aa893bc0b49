"""Start streaming queries and read Parquet directories as streaming sources."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from periapsis.sources import files
from periapsis.sources.scratch import ScratchDirectory
from periapsis.sources.table import Table

# Caps the micro-batch size so that a backlog is processed in separately checkpointed steps.
BYTES_PER_CORE = 512 * 1024 * 1024


def watch_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Return a streaming DataFrame of the Parquet files that arrive under `path`, including its subdirectories."""
    max_bytes = BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=max_bytes)
        .parquet(path)
    )


def start(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    append_tables: Sequence[Table] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, at an interval such as '30 minutes' or until the input is exhausted.

    After a failure, the last micro-batch is retried. Rows it already appended to `append_tables`,
    identified by `batch_id`, are deleted first. All other writes must be idempotent.
    """
    failed_batch_id = _get_uncommitted_batch_id(stream_df.sparkSession, checkpoint)
    if failed_batch_id is not None:
        for table in append_tables:
            table.recover_dates()
            table.delete(f"batch_id = {failed_batch_id}")
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], StreamingQuery],
    num_increments: int = 3,
    seed: int = 0,
) -> None:
    """Replay a static DataFrame through a streaming job, split randomly into increments.

    The job stops after each increment and restarts from its checkpoint, as it does when run by a
    scheduler.
    """
    spark = df.sparkSession
    with ScratchDirectory(spark) as scratch:
        staging_dir = f"{scratch.path}/waiting"
        input_dir = f"{scratch.path}/inbox"
        df.withColumn(
            "increment", F.floor(F.rand(seed) * num_increments)
        ).write.partitionBy("increment").parquet(staging_dir)
        files.make_folder(spark, input_dir)
        for name in files.list_names(spark, staging_dir):
            if name.startswith("increment="):
                scratch.move(
                    f"waiting/{name}", f"inbox/{name.removeprefix('increment=')}"
                )
                job(watch_folder(spark, input_dir, df.schema)).awaitTermination()


def _get_uncommitted_batch_id(spark: SparkSession, checkpoint: str) -> int | None:
    """Return the ID of the micro-batch that the checkpoint shows as started but not committed, if any."""
    last_started, last_committed = (
        max(
            (
                int(name)
                for name in files.list_names(spark, f"{checkpoint}/{log}")
                if name.isdigit()
            ),
            default=-1,
        )
        for log in ("offsets", "commits")
    )
    return last_started if last_started > last_committed else None
