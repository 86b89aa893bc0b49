"""Read feed documents stored as plain JSON files, such as a directory of `YYYY-MM-DD.json` files."""

import re
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periapsis.functions.dates import date_sql
from periapsis.session import run_concurrently, overriding
from periapsis.sources import files
from periapsis.sources.scratch import ScratchDirectory

DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"

# Spark's readers skip these names, so the driver reads such files one by one, up to MAX_HIDDEN_BYTES in total.
HIDDEN_NAME_PATTERN = re.compile(
    r"\..*|_(?!(common_)?metadata)[^=]*|.*\._COPYING_", re.DOTALL
)
MAX_HIDDEN_BYTES = 64 * 1024 * 1024

# The default open cost is megabytes per file, which would mean one task and one output file per 32 documents.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "8k"}


def read_documents(
    spark: SparkSession,
    directory: str,
    start_date: date | None = None,
    end_date: date | None = None,
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Return one row per file under `directory`: `file_name`, `run_date`, `landed_at` and its text as `payload`.

    `file_name` is the relative path, and `run_date` is parsed from its date prefix, as in `2025-10-28.json`
    or `2025-10-28/0001.json`, or is null if there is none. Files dated before `start_date` or after
    `end_date` are not opened. An empty file has the payload ''.

    Files are read eagerly in one pass and materialized in `scratch`, which by default is kept until process exit.
    """

    def add_run_date_and_filter(df: DataFrame) -> DataFrame:
        run_date = F.regexp_extract("file_name", DATE_PREFIX_PATTERN, 0).try_cast(
            "date"
        )
        df = df.select("file_name", run_date.alias("run_date"), "landed_at", "payload")
        return df.filter(
            f"(run_date < {date_sql(start_date)} OR run_date > {date_sql(end_date)}) IS NOT TRUE"
        )

    scratch = scratch or ScratchDirectory(spark)
    scan_df = spark.read.load(
        files.escape_glob(directory), "binaryFile", recursiveFileLookup=True
    )
    fs, hadoop_path = files.resolve_hadoop_path(
        spark, files.qualify_path(spark, directory)
    )
    prefix = hadoop_path.toUri().getPath().rstrip("/") + "/"
    contents_df = scan_df.select(
        _extract_relative_path(prefix, F.col("_metadata.file_path")),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("payload"),
    )
    with overriding(spark, SMALL_FILE_SETTINGS):
        non_empty_files_df, (listed_paths_df, listed_count), total_count = (
            run_concurrently(
                spark,
                lambda: scratch.keep(add_run_date_and_filter(contents_df)),
                lambda: files.get_scan_paths(scan_df),
                lambda: fs.getContentSummary(hadoop_path).getFileCount(),
            )
        )
    # Spark lists empty files but returns no rows for them.
    file_names_df = listed_paths_df.select(
        _extract_relative_path(prefix, F.col("path"))
    )
    empty_files_df = file_names_df.join(
        non_empty_files_df.select("file_name").hint("merge"), "file_name", "left_anti"
    )
    skipped_files_df = empty_files_df.selectExpr(
        "file_name", "now() AS landed_at", "'' AS payload"
    )
    if total_count != listed_count and (
        hidden_files := _read_hidden_files(spark, directory)
    ):
        hidden_files_df = spark.createDataFrame(
            pa.table(
                {
                    "file_name": list(hidden_files),
                    "payload": list(hidden_files.values()),
                }
            )
        )
        skipped_files_df = skipped_files_df.union(
            hidden_files_df.selectExpr("file_name", "now()", "string(payload)")
        )
    return non_empty_files_df.union(
        scratch.keep(add_run_date_and_filter(skipped_files_df))
    )


def _read_hidden_files(spark: SparkSession, directory: str) -> dict[str, bytes]:
    """Read the hidden files that Spark doesn't list. Raise ValueError if they total more than `MAX_HIDDEN_BYTES`."""
    sizes = {
        name: size
        for name, size in files.walk(spark, directory)
        if any(map(HIDDEN_NAME_PATTERN.fullmatch, name.split("/")))
    }
    if sum(sizes.values()) > MAX_HIDDEN_BYTES:
        raise ValueError(
            f"Spark can't read {len(sizes)} files with names like {min(sizes)}; rename them."
        )
    return {name: files.read_bytes(spark, f"{directory}/{name}") for name in sizes}


def _extract_relative_path(prefix: str, uri: Column) -> Column:
    path = F.regexp_replace(uri, r"\A[^/]*:(//[^/]*)?", "")
    return F.substr(
        F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), F.lit(len(prefix) + 1)
    ).alias("file_name")
