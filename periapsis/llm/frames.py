"""DataFrame utilities shared by the corpus operators."""

import io
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from periapsis.llm import arrays
from periapsis.session import overriding, apply_sql_defaults
from periapsis.sources import files
from periapsis.sources.scratch import ScratchDirectory

# Composite key that identifies a document even when its id is null or shared by different texts.
DOCUMENT_KEY = ("doc_id", "text_hash")

BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A step's shuffle files are no longer needed once its result is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


class Workspace(ScratchDirectory):
    """Scratch space for multi-step jobs. Executors retain shuffle files for only one step at a time."""

    def keep(self, df: DataFrame) -> DataFrame:
        with overriding(self.spark, SHUFFLE_CLEANUP_CONF):
            return super().keep(df)


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to Python workers and limit the Arrow batch size unless it is already configured."""
    apply_sql_defaults(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    scratch = ScratchDirectory(spark)
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    archive_path = f"{scratch.path}/{scratch.name}.zip"
    files.write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, archive_path))
    _prepared_contexts.add(spark.sparkContext)


def as_valid_text(column: str = "text") -> Column:
    """Cast a column to string, converting null to empty and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def as_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to `source` in batches of about `batch_bytes` bytes.

    Only `source` is sent to the Python workers, and no shuffle is required.
    """
    prepare_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def to_struct_array(columns: Sequence) -> pa.Array:
        typed_columns = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed_columns, fields=fields)

    def compute_in_batches(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(compute(batch))
                for batch in arrays.split_by_bytes(values, batch_bytes)
            ]
        )

    # Mark the UDF nondeterministic so Spark doesn't inline it into downstream filters and evaluate it twice.
    return with_struct_fields(
        df, F.arrow_udf(compute_in_batches, result_type).asNondeterministic()(source)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> list[Column]:
    """Return the column expressions that compute `DOCUMENT_KEY` for a document."""
    return [F.col("doc_id"), F.xxhash64(as_bytes()).alias("text_hash")]


def with_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col` with each document's sorted, distinct `finding` values, joined on the document key."""
    key_col = unique_column_name(docs, f"{output_col}_key")
    aggregated = findings.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("finding")).alias(output_col)
    )
    aggregated = aggregated.select(F.struct(*DOCUMENT_KEY).alias(key_col), output_col)
    condition = [
        expr.eqNullSafe(F.col(key_col)[field])
        for expr, field in zip(document_key(), DOCUMENT_KEY)
    ]
    return (
        docs.drop(output_col)
        .join(aggregated, condition, "left")
        .drop(key_col)
        .withColumn(output_col, F.coalesce(output_col, F.array()))
    )


def select_top_words(
    word_counts: DataFrame,
    max_words: int,
    workspace: Workspace,
    group_col: str | None = None,
) -> DataFrame:
    """Sum `uses` by `word` and return up to `max_words` of the most frequent per value of string column `group_col`.

    To avoid ranking the words, the cutoff comes from a histogram of fewer than 2,100 logarithmic buckets per group.
    Words of nearly equal frequency are therefore kept or dropped together.
    """
    group = F.col(group_col) if group_col else F.lit("")
    bucket = F.floor(32 * F.log2("uses"))
    totals = workspace.keep(
        word_counts.groupBy(*filter(None, (group_col, "word"))).agg(
            F.sum("uses").alias("uses")
        )
    )
    cumulative_counts, min_buckets = Counter(), {}
    for group_key, bucket_id, count in sorted(
        totals.groupBy(group, bucket).count().collect(), reverse=True
    ):
        cumulative_counts[group_key] += count
        if cumulative_counts[group_key] <= max_words:
            min_buckets[group_key] = bucket_id
    cutoffs = F.create_map(
        *(F.lit(part) for entry in min_buckets.items() for part in entry)
    ).cast("map<string, long>")
    return totals.where(bucket >= cutoffs[group])


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def let_sql(name: str, value: str, body: str) -> str:
    """Return SQL for `body` with `name` bound to `value`, which Spark would otherwise recompute per use in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"
