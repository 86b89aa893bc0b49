"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

PATHS_PER_TASK = 5_000


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def walk(spark: SparkSession, directory: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative path and size in bytes of every file under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            yield from (
                (f"{name}/{subpath}", size)
                for subpath, size in walk(spark, f"{directory}/{name}")
            )
        else:
            yield name, status.getLen()


def get_scan_paths(scan_df: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame of the scan's input file URIs, in column `path`, and the file count.

    The file listing stays in the JVM. It is parallelized because a local relation would be
    processed row by row every time a query on it is planned.
    """
    spark = scan_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    file_count = paths.length()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_rdd = spark._jsc.sc().parallelize(
        paths, file_count // PATHS_PER_TASK + 1, encoder.clsTag()
    )
    return (
        DataFrame(
            spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
        ).toDF("path"),
        file_count,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
