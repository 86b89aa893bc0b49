"""Date-based reads and writes for a managed Parquet table in the Spark catalog.

Every change is a Spark write or an SQL statement, so a lost executor leaves no partial output.
As with any plain Parquet table, concurrent writers are not supported.
"""

import json
from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periapsis.functions.dates import (
    Dates,
    date_sql,
    collect_distinct_dates,
    is_in_dates,
)
from periapsis.records import Field
from periapsis.session import min_scan_partitions
from periapsis.sources import files, sql_guard
from periapsis.sources.layout import (
    FEED_KEYS_PROPERTY,
    Layout,
    column_definition,
    quoted,
    to_sql_literal,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
TEXT_BYTES_PER_TASK = 64 * 1024 * 1024


class DateFilterRequired(ValueError):
    """A table that guards against accidental full scans was read without date bounds."""


class WrongLayout(RuntimeError):
    """A stored table is not partitioned and clustered as declared."""


class Table:
    """A table that is created with its `declared` layout on first use.

    The layout is also persisted to `layout_file`, for sessions without a persistent catalog.
    """

    def __init__(
        self, spark: SparkSession, name: str, declared: Layout, layout_file: str
    ) -> None:
        self.spark = spark
        self.name = name
        self.declared = declared
        self._layout_file = layout_file
        self._rewrite_note = layout_file.removesuffix(".json") + ".rewrite"

    @cached_property
    def layout(self) -> Layout:
        """The layout of the stored table, which can differ from the declared one."""
        return self.declared if self.create() else self.inspect()

    @property
    def date_column(self) -> str:
        return self.declared.partition_by[0]

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def inspect(self) -> Layout:
        """Read the current layout from the catalog."""
        return Layout.of_table(self.spark, self.name)

    def create(self) -> bool:
        """Create the table if it doesn't exist, and return whether it was created."""
        if self.exists():
            return False
        self._define(self.declared.create_statement(self.name))
        self._save(self.declared)
        return True

    def recreate(self) -> None:
        """Drop the table and its data, then recreate it with the declared layout."""
        self.finish_rewrite()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.create()

    def recover_dates(self) -> None:
        """Register date partitions missing from the catalog, such as those left by an interrupted write."""
        if self.layout.partition_by:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def add_column(self, field: Field) -> None:
        """Add a column if it doesn't exist. It is null in existing rows."""
        if field.name not in self.layout.columns:
            self._define(
                f"ALTER TABLE {self.name} ADD COLUMNS ({column_definition(field)})"
            )
            self._save(self.inspect())

    def add_feed_key(self, key: str) -> None:
        """Add a string column, and record in the table properties that loads populate it from the matching feed key."""
        self.add_column(Field(key, "string", f"The text under the feed's key {key}"))
        keys_literal = to_sql_literal(
            " ".join(dict.fromkeys([*self.layout.feed_keys, key]))
        )
        self._define(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{FEED_KEYS_PROPERTY}' = {keys_literal})"
        )
        self._save(self.inspect())

    def read(
        self,
        first: date | None = None,
        last: date | None = None,
        *,
        full_scan: bool = False,
    ) -> DataFrame:
        """Read rows dated `first` through `last`, inclusive. Setting either bound excludes null dates."""
        if (
            first is None
            and last is None
            and self.layout.needs_date_filter
            and not full_scan
        ):
            raise DateFilterRequired(
                f"Reading {self.name} needs a first or last date, or full_scan=True."
            )
        df = self._scan().selectExpr(*map(quoted, self.layout.columns))
        if first:
            df = df.filter(f"{self.date_column} >= {date_sql(first)}")
        if last:
            df = df.filter(f"{self.date_column} <= {date_sql(last)}")
        return df

    def check_statement(self, statement: str) -> None:
        """Reject an SQL statement that may read this table without a date filter, if the table requires one."""
        if self.layout.needs_date_filter and sql_guard.may_scan_all(
            self.spark, statement, self.name, self.date_column
        ):
            raise DateFilterRequired(
                f"The statement may read {self.name} without a filter on {self.date_column}."
            )

    def read_dates(self, days: Dates) -> DataFrame:
        """Read the rows for `days`, where None selects the null date."""
        return self.read(full_scan=True).filter(is_in_dates(self.date_column, days))

    def dates(self) -> set[date | None]:
        """Return the partition dates, using only catalog metadata."""
        if not self.exists():
            return set()
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = {row.partition.split("/")[0].partition("=")[2] for row in partitions}
        return {
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def data_files(self, days: Dates | None = None) -> DataFrame:
        """List the date, `path` and `length` of the committed files for `days`, or for all dates.

        The listing is not cached and does not open any files.
        """
        self.create()
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        location = metadata["location"]
        prefix = f"{self.date_column}="
        partition_dirs = {
            name
            for name in files.list_names(self.spark, location)
            if name.startswith(prefix)
        }
        if days is not None:
            partition_dirs &= {f"{prefix}{day or NULL_PARTITION}" for day in days}
        if not partition_dirs:
            return self.spark.range(0).selectExpr(
                f"date(NULL) AS {self.date_column}", "'' AS path", "0L AS length"
            )
        paths = [files.escape_glob(f"{location}/{name}") for name in partition_dirs]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        day = F.regexp_extract("path", f".*/{prefix}([^/]*)", 1).try_cast("date")
        return files_df.select(day.alias(self.date_column), "path", "length")

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append `df`, matching columns by name. Missing optional columns are filled with null."""
        self.finish_rewrite()
        self._write(df, overwrite=False, rebalance=rebalance)

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in `df`. If `df` reads from those partitions, use `rewrite`.

        `rebalance` is unnecessary when `df` comes directly from a table with the same partitioning.
        """
        self.finish_rewrite()
        self._write(df, overwrite=True, rebalance=rebalance)

    def replace_dates(
        self, df: DataFrame, days: Dates, row_dates: Dates | None = None
    ) -> set[date | None]:
        """Delete `days` and insert all of `df`, including rows for other dates. Return the affected dates.

        A date's old rows are removed only after its new rows are written. Other dates are appended to,
        not rewritten. Passing `row_dates`, if known, saves a scan of `df`.
        """
        self.create()
        self.finish_rewrite()
        target_dates = set(days)
        input_dates = (
            collect_distinct_dates(df, self.date_column)
            if row_dates is None
            else set(row_dates)
        )
        is_target_date = is_in_dates(self.date_column, target_dates)
        if input_dates & target_dates:
            self.overwrite(df.filter(is_target_date))
        if input_dates - target_dates:
            # Spark registers new partitions after moving their files. If it fails in between, a retry must see them.
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(self._specs(input_dates - target_dates))}"
            )
            self.append(df.filter(~is_target_date))
        self.drop_dates(target_dates - input_dates)
        return target_dates | input_dates

    def rewrite(self, days: Dates, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows for `days` with the output of `transform`, which must not contain other dates.

        Spark overwrites a partition with a delete and a rename, so a failure between the two would lose the
        only copy of its rows. The result is therefore written to a staging table first, and the dates are
        recorded in a marker file. The next change to the table completes an interrupted rewrite.
        """
        self.finish_rewrite()
        if days:
            staging = self._spare()
            staging.recreate()
            staging.overwrite(transform(self.read_dates(days)), rebalance=False)
            files.write_text(
                self.spark,
                self._rewrite_note,
                json.dumps([day and day.isoformat() for day in days]),
            )
            self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Copy the staged result of any pending rewrite into the table. A truncated marker file is ignored."""
        marker = (
            files.read_text(self.spark, self._rewrite_note)
            if files.exists(self.spark, self._rewrite_note)
            else ""
        )
        if marker.endswith("]"):
            days = {day and date.fromisoformat(day) for day in json.loads(marker)}
            staging = self._spare()
            self._write(staging.read(), overwrite=True)
            self._drop(days - collect_distinct_dates(staging.read(), self.date_column))
            files.write_text(self.spark, self._rewrite_note, "")
            staging.clear()

    def delete(self, condition: str) -> None:
        """Delete the rows matching an SQL condition by rewriting the date partitions that contain them."""
        self.finish_rewrite()
        days = collect_distinct_dates(
            self.read(full_scan=True).filter(condition), self.date_column
        )
        self.rewrite(days, lambda df: df.filter(f"({condition}) IS NOT TRUE"))

    def drop_dates(self, days: Dates) -> None:
        """Drop the partitions for `days` and their data in a single statement."""
        self.finish_rewrite()
        self._drop(days)

    def drop_partition(self, day: date, value: str) -> None:
        """Drop one partition of a table that has a second partition column after the date."""
        self.finish_rewrite()
        spec = f"{self.date_column} = {date_sql(day)}, {self.layout.partition_by[1]} = {to_sql_literal(value)}"
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})")

    def clear(self) -> None:
        """Truncate an unpartitioned table."""
        if self.exists():
            self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def _define(self, statement: str) -> None:
        if (
            "${" in statement
            and self.spark.conf.get("spark.sql.variable.substitute") != "false"
        ):
            raise ValueError(
                "A name holds '${', so spark.sql.variable.substitute must be false."
            )
        self.spark.sql(statement)

    def _spare(self) -> "Table":
        name = self.name.removesuffix("`")
        layout_file = self._layout_file.removesuffix(".json")
        return Table(
            self.spark,
            f"{name}_spare`",
            Layout(self.layout.fields),
            f"{layout_file}_spare.json",
        )

    def _drop(self, days: Dates) -> None:
        existing_dates = set(days) & self.dates() if days else ()
        if existing_dates:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(self._specs(existing_dates))}"
            )

    def _specs(self, days: Dates) -> list[str]:
        return [f"PARTITION ({self.date_column} = {date_sql(day)})" for day in days]

    def _scan(self) -> DataFrame:
        self.create()
        return self.spark.table(self.name)

    def _write(self, df: DataFrame, overwrite: bool, rebalance: bool = True) -> None:
        layout = self.layout
        if overwrite and (layout.partition_by, layout.overwrite_mode) != (
            self.declared.partition_by,
            "dynamic",
        ):
            raise WrongLayout(
                f"As {self.name} is defined, Spark would overwrite all of it."
            )
        input_columns = set(df.columns)
        if unknown_columns := input_columns - set(layout.columns):
            raise ValueError(f"{self.name} has no columns {sorted(unknown_columns)}.")
        column_exprs = {
            field.name: _build_column_expr(field, field.name in input_columns)
            for field in layout.fields
        }
        column_order = [
            name for name in layout.columns if name not in layout.partition_by
        ] + list(layout.partition_by)
        self._insert(
            df.selectExpr(*(column_exprs[name] for name in column_order)),
            overwrite,
            rebalance,
        )
        # A micro-batch writes through its own session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _insert(self, df: DataFrame, overwrite: bool, rebalance: bool) -> None:
        """Insert `df`. Rebalancing writes one file per small partition and splits skewed partitions across tasks."""
        layout = self.layout
        output_df = df.hint("rebalance", *layout.partition_by) if rebalance else df
        if layout.cluster_by:
            output_df = output_df.sortWithinPartitions(
                *layout.partition_by, *layout.cluster_by
            )
        output_df.write.insertInto(self.name, overwrite=overwrite)

    def _save(self, layout: Layout) -> None:
        files.write_text(self.spark, self._layout_file, layout.to_json())
        self.layout = layout


class DocumentTable(Table):
    """A table with one whole document per row in `payload`, and optionally its size in `payload_bytes`.

    A task sorts everything it writes, or reads for a wide shuffle. Spark sizes tasks by compressed bytes,
    but JSON can have an arbitrarily high compression ratio. Every write therefore measures the text size per date
    first, and uses one task per `TEXT_BYTES_PER_TASK` on both sides of its shuffle.
    """

    text_column = "payload"

    def _insert(self, df: DataFrame, overwrite: bool, rebalance: bool) -> None:
        date_expr = f"ifnull(string({self.date_column}), '')"
        size_expr = (
            "payload_bytes"
            if "payload_bytes" in df.columns
            else f"octet_length({self.text_column})"
        )
        bytes_by_date = dict(
            df.groupBy(F.expr(date_expr))
            .agg(F.expr(f"zeroifnull(sum({size_expr}))"))
            .collect()
        )
        range_entries, total_partitions = [], 0
        for date_key, text_bytes in bytes_by_date.items():
            num_partitions = text_bytes // TEXT_BYTES_PER_TASK + 1
            range_entries.append(
                f"'{date_key}', struct({total_partitions} AS first, {num_partitions} AS count)"
            )
            total_partitions += num_partitions
        if range_entries:
            partition_range = F.expr(f"map({', '.join(range_entries)})[{date_expr}]")
            salt = F.pmod(
                F.hash(*map(quoted, df.drop(self.text_column).columns)),
                partition_range["count"],
            )
            df = df.repartitionById(total_partitions, partition_range["first"] + salt)
        with min_scan_partitions(
            df.sparkSession, sum(bytes_by_date.values()) // TEXT_BYTES_PER_TASK + 1
        ):
            super()._insert(df, overwrite, rebalance=False)


class RejectTable(DocumentTable):
    """A table of malformed input, whose `raw_content` column may hold an entire day's documents."""

    text_column = "raw_content"


def _build_column_expr(field: Field, is_present: bool) -> str:
    value = f"cast({quoted(field.name) if is_present else 'NULL'} AS {field.type})"
    if field.required:
        value = f"coalesce({value}, raise_error({to_sql_literal(f'The required column {field.name} is null.')}))"
    return f"{value} AS {quoted(field.name)}"
