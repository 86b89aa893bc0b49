"""The warehouse: a database of managed tables stored under a single directory."""

import atexit
from contextlib import suppress
from typing import Self

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from periapsis.session import apply_sql_defaults
from periapsis.sources import files, schemas
from periapsis.sources.layout import Layout, quoted, to_sql_literal
from periapsis.sources.scratch import ScratchDirectory
from periapsis.sources.table import DocumentTable, RejectTable, Table


class Warehouse:
    """The tables that jobs read and write. Each table is created on first use."""

    def __init__(
        self, spark: SparkSession, location: str, database: str = "periapsis"
    ) -> None:
        apply_sql_defaults(spark)
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.database = database
        self._layouts = f"{self.location}/_layouts"
        self._attach()

        self.observations = self.table("observations", schemas.OBSERVATIONS)
        self.daily_summary = self.table("daily_summary", schemas.DAILY_SUMMARY)
        self.daily_sketches = self.table("daily_sketches", schemas.DAILY_SKETCHES)

        self.lake = self.table("lake", schemas.RAW_DOCUMENTS, DocumentTable)
        self.archive = self.table("archive", schemas.RAW_DOCUMENTS, DocumentTable)
        self.lake_index = self.table("lake_index", schemas.LAKE_INDEX)
        self.superseded = self.table("superseded", schemas.SUPERSEDED_DOCUMENTS)
        self.raw_versions = self.table(
            "raw_versions", schemas.RAW_VERSIONS, DocumentTable
        )
        self.unlanded_responses = self.table(
            "unlanded_responses", schemas.UNLANDED_RESPONSES
        )

        self.feed_quarantine = self.table(
            "feed_quarantine", schemas.FEED_QUARANTINE, RejectTable
        )
        self.held_batches = self.table("held_batches", schemas.HELD_BATCHES)
        self.keyless_records = self.table("keyless_records", schemas.KEYLESS_RECORDS)

        self.load_reports = self.table("load_reports", schemas.LOAD_REPORTS)
        self.step_in_progress = self.table("step_in_progress", schemas.STEP_IN_PROGRESS)
        self.step_appends = self.table("step_appends", schemas.STEP_APPENDS)
        self.quality_violations = self.table(
            "quality_violations", schemas.QUALITY_VIOLATIONS
        )
        self.quality_reports = self.table("quality_reports", schemas.QUALITY_REPORTS)
        self.run_checks = self.table("run_checks", schemas.RUN_CHECKS)
        self.file_reports = self.table("file_reports", schemas.FILE_REPORTS)
        self.batch_verdicts = self.table("batch_verdicts", schemas.BATCH_VERDICTS)
        self.model_reports = self.table("model_reports", schemas.MODEL_REPORTS)

        self.streamed_records = self.table("streamed_records", schemas.STREAMED_RECORDS)
        self.streamed_rejects = self.table("streamed_rejects", schemas.STREAMED_REJECTS)
        self.streamed_summary = self.table("streamed_summary", schemas.STREAMED_SUMMARY)
        self.reloaded_records = self.table("reloaded_records", schemas.RELOADED_RECORDS)
        self.reload_rejects = self.table("reload_rejects", schemas.STREAMED_REJECTS)
        self.applied_fetches = self.table("applied_fetches", schemas.APPLIED_FETCHES)
        self.message_records = self.table("message_records", schemas.MESSAGE_RECORDS)
        self.message_ledger = self.table("message_ledger", schemas.MESSAGE_LEDGER)
        self.message_quarantine = self.table(
            "message_quarantine", schemas.MESSAGE_QUARANTINE
        )
        self.latest_approaches = self.table(
            "latest_approaches", schemas.LATEST_APPROACHES
        )
        self.alert_evidence = self.table("alert_evidence", schemas.ALERT_EVIDENCE)
        self.hazard_alerts = self.table("hazard_alerts", schemas.HAZARD_ALERTS)
        self.delivery_ledger = self.table("delivery_ledger", schemas.DELIVERY_LEDGER)
        self.window_increments = self.table(
            "window_increments", schemas.WINDOW_INCREMENTS
        )
        self.quality_windows = self.table("quality_windows", schemas.QUALITY_WINDOWS)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared checkpoint directory. It is dropped when the process exits."""
        scratch = ScratchDirectory(spark)
        warehouse = cls(spark, scratch.path, scratch.name)

        def drop_database() -> None:
            # The session may have been stopped.
            with suppress(PySparkException, Py4JError, ConnectionError):
                if SparkSession.getActiveSession():
                    spark.sql(f"DROP DATABASE IF EXISTS {scratch.name} CASCADE")

        atexit.register(drop_database)
        return warehouse

    def table(self, name: str, layout: Layout, kind: type[Table] = Table) -> Table:
        """Return a table in this warehouse, which uses `layout` if it has to be created."""
        return kind(
            self.spark,
            f"{quoted(self.database)}.{quoted(name)}",
            layout,
            f"{self._layouts}/{name}.json",
        )

    def sql(self, statement: str, full_scan: bool = False) -> DataFrame:
        """Run SQL under the same guard as `Table.read`: it must filter `observations` by date, unless `full_scan`."""
        if not full_scan:
            self.observations.check_statement(statement)
        return self.spark.sql(statement)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside its tables because they must stay consistent."""
        return f"{self.location}/_checkpoints/{stream_name}"

    def _attach(self) -> None:
        database = quoted(self.database)
        if self.spark.catalog.databaseExists(database):
            catalog_location = files.qualify_path(
                self.spark, self.spark.catalog.getDatabase(database).locationUri
            )
            if catalog_location != self.location:
                raise ValueError(
                    f"The database {database} is kept in {catalog_location}, not in {self.location}."
                )
        elif layout_files := [
            name
            for name in files.list_names(self.spark, self._layouts)
            if name.endswith(".json")
        ]:
            self._restore([name.removesuffix(".json") for name in layout_files])
        else:
            self.spark.sql(
                f"CREATE DATABASE {database} LOCATION {to_sql_literal(self.location)}"
            )

    def _restore(self, table_names: list[str]) -> None:
        """Register the tables from a previous session in a catalog that is not backed by a metastore.

        Spark only creates managed tables in empty directories, so they are created in scratch space and then repointed.
        """
        sql = self.spark.sql
        database = quoted(self.database)
        with ScratchDirectory(self.spark) as scratch:
            sql(f"CREATE DATABASE {database} LOCATION {to_sql_literal(scratch.path)}")
            for name in table_names:
                layout = Layout.from_json(
                    files.read_text(self.spark, f"{self._layouts}/{name}.json")
                )
                table = self.table(name, layout)
                sql(layout.create_statement(table.name))
                sql(
                    f"ALTER TABLE {table.name} SET LOCATION {to_sql_literal(f'{self.location}/{name}')}"
                )
                table.recover_dates()
            sql(
                f"ALTER DATABASE {database} SET LOCATION {to_sql_literal(self.location)}"
            )
