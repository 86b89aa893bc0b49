"""Run the five post-load quality checks and persist their results."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.operators import quality
from periapsis.session import scale_partitions
from periapsis.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FULL_TABLE_SCOPE = "table"


class QualityCheckError(RuntimeError):
    """Raised when quality checks fail and the caller passed `fail=True`."""


def check_table(
    warehouse: Warehouse,
    execution_date: date,
    first: date | None = None,
    last: date | None = None,
) -> dict[str, int]:
    """Run the suite on the full table or a date range. A date range's report is stored under its own scope."""
    scope = f"{first or ''}..{last or ''}" if first or last else FULL_TABLE_SCOPE
    return run_suite(
        warehouse,
        warehouse.observations.read(first, last, full_scan=True),
        execution_date,
        scope=scope,
    )


def run_suite(
    warehouse: Warehouse,
    df: DataFrame,
    execution_date: date,
    fail: bool = False,
    scope: str = FULL_TABLE_SCOPE,
) -> dict[str, int]:
    """Check `df` and return the violation count of each failed check. If `fail` is set, raise on any failure.

    The violations and the report overwrite those for the same execution date and `scope` in
    `quality_violations` and `quality_reports`. All checks are run and persisted before raising.
    """
    run_columns = {"execution_date": F.lit(execution_date), "scope": F.lit(scope)}
    in_scope = F.col("scope") == scope
    warehouse.quality_violations.drop_partition(execution_date, scope)
    with scale_partitions(df.sparkSession, df.count()):
        warehouse.quality_violations.append(
            quality.violations(df, execution_date).withColumns(run_columns)
        )
    report = quality.suite_report(
        warehouse.quality_violations.read_dates([execution_date]).filter(in_scope)
    )
    warehouse.quality_reports.overwrite(report.withColumns(run_columns))

    results = (
        warehouse.quality_reports.read_dates([execution_date])
        .filter(in_scope)
        .collect()
    )
    failed_checks = {
        result.check_name: result.violations for result in results if not result.passed
    }
    if failed_checks:
        log.warning("Quality checks of %s failed: %s", execution_date, failed_checks)
        if fail:
            raise QualityCheckError(
                f"Quality checks of {execution_date} failed: {failed_checks}"
            )
    return failed_checks
