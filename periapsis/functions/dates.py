"""Date helpers that are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# A table's partition values, where None represents the null partition.
Dates = Collection[date | None]


def date_sql(day: date | None) -> str:
    return f"DATE '{day.isoformat()}'" if day else "NULL"


def is_in_dates(column: str, days: Dates) -> Column:
    """Return a predicate matching a date column against `days`. It supports partition pruning and is never null."""
    date_literals = ", ".join(
        date_sql(day) for day in sorted(day for day in days if day)
    )
    predicates = (
        [f"(`{column}` IS NOT NULL AND `{column}` IN ({date_literals}))"]
        if date_literals
        else []
    )
    if None in days:
        predicates.append(f"`{column}` IS NULL")
    return F.expr(" OR ".join(predicates) or "false")


def epoch_day(ticks: Column, ticks_per_second: int = 1) -> Column:
    """Convert epoch ticks to UTC days since the Unix epoch, rounding down so pre-1970 values are correct."""
    ticks_per_day = F.lit(SECONDS_PER_DAY * ticks_per_second)
    return F.call_function("div", ticks, ticks_per_day) - (
        ticks % ticks_per_day < 0
    ).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(F.unix_seconds(timestamp)).cast("int"))


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def collect_distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates. The result size is bounded by the date range, not the row count."""
    return {row[0] for row in df.select(column).distinct().collect()}


def build_calendar(
    spark: SparkSession, days: Collection[date], column: str
) -> DataFrame:
    """Return a DataFrame with one row per date in `days`."""
    date_literals = ", ".join(map(date_sql, days))
    return spark.sql(
        f"SELECT explode(cast(array({date_literals}) AS array<date>)) AS `{column}`"
    )
