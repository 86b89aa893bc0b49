"""Streaming daily summary of flat records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from periapsis.operators.summary import daily_summary
from periapsis.sources.warehouse import Warehouse
from periapsis.streaming import runner


def summarise_rows(
    warehouse: Warehouse, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `streamed_summary` incrementally, overwriting only the dates that a micro-batch changes.

    The state is one row of sums and one sketch per date. It grows with the number of dates rather than
    rows, so no watermark is needed and late data is never dropped.
    """

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        warehouse.streamed_summary.overwrite(updates_df)

    checkpoint = warehouse.checkpoint("streamed_summary")
    return runner.start(
        daily_summary(rows), checkpoint, process_batch, every, output_mode="update"
    )
