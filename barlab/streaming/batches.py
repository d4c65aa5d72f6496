"""Helpers for processing micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barlab.sources.scratch import Hold, staging

BatchFunction = Callable[[DataFrame, int], None]


def for_each_batch(
    stream: DataFrame,
    apply: BatchFunction,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``apply`` on each micro-batch.

    Without a trigger ``interval`` such as "1 minute", it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def with_staging(apply: Callable[[DataFrame, Hold], None]) -> BatchFunction:
    """Wrap a batch function with a staging area that is cleaned up after each batch."""

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        with staging(batch.sparkSession, f"batch-{batch_id}") as materialize:
            apply(batch, materialize)

    return wrapper
