"""Trigger configuration and startup helpers for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rinkstats.session import scratch
from rinkstats.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Poll for new files every ``interval``; if unset, process the available files and stop."""

    interval: str | None = None
    # Split a large backlog into micro-batches so an interruption loses at most one batch of work.
    files_per_batch: int = 1000

    def start(
        self, writer: DataStreamWriter, warehouse: Warehouse, name: str
    ) -> StreamingQuery:
        """Start the stream ``name``, resuming from its checkpoint in the warehouse."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = warehouse.stream_checkpoint(name)
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )

    def start_batches(
        self,
        writer: DataStreamWriter,
        process_batch: Callable[[DataFrame, int], None],
        warehouse: Warehouse,
        name: str,
    ) -> StreamingQuery:
        """:meth:`start` a stream that calls ``process_batch`` with each micro-batch and its ID.

        Intermediate results are cleaned up after each micro-batch.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch(warehouse.spark):
                process_batch(batch_df, batch_id)

        return self.start(writer.foreachBatch(process_with_cleanup), warehouse, name)


AVAILABLE_NOW = TriggerConfig()
