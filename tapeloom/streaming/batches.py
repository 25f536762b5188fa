"""Helpers for processing checkpointed streams with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapeloom.operators.spreading import repartition_for_parallelism
from tapeloom.sources.table import Table
from tapeloom.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. To make a write idempotent, check :meth:`is_in` first and commit ``notes`` with the data."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def notes(self) -> dict[str, int]:
        """Commit metadata that marks this batch as applied."""
        return {self.stream_id: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch was already committed to the table before a restart."""
        return table.version.notes.get(self.stream_id, -1) >= self.number


def run_stream(
    lake: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run or resume the stream ``name`` until it catches up or, given the trigger interval ``every``, is stopped.

    If ``parse`` is given, it runs once per batch, after repartitioning to use all cores regardless of the number of
    source files or topic partitions.
    """

    def process_with_cache(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_df = (
            parse(repartition_for_parallelism(batch_df)) if parse else batch_df
        ).persist()
        try:
            process_batch(MicroBatch(batch_df, stream_id, batch_id))
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_with_cache).trigger(**trigger)
    writer.option(
        "checkpointLocation", lake.output.path_of(f"_streams/{name}")
    ).start().awaitTermination()
