"""Publish a tick for each quote service poll as its minute bars arrive."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.market import bars, jobs, messages
from tapeloom.market.silver import TICK_KEY
from tapeloom.sources.ranges import Extent
from tapeloom.sources.scratch import materialize
from tapeloom.sources.table import TableSpec, Table, by_day
from tapeloom.sources.topics import Topic
from tapeloom.streaming.batches import MicroBatch, run_stream
from tapeloom.warehouse import Warehouse

PUBLISHED_POLLS = TableSpec(
    "published_polls",
    {"symbol": "string", "event_time": "timestamp", "last_market_time": "timestamp"},
    by_day("event_time"),
)


def publish_landing_bars(
    lake: Warehouse,
    source: DataFrame,
    topic: Topic,
    every: str | None = None,
    fallback_symbols: Sequence[str] = (),
) -> None:
    """Run or resume the stream that publishes polled ticks for the symbols active at startup."""
    symbols = materialize(jobs.get_symbols_to_poll(lake, fallback_symbols))
    publish_log = lake.table(PUBLISHED_POLLS)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(publish_log):
            return
        ticks = _filter_unpublished(
            materialize(bars.polls_to_ticks(batch.rows, symbols)), publish_log
        )
        if not ticks.isEmpty():
            sent_at = datetime.now(timezone.utc) if every else lake.as_of
            topic.publish(
                messages.encode_ticks(ticks),
                sent_at,
                f"{batch.stream_id}/{batch.number}",
            )
            publish_log.append(ticks, batch.notes)
            publish_log.compact()

    run_stream(
        lake, "publish_ticks", source.filter("bar_size = '1m'"), process_batch, every
    )


def _filter_unpublished(ticks: DataFrame, publish_log: Table) -> DataFrame:
    """Return ticks from polls that are unpublished or have received a newer bar since they were published."""
    extent = Extent.of(ticks) if publish_log.exists else None
    if extent is None:
        return ticks
    published = (
        extent.read(publish_log)
        .groupBy(*TICK_KEY)
        .agg(F.max("last_market_time").alias("_sent"))
    )
    unpublished = ticks.join(published, TICK_KEY, "left").filter(
        "_sent IS NULL OR last_market_time > _sent"
    )
    return materialize(unpublished.drop("_sent"))
