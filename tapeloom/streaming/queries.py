"""Entry points for the streaming jobs. ``run`` options are passed to :class:`~tapeloom.warehouse.Warehouse`.

Each job resumes from its checkpoint in the output folder, processes all available data and returns its table. If
``every`` sets a trigger interval, such as ``"10 seconds"``, the job runs until stopped instead. ``source`` overrides
the input folder's files with any stream of the same schema, such as a topic stream.
"""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.market import messages, silver
from tapeloom.operators.topk import deduplicate
from tapeloom.sources.schemas import TICK_FIGURES
from tapeloom.sources.topics import FolderTopic, Topic
from tapeloom.streaming import polls, ticks, upserts
from tapeloom.streaming.batches import MicroBatch, run_stream
from tapeloom.warehouse import TOPIC_FOLDER, Warehouse


def stream_publish_ticks(
    spark: SparkSession,
    input_dir: str,
    topic: Topic | None = None,
    every: str | None = None,
    fallback_symbols: Sequence[str] = (),
    files_per_batch: int | None = None,
    **run,
) -> DataFrame:
    """Publish ticks for active symbols as minute bars arrive, and return the latest message for each poll."""
    lake = Warehouse(spark, input_dir, **run)
    topic = topic or FolderTopic(lake.output.path_of(TOPIC_FOLDER))
    polls.publish_landing_bars(
        lake,
        lake.landed_stream("quote_bars", files_per_batch),
        topic,
        every,
        fallback_symbols,
    )
    published = messages.with_message_fields(topic.read(spark))
    return deduplicate(
        published, ["msg_key", "event_time"], [F.desc("last_market_time")]
    )


def ingest_ticks_stream(
    spark: SparkSession,
    input_dir: str,
    source: DataFrame | None = None,
    every: str | None = None,
    **run,
) -> DataFrame:
    """Append valid ticks to bronze exactly once, and quarantine invalid messages with a rejection reason.

    ``ingested_at`` is the run time for a catch-up run, or each batch's processing time when ``every`` is set.
    """
    lake = Warehouse(spark, input_dir, **run)
    bronze = lake.bronze
    rejects = lake.table(ticks.REJECTED_MESSAGES)

    def process_batch(batch: MicroBatch) -> None:
        ticks.ingest(
            batch, bronze, rejects, datetime.now(timezone.utc) if every else lake.as_of
        )

    source = source or lake.landed_stream("tick_messages")
    run_stream(
        lake, "ingest_ticks", source, process_batch, every, parse=messages.decode_ticks
    )
    return (
        bronze.read()
        .filter("msg_offset IS NOT NULL")
        .select("msg_offset", *messages.TICK_FIELDS, "ingested_at")
    )


def stream_dedupe_ticks(
    spark: SparkSession,
    input_dir: str,
    source: DataFrame | None = None,
    every: str | None = None,
    **run,
) -> DataFrame:
    """Drop invalid ticks and deduplicate the stream, with no limit on how late a duplicate can arrive."""
    lake = Warehouse(spark, input_dir, **run)
    table = lake.table(ticks.UNIQUE_TICKS)
    valid_df = _read_valid_ticks(lake, source).select(*table.layout.columns)
    run_stream(
        lake,
        "unique_ticks",
        valid_df,
        lambda batch: ticks.append_new_ticks(batch.rows, table),
        every,
    )
    return table.read()


def stream_moving_averages(
    spark: SparkSession,
    input_dir: str,
    source: DataFrame | None = None,
    every: str | None = None,
    **run,
) -> DataFrame:
    """Update a silver table incrementally, recomputing the rows affected by late-arriving ticks."""
    lake = Warehouse(spark, input_dir, **run)
    table = lake.table(ticks.LIVE_SILVER)
    valid_df = _read_valid_ticks(lake, source)
    run_stream(
        lake,
        "silver",
        valid_df,
        lambda batch: ticks.append_silver_revisions(batch.rows, table, lake.as_of),
        every,
    )
    return silver.get_latest_revisions(table.read()).select(
        *silver.TICK_KEY, "id", "price", *TICK_FIGURES
    )


def stream_daily_metrics(
    spark: SparkSession,
    input_dir: str,
    source: DataFrame | None = None,
    every: str | None = None,
    **run,
) -> DataFrame:
    """Update each symbol's daily OHLCV aggregates as ticks arrive."""
    lake = Warehouse(spark, input_dir, **run)
    tick_log = lake.table(ticks.LIVE_DAILY_TICKS)
    table = lake.table(ticks.LIVE_DAILY)
    valid_df = _read_valid_ticks(lake, source).select(*tick_log.layout.columns)
    run_stream(
        lake,
        "daily_metrics",
        valid_df,
        lambda batch: ticks.update_daily_totals(batch, tick_log, table),
        every,
    )
    return table.read().drop("first_time", "last_time")


def stream_live_snapshot(
    spark: SparkSession,
    input_dir: str,
    source: DataFrame | None = None,
    every: str | None = None,
    **run,
) -> DataFrame:
    """Maintain a live snapshot of each symbol's price, moving averages and signal directly from raw tick messages."""
    lake = Warehouse(spark, input_dir, **run)
    table = lake.table(ticks.LIVE_SNAPSHOT)

    def process_batch(batch: MicroBatch) -> None:
        ticks.update_snapshot(
            messages.get_accepted_ticks(batch.rows).withColumnRenamed(
                "msg_offset", "id"
            ),
            table,
        )

    source = source or lake.landed_stream("tick_messages")
    run_stream(
        lake, "snapshot", source, process_batch, every, parse=messages.decode_ticks
    )
    return table.read().drop("recent")


def stream_daily_upsert(
    spark: SparkSession,
    input_dir: str,
    source: DataFrame | None = None,
    every: str | None = None,
    **run,
) -> DataFrame:
    """Convert daily bars as they arrive, and upsert their revisions into a daily table."""
    lake = Warehouse(spark, input_dir, **run)
    table = lake.table(upserts.LIVE_DAILY_BARS)
    bar_updates = upserts.prepare_bar_readings(
        source or lake.landed_stream("quote_bars")
    )
    run_stream(
        lake,
        "daily_bars",
        bar_updates,
        lambda batch: upserts.merge_bar_readings(batch.rows, table),
        every,
    )
    return table.read().drop("first_reading", "last_reading")


def stream_news_sentiment(
    spark: SparkSession,
    input_dir: str,
    source: DataFrame | None = None,
    every: str | None = None,
    **run,
) -> DataFrame:
    """Score headlines as feeds arrive, and maintain daily sentiment aggregates per symbol."""
    lake = Warehouse(spark, input_dir, **run)
    table = lake.table(upserts.SENTIMENT_TALLY)
    feeds = source or lake.landed_stream("news_feeds")
    process_batch = partial(upserts.add_tallies, tally=table)
    run_stream(
        lake,
        "sentiment_tally",
        feeds,
        process_batch,
        every,
        parse=upserts.headline_tallies,
    )
    return table.read().selectExpr(
        "* EXCEPT (confidence_sum)",
        "double(confidence_sum) / headlines AS avg_confidence",
    )


def stream_forecast_outcomes(
    spark: SparkSession,
    input_dir: str,
    source: DataFrame | None = None,
    every: str | None = None,
    **run,
) -> DataFrame:
    """Evaluate pending forecasts against incoming ticks, without waiting for the nightly run."""
    lake = Warehouse(spark, input_dir, **run)
    table = lake.table(upserts.FORECAST_OUTCOMES)

    def process_batch(batch: MicroBatch) -> None:
        upserts.merge_outcomes(batch.rows, lake.forecasts, table)

    valid_df = _read_valid_ticks(lake, source).select(
        "id", *silver.TICK_KEY, "price", "volume"
    )
    run_stream(lake, "forecast_outcomes", valid_df, process_batch, every)
    return table.read().drop("predicted_at", "tick_id")


def _read_valid_ticks(lake: Warehouse, source: DataFrame | None) -> DataFrame:
    return silver.filter_valid_ticks(source or lake.landed_stream("stock_prices"))
