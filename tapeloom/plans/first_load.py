"""Initial load of an empty warehouse: from a seed watchlist and landed quotes, via the topic, to validated marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.market import jobs, messages
from tapeloom.plans.stages import run_stages
from tapeloom.quality.assertions import check_marts
from tapeloom.serving.views import left_join_all
from tapeloom.sources.topics import FolderTopic, Topic
from tapeloom.streaming import polls, ticks
from tapeloom.streaming.batches import run_stream
from tapeloom.warehouse import ALL_FILES, TOPIC_FOLDER, Warehouse


def first_time_load(
    spark: SparkSession,
    input_dir: str,
    topic: Topic | None = None,
    stop_after: str | None = None,
    **run
) -> DataFrame:
    """Populate an empty warehouse from the watchlist requests and landed bars, and return row counts per symbol.

    No other input table is used. Rejected daily batches and failed checks are logged but do not abort the load. An
    interrupted load resumes after its last completed stage, and rerunning a completed load is a no-op.
    """
    warehouse = Warehouse(spark, input_dir, adopt=False, **run)
    topic = topic or FolderTopic(warehouse.output.path_of(TOPIC_FOLDER))
    stages = {
        "seed_watchlist": lambda: jobs.seed_watchlist(
            warehouse, warehouse.landed("watchlist_requests")
        ),
        "stream_publish_ticks": lambda: _publish(warehouse, topic),
        "ingest_ticks_stream": lambda: _ingest(warehouse, topic),
        "bronze_to_silver": lambda: jobs.rebuild_silver(warehouse).rows_written,
        "silver_to_gold": lambda: jobs.rebuild_gold(warehouse)["daily_metrics"],
        "daily_summary_load": lambda: sum(
            jobs.load_daily_summary(warehouse).loaded.values()
        ),
        "stock_performance": lambda: jobs.rebuild_marts(warehouse)["performance"],
        "mart_checks": lambda: len(check_marts(warehouse).failed),
    }
    run_stages(stages, warehouse.output, "_first_load", stop_after)
    return _count_rows_per_symbol(warehouse, topic)


def _publish(warehouse: Warehouse, topic: Topic) -> int:
    """Publish the bars, which have all landed already, in one batch so that each poll sends exactly one message."""
    polls.publish_landing_bars(
        warehouse, warehouse.landed_stream("quote_bars", ALL_FILES), topic
    )
    return warehouse.table(polls.PUBLISHED_POLLS).read().count()


def _ingest(warehouse: Warehouse, topic: Topic) -> int:
    batch_handler = partial(
        ticks.ingest,
        bronze=warehouse.bronze,
        rejects=warehouse.table(ticks.REJECTED_MESSAGES),
        as_of=warehouse.as_of,
    )
    run_stream(
        warehouse,
        "ingest_ticks",
        topic.stream(warehouse.spark),
        batch_handler,
        parse=messages.decode_ticks,
    )
    return (
        warehouse.bronze.read().count()
        if warehouse.bronze.exists
        else warehouse.bronze.replace(warehouse.bronze.read())
    )


def _count_rows_per_symbol(warehouse: Warehouse, topic: Topic) -> DataFrame:
    count_sources = {
        "messages": topic.read(warehouse.spark).selectExpr("msg_key AS symbol"),
        "bronze_rows": warehouse.bronze.read(),
        "silver_rows": warehouse.silver.read(),
        "metric_days": warehouse.daily_metrics.read(),
        "performance_days": warehouse.performance.read(),
    }
    return left_join_all(
        warehouse.watchlist.read().select("symbol"),
        *(
            df.groupBy("symbol").agg(F.count("*").alias(name))
            for name, df in count_sources.items()
        ),
        warehouse.snapshot.read().select("symbol", "price", "ma20", "ma5_signal"),
        warehouse.symbol_stats.read().select("symbol", "total_return"),
    ).fillna(0, list(count_sources))
