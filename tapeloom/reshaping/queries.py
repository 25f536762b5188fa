"""Entry points for reshaping queries. ``run`` options are passed to :class:`~tapeloom.warehouse.Warehouse`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.arithmetic import safe_add, safe_divide, safe_subtract
from tapeloom.functions.keys import surrogate_key
from tapeloom.functions.urls import url_host, url_parameter, url_path
from tapeloom.operators.joins import lookup_join
from tapeloom.operators.topk import deduplicate
from tapeloom.reshaping import tables
from tapeloom.warehouse import Warehouse

SECTORS = ("Technology", "Health Care", "Oil & Gas", "E-Commerce", "3D Printing")


def pivot_sector_volume(
    spark: SparkSession, input_dir: str, sectors: Sequence[str] = SECTORS, **run
) -> DataFrame:
    """Pivot traded volume into one row per date and one column per selected sector."""
    warehouse = Warehouse(spark, input_dir, **run)
    volumes = warehouse.daily_summary.read().select("symbol", "date", "volume")
    watchlist = deduplicate(warehouse.watchlist.read(), ["symbol"], ["id"])
    sector_volumes = lookup_join(
        volumes, watchlist.select("symbol", "sector"), "symbol"
    )
    return tables.pivot(
        sector_volumes, ["date"], "sector", sectors, then_value=F.zeroifnull("volume")
    )


def tidy_columns(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Prepare watchlist requests for joining: drop the timestamp, prefix columns and convert empty strings to null."""
    requests = Warehouse(spark, input_dir, **run).landed("watchlist_requests")
    return tables.select_except(
        tables.blank_to_null(requests), ["REQUESTED_AT"], prefix="src_"
    )


def union_relations(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Union the forecast and direction prediction logs, tagging each row with its source table."""
    warehouse = Warehouse(spark, input_dir, **run)
    logs = {
        table.layout.name: table.read()
        for table in (warehouse.forecasts, warehouse.direction_calls)
    }
    return tables.union_relations(logs, exclude=["model_type"])


def unpivot_forecasts(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Unpivot the forecast log's measures into rows of field name and string value."""
    forecasts = Warehouse(spark, input_dir, **run).forecasts.read()
    return tables.unpivot(
        forecasts,
        ["id", "symbol"],
        remove=["model_type", "predicted_at", "evaluated_at"],
    )


def surrogate_keys(
    spark: SparkSession, input_dir: str, null_marker: str = "", **run
) -> DataFrame:
    """Generate two surrogate keys per daily row: a hash of symbol and date, and one that also includes volume."""
    return (
        Warehouse(spark, input_dir, **run)
        .daily_summary.read()
        .select(
            "id",
            surrogate_key(["symbol", "date"], null_marker).alias("day_key"),
            surrogate_key(["symbol", "date", "volume"], null_marker).alias(
                "version_key"
            ),
        )
    )


def safe_arithmetic(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Add, subtract and divide daily metrics without failing on nulls or zero volumes."""
    return (
        Warehouse(spark, input_dir, **run)
        .daily_summary.read()
        .select(
            "id",
            safe_add(["open", "high", "low", "close"])
            .cast("decimal(18,4)")
            .alias("price_sum"),
            safe_subtract(["high", "low"]).cast("decimal(18,4)").alias("day_range"),
            safe_divide("close", "volume").alias("close_per_volume"),
        )
    )


def url_parts(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Parse news feed URLs into host, path and region."""
    return (
        Warehouse(spark, input_dir, **run)
        .landed("news_feeds")
        .select(
            "feed_id",
            url_host("url").alias("host"),
            url_path("url").alias("path"),
            url_parameter("url", "region").alias("region"),
        )
    )
