"""The nightly refresh pipeline: build marts, scores, forecasts and reports from landed bars and stored ticks.

Each completed stage writes a success marker for the run timestamp, and a restart skips the stages that have one. Stages
are idempotent, so an interrupted one is rerun: it overwrites or merges its tables, and appends to a log only once per
run timestamp.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapeloom.forecasting import jobs as forecasting
from tapeloom.forecasting.forecasts import Forecaster
from tapeloom.market import jobs as market
from tapeloom.news import jobs as news
from tapeloom.plans.stages import Stages, run_stages
from tapeloom.quality.assertions import check_marts
from tapeloom.quality.report import QUALITY_REPORT, quality_report
from tapeloom.serving.clients import OfflineClient, TextClient
from tapeloom.serving.reports import DEFAULT_CONCURRENCY, generate_reports
from tapeloom.sources.schemas import create_local_dataframe
from tapeloom.warehouse import Warehouse

log = logging.getLogger(__name__)


class RefreshStopped(RuntimeError):
    """Raised when a quality gate fails. Downstream stages do not run, and a restart retries the failed stage."""


@dataclass(frozen=True)
class NightlyRefresh:
    """A single run of the nightly pipeline against a warehouse."""

    lake: Warehouse
    client: TextClient = OfflineClient()
    forecaster: Forecaster = forecasting.DEFAULT_FORECASTER
    stop_on_failure: bool = True
    concurrency: int = DEFAULT_CONCURRENCY

    def stages(self) -> Stages:
        """Return the stages in execution order. Each returns a row count; the checks return how many failed."""
        lake = self.lake
        return {
            "daily_summary_load": self._load_daily_summary,
            "retention_cleanup": self._purge_expired,
            "bronze_to_silver": lambda: market.rebuild_silver(lake).rows_written,
            "silver_to_gold": lambda: market.rebuild_gold(lake)["daily_metrics"],
            "stock_performance": lambda: market.rebuild_marts(lake)["performance"],
            "mart_checks": self._check_marts,
            "news_sentiment": lambda: news.score_news(lake).count(),
            "headline_rescoring": lambda: news.rescore_headlines(lake).count(),
            "direction_calls": lambda: forecasting.predict_directions(lake).count(),
            "generate_reports": lambda: generate_reports(
                lake, self.client, concurrency=self.concurrency
            ).count(),
            "price_forecasts": lambda: forecasting.forecast_prices(
                lake, self.forecaster
            ).count(),
            "evaluate_predictions": self._evaluate_forecasts,
            "quality_report": lambda: lake.table(QUALITY_REPORT).replace(
                quality_report(lake)
            ),
        }

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the pending stages through ``stop_after`` and return one row per completed stage."""
        row_counts = run_stages(
            self.stages(),
            self.lake.output,
            f"_nightly/{self.lake.as_of:%Y%m%dT%H%M%S}",
            stop_after,
        )
        completed = [
            (name, position, row_count)
            for position, (name, row_count) in enumerate(row_counts.items(), start=1)
        ]
        return create_local_dataframe(
            self.lake.spark,
            completed,
            {"stage": "string", "position": "int", "row_count": "bigint"},
        )

    def _load_daily_summary(self) -> int:
        try:
            rejected = market.load_daily_summary(
                self.lake, self.lake.as_of.date()
            ).rejected
        except market.EmptyBatchError as error:
            self._fail_gate(str(error))
        else:
            for day, violations in rejected.items():
                self._fail_gate(f"the daily batch of {day} was rejected: {violations}")
        return self.lake.daily_summary.read().count()

    def _purge_expired(self) -> int:
        market.purge_expired(self.lake)
        return sum(
            policy.table.read().count()
            for policy in market.get_retention_policies(self.lake).values()
        )

    def _check_marts(self) -> int:
        results = check_marts(self.lake)
        if not results.passed:
            self._fail_gate(f"mart checks failed: {', '.join(results.failed)}")
        return len(results.failed)

    def _evaluate_forecasts(self) -> int:
        forecasting.evaluate_forecasts(self.lake)
        return self.lake.forecasts.read().count()

    def _fail_gate(self, message: str) -> None:
        if self.stop_on_failure:
            raise RefreshStopped(message)
        log.warning("going on although %s", message)


def nightly_refresh(
    spark: SparkSession,
    input_dir: str,
    client: TextClient | None = None,
    forecaster: Forecaster = forecasting.DEFAULT_FORECASTER,
    stop_on_failure: bool = True,
    stop_after: str | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
    **run,
) -> DataFrame:
    """Run or resume the nightly refresh. An empty or rejected daily batch or a failed mart check stops it."""
    lake = Warehouse(spark, input_dir, **run)
    return NightlyRefresh(
        lake, client or OfflineClient(), forecaster, stop_on_failure, concurrency
    ).run(stop_after)


def ungated_nightly_refresh(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Run or resume the nightly refresh, logging quality gate failures instead of stopping on them."""
    return nightly_refresh(spark, input_dir, stop_on_failure=False, **options)
