"""Nightly data quality assertions on the marts."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.times import to_utc
from tapeloom.market.bars import LOAD_RULES
from tapeloom.quality import checks
from tapeloom.sources.schemas import create_local_dataframe
from tapeloom.warehouse import Warehouse

log = logging.getLogger(__name__)

# The marts are stale when their latest date is more than this many days old.
MAX_STALENESS_DAYS = 7

# Each rule is a SQL predicate that is true for failing rows.
VALUE_RULES = {
    "close_not_null": "close IS NULL",
    "price_positive": LOAD_RULES["close_not_positive"],
    "volume_positive": "volume <= 0",
    "high_low": LOAD_RULES["high_below_low"],
    "daily_return": LOAD_RULES["extreme_return"],
}
PERFORMANCE_RULES = {
    "performance_symbol_not_null": "symbol IS NULL",
    "performance_date_not_null": "date IS NULL",
    "performance_close_not_null": VALUE_RULES["close_not_null"],
    "performance_close_positive": VALUE_RULES["price_positive"],
    "performance_volume_positive": VALUE_RULES["volume_positive"],
    **{
        name: VALUE_RULES[name]
        for name in ("price_positive", "high_low", "daily_return")
    },
}
STATS_RULES = {
    "stats_symbol_not_null": "symbol IS NULL",
    "stats_volatility_not_null": "volatility IS NULL",
    "stats_total_days_positive": "total_days <= 0",
}


@dataclass(frozen=True)
class AssertionResults:
    """Failure counts keyed by assertion name."""

    failures: dict[str, int]

    @property
    def failed(self) -> list[str]:
        """The names of the failed assertions."""
        return [name for name, count in self.failures.items() if count]

    @property
    def passed(self) -> bool:
        """Whether all assertions passed, so downstream jobs can rely on the marts."""
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per assertion."""
        df = create_local_dataframe(
            spark, self.failures.items(), {"check_name": "string", "failures": "bigint"}
        )
        return df.selectExpr("*", "failures = 0 AS passed")


def count_mart_failures(
    summary: DataFrame, performance: DataFrame, stats: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ``check_name`` and ``failures`` for all 14 assertions. Each mart's row-level rules share one scan."""
    violations = {
        "recency": checks.recency(
            performance, "date", "day", MAX_STALENESS_DAYS, as_of, ignore_time=True
        ),
        "equal_rowcount": checks.compare_row_counts(performance, summary).filter(
            "diff_count > 0"
        ),
        "stats_symbol_unique": checks.unique(stats, "symbol"),
    }
    counts = [
        _count_violations(performance, PERFORMANCE_RULES),
        _count_violations(stats, STATS_RULES),
    ]
    counts += [
        df.selectExpr(f"'{name}' AS check_name", "count(*) AS failures")
        for name, df in violations.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def compute_gate_metrics(
    summary: DataFrame, performance: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row with the metrics and pass/fail flags of the ``recency`` and ``equal_rowcount`` assertions."""
    combined = performance.selectExpr("date", "true AS in_mart").union(
        summary.selectExpr("date(NULL)", "false")
    )
    return combined.selectExpr(
        "max(date) AS last_date",
        f"datediff(DATE '{to_utc(as_of).date()}', max(date)) AS days_since_last_update",
        f"(days_since_last_update > {MAX_STALENESS_DAYS}) IS NOT TRUE AS recency_passed",
        "count_if(NOT in_mart) AS source_rows",
        "count_if(in_mart) AS mart_rows",
        "source_rows = mart_rows AS rowcount_passed",
    )


def check_marts(lake: Warehouse) -> AssertionResults:
    """Run every assertion on the warehouse's marts, whether or not earlier ones fail."""
    counts = count_mart_failures(
        lake.daily_summary.read(),
        lake.performance.read(),
        lake.symbol_stats.read(),
        lake.as_of,
    )
    results = AssertionResults(dict(counts.collect()))
    for name in results.failed:
        log.warning("mart check %s has %d failures", name, results.failures[name])
    return results


def find_mart_violations(performance: DataFrame) -> DataFrame:
    """Return each performance row once for every value rule it violates."""
    projected = performance.select(
        "symbol", "date", "close", "high", "low", "volume", "daily_return"
    )
    return checks.find_rule_violations(projected, VALUE_RULES, "check_name")


def _count_violations(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    counts = df.agg(
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in rules.items()
        ]
    )
    return counts.unpivot([], list(rules), "check_name", "failures")
