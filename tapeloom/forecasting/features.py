"""Feature engineering and standardisation for the direction model."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tapeloom.market.gold import get_recent_ticks, build_snapshot_from_recent_ticks
from tapeloom.market.silver import LOOKBACK, TICK_KEY, enrich_ticks, build_tick_slicing
from tapeloom.market.watchlist import filter_to_active_symbols
from tapeloom.sources.schemas import create_local_dataframe
from tapeloom.sources.table import TableSpec, Table

FEATURES = {
    "price_change": "double(price_change)",
    "pct_change": "double(pct_change)",
    "ma5_ratio": "double(ma5) / double(price)",
    "ma20_ratio": "double(ma20) / double(price)",
    "volume_m": "volume / 1e6",
    "ma_gap": "double(ma5 - ma20) / double(ma20)",
}
# Feature values when the price is flat. Features not listed here have a baseline of 0.
FEATURE_BASELINES = {"ma5_ratio": 1, "ma20_ratio": 1}
Z_FEATURES = tuple(f"z_{name}" for name in FEATURES)

FEATURE_SCALING = TableSpec(
    "feature_scaling", {"feature": "string", "mean": "double", "scale": "double"}
)


def compute_tick_features(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute features for the valid ticks of active symbols, excluding each symbol's first tick.

    ``label`` is 1 if the next price is strictly higher and 0 otherwise. It is null for each symbol's latest tick, which
    is used for inference.
    """
    active_ticks = filter_to_active_symbols(
        ticks.select("id", *TICK_KEY, "price", "volume"), watchlist
    )
    enriched = enrich_ticks(
        active_ticks, build_tick_slicing(ticks), next_price=True
    ).filter("price_change IS NOT NULL")
    feature_exprs = [f"{expr} AS {name}" for name, expr in FEATURES.items()]
    return enriched.selectExpr(
        *TICK_KEY, "price", *feature_exprs, "int(next_price > price) AS label"
    )


def compute_latest_features(
    ticks: DataFrame, watchlist: DataFrame, num_ticks: int = LOOKBACK + 1
) -> DataFrame:
    """Compute features for each active symbol's latest tick, using only its most recent ticks.

    ``samples`` is the number of labelled samples in the symbol's last ``num_ticks`` ticks.
    """
    recent_ticks = get_recent_ticks(
        filter_to_active_symbols(ticks, watchlist), num_ticks
    )
    change = F.expr(
        "min_by(price, position) - max(IF(position = 2, price, NULL)) AS price_change"
    )
    snapshot = build_snapshot_from_recent_ticks(
        recent_ticks, change, F.expr("count(*) - 2 AS samples")
    ).filter("samples >= 0")
    return snapshot.selectExpr(
        "symbol",
        "price",
        "samples",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def filter_labelled_samples(features_df: DataFrame) -> DataFrame:
    """Return the feature rows with a non-null label, dropping the ``price`` column."""
    return features_df.filter("label IS NOT NULL").drop("price")


@dataclass(frozen=True)
class FeatureScaler:
    """Standard scaler holding each feature's mean and scale, computed over all rows it was fitted on."""

    statistics: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Iterable[str] = FEATURES) -> FeatureScaler:
        """Compute each column's mean and population standard deviation. Constant columns get scale 1 and map to 0."""
        return cls.of(df.selectExpr(cls.aggregate(columns)).first()[0])

    @staticmethod
    def aggregate(columns: Iterable[str] = FEATURES) -> str:
        """Build one SQL struct expression for the statistics, so they can share a pass with other aggregates."""
        stat_exprs = [
            f"""IF(min({name}) < max({name}), array(avg({name}), stddev_pop({name})),
                   array(coalesce(min({name}), 0D), 1D)) AS {name}"""
            for name in columns
        ]
        return f"struct({', '.join(stat_exprs)})"

    @classmethod
    def of(cls, stats_row: Row) -> FeatureScaler:
        """Create a scaler from the result of the :meth:`aggregate` expression."""
        return cls({name: tuple(stats) for name, stats in stats_row.asDict().items()})

    @classmethod
    def load(cls, table: Table) -> FeatureScaler:
        """Load a scaler from saved statistics."""
        return cls(
            {row.feature: (row.mean, row.scale) for row in table.read().collect()}
        )

    def save(self, table: Table) -> None:
        """Overwrite the saved statistics."""
        rows = [(name, mean, scale) for name, (mean, scale) in self.statistics.items()]
        table.replace(
            create_local_dataframe(table.spark, rows, FEATURE_SCALING.columns)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add each feature's standardised value as ``z_<feature>``."""
        exprs = [
            f"({name} - ({mean!r}D)) / {scale!r}D AS z_{name}"
            for name, (mean, scale) in self.statistics.items()
        ]
        return df.selectExpr("*", *exprs)
