"""Per-symbol views over the warehouse layers and log tables.

Each log is reduced to a few rows per symbol before joining, so high-volume symbols do not skew the joins.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.forecasting.evaluation import accuracy_by_symbol
from tapeloom.functions.arithmetic import rounded_mean
from tapeloom.news.jobs import get_recent_scores
from tapeloom.operators.slicing import Slicing
from tapeloom.operators.topk import latest, latest_n
from tapeloom.operators.windows import row_number, with_window_metrics

VIEW_ROW_LIMIT = 5


def filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Filter rows by the uppercased ``symbol``, or return all rows if it is ``None``."""
    return df if symbol is None else df.filter(F.col("symbol") == symbol.upper())


def left_join_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Left join ``others`` to ``df`` on ``symbol``. Each of ``others`` must have at most one row per symbol."""
    for other in others:
        df = df.join(other, "symbol", "left")
    return df


def dashboard(
    snapshot: DataFrame,
    scores: DataFrame,
    forecasts: DataFrame,
    directions: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """Join each snapshot row with the symbol's latest lexicon score, forecast, direction prediction and report."""
    return left_join_all(
        snapshot.selectExpr(
            "symbol", "price", "ma5", "ma20", "ma5_signal", "pct_change"
        ),
        latest(scores.filter("scorer = 'lexicon'"), "analyzed_at").selectExpr(
            "symbol", "sentiment", "confidence AS sentiment_confidence"
        ),
        latest(forecasts, "predicted_at").selectExpr(
            "symbol",
            "predicted_direction AS lstm_direction",
            "predicted_change AS lstm_change",
        ),
        latest(directions, "predicted_at").selectExpr(
            "symbol", "predicted_dir AS nn_direction"
        ),
        latest(reports, "generated_at").selectExpr("symbol", "report AS llm_report"),
    )


def prices_view(bronze: DataFrame, snapshot: DataFrame, limit: int = 10) -> DataFrame:
    """Return each symbol's most recently ingested raw ticks, including invalid ones, joined with its snapshot."""
    ticks = _get_latest_raw_ticks(bronze, limit).selectExpr(
        "symbol",
        "position",
        "id",
        "price",
        "open",
        "high",
        "low",
        "volume",
        "event_time",
        "ingested_at",
    )
    snapshot_metrics = snapshot.selectExpr(
        "symbol",
        "event_time AS snapshot_time",
        "volume AS snapshot_volume",
        "price AS snapshot_price",
        "ma5",
        "ma20",
        "pct_change",
        "ma5_signal",
    )
    return left_join_all(ticks, snapshot_metrics)


def sentiment_view(scores: DataFrame) -> DataFrame:
    """Return each symbol's latest lexicon and model scores, ranked separately for each scorer."""
    valid_scores = scores.filter(
        "symbol IS NOT NULL AND scorer IN ('lexicon', 'model')"
    )
    latest_scores = latest_n(
        valid_scores, "analyzed_at", VIEW_ROW_LIMIT, ["symbol", "scorer"]
    )
    return latest_scores.selectExpr(
        "symbol",
        "scorer",
        "position",
        "id",
        "headline",
        "sentiment",
        "confidence",
        "analyzed_at",
    )


def predictions_view(forecasts: DataFrame, directions: DataFrame) -> DataFrame:
    """Join each symbol's latest forecasts with its latest direction prediction and its accuracy to date.

    A symbol that has direction predictions but no forecasts gets one row with position 0.
    """
    latest_forecasts = latest_n(forecasts, "predicted_at", VIEW_ROW_LIMIT).selectExpr(
        "symbol",
        "position",
        "current_price",
        "predicted_price",
        "predicted_change",
        "predicted_direction",
        "actual_price",
        "direction_correct",
        "predicted_at",
        "evaluated_at",
    )
    latest_direction = latest(
        directions.filter("symbol IS NOT NULL"), "predicted_at"
    ).selectExpr(
        "symbol",
        "predicted_dir",
        "confidence",
        "prob_up",
        "prob_down",
        "predicted_at AS called_at",
    )
    view = left_join_all(latest_forecasts, accuracy_by_symbol(forecasts)).join(
        latest_direction, "symbol", "full"
    )
    columns = [
        *latest_forecasts.columns,
        *latest_direction.columns[1:],
        "total",
        "correct",
        "avg_error",
    ]
    return view.fillna(0, ["position", "total"]).selectExpr(*columns)


def latest_report(reports: DataFrame) -> DataFrame:
    """Return the latest generated report for each symbol."""
    return latest(reports, "generated_at").select(
        "symbol", "report", "model", "generated_at"
    )


def sentiment_summary(scores: DataFrame, as_of: datetime) -> DataFrame:
    """Return each symbol's mean model scores and most frequent label over the last day. Ties break alphabetically."""
    return (
        get_recent_scores(scores, "model", as_of)
        .filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            rounded_mean("score_pos", 6, 3).alias("avg_positive"),
            rounded_mean("score_neg", 6, 3).alias("avg_negative"),
            rounded_mean("confidence", 6, 3).alias("avg_confidence"),
            F.mode("sentiment", deterministic=True).alias("dominant"),
        )
    )


def scorer_agreement(scores: DataFrame) -> DataFrame:
    """Count headlines by lexicon label and latest model label. Missing labels are reported as ``NONE``."""
    model_scores = scores.filter("scorer = 'model' AND sentiment_id IS NOT NULL")
    latest_model_scores = latest(
        model_scores, "analyzed_at", ["sentiment_id"]
    ).selectExpr("sentiment_id AS id", "sentiment AS rescored", "confidence")
    return (
        scores.filter("scorer = 'lexicon'")
        .select("id", "sentiment")
        .join(latest_model_scores, "id", "left")
        .groupBy(
            F.expr("coalesce(sentiment, 'NONE') AS lexicon_sentiment"),
            F.expr("coalesce(rescored, 'NONE') AS model_sentiment"),
        )
        .agg(
            F.expr("count(*) AS headlines"),
            F.expr("avg(double(confidence)) AS avg_model_confidence"),
        )
    )


def _get_latest_raw_ticks(bronze: DataFrame, limit: int) -> DataFrame:
    """Return each symbol's latest raw ticks, ranking in slices if ``limit`` is too large to apply map-side."""
    if limit <= int(
        bronze.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return latest_n(bronze, "ingested_at", limit)
    slicing = Slicing.fit(bronze, ["symbol"], ["-unix_micros(ingested_at)", "~id"])
    ranked_ticks = with_window_metrics(
        bronze, slicing, {"position": row_number()}
    ).filter(f"position <= {limit:d}")
    return ranked_ticks.withColumn("position", F.col("position").cast("int"))
