"""Jobs that score headline sentiment and append the results to the score log."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.keys import holdout_split
from tapeloom.functions.times import timestamp_literal
from tapeloom.market.watchlist import get_active_symbols
from tapeloom.news.classifier import LABELS, HeadlineModel, filter_valid_examples
from tapeloom.news.feeds import get_current_headlines
from tapeloom.news.lexicon import lexicon_sentiment
from tapeloom.news.vocabulary import build_vocabulary, encode_tokens
from tapeloom.operators.holdout import accuracy_by_split
from tapeloom.sources.logs import append_run
from tapeloom.sources.scratch import materialize
from tapeloom.warehouse import Warehouse

log = logging.getLogger(__name__)


def get_recent_scores(scores: DataFrame, scorer: str, as_of: datetime) -> DataFrame:
    """Return the given scorer's rows with ``analyzed_at`` later than ``as_of`` minus one day (no upper bound)."""
    return scores.filter(
        (F.col("scorer") == scorer)
        & (F.col("analyzed_at") > timestamp_literal(as_of - timedelta(days=1)))
    )


def score_news(warehouse: Warehouse) -> DataFrame:
    """Score each active symbol's current headlines with the lexicon and return the rows appended to the score log."""
    headlines = get_current_headlines(
        get_active_symbols(warehouse.watchlist.read()),
        warehouse.landed("news_feeds"),
        warehouse.scores.read(),
    )
    scored = lexicon_sentiment(headlines).withColumns(
        {"scorer": F.lit("lexicon"), "analyzed_at": timestamp_literal(warehouse.as_of)}
    )
    return append_run(
        warehouse.scores,
        warehouse.run_name("news_sentiment"),
        scored,
        ["symbol", "position"],
    )


def fit_or_load_headline_model(warehouse: Warehouse) -> HeadlineModel:
    """Load the saved headline model, or train one on all labelled headlines and save it if none exists."""
    model = HeadlineModel.load(warehouse)
    if model is None:
        examples = filter_valid_examples(warehouse.landed("labelled_headlines"))
        vocabulary = materialize(build_vocabulary(examples))
        model = HeadlineModel.fit(
            encode_tokens(examples, "text", vocabulary), vocabulary
        )
        if examples.isEmpty():
            log.warning(
                "there are no labelled headlines, so the model gives even odds and is not saved"
            )
        else:
            model.save(warehouse)
            log.info("trained and saved the headline model")
    return model


def rescore_headlines(warehouse: Warehouse, only_new: bool = False) -> DataFrame:
    """Rescore the last day's lexicon-scored headlines with the model and return the rows appended to the score log.

    If ``only_new`` is set, skip headlines that have already been rescored.
    """
    scores = warehouse.scores.read()
    recent = get_recent_scores(scores, "lexicon", warehouse.as_of).select(
        "id", "symbol", "headline"
    )
    if only_new:
        recent = recent.join(
            scores.selectExpr("sentiment_id AS id").distinct(), "id", "left_anti"
        )
    predictions = fit_or_load_headline_model(warehouse).classify(recent, "headline")
    rescored = predictions.selectExpr(
        "'model' AS scorer",
        "id AS sentiment_id",
        "symbol",
        "headline",
        f"array{LABELS}[predicted] AS sentiment",
        "probabilities[0] AS score_neg",
        "probabilities[1] AS score_neu",
        "probabilities[2] AS score_pos",
        "confidence",
    )
    timestamped = rescored.withColumn("analyzed_at", timestamp_literal(warehouse.as_of))
    return append_run(
        warehouse.scores,
        warehouse.run_name("headline_rescoring"),
        timestamped,
        ["sentiment_id"],
    )


def evaluate_headline_model(
    labelled: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Fit a vocabulary and model on the training split, classify all examples, and log train and test accuracy."""
    examples = filter_valid_examples(labelled).withColumn(
        "split", holdout_split(["id"], test_fraction, seed)
    )
    vocabulary = materialize(build_vocabulary(examples.filter("split = 'train'")))
    encoded = materialize(encode_tokens(examples, "text", vocabulary).drop("text"))
    model = HeadlineModel.fit(encoded.filter("split = 'train'"), vocabulary)
    predictions = materialize(
        model.classify_encoded(encoded, "label", "split").drop("probabilities")
    )
    log.info("headline model accuracy in percent: %s", accuracy_by_split(predictions))
    return predictions
