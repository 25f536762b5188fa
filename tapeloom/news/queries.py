"""Entry points for the news jobs. ``**run`` options are passed to :class:`~tapeloom.warehouse.Warehouse`."""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.news import feeds, jobs, lexicon, vocabulary
from tapeloom.operators.spreading import repartition_for_parallelism
from tapeloom.sources.scratch import materialize
from tapeloom.warehouse import Warehouse


def extract_headlines(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Extract the first five item titles from each fetched feed."""
    headlines = feeds.extract_headlines(
        repartition_for_parallelism(
            Warehouse(spark, input_dir, **run).landed("news_feeds")
        )
    )
    return headlines.select("feed_id", "position", "symbol", "headline")


def lexicon_sentiment(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Score the labelled headlines with the lexicon, as a baseline for the model."""
    labelled = Warehouse(spark, input_dir, **run).landed("labelled_headlines")
    return lexicon.lexicon_sentiment(labelled, "text").select(
        "id", *lexicon.SCORE_COLUMNS
    )


def news_sentiment(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Score each active symbol's current headlines with the lexicon and append them to the score log."""
    appended = jobs.score_news(Warehouse(spark, input_dir, **run))
    return appended.select(
        "symbol",
        "position",
        "source",
        "headline",
        *lexicon.SCORE_COLUMNS,
        "analyzed_at",
    )


def build_vocabulary(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Build and save the vocabulary of the labelled headlines. Any previously saved model will be retrained."""
    warehouse = Warehouse(spark, input_dir, **run)
    vocabulary_table = warehouse.table(vocabulary.VOCABULARY)
    vocabulary_table.replace(
        vocabulary.build_vocabulary(warehouse.landed("labelled_headlines"))
    )
    return vocabulary_table.read()


def encode_headlines(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Encode the lexicon-scored headlines as token ids, with total and out-of-vocabulary token counts."""
    warehouse = Warehouse(spark, input_dir, **run)
    vocabulary_df = materialize(
        vocabulary.build_vocabulary(warehouse.landed("labelled_headlines"))
    )
    return vocabulary.encode_tokens(
        warehouse.scores.read().filter("scorer = 'lexicon'"), "headline", vocabulary_df
    ).selectExpr(
        "id",
        "token_ids",
        f"size(array_remove(token_ids, {vocabulary.PAD_ID}L)) AS word_count",
        f"size(token_ids) - size(array_remove(token_ids, {vocabulary.UNKNOWN_ID}L)) AS unknown_count",
    )


def headline_model_holdout(spark: SparkSession, input_dir: str, **run) -> DataFrame:
    """Evaluate the headline model on a 20% holdout of the labelled headlines."""
    return jobs.evaluate_headline_model(
        Warehouse(spark, input_dir, **run).landed("labelled_headlines")
    )


def headline_rescoring(
    spark: SparkSession, input_dir: str, only_new: bool = False, **run
) -> DataFrame:
    """Train or reload the headline model, rescore the last day's headlines, and append them to the score log."""
    return jobs.rescore_headlines(
        Warehouse(spark, input_dir, **run), only_new
    ).selectExpr(
        "sentiment_id",
        "symbol",
        "headline",
        "sentiment AS nn_sentiment",
        "confidence AS nn_confidence",
        "score_neg AS score_negative",
        "score_neu AS score_neutral",
        "score_pos AS score_positive",
        "analyzed_at",
    )
