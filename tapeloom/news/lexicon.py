"""Lexicon-based sentiment scoring for headlines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.arithmetic import rounded_ratio
from tapeloom.functions.text import words
from tapeloom.sources.schemas import PROBABILITY

# Words that indicate positive or negative sentiment in a financial headline.
POSITIVE_WORDS = tuple(
    """surges beats jump grows raises upgrade record high breakthrough boosts confidence exceeds rallies strong
    revenue growth profit dividend partnership""".split()
)
NEGATIVE_WORDS = tuple(
    """plunges misses falls tumble loss warning downgrade layoffs investigation concerns lost disruptions cuts low
    collapse disappointing weak hurt restructuring""".split()
)

SCORE_COLUMNS = ("sentiment", "score_neg", "score_neu", "score_pos", "confidence")


def lexicon_sentiment(
    df: DataFrame,
    text_col: str = "headline",
    positive_words: Sequence[str] = POSITIVE_WORDS,
    negative_words: Sequence[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Add ``SCORE_COLUMNS`` based on the number of distinct positive and negative words in the text.

    The higher count determines the sentiment. Its score and the confidence are that count divided by the sum of both
    counts plus 0.1, which keeps the ratio below 1. Ties are neutral. Both word lists must be lowercase.
    """

    def count_matches(lexicon: Sequence[str]) -> Column:
        return F.size(
            F.array_intersect("_words", F.split(F.lit(" ".join(lexicon)), " "))
        )

    def select_by_sentiment(
        if_positive: str, if_negative: str, if_neutral: str
    ) -> Column:
        return F.expr(
            f"CASE WHEN _good > _bad THEN {if_positive} WHEN _good < _bad THEN {if_negative} ELSE {if_neutral} END"
        )

    scores = {
        "sentiment": select_by_sentiment("'POSITIVE'", "'NEGATIVE'", "'NEUTRAL'"),
        "score_neg": select_by_sentiment("1 - _share", "_share", "0.33").cast(
            PROBABILITY
        ),
        "score_neu": select_by_sentiment("0", "0", "0.34").cast(PROBABILITY),
        "score_pos": select_by_sentiment("_share", "1 - _share", "0.33").cast(
            PROBABILITY
        ),
        "confidence": select_by_sentiment("_share", "_share", "0.5").cast(PROBABILITY),
    }
    return (
        df.withColumn("_words", words(text_col))
        .withColumns(
            {
                "_good": count_matches(positive_words),
                "_bad": count_matches(negative_words),
            }
        )
        .withColumn(
            "_share",
            rounded_ratio("10 * greatest(_good, _bad)", "10 * (_good + _bad) + 1", 6),
        )
        .withColumns(scores)
        .drop("_words", "_good", "_bad", "_share")
    )
