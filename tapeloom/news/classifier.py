"""Three-class headline sentiment classifier: naive Bayes on unigrams and bigrams.

Bigrams capture the word order that matters in a headline, such as "not on" or "cuts costs". Training counts terms in a
single pass, and both the vocabulary and the weights are tables, so neither has to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.news.vocabulary import (
    INPUT_WORDS,
    PAD_ID,
    UNKNOWN_ID,
    VOCABULARY,
    encode_tokens,
)
from tapeloom.operators.joins import lookup_join
from tapeloom.sources.scratch import materialize
from tapeloom.sources.table import TableSpec
from tapeloom.warehouse import Warehouse

# Sentiment names, indexed by zero-based label.
LABELS = ("NEGATIVE", "NEUTRAL", "POSITIVE")
_CLASSES = tuple(label.lower() for label in LABELS)

# Weights are log-likelihoods stored as fixed-point integers, so their sums do not depend on row order.
WEIGHT_SCALE = 1_000_000
TERM_WEIGHTS = TableSpec(
    "headline_term_weights", {"term": "bigint", **dict.fromkeys(_CLASSES, "bigint")}
)

# Bias term, added once to every text. Its weights are the class priors.
_PRIOR_TERM = PAD_ID


def filter_valid_examples(labelled_df: DataFrame) -> DataFrame:
    """Return the labelled headlines with non-null text and a valid label."""
    return labelled_df.filter(
        f"text IS NOT NULL AND label BETWEEN 0 AND {len(LABELS) - 1}"
    )


@dataclass(frozen=True)
class HeadlineModel:
    """A vocabulary and the term weights trained on its token ids."""

    vocabulary: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, encoded_df: DataFrame, vocabulary: DataFrame) -> HeadlineModel:
        """Fit the model with add-one smoothing on rows with a ``label`` and ``token_ids`` from ``vocabulary``."""
        class_count_aggs = [
            F.expr(f"count_if(label = {label}) + 1 AS {name}")
            for label, name in enumerate(_CLASSES)
        ]
        counts_df = materialize(
            _extract_terms(encoded_df, "label").groupBy("term").agg(*class_count_aggs)
        )
        class_totals = counts_df.selectExpr(
            *[f"coalesce(sum({name}), 1)" for name in _CLASSES]
        ).first()
        weight_exprs = [
            f"bigint(rint({WEIGHT_SCALE} * ln({name} / IF(term = {_PRIOR_TERM}, 1, {total}L)))) AS {name}"
            for name, total in zip(_CLASSES, class_totals)
        ]
        return cls(vocabulary, counts_df.selectExpr("term", *weight_exprs))

    @classmethod
    def load(cls, warehouse: Warehouse) -> HeadlineModel | None:
        """Load the saved model, or return ``None`` if no weights match the current vocabulary version."""
        vocabulary_table = warehouse.table(VOCABULARY)
        weights_table = warehouse.table(TERM_WEIGHTS)
        if (
            weights_table.version.notes.get("vocabulary")
            != vocabulary_table.version.number
        ):
            return None
        return cls(vocabulary_table.read(), weights_table.read())

    def save(self, warehouse: Warehouse) -> None:
        """Save the vocabulary, then the weights with the vocabulary version in their metadata."""
        vocabulary_table = warehouse.table(VOCABULARY)
        vocabulary_table.replace(self.vocabulary)
        warehouse.table(TERM_WEIGHTS).replace(
            self.weights, notes={"vocabulary": vocabulary_table.version.number}
        )

    def classify(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add the predictions from :meth:`classify_encoded` to rows with a unique ``id`` and a text column."""
        return df.join(
            self.classify_encoded(encode_tokens(df, text_column, self.vocabulary)), "id"
        )

    def classify_encoded(
        self, encoded_df: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Return the class ``probabilities``, ``predicted`` label and ``confidence`` for each ``id``.

        A headline's terms are highly correlated, so its class scores are divided by the square root of the term count.
        This calibrates the confidence to approximate the accuracy without changing the predicted label.
        """
        class_scores_sql = ", ".join(
            f"coalesce(try_divide(sum({name}), {WEIGHT_SCALE} * sqrt(count({name}))), 0)"
            for name in _CLASSES
        )
        return (
            lookup_join(
                _extract_terms(encoded_df, "id", *passthrough_columns),
                self.weights,
                "term",
            )
            .groupBy("id", *passthrough_columns)
            .agg(F.expr(f"array({class_scores_sql}) AS evidence"))
            .selectExpr(
                "*",
                "transform(evidence, own -> exp(own - array_max(evidence))) AS odds",
            )
            .selectExpr(
                "*",
                "transform(odds, own -> own / reduce(odds, 0D, (a, b) -> a + b)) AS probabilities",
            )
            .selectExpr(
                "* EXCEPT (evidence, odds)",
                "int(array_position(evidence, array_max(evidence))) - 1 AS predicted",
                "array_max(probabilities) AS confidence",
            )
        )


def _extract_terms(encoded_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per text and distinct ``term``: in-vocabulary token ids, their bigram hashes and the bias term."""
    unigrams = f"filter(token_ids, a -> a > {UNKNOWN_ID})"
    bigrams = f"""array_compact(zip_with(token_ids, slice(token_ids, 2, {INPUT_WORDS}),
                                       (a, b) -> IF(a > {UNKNOWN_ID} AND b > {UNKNOWN_ID}, xxhash64(a, b), NULL)))"""
    return encoded_df.selectExpr(
        *passthrough_columns,
        f"explode(array_union(array({_PRIOR_TERM}L), concat({unigrams}, {bigrams}))) AS term",
    )
