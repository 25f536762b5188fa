"""Detect licence notices with a trained paragraph classifier, using only built-in DataFrame functions.

A multinomial logistic regression over binary unigram and bigram features assigns each paragraph a licence family or
``unknown``. The softmax temperature and the ``unknown`` logit shift are calibrated on held-out examples. A prediction
is confirmed only if the paragraph contains most of the bigrams in one of that family's templates.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm.licence_texts import UNKNOWN, build_labelled_texts
from tapeloom.sources.scratch import materialize

MAX_TRAINING_CHARS = 500_000

# Split only on line breaks that end a sentence or precede a blank line, so hard-wrapped notices stay intact.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"
_WORD = r"[\p{L}\p{N}]+"
_NOTICE_CANDIDATE_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permi[st]|public domain|proprietary| under "
)
_VARIANTS = 5
_HELD_OUT_VARIANT = 4
_DROP_ONE_WORD_IN = 12
_TEMPERATURES = (0.4, 0.5, 0.6, 0.7, 0.85, 1.0, 1.25, 1.5, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """A trained classifier: its classes (``unknown`` first), intercepts, and weight and template tables.

    The size of both tables is bounded by the size of the labelled training texts.
    """

    families: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: DataFrame  # Columns: gram, weights (one per class)
    templates: (
        DataFrame  # Columns: family, templates (each an array of distinct bigrams)
    )
    temperature: float = 1.0
    unknown_shift: float = 0.0


def train_licence_model(
    background_docs: DataFrame,
    labelled_texts: Sequence[tuple[str, str]] | None = None,
    sample_documents: int = 200,
) -> LicenceModel:
    """Train a classifier on ``(family, text)`` pairs, defaulting to the built-in texts for fourteen families.

    ``labelled_texts`` may total up to ``MAX_TRAINING_CHARS`` characters and is the only source of the vocabulary. Each
    text is augmented with word dropout. Paragraphs from about ``sample_documents`` rows of ``background_docs``,
    excluding possible notices, are added as ``unknown`` examples. One fifth of the examples is held out for
    calibration. Rows are sampled by a hash of id and text and deduplicated by text, so null or duplicate ids cannot
    inflate the sample.
    """
    labelled_texts = (
        build_labelled_texts() if labelled_texts is None else labelled_texts
    )
    families = (UNKNOWN, *sorted({family for family, _ in labelled_texts} - {UNKNOWN}))
    if (
        len(families) < 2
        or sum(len(text) for _, text in labelled_texts) > MAX_TRAINING_CHARS
    ):
        raise ValueError(
            f"the wording must name a family and have at most {MAX_TRAINING_CHARS} characters"
        )
    spark = background_docs.sparkSession
    rows = [
        {"label": families.index(family), "family": family, "text": text}
        for family, text in labelled_texts
    ]
    texts_df = _create_literal_df(
        spark, rows, "label int, family string, text string"
    ).withColumn("words", _words("text"))

    stop_words = set(StopWordsRemover.loadDefaultStopWords("english")) - {"no", "not"}
    vocabulary = sorted(
        {row.gram for row in _explode_ngrams(texts_df, []).distinct().collect()}
        - stop_words
    )
    examples_df = materialize(
        _build_training_examples(
            texts_df, background_docs, sample_documents
        ).repartition(2)
    )
    training_df = examples_df.filter(F.col("variant") != _HELD_OUT_VARIANT).withColumn(
        "grams", F.concat("words", _bigrams())
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=1000,
        tol=1e-4,
    )
    lr_model = estimator.fit(vectorizer.transform(training_df))

    coefficients = lr_model.coefficientMatrix.toArray().T.round(5).tolist()
    rows = [
        {"gram": ngram, "weights": weights}
        for ngram, weights in zip(vocabulary, coefficients)
    ]
    weights_df = _create_literal_df(spark, rows, "gram string, weights array<double>")
    templates_agg = F.collect_set(F.array_distinct(_bigrams())).alias("templates")
    templates_df = texts_df.filter("label > 0").groupBy("family").agg(templates_agg)
    model = LicenceModel(
        families,
        tuple(lr_model.interceptVector.toArray().tolist()),
        weights_df,
        materialize(templates_df),
    )
    return _calibrate(model, examples_df.filter(F.col("variant") == _HELD_OUT_VARIANT))


def classify_paragraphs(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.7
) -> DataFrame:
    """Return the paragraphs for which the model predicts a licence family.

    The output columns are ``doc_id``, ``text_hash``, ``paragraph`` (zero-based), ``family``, its ``probability``, the
    ``similarity`` to its closest template (the fraction of that template's bigrams found in the paragraph) and
    ``confirmed`` (whether the similarity is at least ``min_similarity``).
    """
    keys = ["doc_id", "text_hash", "paragraph"]
    logits_df = _compute_logits(
        _split_paragraphs(
            docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        ),
        keys,
        model,
    )
    scored_df = logits_df.withColumn(
        "chances",
        _calibrated_softmax(F.lit(model.temperature), F.lit(model.unknown_shift)),
    )
    family = F.element_at(
        F.lit(list(model.families)),
        F.expr("int(array_position(chances, array_max(chances)))"),
    )
    predictions_df = scored_df.select(
        *keys,
        "grams",
        family.alias("family"),
        F.array_max("chances").alias("probability"),
    )
    similarities_expr = "transform(templates, pairs -> try_divide(size(array_intersect(pairs, grams)), size(pairs)))"
    similarity_df = predictions_df.join(
        F.broadcast(model.templates), "family"
    ).selectExpr(
        *keys,
        "family",
        "probability",
        f"coalesce(array_max({similarities_expr}), 0) AS similarity",
    )
    return similarity_df.withColumn("confirmed", F.col("similarity") >= min_similarity)


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.7
) -> DataFrame:
    """Aggregate the output of ``classify_paragraphs`` into one result per input row.

    Returns ``doc_id``; the ``family``, ``probability`` and ``similarity`` of the most probable confirmed notice; all
    confirmed ``families``, sorted and comma-separated; ``n_notices``; and ``n_unconfirmed``, the number of predictions
    that matched no template. If there is no confirmed notice, as for a null or empty text, the family is ``unknown``
    and the probability and similarity are null. Ties on probability go to the highest similarity, then to the last
    family in alphabetical order. Texts are never truncated. Duplicate rows and rows with a null id each get the result
    for their text. Other columns are ignored.
    """
    paragraphs_df = classify_paragraphs(docs, model, min_similarity)
    summary_df = paragraphs_df.groupBy(F.col("doc_id").alias("id"), "text_hash").agg(
        F.expr(
            "max(struct(probability, similarity, family)) FILTER (WHERE confirmed) AS best"
        ),
        F.expr("array_sort(collect_set(family) FILTER (WHERE confirmed)) AS families"),
        F.expr("count_if(confirmed) AS n_notices"),
        F.expr("count_if(NOT confirmed) AS n_unconfirmed"),
    )
    doc_keys_df = docs.select("doc_id", F.xxhash64("text").alias("own_hash"))
    return doc_keys_df.join(
        summary_df, F.expr("doc_id <=> id AND own_hash = text_hash"), "left"
    ).selectExpr(
        "doc_id",
        f"coalesce(best.family, '{UNKNOWN}') AS family",
        "best.probability",
        "best.similarity",
        "concat_ws(',', families) AS families",
        "coalesce(n_notices, 0) AS n_notices",
        "coalesce(n_unconfirmed, 0) AS n_unconfirmed",
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from a JSON literal parsed in the JVM, to avoid starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return materialize(spark.range(1, numPartitions=1).select(F.inline(parsed)))


def _words(column: str) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(column), F.lit("licenc"), F.lit("licens")), F.lit(_WORD), 0
    )


def _bigrams() -> Column:
    return F.expr(
        "transform(slice(words, 2, size(words)), (word, place) -> concat(words[place], ' ', word))"
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs_df = docs.select(
        "*",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "wording"),
    )
    return paragraphs_df.withColumn("words", _words("wording")).drop("text", "wording")


def _explode_ngrams(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per unigram and bigram.

    Uses generators because they support whole-stage codegen, unlike higher-order array functions.
    """
    words_df = df.selectExpr(*keys, "words", "posexplode_outer(words) AS (place, word)")
    ngrams_df = words_df.selectExpr(
        *keys, "explode(array(word, concat(word, ' ', get(words, place + 1)))) AS gram"
    )
    return ngrams_df.filter("gram IS NOT NULL")


def _compute_logits(df: DataFrame, keys: list[str], model: LicenceModel) -> DataFrame:
    """Return the in-vocabulary ``grams`` and the class ``logits`` for each key.

    Rows with no in-vocabulary n-grams are omitted and treated as ``unknown``.
    """
    known_ngrams_df = _explode_ngrams(df, keys).join(
        F.broadcast(model.weights.select("gram")), "gram"
    )
    weighted_df = (
        known_ngrams_df.repartition(*keys)
        .distinct()
        .join(F.broadcast(model.weights), "gram")
    )
    logit_exprs = [
        F.sum(F.col("weights")[label]) + intercept
        for label, intercept in enumerate(model.intercepts)
    ]
    return weighted_df.groupBy(*keys).agg(
        F.collect_list("gram").alias("grams"), F.array(logit_exprs).alias("logits")
    )


def _calibrated_softmax(temperature: Column, unknown_shift: Column) -> Column:
    """Return the softmax of ``logits`` after applying the ``unknown`` shift and temperature scaling."""
    shifted_logits = F.transform(
        "logits",
        lambda logit, label: logit + F.when(label == 0, unknown_shift).otherwise(0),
    )
    exp_logits = F.transform(
        shifted_logits,
        lambda logit: F.exp((logit - F.array_max("logits")) / temperature),
    )

    def normalize(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda x: x / total),
        )

    return F.transform(F.array(exp_logits), normalize)[0]


def _build_training_examples(
    texts_df: DataFrame, background_docs: DataFrame, sample_documents: int
) -> DataFrame:
    keep_word_expr = f"(word, place) -> variant = 0 OR pmod(xxhash64(text, variant, place), {_DROP_ONE_WORD_IN}) > 0"
    variants_df = texts_df.selectExpr(
        "*", f"explode(sequence(0, {_VARIANTS - 1})) AS variant"
    )
    augmented_df = variants_df.selectExpr(
        "label", "variant", f"filter(words, {keep_word_expr}) AS words"
    )
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(background_docs.count(), 1)))
        < sample_documents
    )
    paragraphs_df = _split_paragraphs(
        background_docs.filter(is_sampled).select("text").distinct()
    )
    paragraphs_df = paragraphs_df.filter(
        ~F.array_join("words", " ").rlike(_NOTICE_CANDIDATE_PATTERN)
    )
    negatives_df = paragraphs_df.selectExpr(
        "0 AS label", f"pmod(hash(words), {_VARIANTS}) AS variant", "words"
    )
    # Paragraphs with no in-vocabulary n-grams are never scored, so train the model to label them unknown as well.
    empty_examples_df = variants_df.selectExpr(
        "0 AS label", "variant", "slice(words, 1, 0) AS words"
    ).distinct()
    return (
        augmented_df.union(negatives_df)
        .union(empty_examples_df)
        .withColumn("example", F.monotonically_increasing_id())
    )


def _calibrate(model: LicenceModel, held_out_df: DataFrame) -> LicenceModel:
    """Grid search for the temperature and ``unknown`` shift that minimise log loss on the held-out examples."""
    grid_df = (
        _compute_logits(held_out_df, ["example", "label"], model)
        .withColumn("temperature", F.explode(F.lit(list(_TEMPERATURES))))
        .withColumn("unknown_shift", F.explode(F.lit(list(_UNKNOWN_SHIFTS))))
    )
    label_probability = _calibrated_softmax(
        F.col("temperature"), F.col("unknown_shift")
    )[F.col("label")]
    losses_df = grid_df.groupBy("temperature", "unknown_shift").agg(
        F.avg(-F.log(label_probability + 1e-12)).alias("loss")
    )
    best_params = losses_df.orderBy("loss", "temperature", "unknown_shift").first()
    return (
        model
        if best_params is None
        else replace(
            model,
            temperature=best_params.temperature,
            unknown_shift=best_params.unknown_shift,
        )
    )
