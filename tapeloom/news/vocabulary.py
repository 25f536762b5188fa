"""Word ids for the headline model. The vocabulary is a table, so it has no size limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.text import words
from tapeloom.operators.joins import lookup_join
from tapeloom.operators.windows import with_row_number
from tapeloom.sources.schemas import create_local_dataframe
from tapeloom.sources.scratch import materialize
from tapeloom.sources.table import TableSpec

VOCABULARY = TableSpec("headline_vocabulary", {"word": "string", "word_id": "bigint"})

PAD_ID, UNKNOWN_ID = 0, 1
# The model's input has room for this many words.
INPUT_WORDS = 20


def build_vocabulary(texts: DataFrame, text: str = "text") -> DataFrame:
    """Number all distinct words from 2 in order of first appearance, by row ``id`` and then by place in the text."""
    occurrences = texts.select("id", F.posexplode(words(text)).alias("place", "word"))
    # As one number rather than a pair, the minimum is found by hashing instead of by sorting every occurrence.
    first_seen = occurrences.groupBy("word").agg(
        F.expr(f"min(id * {2**31}BD + place) AS first_seen")
    )
    numbered = with_row_number(materialize(first_seen), ["first_seen"])
    reserved = create_local_dataframe(
        texts.sparkSession,
        [("<PAD>", PAD_ID), ("<UNK>", UNKNOWN_ID)],
        VOCABULARY.columns,
    )
    return numbered.selectExpr(
        "word", f"position + {UNKNOWN_ID} AS word_id"
    ).unionByName(reserved)


def encode_tokens(
    texts: DataFrame, text: str, vocabulary: DataFrame, length: int = INPUT_WORDS
) -> DataFrame:
    """Add ``token_ids``, the model's fixed-length input: the ids of the first words, then padding. ``id`` is unique."""
    tokens = texts.select(
        "id", F.posexplode(F.slice(words(text), 1, length)).alias("place", "word")
    )
    slots = ", ".join(
        f"max(IF(place = {i}, coalesce(word_id, {UNKNOWN_ID}), {PAD_ID}))"
        for i in range(length)
    )
    encoded = (
        lookup_join(tokens, vocabulary, "word")
        .groupBy("id")
        .agg(F.expr(f"array({slots}) AS token_ids"))
    )
    padded = F.expr(f"coalesce(token_ids, array_repeat({PAD_ID}L, {length}))")
    return texts.join(encoded, "id", "left").withColumn("token_ids", padded)
