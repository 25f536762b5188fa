"""Class weighting and classifier evaluation for rows with a ``label`` and a ``split`` of ``train`` or ``test``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Total and positive (label 1) row counts in the training split.
CLASS_COUNTS = (
    "array(count_if(split = 'train'), count_if(split = 'train' AND label = 1))"
)


def with_class_weights(
    samples: DataFrame, class_counts: list[int] | None = None
) -> DataFrame:
    """Add a ``weight`` column that balances labels 0 and 1 in the training split and is null for test rows.

    Pass the result of ``CLASS_COUNTS`` as ``class_counts`` to avoid recomputing it.
    """
    total, positives = class_counts or samples.selectExpr(CLASS_COUNTS).first()[0]
    weight = (
        f"try_divide({total}D, 2 * IF(label = 1, {positives}L, {total - positives}L))"
    )
    return samples.selectExpr("*", f"IF(split = 'train', {weight}, NULL) AS weight")


def accuracy_by_split(predictions: DataFrame) -> dict[str, float]:
    """Return the accuracy of the ``predicted`` label for each split, as a percentage."""
    return dict(
        predictions.groupBy("split")
        .agg(F.expr("100 * avg(int(predicted = label))"))
        .collect()
    )
