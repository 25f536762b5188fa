"""Preserve a caller's passthrough columns across an operator."""

from pyspark.sql import DataFrame


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` by position so an operator's output cannot overwrite them.

    Use ``toDF(*docs.columns)`` to restore the original names.
    """
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"_{index}"
            for index, name in enumerate(docs.columns)
        )
    )
