"""Document keys, and helpers for joining per-document results back to the input rows.

A document is identified by the composite key of its ``doc_id`` and a hash of its text. Null or
duplicate ids need no special handling: rows are the same document only if both parts match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillwatt.llm.screening import join_stored

KEY = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def _key_columns() -> list[Column]:
    return [F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key columns and ``text``."""
    return docs.select(*_key_columns(), "text")


def only(
    texts: DataFrame,
    stored_df: DataFrame,
    row_bytes: Column | int = 64,
    step: bool = False,
) -> DataFrame:
    """Inner-join keyed texts to a materialized table on the document key."""
    return join_stored(
        texts, stored_df, KEY, "inner", row_bytes, null_safe=True, step=step
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, row_bytes: Column | int = 64
) -> DataFrame:
    """Left-join materialized findings to the documents on the document key.

    Each input row is nested in a ``doc`` struct to avoid column name collisions with the findings.
    """
    keyed_docs = docs.select(F.struct("*").alias("doc"), *_key_columns())
    return join_stored(keyed_docs, findings, KEY, "left", row_bytes, null_safe=True)
