"""Corpus size estimates that operators use to choose bucket and block counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed per-row overhead, so that empty documents also count toward a task's size.
ROW_OVERHEAD_BYTES = 64


def estimate_row_bytes() -> Column:
    """Estimate a document's in-memory size in bytes."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def estimate_corpus_bytes(docs: DataFrame, row_bytes: Column | None = None) -> int:
    """Estimate total bytes from the texts or a precomputed ``row_bytes``; return 1 if empty."""
    return (
        docs.agg(
            F.sum(estimate_row_bytes() if row_bytes is None else row_bytes)
        ).first()[0]
        or 1
    )
