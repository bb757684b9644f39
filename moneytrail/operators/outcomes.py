"""Split rows into valid and rejected. Every step that can reject a row records why in a ``reason`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping the ``reason`` column."""
    return df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection reason."""
    return df.filter(F.col("reason").isNotNull())
