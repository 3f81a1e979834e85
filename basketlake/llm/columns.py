"""Keep the columns of a caller's table apart from those that an operator adds on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_names_aside(docs: DataFrame, *used: str) -> DataFrame:
    """Rename all columns but those ``used``, so that none bears a name an operator gives; ``toDF`` brings names back."""
    return docs.toDF(*[name if name in used else f"other {i}" for i, name in enumerate(docs.columns)])
