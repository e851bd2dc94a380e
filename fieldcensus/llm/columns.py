"""Keeping a caller's columns apart from those that an operator adds on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str], list[Column]]:
    """(the frame with its columns called in0, in1 and so on, their new names, columns that give the old names back)."""
    names = {c: f"in{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names, [F.col(new).alias(old) for old, new in names.items()]
