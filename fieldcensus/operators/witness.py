"""Witnesses: each top-level column's first non-null value in scan order.

Every column picks its witness independently, so two samples may come from
different rows. The whole choice is one global aggregate of
``min_by(column, ordering)`` in which the ordering is nulled wherever the column
is null; Spark runs it as a partial aggregate in every task and a final merge,
so no source row ever leaves the executors. Empty strings, arrays and maps and
structs of nulls are values, so they can be witnesses. With no rows at all the
aggregate still returns one row of nulls, which lists every column from its
schema alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.operators.order import ORDER_COL
from fieldcensus.operators.records import qcol


def witness_column(i: int) -> str:
    return f"__w{i}"


def witness_row(window: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """One row: for field i, ``__w{i}`` is its witness.

    ``window`` must carry the ``__scan_order`` column of ``scan_window``.
    """
    aggs: list[Column] = []
    for i, f in enumerate(fields):
        c = qcol(f.name)
        aggs.append(F.min_by(c, F.when(c.isNotNull(), F.col(ORDER_COL))).alias(witness_column(i)))
    if not aggs:
        return window.agg(F.count(F.lit(1)).alias("__rows")).select()
    return window.agg(*aggs)
