"""The scan window: the first N rows that sampling is allowed to see."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcensus.operators.order import ORDER_COL, has_row_index, is_whole_files, with_scan_order


def scan_window(
    df: DataFrame,
    records_to_scan: int | None,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """The frame restricted to its first ``records_to_scan`` rows, with ``__scan_order``.

    ``None`` keeps every row. The bound is an ordered top-N, so the answer is
    repeatable however the input is split: each task keeps at most N rows and
    only those are merged.
    """
    if records_to_scan is not None and records_to_scan < 0:
        raise ValueError("records_to_scan must be null or at least 0")
    if records_to_scan and not order_by and is_whole_files(df):
        df = leading_rows(df, records_to_scan)
    framed = with_scan_order(df, order_by)
    if records_to_scan is None:
        return framed
    if records_to_scan == 0:
        return framed.limit(0)
    return framed.orderBy(ORDER_COL).limit(records_to_scan)


def leading_rows(df: DataFrame, records_to_scan: int | None) -> DataFrame:
    """Rows that may be among the first N of files just opened, dropped inside the scan.

    Only for a frame that is whole files as read: in file order, a row at position N or
    later in its file cannot be among the first N. After a filter it could be.
    """
    if records_to_scan is None or not has_row_index(df):
        return df
    return df.where(F.col("_metadata.row_index") < F.lit(records_to_scan))


def bounded_scan(
    df: DataFrame,
    records_to_scan: int | None,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """The first N rows of a table in scan order, all columns unchanged."""
    return scan_window(df, records_to_scan, order_by).drop(ORDER_COL)
