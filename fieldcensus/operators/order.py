"""Scan order: what "first" means when a witness or a window is chosen.

For file-based frames the default is file order — the file path, then the row's
position in the file — read from Spark's hidden ``_metadata`` column, so the
answer does not depend on how files were packed into tasks. Parquet exposes the
row index directly; for other formats the split start plus a per-task
increasing id keeps rows of one split in file order. Frames that are not file
scans fall back to partition order (``monotonically_increasing_id``), which is
what taking the first rows of the frame would see. A caller may always name its
own ordering columns; file order then breaks ties.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COL = "__scan_order"


_PROBE_LOCK = threading.Lock()


@contextmanager
def _quiet_analysis_errors():
    """Keep an expected resolution failure out of the error log while probing.

    Probes from concurrent threads take turns, so the logger's level is always
    restored to what it was before the first of them.
    """
    logger = logging.getLogger("DataFrameQueryContextLogger")
    with _PROBE_LOCK:
        level = logger.level
        logger.setLevel(logging.CRITICAL)
        try:
            yield
        finally:
            logger.setLevel(level)


def _resolves(df: DataFrame, *cols: str) -> bool:
    """Whether the frame can resolve the given (hidden metadata) columns."""
    if not df.inputFiles():
        return False
    with _quiet_analysis_errors():
        try:
            df.select(*[F.col(c) for c in cols]).schema
            return True
        except AnalysisException:
            return False


def has_row_index(df: DataFrame) -> bool:
    """True when the frame is a file scan that knows each row's position in its file."""
    return _resolves(df, "_metadata.file_path", "_metadata.row_index")


def is_whole_files(df: DataFrame) -> bool:
    """True when the frame has every row of the files it reads: nothing but columns was chosen since."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "SubqueryAlias"):
        node = node.children().head()
    return node.children().isEmpty()


def file_order(df: DataFrame) -> Column | None:
    """A sortable key following file order, or None when the frame is not a file scan."""
    if has_row_index(df):
        return F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
    if _resolves(df, "_metadata.file_path", "_metadata.file_block_start"):
        return F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
    return None


def scan_order(df: DataFrame, order_by: Sequence[Column | str] | None = None) -> Column:
    """The ordering key used for windows and witnesses."""
    fallback = file_order(df)
    if fallback is None:
        fallback = F.monotonically_increasing_id()
    if not order_by:
        return fallback
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], fallback.alias("tie"))


def with_scan_order(df: DataFrame, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The frame plus a column ``__scan_order`` holding the ordering key."""
    return df.withColumn(ORDER_COL, scan_order(df, order_by))
