"""Field records: the (name, parent, SAMPLE_DATA, DATA_TYPE) rows of an inventory.

Record arrays are built as Spark expressions from the schema; Spark evaluates
them, so Python only ever sees schemas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_COLUMNS = ("name", "parent", "SAMPLE_DATA", "DATA_TYPE")

RECORD = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_COLUMNS])
RECORDS = T.ArrayType(RECORD)

Text = str | Column


def lit_text(x: Text) -> Column:
    return F.lit(x) if isinstance(x, str) else x


def join_path(path: Text, segment: Text) -> Text:
    """``path + '.' + segment``, folded to a plain string when both are static."""
    if isinstance(path, str) and isinstance(segment, str):
        return f"{path}.{segment}"
    return F.concat(lit_text(path), F.lit("."), lit_text(segment))


def qcol(name: str) -> Column:
    """A top-level column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_records() -> Column:
    return F.array().cast(RECORDS)


def value_text(value: Column, dt: T.DataType) -> Column:
    """A value as text that reads back to the same value (plain decimal for integers)."""
    if isinstance(dt, T.StringType):
        return value
    if isinstance(dt, T.BinaryType):
        return F.hex(value)
    return value.cast("string")


def sample_text(value: Column, dt: T.DataType) -> Column:
    """The sample shown for a leaf: its value as text, '' when null."""
    return F.coalesce(value_text(value, dt), F.lit(""))


def record(name: Text, parent: Text, sample: Column, label: str) -> Column:
    return F.struct(
        lit_text(name).alias("name"),
        lit_text(parent).alias("parent"),
        sample.alias("SAMPLE_DATA"),
        F.lit(label).alias("DATA_TYPE"),
    )


class RecordList:
    """Accumulates single records and record arrays, then concatenates them.

    Consecutive single records are packed into one ``array(...)`` so a wide
    schema yields a flat expression rather than thousands of nested concats.
    """

    def __init__(self) -> None:
        self._parts: list[Column] = []
        self._pending: list[Column] = []

    def one(self, rec: Column) -> None:
        self._pending.append(rec)

    def many(self, arr: Column) -> None:
        self._flush()
        self._parts.append(F.coalesce(arr, empty_records()))

    def extend(self, other: RecordList) -> None:
        other._flush()
        self._flush()
        self._parts.extend(other._parts)

    def _flush(self) -> None:
        if self._pending:
            self._parts.append(F.array(*self._pending))
            self._pending = []

    def column(self) -> Column:
        self._flush()
        if not self._parts:
            return empty_records()
        if len(self._parts) == 1:
            return self._parts[0]
        return F.concat(*self._parts)
