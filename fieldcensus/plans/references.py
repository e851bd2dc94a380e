"""Undocumented references of a lake: columns that hold the values of another table's key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.functions.types import is_core
from fieldcensus.operators.records import qcol

#: Longer texts are compared by their SHA-256, which is of this length and so equals no shorter text.
_LONGEST = 64


def _comparable(name: str, dt: T.DataType) -> tuple[Column, Column]:
    """(is_text, value): what a column's values are compared by."""
    value = qcol(name)
    if isinstance(dt, T.StringType):
        return F.lit(True), F.when(F.length(value) < _LONGEST, value).otherwise(F.sha2(value, 256))
    return F.lit(False), value.cast("string")


def discover_references(tables: Mapping[str, DataFrame], least_share: float = 0.95) -> DataFrame:
    """(table_name, column_name, key_table, key_column, column_values, missing_values, key_values).

    A key is a top-level text or integer column without nulls in which no value occurs twice,
    in a table with rows. A column refers to the key of another table if at least
    ``least_share`` of its different non-null values occur there; texts compare exactly, and
    integers by number. missing_values counts the values that the key lacks. A column
    without values refers to nothing.

    Each different value is met once with the list of columns that hold it. Equal lists are
    then counted, so pairs of columns are only formed for lists, never for values.
    """
    columns = [(t, f) for t, df in tables.items() for f in df.schema.fields if is_core(f.dataType)]
    held = None
    for table, df in tables.items():
        cells = []
        for i, (owner, f) in enumerate(columns):
            if owner == table:
                is_text, value = _comparable(f.name, f.dataType)
                cells.append(F.struct(F.lit(i).alias("column"), is_text.alias("is_text"), value.alias("value")))
        if cells:
            part = df.select(F.inline(F.array(*cells)))
            held = part if held is None else held.unionByName(part)
    if held is None:
        raise ValueError("no table has a text or integer column")

    once = held.groupBy("is_text", "value", "column").agg((F.count("*") > 1).alias("repeats"))
    holders = once.groupBy("is_text", "value").agg(F.sort_array(F.collect_list(F.struct("column", "repeats"))).alias("holders"))
    lists = holders.groupBy("holders", F.isnull("value").alias("null")).agg(F.count("*").alias("n"))

    owner = F.array(*[F.lit(list(tables).index(t)) for t, _ in columns])
    member = lists.select("holders", "null", "n", F.inline("holders"))
    # Only a column that does not repeat this value can be a key; each column also meets itself.
    keys = F.filter(
        "holders",
        lambda k: (k["column"] == F.col("column"))
        | (~k["repeats"] & ~F.col("null") & (F.get(owner, k["column"]) != F.get(owner, F.col("column")))),
    )
    pairs = member.select("column", "null", "n", "repeats", F.explode(F.transform(keys, lambda k: k["column"])).alias("key"))
    itself = F.col("column") == F.col("key")
    shared = pairs.groupBy("column", "key").agg(
        F.sum(F.when(F.col("null"), 0).otherwise(F.col("n"))).alias("shared"),
        F.bool_or(itself & (F.col("null") | F.col("repeats"))).alias("no_key"),
    )
    of_column, of_key = Window.partitionBy("column"), Window.partitionBy("key")
    own = F.when(itself, F.col("shared"))
    judged = shared.select(
        "column",
        "key",
        "shared",
        F.max(own).over(of_column).alias("column_values"),
        F.max(own).over(of_key).alias("key_values"),
        F.bool_or("no_key").over(of_key).alias("no_key"),
    )
    found = judged.where((F.col("column") != F.col("key")) & ~F.col("no_key"))
    found = found.where(F.col("shared") >= F.col("column_values") * F.lit(str(least_share)).cast("decimal(9,8)"))
    table_of, name_of = F.array(*[F.lit(t) for t, _ in columns]), F.array(*[F.lit(f.name) for _, f in columns])
    return found.select(
        F.get(table_of, F.col("column")).alias("table_name"),
        F.get(name_of, F.col("column")).alias("column_name"),
        F.get(table_of, F.col("key")).alias("key_table"),
        F.get(name_of, F.col("key")).alias("key_column"),
        "column_values",
        (F.col("column_values") - F.col("shared")).alias("missing_values"),
        "key_values",
    )
