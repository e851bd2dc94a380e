"""Whole-table discovery: witnesses with positions, map keys, distinct-key estimates.

All of these read every row. Each is a single aggregate that Spark runs as a
partial aggregate inside every task followed by a merge on the grouping key,
so a key present in every row (a third of the table, say) still sends one
partial row per task, and a map keyed by ids yields one group per key without
ever collecting keys on one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.functions.types import is_core, type_label
from fieldcensus.operators.catalog import table_plan
from fieldcensus.operators.order import ORDER_COL, has_row_index, with_scan_order
from fieldcensus.operators.records import qcol, value_text


def file_offsets(df: DataFrame) -> DataFrame | None:
    """(file, offset): how many rows precede each file in file order.

    None for a frame whose rows have no file position. A single file needs no
    job; otherwise one metadata-only pass counts rows per file (one row per
    file, the size of the file listing) and a window over the sorted files
    accumulates the counts.
    """
    if not has_row_index(df) or len(df.inputFiles()) <= 1:
        return None
    counts = df.select(F.col("_metadata.file_path").alias("file")).groupBy("file").count()
    w = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("file", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("offset"))


def with_positions(result: DataFrame, df: DataFrame, order_col: str, out: str) -> DataFrame:
    """Turn a file-order key column into a 0-based position across all files."""
    key = F.col(order_col)
    offsets = file_offsets(df)
    if offsets is None:
        if has_row_index(df):
            return result.withColumn(out, key.getField("row")).drop(order_col)
        return result.withColumn(out, F.lit(None).cast("bigint")).drop(order_col)
    joined = result.join(offsets, key.getField("file") == F.col("file"), "left")
    return joined.withColumn(out, F.col("offset") + key.getField("row")).drop(order_col, "file", "offset")


def first_non_null(df: DataFrame) -> DataFrame:
    """(column_name, witness_pos, witness) for each top-level string, int and bigint column."""
    fields = [f for f in df.schema.fields if is_core(f.dataType)]
    framed = with_scan_order(df)
    aggs: list[Column] = []
    for i, f in enumerate(fields):
        c = qcol(f.name)
        ordering = F.when(c.isNotNull(), F.col(ORDER_COL))
        aggs.append(F.min_by(value_text(c, f.dataType), ordering).alias(f"__w{i}"))
        aggs.append(F.min(ordering).alias(f"__p{i}"))
    row = framed.agg(*aggs)
    rows = row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f"__p{i}").alias("__ord"),
                        F.col(f"__w{i}").alias("witness"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    return with_positions(rows, df, "__ord", "witness_pos").select("column_name", "witness_pos", "witness")


def map_key_discovery(df: DataFrame, column: str) -> DataFrame:
    """Every key of a top-level map column over the whole table.

    name is '.<column>.' plus the key as written; SAMPLE_DATA the first non-null
    value for the key in file order ('' if all are null); first_pos the 0-based
    position of the first row holding the key at all.
    """
    mt = df.schema[column].dataType
    if not isinstance(mt, T.MapType):
        raise TypeError(f"{column} is not a map column")
    framed = with_scan_order(df)
    entries = framed.select(F.col(ORDER_COL), F.explode(qcol(column)).alias("key", "value"))
    value = value_text(F.col("value"), mt.valueType)
    grouped = entries.groupBy("key").agg(
        F.min_by(value, F.when(F.col("value").isNotNull(), F.col(ORDER_COL))).alias("sample"),
        F.min(ORDER_COL).alias("__first"),
    )
    named = grouped.select(
        F.concat(F.lit(f".{column}."), F.col("key").cast("string")).alias("name"),
        F.lit(column).alias("parent"),
        F.coalesce(F.col("sample"), F.lit("")).alias("SAMPLE_DATA"),
        F.lit(type_label(mt.valueType)).alias("DATA_TYPE"),
        F.col("__first"),
    )
    return with_positions(named, df, "__first", "first_pos")


def array_map_key_discovery(df: DataFrame, column: str) -> DataFrame:
    """Every key of any map inside a top-level array-of-maps column over the whole table.

    SAMPLE_DATA is the first non-null value for the key by file order, then
    element position; '' if all are null. Null arrays, empty arrays and null
    elements add nothing.
    """
    at = df.schema[column].dataType
    if not (isinstance(at, T.ArrayType) and isinstance(at.elementType, T.MapType)):
        raise TypeError(f"{column} is not an array of maps")
    mt = at.elementType
    framed = with_scan_order(df)
    elements = framed.select(F.col(ORDER_COL), F.posexplode(qcol(column)).alias("pos", "m"))
    entries = elements.select(ORDER_COL, "pos", F.explode("m").alias("key", "value"))
    ordering = F.when(F.col("value").isNotNull(), F.struct(F.col(ORDER_COL), F.col("pos")))
    grouped = entries.groupBy("key").agg(
        F.min_by(value_text(F.col("value"), mt.valueType), ordering).alias("sample")
    )
    return grouped.select(
        F.concat(F.lit(f".{column}."), F.col("key").cast("string")).alias("name"),
        F.lit(column).alias("parent"),
        F.coalesce(F.col("sample"), F.lit("")).alias("SAMPLE_DATA"),
        F.lit(type_label(mt.valueType)).alias("DATA_TYPE"),
    )


_NAMED_KEY = T.StructType([T.StructField("name", T.StringType()), T.StructField("key", T.StringType())])


def _tag_key(name: str):
    return lambda e: F.struct(F.lit(name).alias("name"), e.getField("key").cast("string").alias("key"))


def map_key_count_approx(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """(name, approx_keys): estimated distinct keys of every map field at any depth.

    Uses HyperLogLog++ sketches, which merge map-side, so even a map keyed by
    ids costs one small sketch per task and field.
    """
    _, maps = table_plan(df.schema, "all")
    if not maps:
        return df.sparkSession.createDataFrame([], "name string, approx_keys double")
    keyed = [F.transform(m.entries, _tag_key(m.name)) for m in maps]
    empty = F.array().cast(T.ArrayType(_NAMED_KEY))
    allkeys = F.concat(*[F.coalesce(k, empty) for k in keyed]) if len(keyed) > 1 else F.coalesce(keyed[0], empty)
    exploded = df.select(F.explode(allkeys).alias("o")).select("o.name", "o.key")
    counted = exploded.groupBy("name").agg(
        F.approx_count_distinct("key", relative_error).cast("double").alias("approx_keys")
    )
    names = df.sparkSession.createDataFrame([(m.name,) for m in maps], "name string")
    return names.join(counted, "name", "left").select(
        "name", F.coalesce(F.col("approx_keys"), F.lit(0.0)).alias("approx_keys")
    )
