"""Field catalogues: the schema listing, and record frames in witness or table scope.

* ``schema_catalog`` lists the fields a schema declares (no data is read).
* ``witness_records`` samples every field from its top-level column's witness in
  the scan window, as a data dictionary built from a few rows does.
* ``table_records`` gives every leaf its own first non-null value over the whole
  frame and gathers map keys from every row, so sparse children and rare keys
  are found. Leaves are one global aggregate; map keys are one exploded,
  grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.functions.types import check_types_mode, is_atomic, listed, type_label
from fieldcensus.operators.flatten import field_records, top_level_fields
from fieldcensus.operators.order import ORDER_COL
from fieldcensus.operators.records import RECORD, RecordList, qcol, value_text
from fieldcensus.operators.window import scan_window
from fieldcensus.operators.witness import witness_column, witness_row

CATALOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("name", "parent", "DATA_TYPE")]
)


# ---------------------------------------------------------------------------
# Schema listing
# ---------------------------------------------------------------------------


def schema_fields(schema: T.StructType, types: str = "core") -> list[tuple[str, str, str]]:
    """(name, parent, DATA_TYPE) for every declared field, depth first in schema order."""
    check_types_mode(types)
    rows: list[tuple[str, str, str]] = []

    def walk(dt: T.DataType, name: str, parent: str, own: str) -> None:
        if not listed(dt, types):
            return
        rows.append((name, parent, type_label(dt)))
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk(f.dataType, f"{name}.{f.name}", own, f.name)
        elif isinstance(dt, T.ArrayType):
            et = dt.elementType
            if isinstance(et, T.StringType):
                rows.append((name, own, type_label(et)))
            elif isinstance(et, T.StructType):
                for f in et.fields:
                    walk(f.dataType, f"{name}.{f.name}", own, f.name)

    for f in schema.fields:
        walk(f.dataType, f".{f.name}", "", f.name)
    return rows


def schema_catalog(spark: SparkSession, schema: T.StructType, types: str = "core") -> DataFrame:
    """The declared fields of a schema as a frame of (name, parent, DATA_TYPE)."""
    return spark.createDataFrame(schema_fields(schema, types), CATALOG_SCHEMA)


# ---------------------------------------------------------------------------
# Witness scope
# ---------------------------------------------------------------------------


# A bounded window holds few rows, so the cost of sampling a wide table is the
# code Spark generates for one aggregate per column. Past this many flat columns
# a bounded window is unpivoted to (column, value) rows and grouped by column
# instead, which keeps the generated code small. Unbounded scans keep one
# aggregate per column: a single pass with no sort, whatever the row count.
UNPIVOT_MIN_COLUMNS = 48
UNPIVOT_MAX_ROWS = 100_000


def _use_unpivot(flat_count: int, records_to_scan: int | None) -> bool:
    return (
        flat_count >= UNPIVOT_MIN_COLUMNS
        and records_to_scan is not None
        and records_to_scan <= UNPIVOT_MAX_ROWS
    )


def flat_witness_records(window: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """Witness records of flat (atomic) top-level columns via unpivot and group-by-column."""
    spark = window.sparkSession
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("i"), value_text(qcol(f.name), f.dataType).alias("v"))
            for i, f in enumerate(fields)
        ]
    )
    values = window.select(F.col(ORDER_COL), F.inline(pairs)).where(F.col("v").isNotNull())
    firsts = values.groupBy("i").agg(F.min_by("v", ORDER_COL).alias("v"))
    names = spark.createDataFrame(
        [(i, f".{f.name}", type_label(f.dataType)) for i, f in enumerate(fields)],
        "i int, name string, DATA_TYPE string",
    )
    # One row per column of the schema on both sides.
    return names.join(firsts, "i", "left").select(
        "name",
        F.lit("").alias("parent"),
        F.coalesce(F.col("v"), F.lit("")).alias("SAMPLE_DATA"),
        "DATA_TYPE",
    )


def witness_records(
    df: DataFrame,
    records_to_scan: int | None = 100,
    order_by: Sequence[Column | str] | None = None,
    types: str = "core",
) -> DataFrame:
    """(name, parent, SAMPLE_DATA, DATA_TYPE) for every field, from column witnesses."""
    check_types_mode(types)
    fields = top_level_fields(df.schema, types)
    window = scan_window(df, records_to_scan, order_by)
    flat = [f for f in fields if is_atomic(f.dataType)]
    if _use_unpivot(len(flat), records_to_scan):
        nested = [f for f in fields if not is_atomic(f.dataType)]
        parts = [flat_witness_records(window, flat)]
        if nested:
            parts.append(_wide_witness_records(window, nested, types))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _wide_witness_records(window, fields, types)


def _wide_witness_records(window: DataFrame, fields: Sequence[T.StructField], types: str) -> DataFrame:
    row = witness_row(window.select(*[qcol(f.name) for f in fields], ORDER_COL), fields)
    recs = RecordList()
    for i, f in enumerate(fields):
        recs.extend(field_records(f.dataType, F.col(witness_column(i)), f".{f.name}", "", f.name, types))
    return row.select(F.inline(recs.column()))


# ---------------------------------------------------------------------------
# Table scope
# ---------------------------------------------------------------------------


@dataclass
class _Leaf:
    name: str
    parent: str
    label: str
    dtype: T.DataType | None  # None for containers
    expr: Column | None  # per-row value (first non-null by element position)
    filled: Column  # whether the row has a non-null value, or container, there
    element_row: bool = False  # string-array element rows appear only with a value


@dataclass
class _MapField:
    name: str
    own: str
    value_type: T.DataType
    entries: Column  # per-row array<struct<key, value>> in element order


def _getter(field: str):
    return lambda e: e.getField(field)


def _first_present(values: Column) -> Column:
    return F.get(F.filter(values, lambda x: x.isNotNull()), 0)


def _non_null_items(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def _walk_table(
    dt: T.DataType,
    v: Column,
    in_array: bool,
    name: str,
    parent: str,
    own: str,
    types: str,
    leaves: list[_Leaf],
    maps: list[_MapField],
) -> None:
    if not listed(dt, types):
        return
    label = type_label(dt)
    first = _first_present(v) if in_array else v
    if isinstance(dt, T.StructType):
        leaves.append(_Leaf(name, parent, label, None, None, first.isNotNull()))
        for f in dt.fields:
            child = F.transform(v, _getter(f.name)) if in_array else v.getField(f.name)
            _walk_table(f.dataType, child, in_array, f"{name}.{f.name}", own, f.name, types, leaves, maps)
        return
    if isinstance(dt, T.ArrayType):
        leaves.append(_Leaf(name, parent, label, None, None, first.isNotNull()))
        elems = F.flatten(_non_null_items(v)) if in_array else v
        et = dt.elementType
        if isinstance(et, T.StringType):
            element = _first_present(elems)
            leaves.append(_Leaf(name, own, type_label(et), et, element, element.isNotNull(), element_row=True))
        elif isinstance(et, T.StructType):
            for f in et.fields:
                child = F.transform(elems, _getter(f.name))
                _walk_table(f.dataType, child, True, f"{name}.{f.name}", own, f.name, types, leaves, maps)
        elif isinstance(et, T.MapType):
            entries = F.flatten(F.transform(_non_null_items(elems), lambda m: F.map_entries(m)))
            maps.append(_MapField(name, own, et.valueType, entries))
        return
    if isinstance(dt, T.MapType):
        leaves.append(_Leaf(name, parent, label, None, None, first.isNotNull()))
        entries = (
            F.flatten(F.transform(_non_null_items(v), lambda m: F.map_entries(m)))
            if in_array
            else F.map_entries(v)
        )
        maps.append(_MapField(name, own, dt.valueType, entries))
        return
    leaves.append(_Leaf(name, parent, label, dt, first, first.isNotNull()))


KEY_OBS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("parent", T.StringType()),
        T.StructField("DATA_TYPE", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("filled", T.BooleanType()),
    ]
)


def table_plan(schema: T.StructType, types: str) -> tuple[list[_Leaf], list[_MapField]]:
    leaves: list[_Leaf] = []
    maps: list[_MapField] = []
    for f in schema.fields:
        _walk_table(f.dataType, qcol(f.name), False, f".{f.name}", "", f.name, types, leaves, maps)
    return leaves, maps


def _value_observations(
    dt: T.DataType,
    value: Column,
    name: Column,
    parent: Column,
    own: Column,
    pos: Column,
    types: str,
) -> list[Column]:
    """Observations for one map value: the value itself and, for a struct, every field below it.

    ``own`` is the value's own name (the map key), the parent of its fields.
    Arrays and maps inside a map value give their container row only.
    """
    if not listed(dt, types):
        return []

    def obs(v: Column) -> Column:
        return F.struct(
            name.alias("name"),
            parent.alias("parent"),
            F.lit(type_label(dt)).alias("DATA_TYPE"),
            v.alias("value"),
            pos.cast("int").alias("pos"),
            value.isNotNull().alias("filled"),
        )

    if isinstance(dt, T.StructType):
        out = [obs(F.lit(None).cast("string"))]
        for f in dt.fields:
            out.extend(
                _value_observations(
                    f.dataType,
                    value.getField(f.name),
                    F.concat(name, F.lit("." + f.name)),
                    own,
                    F.lit(f.name),
                    pos,
                    types,
                )
            )
        return out
    if isinstance(dt, (T.ArrayType, T.MapType)):
        return [obs(F.lit(None).cast("string"))]
    return [obs(value_text(value, dt))]


def _observation(m: _MapField, types: str):
    def obs(e: Column, j: Column) -> Column:
        key = e.getField("key").cast("string")
        name = F.concat(F.lit(m.name + "."), key)
        return F.array(
            *_value_observations(m.value_type, e.getField("value"), name, F.lit(m.own), key, j, types)
        )

    return obs


def row_key_observations(maps: list[_MapField], types: str) -> Column | None:
    """A row's map entries as one array of (name, parent, DATA_TYPE, value, pos, filled); None without maps."""
    parts = []
    for m in maps:
        if not listed(m.value_type, types):
            continue
        parts.append(
            F.coalesce(
                F.flatten(F.transform(m.entries, _observation(m, types))),
                F.array().cast(T.ArrayType(KEY_OBS)),
            )
        )
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def key_observations(framed: DataFrame, maps: list[_MapField], types: str) -> DataFrame | None:
    """One row per map entry: (name, parent, DATA_TYPE, value, pos, filled, __scan_order)."""
    allobs = row_key_observations(maps, types)
    if allobs is None:
        return None
    return framed.select(F.explode(allobs).alias("o"), F.col(ORDER_COL)).select("o.*", ORDER_COL)


PARTIAL_COLUMNS = ("name", "parent", "DATA_TYPE", "kind", "sample", "sample_order")


def _static_partials(framed: DataFrame, leaves: list[_Leaf]) -> DataFrame:
    """One row per schema leaf and container: its first value in ``framed`` and that value's order."""
    valued = [l for l in leaves if l.expr is not None]
    aggs = []
    for i, l in enumerate(valued):
        ordering = F.when(l.expr.isNotNull(), F.struct(F.col(ORDER_COL).alias("row"), F.lit(0).alias("pos")))
        aggs.append(F.min_by(value_text(l.expr, l.dtype), ordering).alias(f"__v{i}"))
        aggs.append(F.min(ordering).alias(f"__o{i}"))
    row = framed.agg(*aggs) if aggs else framed.agg(F.count(F.lit(1)).alias("__n"))
    order_type = row.schema[f"__o0"].dataType if aggs else None
    items = []
    j = 0
    for l in leaves:
        if l.expr is None:
            kind, sample = "container", F.lit(None).cast("string")
            order = F.lit(None).cast(order_type) if order_type is not None else F.lit(None)
        else:
            kind = "element" if l.element_row else "leaf"
            sample, order = F.col(f"__v{j}"), F.col(f"__o{j}")
            j += 1
        items.append(
            F.struct(
                F.lit(l.name).alias("name"),
                F.lit(l.parent).alias("parent"),
                F.lit(l.label).alias("DATA_TYPE"),
                F.lit(kind).alias("kind"),
                sample.alias("sample"),
                order.alias("sample_order"),
            )
        )
    return row.select(F.inline(F.array(*items)))


def _key_partials(observations: DataFrame) -> DataFrame:
    ordering = F.when(
        F.col("value").isNotNull(), F.struct(F.col(ORDER_COL).alias("row"), F.col("pos").alias("pos"))
    )
    return observations.groupBy("name", "parent", "DATA_TYPE").agg(
        F.lit("key").alias("kind"),
        F.min_by("value", ordering).alias("sample"),
        F.min(ordering).alias("sample_order"),
    )


def table_partials(
    df: DataFrame,
    types: str = "core",
    order_by: Sequence[Column | str] | None = None,
    records_to_scan: int | None = None,
) -> DataFrame:
    """Mergeable table-scope state: (name, parent, DATA_TYPE, kind, sample, sample_order).

    Partials of disjoint slices of a table (micro-batches, say) merge with
    ``merge_partials`` into the partials of the whole table. A frame that already
    carries ``__scan_order`` keeps it.
    """
    check_types_mode(types)
    if ORDER_COL in df.columns and not order_by:
        framed = df if records_to_scan is None else df.orderBy(ORDER_COL).limit(records_to_scan)
    else:
        framed = scan_window(df, records_to_scan, order_by)
    schema = T.StructType([f for f in df.schema.fields if f.name != ORDER_COL])
    leaves, maps = table_plan(schema, types)
    static = _static_partials(framed, leaves)
    obs = key_observations(framed, maps, types)
    if obs is None:
        return static
    keys = _key_partials(obs)
    return static.unionByName(keys.select(*static.columns))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partials of several slices: each field keeps its earliest sample."""
    return partials.groupBy("name", "parent", "DATA_TYPE", "kind").agg(
        F.min_by("sample", "sample_order").alias("sample"),
        F.min("sample_order").alias("sample_order"),
    )


def finish_partials(partials: DataFrame) -> DataFrame:
    """Inventory records from partials; string-array element rows need a value."""
    keep = (F.col("kind") != "element") | F.col("sample").isNotNull()
    return partials.where(keep).select(
        "name",
        "parent",
        F.coalesce(F.col("sample"), F.lit("")).alias("SAMPLE_DATA"),
        "DATA_TYPE",
    )


def table_records(
    df: DataFrame,
    types: str = "core",
    order_by: Sequence[Column | str] | None = None,
    records_to_scan: int | None = None,
) -> DataFrame:
    """Inventory records where each leaf and each map key takes its own first value."""
    return finish_partials(table_partials(df, types, order_by, records_to_scan))


__all__ = [
    "CATALOG_SCHEMA",
    "RECORD",
    "schema_catalog",
    "schema_fields",
    "finish_partials",
    "merge_partials",
    "table_partials",
    "table_records",
    "witness_records",
]
