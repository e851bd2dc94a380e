"""Witness-scope flattening: every field of a column, sampled from its one witness.

Rules, for a field at path P (``.a.b``) whose enclosing container is named c:

* string, int, bigint (and, with ``types="all"``, other atomic types): one row,
  sample = the value as text, '' when null;
* struct: a container row, then each field under ``P.<field>`` with parent = the
  struct's own name; a null struct lists its fields with blank samples;
* array: a container row. For string elements, an element row with the array's
  own name, holding the first element, kept only when that element is not null.
  For struct elements, the fields of the first element (blank when the array is
  null, empty or starts with null). For map elements, one row per key over all
  non-null maps of the array, the last element holding a key giving its value.
  Arrays of other elements give the container row only;
* map: a container row, then one row per key of the map, ``P.<key>``, holding the
  value; a null map gives the container row only.

Keys are used exactly as written; dots inside keys are not escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.functions.types import listed, type_label
from fieldcensus.operators.records import (
    RecordList,
    Text,
    join_path,
    record,
    sample_text,
)


def field_records(
    dt: T.DataType,
    value: Column,
    name: Text,
    parent: Text,
    own: Text,
    types: str,
) -> RecordList:
    """Records for one field whose value (in the witness) is ``value``."""
    out = RecordList()
    label = type_label(dt)
    if isinstance(dt, T.StructType):
        out.one(record(name, parent, F.lit(""), label))
        for f in dt.fields:
            if listed(f.dataType, types):
                out.extend(
                    field_records(
                        f.dataType, value.getField(f.name), join_path(name, f.name), own, f.name, types
                    )
                )
        return out
    if isinstance(dt, T.ArrayType):
        out.one(record(name, parent, F.lit(""), label))
        out.extend(_element_records(dt, value, name, own, types))
        return out
    if isinstance(dt, T.MapType):
        out.one(record(name, parent, F.lit(""), label))
        out.extend(map_key_records(dt, value, name, own, types))
        return out
    if listed(dt, types):
        out.one(record(name, parent, sample_text(value, dt), label))
    return out


def _element_records(dt: T.ArrayType, arr: Column, name: Text, own: Text, types: str) -> RecordList:
    out = RecordList()
    et = dt.elementType
    # Null for a null array, an empty array, or an array that starts with null.
    first = F.get(arr, 0)
    if isinstance(et, T.StringType):
        out.many(
            F.when(
                first.isNotNull(),
                F.array(record(name, own, first, type_label(et))),
            )
        )
    elif isinstance(et, T.StructType):
        for f in et.fields:
            if listed(f.dataType, types):
                out.extend(
                    field_records(
                        f.dataType, first.getField(f.name), join_path(name, f.name), own, f.name, types
                    )
                )
    elif isinstance(et, T.MapType):
        out.extend(map_key_records(et, merge_maps(arr, et), name, own, types))
    return out


def merge_maps(arr: Column, mt: T.MapType) -> Column:
    """One map holding every key of the array's non-null maps; the last one wins."""
    start = F.create_map().cast(mt)
    return F.aggregate(
        F.filter(arr, lambda m: m.isNotNull()),
        start,
        lambda acc, m: F.map_concat(F.map_filter(acc, lambda k, v: ~F.map_contains_key(m, k)), m),
    )


def map_key_records(mt: T.MapType, m: Column, name: Text, own: Text, types: str) -> RecordList:
    """One row per key of map ``m`` under ``name``, parent = the map's own name."""
    out = RecordList()
    vt = mt.valueType
    if not listed(vt, types):
        return out

    def entry(e: Column) -> Column:
        key = e.getField("key").cast("string")
        return field_records(vt, e.getField("value"), join_path(name, key), own, key, types).column()

    out.many(F.flatten(F.transform(F.map_entries(m), entry)))
    return out


def top_level_fields(schema: T.StructType, types: str) -> list[T.StructField]:
    """The top-level columns that produce rows: containers, and listed atomic types."""
    return [f for f in schema.fields if listed(f.dataType, types)]
