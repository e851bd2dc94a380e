"""Every value of every row, at any depth, with the path of its field.

Unlike an inventory, which samples one value a field, these functions look at all
array elements and all map entries. Paths are those of the inventory: array levels
add no segment, and map keys are used exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.functions.classify import personal_data_flag
from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.functions.types import type_label
from fieldcensus.operators.records import RecordList, Text, join_path, lit_text, qcol, record, value_text


def _value_records(dt: T.DataType, value: Column, name: Text, kind: type[T.DataType]) -> RecordList:
    out = RecordList()
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            out.extend(_value_records(f.dataType, value.getField(f.name), join_path(name, f.name), kind))
    elif isinstance(dt, T.ArrayType):
        out.many(F.flatten(F.transform(value, lambda e: _value_records(dt.elementType, e, name, kind).column())))
    elif isinstance(dt, T.MapType):

        def entry(e: Column) -> Column:
            path = join_path(name, e.getField("key").cast("string"))
            return _value_records(dt.valueType, e.getField("value"), path, kind).column()

        out.many(F.flatten(F.transform(F.map_entries(value), entry)))
    elif isinstance(dt, kind):
        # Adding zero turns -0.0 into 0.0, so that equal numbers have equal texts.
        number = value + F.lit(0).cast(dt) if isinstance(dt, T.FractionalType) and not isinstance(dt, T.DecimalType) else value
        out.one(record(name, "", value_text(number, dt), type_label(dt)))
    return out


def row_values(schema: T.StructType, kind: type[T.DataType] = T.DataType) -> Column:
    """A row's plain values of one kind as an array of (name, parent, SAMPLE_DATA, DATA_TYPE).

    SAMPLE_DATA is the value as text, null for a null value; parent is not filled.
    """
    out = RecordList()
    for f in schema.fields:
        out.extend(_value_records(f.dataType, qcol(f.name), f".{f.name}", kind))
    return out.column()


def leaf_names(dt: T.DataType, name: str = "") -> list[str]:
    """Paths of the plain fields that a schema declares; map keys are not part of it."""
    if isinstance(dt, T.StructType):
        return [x for f in dt.fields for x in leaf_names(f.dataType, f"{name}.{f.name}")]
    if isinstance(dt, T.ArrayType):
        return leaf_names(dt.elementType, name)
    return [] if isinstance(dt, T.MapType) else [name]


def _blanked(dt: T.DataType, value: Column, name: Text, rules: KeywordRules) -> Column:
    if isinstance(dt, T.StructType):
        fields = [
            _blanked(f.dataType, value.getField(f.name), join_path(name, f.name), rules).alias(f.name) for f in dt.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields)) if fields else value
    if isinstance(dt, T.ArrayType):
        return F.transform(value, lambda e: _blanked(dt.elementType, e, name, rules))
    if isinstance(dt, T.MapType):
        return F.transform_values(
            value, lambda k, v: _blanked(dt.valueType, v, join_path(name, k.cast("string")), rules)
        )
    return F.when(personal_data_flag(lit_text(name), F.lit(type_label(dt)), rules) != "Y", value)


def redact(df: DataFrame, rules: KeywordRules) -> DataFrame:
    """The same rows and columns with every value null whose path and type are flagged as personal.

    Map keys, array lengths, null elements, and null or empty containers stay as they are.
    """
    return df.select(*[_blanked(f.dataType, qcol(f.name), f".{f.name}", rules).alias(f.name) for f in df.schema.fields])
