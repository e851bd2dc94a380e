"""Type labels and type classes used by the inventory.

The inventory spells each field's type the way the classic Scala API prints it
(``StringType``, ``ArrayType(StringType,true)``, ...), because downstream
catalogues and the personal-data rule compare these labels as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Labels of the types that are sampled and classified; everything else is
# either a container (struct, array, map) or an "other" atomic type.
CORE_LABELS = ("StringType", "IntegerType", "LongType")

CORE_TYPES = (T.StringType, T.IntegerType, T.LongType)

CONTAINER_TYPES = (T.StructType, T.ArrayType, T.MapType)


def type_label(dt: T.DataType) -> str:
    """Render a Spark type as the inventory's DATA_TYPE label."""
    if isinstance(dt, T.StructType):
        fields = ", ".join(
            f"StructField({f.name},{type_label(f.dataType)},{_flag(f.nullable)})" for f in dt.fields
        )
        return f"StructType({fields})"
    if isinstance(dt, T.ArrayType):
        return f"ArrayType({type_label(dt.elementType)},{_flag(dt.containsNull)})"
    if isinstance(dt, T.MapType):
        return (
            f"MapType({type_label(dt.keyType)},{type_label(dt.valueType)},"
            f"{_flag(dt.valueContainsNull)})"
        )
    if isinstance(dt, T.DecimalType):
        return f"DecimalType({dt.precision},{dt.scale})"
    if isinstance(dt, (T.CharType, T.VarcharType)):
        return f"{type(dt).__name__}({dt.length})"
    return type(dt).__name__


def _flag(b: bool) -> str:
    return "true" if b else "false"


def is_core(dt: T.DataType) -> bool:
    """String, 32-bit and 64-bit integers: the types that get a flag."""
    return isinstance(dt, CORE_TYPES)


def is_container(dt: T.DataType) -> bool:
    return isinstance(dt, CONTAINER_TYPES)


def is_atomic(dt: T.DataType) -> bool:
    return not is_container(dt)


def check_types_mode(types: str) -> str:
    if types not in ("core", "all"):
        raise ValueError(f"types must be 'core' or 'all', not {types!r}")
    return types


def listed(dt: T.DataType, types: str) -> bool:
    """Whether a leaf of this type gets its own inventory row.

    Containers are always listed; atomic types only when they are core types
    or when the caller asked for all types.
    """
    return is_container(dt) or is_core(dt) or types == "all"
