"""The full field inventory of a DataFrame: records, lineage labels and the flag."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.functions.classify import personal_data_flag
from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.functions.paths import attribute_name, source_element
from fieldcensus.operators.catalog import table_records, witness_records

INVENTORY_COLUMNS = (
    "name",
    "parent",
    "SAMPLE_DATA",
    "DATA_TYPE",
    "SATELLITE_TABLE",
    "SOURCE_ELEMENT",
    "ATTRIBUTE",
    "MESSAGE_TYPE",
    "MODELLED_PATH",
    "SOURCE_SYSTEM",
    "PERSONAL_DATA",
)

INVENTORY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in INVENTORY_COLUMNS])

LABEL_COLUMNS = ("SATELLITE_TABLE", "MESSAGE_TYPE", "MODELLED_PATH", "SOURCE_SYSTEM")


@dataclass(frozen=True)
class LineageTags:
    """The four labels copied to every inventory row of a source, as configured."""

    satellite_table: str | None = None
    message_type: str | None = None
    modelled_path: str | None = None
    source_system: str | None = None


def _label(v: str | None) -> Column:
    return F.lit(v).cast("string")


def tag_and_classify(records: DataFrame, tags: LineageTags, rules: KeywordRules) -> DataFrame:
    """Add lineage labels, SOURCE_ELEMENT, ATTRIBUTE and PERSONAL_DATA in one projection."""
    return records.select(
        "name",
        "parent",
        "SAMPLE_DATA",
        "DATA_TYPE",
        _label(tags.satellite_table).alias("SATELLITE_TABLE"),
        source_element("name").alias("SOURCE_ELEMENT"),
        attribute_name("name").alias("ATTRIBUTE"),
        _label(tags.message_type).alias("MESSAGE_TYPE"),
        _label(tags.modelled_path).alias("MODELLED_PATH"),
        _label(tags.source_system).alias("SOURCE_SYSTEM"),
        personal_data_flag("name", "DATA_TYPE", rules).alias("PERSONAL_DATA"),
    )


def field_records_of(
    df: DataFrame,
    records_to_scan: int | None = 100,
    order_by: Sequence[Column | str] | None = None,
    types: str = "core",
    scope: str = "witness",
) -> DataFrame:
    """The (name, parent, SAMPLE_DATA, DATA_TYPE) records of a frame in the given scope."""
    if scope == "witness":
        return witness_records(df, records_to_scan, order_by, types)
    if scope == "table":
        return table_records(df, types, order_by, records_to_scan)
    raise ValueError(f"scope must be 'witness' or 'table', not {scope!r}")


def inventory_dataframe(
    df: DataFrame,
    rules: KeywordRules,
    tags: LineageTags = LineageTags(),
    records_to_scan: int | None = 100,
    order_by: Sequence[Column | str] | None = None,
    types: str = "core",
    scope: str = "witness",
) -> DataFrame:
    """The 11-column inventory of any DataFrame.

    ``records_to_scan`` bounds the rows sampling may see (None: every row);
    ``order_by`` decides what "first" means (default: file order);
    ``types="all"`` also lists doubles, dates, booleans, timestamps and others;
    ``scope="table"`` samples every leaf and map key on its own.
    """
    recs = field_records_of(df, records_to_scan, order_by, types, scope)
    return tag_and_classify(recs, tags, rules)
