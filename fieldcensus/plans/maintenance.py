"""Keeping a stored inventory table current: union and refresh."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.plans.inventory import INVENTORY_COLUMNS, INVENTORY_SCHEMA, LABEL_COLUMNS
from fieldcensus.versions import current_version, literal_path, new_version


def union_inventories(spark: SparkSession, inventories: Sequence[DataFrame]) -> DataFrame:
    """Append inventories, matching columns by name and keeping repeated rows.

    With no inventories the result is empty with the 11 inventory columns.
    """
    if not inventories:
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    level = [inv.select(*INVENTORY_COLUMNS) for inv in inventories]
    # Union in pairs, level by level, to keep the plan shallow for long lists of sources.
    while len(level) > 1:
        level = [
            level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i]
            for i in range(0, len(level), 2)
        ]
    return level[0]


SOURCE_KEY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LABEL_COLUMNS])


def refresh_sources(
    spark: SparkSession,
    stored: DataFrame,
    fresh: Sequence[tuple[tuple[str | None, ...], DataFrame]],
) -> DataFrame:
    """Replace the rows of refreshed sources in a stored inventory.

    ``fresh`` pairs each refreshed source's four labels (SATELLITE_TABLE,
    MESSAGE_TYPE, MODELLED_PATH, SOURCE_SYSTEM) with its new inventory. Every
    stored row of those sources is dropped, even for fields that no longer
    exist; all other rows stay as they are. The set of refreshed keys is the
    size of the refresh request, so it is broadcast to the anti-join and the
    stored table is never shuffled.
    """
    keys = spark.createDataFrame([tuple(k) for k, _ in fresh], SOURCE_KEY_SCHEMA).distinct()
    cond = [stored[c].eqNullSafe(keys[c]) for c in LABEL_COLUMNS]
    kept = stored.join(F.broadcast(keys), reduce(lambda a, b: a & b, cond), "left_anti")
    return union_inventories(spark, [kept, *[inv for _, inv in fresh]])


def read_stored_inventory(spark: SparkSession, path: str) -> DataFrame:
    """The stored inventory at ``path``, as last written or refreshed."""
    return spark.read.schema(INVENTORY_SCHEMA).parquet(literal_path(current_version(spark, path)))


def store_inventory(inventory: DataFrame, path: str) -> None:
    """Write an inventory as the current one at ``path``."""
    inventory.select(*INVENTORY_COLUMNS).write.parquet(new_version(path))


def refresh_stored_inventory(
    spark: SparkSession, path: str, fresh: Sequence[tuple[tuple[str | None, ...], DataFrame]]
) -> DataFrame:
    """Replace the refreshed sources' rows in the stored inventory at ``path`` and return it.

    ``fresh`` is as for ``refresh_sources``. Readers see the old inventory until the new
    one is complete. Refreshing again with the same rows gives the same inventory.
    """
    store_inventory(refresh_sources(spark, read_stored_inventory(spark, path), fresh), path)
    return read_stored_inventory(spark, path)


def _one_row_a_name(inventory: DataFrame, type_column: str) -> DataFrame:
    """Each name's type and whether any row of it is personal; an array counts by its own label."""
    label = F.col("DATA_TYPE")
    return inventory.groupBy("name").agg(
        F.max_by(label, F.struct(label.startswith("ArrayType("), label)).alias(type_column),
        F.bool_or(F.col("PERSONAL_DATA") == "Y").alias(f"{type_column}_personal"),
    )


def inventory_diff(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """(name, change, stored_type, fresh_type, personal) of fields that differ between two inventories.

    change is 'appeared', 'vanished' or 'retyped'. Names compare exactly. personal comes from
    the fresh inventory, or from the stored one where the field vanished.
    """
    both = _one_row_a_name(stored, "stored_type").join(_one_row_a_name(fresh, "fresh_type"), "name", "full")
    change = (
        F.when(F.col("stored_type").isNull(), "appeared")
        .when(F.col("fresh_type").isNull(), "vanished")
        .when(F.col("stored_type") != F.col("fresh_type"), "retyped")
    )
    personal = F.coalesce("fresh_type_personal", "stored_type_personal").alias("personal")
    return both.select("name", change.alias("change"), "stored_type", "fresh_type", personal).where("change is not null")
