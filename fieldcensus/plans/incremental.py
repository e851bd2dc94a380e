"""A table's field inventory brought up to date by scanning only the files that changed.

The results of each file are kept in a table of their own: for every field and map key the
first value in that file, where it stood, and the number of rows that fill it. Such results
merge, so the inventory of the whole table needs no second look at files that stayed as
they were, and forgets a deleted file by leaving its results out.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcensus.functions.classify import personal_data_flag
from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.functions.types import check_types_mode
from fieldcensus.operators.catalog import row_key_observations, table_plan
from fieldcensus.operators.order import ORDER_COL, is_whole_files, scan_order
from fieldcensus.operators.records import value_text
from fieldcensus.versions import literal_path, new_version, newest_folder

#: What tells one state of a file from another.
STAMP = ("file", "size", "modified")
_FILE = "__file"


def file_stamps(df: DataFrame) -> DataFrame:
    """(file, size, modified) of each file that the frame reads, without opening any."""
    files = [literal_path(unquote(f)) for f in df.inputFiles()]
    if not files:
        return df.sparkSession.createDataFrame([], "file string, size long, modified timestamp")
    listed = df.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True).load(files)
    return listed.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def _position(present: Column, pos: Column) -> Column:
    return F.when(present, F.struct(F.col(ORDER_COL).alias("row"), pos.alias("pos")))


def file_results(df: DataFrame, files: list[str], order_by: Sequence[str] = (), types: str = "core") -> DataFrame:
    """What the named files of a table hold: (file, name, DATA_TYPE, sample, sample_order, filled_rows).

    Each file has a row for every field that is filled in it and for every map key. Other
    files are not opened.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias(_FILE), scan_order(df, order_by).alias(ORDER_COL))
    rows = rows.where(F.col(_FILE).isin(files))
    leaves, maps = table_plan(df.schema, types)
    counts, samples, fields = [], [], []
    for i, leaf in enumerate(leaves):
        value = F.lit(None).cast("string") if leaf.expr is None else value_text(leaf.expr, leaf.dtype)
        at = _position(leaf.filled if leaf.expr is not None else F.lit(False), F.lit(0))
        counts.append(F.count_if(leaf.filled).alias(f"n{i}"))
        samples += [F.min_by(value, at).alias(f"v{i}"), F.min(at).alias(f"o{i}")]
        fields.append(
            F.struct(
                F.lit(leaf.name).alias("name"),
                F.lit(leaf.label).alias("DATA_TYPE"),
                F.col(f"v{i}").alias("sample"),
                F.col(f"o{i}").alias("sample_order"),
                F.col(f"n{i}").alias("filled_rows"),
            )
        )
    found = rows.groupBy(F.col(_FILE).alias("file")).agg(*counts, *samples)
    found = found.select("file", F.inline(F.array(*fields))).where("filled_rows > 0")
    entries = row_key_observations(maps, types)
    if entries is None:
        return found

    def entry(o: Column, value: Column, pos: Column, filled: int) -> Column:
        return F.struct(o["name"].alias("name"), o["DATA_TYPE"].alias("DATA_TYPE"), value.alias("value"), pos.alias("pos"), F.lit(filled).alias("filled"))

    # A row fills a key once, however many of its maps hold it.
    none = F.lit(None)
    once = F.array_distinct(F.transform(F.filter("e", lambda o: o["filled"]), lambda o: entry(o, none.cast("string"), none.cast("int"), 1)))
    each = F.transform("e", lambda o: entry(o, o["value"], o["pos"], 0))
    keys = rows.select(_FILE, ORDER_COL, entries.alias("e")).select(_FILE, ORDER_COL, F.inline(F.concat(once, each)))
    at = _position(F.col("value").isNotNull(), F.col("pos"))
    return found.unionByName(
        keys.groupBy(F.col(_FILE).alias("file"), "name", "DATA_TYPE").agg(
            F.min_by("value", at).alias("sample"), F.min(at).alias("sample_order"), F.sum("filled").alias("filled_rows")
        )
    )


def incremental_inventory(
    df: DataFrame, state: str, rules: KeywordRules, order_by: Sequence[str] = (), types: str = "core"
) -> DataFrame:
    """(name, DATA_TYPE, SAMPLE_DATA, PERSONAL_DATA, filled_rows) of every field and map key of a table of files.

    ``df`` is the table as just read from its present files, and ``state`` a folder of this
    table's own, in which each run publishes the results that the next one starts from. Only
    files that are new, or whose size or time of change differs, are scanned. The result is
    that of a scan of all files. A table read with other columns, types or order
    starts afresh, since stored results would not fit.

    SAMPLE_DATA is the first non-null value by ``order_by``, then file order, then element
    position; '' if there is none and for containers. filled_rows counts the rows with a
    non-null value, or container, there. An array of strings has a row for its elements once
    one of them is not null. Fields of equal name and type share a row and add their counts.
    """
    check_types_mode(types)
    if not is_whole_files(df):
        raise ValueError("the table must be read whole: results are kept by file")
    spark = df.sparkSession
    folder = posixpath.join(state, sha256(repr((df.schema.json(), types, tuple(order_by))).encode()).hexdigest()[:16])
    stamps = file_stamps(df)
    version = newest_folder(spark, folder)
    if version is None:
        changed, kept = stamps, None
    else:
        known = spark.read.parquet(literal_path(posixpath.join(folder, version)))
        changed = stamps.join(known, [*STAMP], "left_anti")
        kept = known.join(stamps, [*STAMP], "left_semi")
    # File names, which Spark's own reader holds on the driver as well.
    files = [r["file"] for r in changed.select("file").collect()]
    results = file_results(df, files, order_by, types)
    # A file without rows keeps a line without a name, which marks it as seen.
    fresh = stamps.where(F.col("file").isin(files)).join(results, "file", "left")
    target = new_version(folder)
    (fresh if kept is None else kept.unionByName(fresh)).write.parquet(target)

    declared = [(leaf.name, leaf.label) for leaf in table_plan(df.schema, types)[0] if not leaf.element_row]
    merged = (
        spark.read.parquet(literal_path(target))
        .where("name is not null")
        .unionByName(spark.createDataFrame(declared, "name string, DATA_TYPE string"), allowMissingColumns=True)
        .groupBy("name", "DATA_TYPE")
        .agg(F.min_by("sample", "sample_order").alias("sample"), F.sum("filled_rows").alias("filled_rows"))
    )
    return merged.select(
        "name",
        "DATA_TYPE",
        F.coalesce("sample", F.lit("")).alias("SAMPLE_DATA"),
        personal_data_flag("name", "DATA_TYPE", rules).alias("PERSONAL_DATA"),
        F.coalesce("filled_rows", F.lit(0)).alias("filled_rows"),
    )
