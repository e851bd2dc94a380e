"""Reading a configured source by its declared format.

Only ``avro`` and ``parquet`` are accepted, spelled exactly so; anything else
(``Parquet``, ``av``) is rejected before any data is touched.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fieldcensus.operators.window import leading_rows
from fieldcensus.versions import literal_path

VALID_FILE_TYPES = ("avro", "parquet")

# Spark's built-in Avro source, addressed by class name so it resolves even when
# the short name "avro" is not registered.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


class InvalidFileType(ValueError):
    """A source declares a format other than exactly 'avro' or 'parquet'."""


@dataclass(frozen=True)
class SourceEntry:
    """One configured source: format, path, lineage labels and scan bound."""

    file_type: str
    modelled_path: str
    satellite_table: str | None = None
    message_type: str | None = None
    source_system: str | None = None
    records_to_scan: int | None = None
    source_id: int | None = None


def check_file_type(file_type: str | None) -> str:
    if file_type not in VALID_FILE_TYPES:
        raise InvalidFileType(
            f"file_type must be exactly one of {', '.join(VALID_FILE_TYPES)}, not {file_type!r}"
        )
    return file_type


def resolve_path(path: str, base_dir: str | None) -> str:
    """A configured path, taken relative to ``base_dir`` unless it is absolute or a URI."""
    if base_dir is None or "://" in path or path.startswith("/"):
        return path
    return posixpath.join(base_dir, path)


def _avro_not_registered(e: AnalysisException) -> bool:
    text = str(e)
    return "Failed to find data source" in text or "DATA_SOURCE_NOT_FOUND" in text


def read_source(spark: SparkSession, file_type: str, path: str) -> DataFrame:
    """Read a dataset by its declared format; a missing path raises AnalysisException."""
    check_file_type(file_type)
    if file_type == "parquet":
        return spark.read.parquet(literal_path(path))
    last: AnalysisException | None = None
    for fmt in AVRO_FORMATS:
        try:
            return spark.read.format(fmt).load(literal_path(path))
        except AnalysisException as e:
            if not _avro_not_registered(e):
                raise
            last = e
    assert last is not None
    raise last


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a frame as Avro with Spark's built-in Avro source."""
    last: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            df.write.format(fmt).mode(mode).save(path)
            return
        except AnalysisException as e:
            if not _avro_not_registered(e):
                raise
            last = e
    assert last is not None
    raise last


def leading_files(
    spark: SparkSession, file_type: str, df: DataFrame, records_to_scan: int | None, path: str
) -> DataFrame:
    """Restrict a bounded scan to the leading rows of the leading files of the dataset at ``path``.

    ``df`` is the dataset as just read. In file order its first N rows lie in the first
    files by path, also across partition folders. Row counts of growing prefixes of the
    sorted file list are taken (a footer read for Parquet) until they cover N, so a
    bounded sample of a large folder reads a few files instead of all of them.
    """
    if records_to_scan is None or records_to_scan <= 0:
        return df
    files = [literal_path(unquote(f)) for f in sorted(df.inputFiles())]

    def read(count: int) -> DataFrame:
        reader = spark.read.schema(df.schema).option("basePath", path)
        return reader.format("parquet" if file_type == "parquet" else AVRO_FORMATS[-1]).load(files[:count])

    count = 1
    while count < len(files) and read(count).count() < records_to_scan:
        count *= 4
    return leading_rows(df if count >= len(files) else read(count), records_to_scan)
