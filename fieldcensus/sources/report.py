"""The report sink: nine columns in report order, written as one delimited file.

The file has a header, every value in double quotes (a quote inside a value is
doubled), the job's delimiter, and keeps leading and trailing white space, so
it reads back to exactly the rows written. Rows are sorted by the source
labels, then path, then type. A report of witnesses holds one row per field, not
per record, so it is gathered into a single task for the single output file.

Samples are raw values and may themselves be personal data: treat the report
with the same care as the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.versions import current_version, literal_path, new_version

REPORT_COLUMNS = (
    "SATELLITE_TABLE",
    "MESSAGE_TYPE",
    "MODELLED_PATH",
    "SOURCE_SYSTEM",
    "ATTRIBUTE",
    "SOURCE_ELEMENT",
    "SAMPLE_DATA",
    "DATA_TYPE",
    "PERSONAL_DATA",
)

REPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_COLUMNS])

REPORT_SORT = (
    "SATELLITE_TABLE",
    "MESSAGE_TYPE",
    "MODELLED_PATH",
    "SOURCE_SYSTEM",
    "SOURCE_ELEMENT",
    "DATA_TYPE",
)


def report_columns(inventory: DataFrame) -> DataFrame:
    """The nine report columns in report order; name and parent are dropped."""
    return inventory.select(*REPORT_COLUMNS)


def _csv_options(delimiter: str) -> dict[str, str]:
    return {
        "sep": delimiter,
        "header": "true",
        "quote": '"',
        "escape": '"',
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def write_report(report: DataFrame, path: str, delimiter: str, single_file: bool = True) -> None:
    """Write the report in the folder ``path``, in place of any earlier one there.

    The report is a new version in that folder; ``read_report`` takes the newest, and
    what else lies in the folder is left alone. With ``single_file`` it is one CSV file;
    otherwise several sorted ones, for reports that grow with the data.
    """
    rows = report.select(*REPORT_COLUMNS)
    rows = rows.repartition(1) if single_file else rows.repartitionByRange(*REPORT_SORT)
    rows.sortWithinPartitions(*REPORT_SORT).write.options(**_csv_options(delimiter)).csv(new_version(path))


def read_report(spark: SparkSession, path: str, delimiter: str) -> DataFrame:
    """Read the newest report in a folder back; empty values come back as empty text."""
    df = (
        spark.read.schema(REPORT_SCHEMA)
        .options(**_csv_options(delimiter))
        .option("multiLine", "true")
        .csv(literal_path(current_version(spark, path)))
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in REPORT_COLUMNS])
