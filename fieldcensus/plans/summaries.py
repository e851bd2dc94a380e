"""Views over a job's report: the personal fields, and per-source flag counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcensus.plans.inventory import LABEL_COLUMNS
from fieldcensus.sources.report import REPORT_COLUMNS


def personal_field_report(report: DataFrame) -> DataFrame:
    """Report rows flagged 'Y', without the flag column. Samples are personal data too."""
    return report.where(F.col("PERSONAL_DATA") == "Y").select(
        *[c for c in REPORT_COLUMNS if c != "PERSONAL_DATA"]
    )


def personal_field_counts(report: DataFrame) -> DataFrame:
    """Per source (its four labels, nulls grouping together): Y, N and '-' counts and their sum."""
    flag = F.col("PERSONAL_DATA")

    def count_of(v: str):
        return F.count(F.when(flag == v, F.lit(1)))

    return (
        report.groupBy(*LABEL_COLUMNS)
        .agg(
            count_of("Y").alias("y_fields"),
            count_of("N").alias("n_fields"),
            count_of("-").alias("unclassified"),
        )
        .withColumn("all_fields", F.col("y_fields") + F.col("n_fields") + F.col("unclassified"))
    )


def sampling_gaps(bounded: DataFrame, whole: DataFrame) -> DataFrame:
    """What a bounded dictionary misses compared with a whole-table one.

    Both inputs are record frames (name, parent, SAMPLE_DATA, DATA_TYPE) of the
    same source: ``bounded`` from a scan window, ``whole`` from table scope.
    One row per field that the window does not list ('missing') or lists with a
    blank sample although the table has a value ('blank'), with both samples.
    Containers are not compared. The two sides are matched on (name, DATA_TYPE)
    with a shuffle join sized by the number of fields, not rows.
    """
    core = F.col("DATA_TYPE").isin("StringType", "IntegerType", "LongType")
    b = bounded.where(core).select(
        "name", "DATA_TYPE", F.col("SAMPLE_DATA").alias("window_sample")
    )
    w = whole.where(core).select("name", "DATA_TYPE", F.col("SAMPLE_DATA").alias("table_sample"))
    joined = w.join(b, ["name", "DATA_TYPE"], "left")
    gap = (
        F.when(F.col("window_sample").isNull(), F.lit("missing"))
        .when((F.col("window_sample") == "") & (F.col("table_sample") != ""), F.lit("blank"))
    )
    return joined.select(
        "name", "DATA_TYPE", "window_sample", "table_sample", gap.alias("gap")
    ).where(F.col("gap").isNotNull())
