"""Job configuration: the jobs table and the per-source manifest.

A job is one row of an ``inventory_jobs``-shaped table (job_name, output_path,
delimiter and three keyword lists); its sources are the rows of a
``lake_sources``-shaped table with that job_name, taken in source_id order.
Both are small configuration tables; they are read with Spark and only their
rows (never source data) come to the driver to plan the per-source scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcensus.functions.keywords import KeywordRules, rules_for_job
from fieldcensus.sources.readers import VALID_FILE_TYPES, InvalidFileType, SourceEntry

MANIFEST_COLUMNS = (
    "source_id",
    "job_name",
    "file_type",
    "satellite_table",
    "message_type",
    "modelled_path",
    "source_system",
    "records_to_scan",
)


@dataclass(frozen=True)
class JobConfig:
    """One inventory job: where its report goes, its delimiter and keyword rules."""

    job_name: str
    output_path: str
    delimiter: str
    rules: KeywordRules


def load_job(jobs: DataFrame, job_name: str) -> JobConfig:
    rows = jobs.where(F.col("job_name") == job_name).select("output_path", "delimiter").collect()
    if not rows:
        raise KeyError(f"no job named {job_name!r}")
    r = rows[0]
    return JobConfig(job_name, r["output_path"], r["delimiter"], rules_for_job(jobs, job_name))


def load_sources(sources: DataFrame, job_name: str) -> list[SourceEntry]:
    """The job's source entries in source_id order, repeated entries kept."""
    rows = (
        sources.where(F.col("job_name") == job_name)
        .select(*MANIFEST_COLUMNS)
        .orderBy("source_id")
        .collect()
    )
    return [
        SourceEntry(
            file_type=r["file_type"],
            modelled_path=r["modelled_path"],
            satellite_table=r["satellite_table"],
            message_type=r["message_type"],
            source_system=r["source_system"],
            records_to_scan=r["records_to_scan"],
            source_id=r["source_id"],
        )
        for r in rows
    ]


def validate_entries(entries: list[SourceEntry]) -> None:
    """Raise before any scan when some entry's format is not exactly avro or parquet."""
    bad = [e for e in entries if e.file_type not in VALID_FILE_TYPES]
    if bad:
        listing = ", ".join(f"source {e.source_id} ({e.file_type!r})" for e in bad)
        raise InvalidFileType(f"invalid file_type in the manifest: {listing}")


def manifest_problems(sources: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every manifest row that would stop or spoil a job, one row per problem.

    problem is 'bad_format' (file_type not exactly avro or parquet),
    'unknown_job' (no jobs row), 'repeated' (second and later copies of an
    identical row within a job, by file order) or 'bad_bound' (negative
    records_to_scan). job_fails marks every row of a job with a bad_format entry.
    """
    cols = [c for c in MANIFEST_COLUMNS]
    framed = sources.select(*cols, F.monotonically_increasing_id().alias("__pos"))
    copies = Window.partitionBy(*[F.col(c) for c in cols]).orderBy("__pos")
    known = jobs.select(F.col("job_name").alias("__known")).distinct()
    checked = (
        framed.withColumn("__copy", F.row_number().over(copies))
        .join(known, F.col("job_name").eqNullSafe(F.col("__known")), "left")
    )
    problems = F.array_compact(
        F.array(
            F.when(~F.col("file_type").isin(*VALID_FILE_TYPES) | F.col("file_type").isNull(), F.lit("bad_format")),
            F.when(F.col("__known").isNull(), F.lit("unknown_job")),
            F.when(F.col("__copy") > 1, F.lit("repeated")),
            F.when(F.col("records_to_scan") < 0, F.lit("bad_bound")),
        )
    )
    exploded = checked.select("job_name", "source_id", F.explode(problems).alias("problem"))
    failing = (
        sources.where(~F.col("file_type").isin(*VALID_FILE_TYPES) | F.col("file_type").isNull())
        .select(F.col("job_name").alias("__failing"))
        .distinct()
    )
    return exploded.join(
        failing, F.col("job_name").eqNullSafe(F.col("__failing")), "left"
    ).select(
        "job_name",
        "source_id",
        "problem",
        F.col("__failing").isNotNull().alias("job_fails"),
    )
