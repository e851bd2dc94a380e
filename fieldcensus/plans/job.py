"""Inventory jobs: every source of a manifest, isolated, resumable, into one report.

A run keeps its progress in a work folder: each source listing (a *slot*, so a
source listed twice has two) is inventoried and written as its own Parquet
table in a fresh folder, then a one-row status table naming that folder is
written. A slot counts as done only once its status exists, so a stopped run
restarted on the same work folder skips finished slots, tries failed ones again,
redoes a half-finished one in a new folder (the abandoned attempt is left as it is, never read) and
never mixes in rows of a slot that did not finish. Writing each source's inventory also
materialises it once: errors surface inside that source's isolation, and the
final union and report read small finished tables instead of re-running scans.

The work folder defaults to a fresh folder under the session's
``spark.checkpoint.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

import itertools
import posixpath
import time
import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.plans.inventory import (
    INVENTORY_SCHEMA,
    LineageTags,
    inventory_dataframe,
)
from fieldcensus.scratch import scratch_dir
from fieldcensus.sources.manifest import JobConfig, validate_entries
from fieldcensus.sources.readers import (
    VALID_FILE_TYPES,
    SourceEntry,
    check_file_type,
    leading_files,
    read_source,
    resolve_path,
)
from fieldcensus.sources.report import report_columns, write_report

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("modelled_path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("fields", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("result_path", T.StringType()),
        T.StructField("recorded_at", T.LongType()),
    ]
)


def tags_of(entry: SourceEntry) -> LineageTags:
    return LineageTags(entry.satellite_table, entry.message_type, entry.modelled_path, entry.source_system)


def inventory_source(
    spark: SparkSession,
    entry: SourceEntry,
    rules: KeywordRules,
    base_dir: str | None = None,
    types: str = "core",
    scope: str = "witness",
) -> DataFrame:
    """The 11-column inventory of one configured source.

    The source is read by its declared format (exactly 'avro' or 'parquet') from
    its path, relative to ``base_dir``; MODELLED_PATH keeps the path as configured.
    A missing path raises. A bounded scan reads only the leading files.
    """
    check_file_type(entry.file_type)
    path = resolve_path(entry.modelled_path, base_dir)
    df = read_source(spark, entry.file_type, path)
    df = leading_files(spark, entry.file_type, df, entry.records_to_scan, path)
    return inventory_dataframe(
        df, rules, tags_of(entry), entry.records_to_scan, types=types, scope=scope
    )


def new_work_dir(spark: SparkSession, job_name: str) -> str:
    return scratch_dir(spark, f"runs/{job_name}")


@dataclass
class JobRun:
    """What a run produced: the inventory, the per-slot status and the report."""

    inventory: DataFrame
    status: DataFrame
    report: DataFrame
    work_dir: str


def _attempt_path(work_dir: str, kind: str, slot: int) -> str:
    """A fresh folder for one attempt at a slot; earlier attempts are never touched."""
    return posixpath.join(work_dir, kind, f"s{slot:05d}-{uuid.uuid4().hex}")


def _latest_statuses(spark: SparkSession, work_dir: str) -> dict[int, dict]:
    """The newest status of every slot that has one."""
    try:
        rows = spark.read.schema(STATUS_SCHEMA).parquet(posixpath.join(work_dir, "status", "*")).collect()
    except AnalysisException:
        return {}
    return {r["slot"]: r.asDict() for r in sorted(rows, key=lambda r: r["recorded_at"])}


def _classify_failure(e: Exception) -> str:
    if isinstance(e, AnalysisException) and e.getCondition() == "PATH_NOT_FOUND":
        return "missing"
    return "unreadable"


def run_inventory_job(
    spark: SparkSession,
    job: JobConfig,
    entries: list[SourceEntry],
    base_dir: str | None = None,
    report_root: str | None = None,
    work_dir: str | None = None,
    types: str = "core",
    strict: bool = True,
    on_source_done: Callable[[int, SourceEntry], None] | None = None,
    concurrent_sources: int = 8,
    scope: str = "witness",
) -> JobRun:
    """Inventory every entry of a job and, given ``report_root``, write its report.

    With ``strict`` an entry whose file_type is not exactly avro or parquet fails
    the whole job before any data is read; otherwise such entries are only
    recorded as 'bad_format'. Missing or unreadable sources contribute no rows
    and are recorded with a reason. Pass the ``work_dir`` of a stopped run to
    resume it. Up to ``concurrent_sources`` sources run at once, each as its own
    Spark jobs, so a long manifest of small sources keeps the cluster busy.
    ``on_source_done`` is called after each slot is recorded; an exception from
    it stops the run once the sources already started are recorded. ``scope``
    and ``types`` are passed to every source's inventory.
    """
    if strict:
        validate_entries(entries)
    work_dir = work_dir or new_work_dir(spark, job.job_name)
    done = {slot for slot, r in _latest_statuses(spark, work_dir).items() if r["status"] == "ok"}
    pending = [(slot, entry) for slot, entry in enumerate(entries) if slot not in done]

    def run(slot: int, entry: SourceEntry) -> None:
        status, fields, message, result = _run_slot(
            spark, job, entry, slot, base_dir, work_dir, types, scope
        )
        row = (slot, entry.source_id, entry.modelled_path, status, fields, message, result, time.time_ns())
        spark.createDataFrame([row], STATUS_SCHEMA).coalesce(1).write.parquet(
            _attempt_path(work_dir, "status", slot)
        )

    if pending:
        todo = iter(pending)
        with ThreadPoolExecutor(max_workers=max(1, min(concurrent_sources, len(pending)))) as pool:
            running = {}
            for slot, entry in itertools.islice(todo, concurrent_sources):
                running[pool.submit(run, slot, entry)] = (slot, entry)
            while running:
                finished, _ = wait(running, return_when=FIRST_COMPLETED)
                for fut in finished:
                    slot, entry = running.pop(fut)
                    fut.result()
                    if on_source_done is not None:
                        on_source_done(slot, entry)
                    nxt = next(todo, None)
                    if nxt is not None:
                        running[pool.submit(run, *nxt)] = nxt
    return collect_run(spark, work_dir, job, report_root, len(entries), single_file=scope == "witness")


def _run_slot(
    spark: SparkSession,
    job: JobConfig,
    entry: SourceEntry,
    slot: int,
    base_dir: str | None,
    work_dir: str,
    types: str,
    scope: str,
) -> tuple[str, int, str, str | None]:
    if entry.file_type not in VALID_FILE_TYPES:
        return "bad_format", 0, f"file_type {entry.file_type!r} is not one of {VALID_FILE_TYPES}", None
    out = _attempt_path(work_dir, "sources", slot)
    try:
        inv = inventory_source(spark, entry, job.rules, base_dir, types, scope)
        inv.write.parquet(out)
    except Exception as e:
        return _classify_failure(e), 0, str(e).strip() or type(e).__name__, None
    fields = spark.read.schema(INVENTORY_SCHEMA).parquet(out).count()
    return "ok", fields, "inventoried", out


def collect_run(
    spark: SparkSession,
    work_dir: str,
    job: JobConfig,
    report_root: str | None,
    slots: int,
    single_file: bool = True,
) -> JobRun:
    """Union the finished slots of a run and, given ``report_root``, write the report."""
    finished = _latest_statuses(spark, work_dir)
    missing = [s for s in range(slots) if s not in finished]
    if missing:
        raise RuntimeError(f"run in {work_dir} has unfinished slots {missing}")
    ok = sorted(s for s, r in finished.items() if r["status"] == "ok")
    if ok:
        inventory = spark.read.schema(INVENTORY_SCHEMA).parquet(*[finished[s]["result_path"] for s in ok])
    else:
        inventory = spark.createDataFrame([], INVENTORY_SCHEMA)
    report = report_columns(inventory)
    if report_root is not None:
        write_report(report, resolve_path(job.output_path, report_root), job.delimiter, single_file)
    status = spark.createDataFrame([finished[s] for s in sorted(finished)], STATUS_SCHEMA)
    status = status.drop("slot", "result_path", "recorded_at")
    return JobRun(inventory, status, report, work_dir)
