"""Manifest validation, failure isolation, resume, refresh and the CSV report."""

import glob
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.operators.window import bounded_scan
from fieldcensus.plans import lake_jobs
from fieldcensus.plans.inventory import INVENTORY_COLUMNS
from fieldcensus.plans.job import inventory_source, run_inventory_job
from fieldcensus.plans.maintenance import (
    read_stored_inventory,
    refresh_sources,
    refresh_stored_inventory,
    store_inventory,
    union_inventories,
)
from fieldcensus.sources.manifest import JobConfig, manifest_problems
from fieldcensus.sources.readers import InvalidFileType, SourceEntry, leading_files
from fieldcensus.sources.report import REPORT_COLUMNS, REPORT_SCHEMA, read_report, report_columns, write_report

RULES = KeywordRules.of("given,family", "name", "contact")


def report_rows(df):
    return sorted(tuple("" if r[c] is None else r[c] for c in REPORT_COLUMNS) for r in df.collect())


def test_bad_format_fails_before_reading(spark, lake, scratch):
    job = JobConfig("j", "out", ",", RULES)
    entries = [SourceEntry("parquet", "does_not_exist.parquet"), SourceEntry("Parquet", "x")]
    with pytest.raises(InvalidFileType):
        run_inventory_job(spark, job, entries, base_dir=lake, report_root=scratch, work_dir=os.path.join(scratch, "w"))
    assert not os.path.exists(os.path.join(scratch, "w"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_failure_isolation_and_status(spark, lake, scratch):
    corrupt = os.path.join(scratch, "corrupt")
    os.makedirs(corrupt)
    with open(os.path.join(corrupt, "part-0.parquet"), "wb") as f:
        f.write(b"PAR1 this is not a parquet file PAR1")  # deliberately corrupt, made up for the test
    entries = [
        SourceEntry("parquet", "turnaround_events.parquet", "OPS", "T", "GRND", 100, 1),
        SourceEntry("parquet", "no_such_table.parquet", "OPS", "T", "GRND", 100, 2),
        SourceEntry("parquet", corrupt, "OPS", "C", "GRND", 100, 3),
    ]
    run = run_inventory_job(spark, JobConfig("j", "out", "|", RULES), entries, base_dir=lake, report_root=scratch)
    status = {r["source_id"]: (r["status"], r["fields"]) for r in run.status.collect()}
    good = inventory_source(spark, entries[0], RULES, lake)
    assert status == {1: ("ok", good.count()), 2: ("missing", 0), 3: ("unreadable", 0)}
    assert sorted(map(tuple, run.inventory.collect())) == sorted(map(tuple, good.select(*INVENTORY_COLUMNS).collect()))


def test_report_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up samples with quotes, delimiters, line breaks and padding.
    samples = ['say "hi"', "a|b,c;d", "line1\nline2", "  padded  ", "", "tab\there"]
    rows = [(f".f{i}", "", s, "StringType", "T1", f"f{i}", f"f{i}", "M", "p", None, "N") for i, s in enumerate(samples)]
    inv = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in INVENTORY_COLUMNS))
    for delim in ["|", ",", ";", "\t"]:
        path = os.path.join(scratch, "report" + str(ord(delim)))
        write_report(report_columns(inv.limit(1)), path, delim)
        write_report(report_columns(inv), path, delim)  # takes the place of the earlier report
        newest = max(glob.glob(os.path.join(path, "*")))
        data_files = [p for p in glob.glob(os.path.join(newest, "*")) if not os.path.basename(p).startswith(("_", "."))]
        assert len(data_files) == 1
        with open(data_files[0], encoding="utf-8") as f:
            header = f.readline().rstrip("\n")
        assert header == delim.join(f'"{c}"' for c in REPORT_COLUMNS)
        back = read_report(spark, path, delim)
        assert report_rows(back) == report_rows(report_columns(inv))


def test_another_process_replaces_the_report(spark, lake, scratch):
    """A later run, which remembers nothing of the first, rewrites the report and leaves other files alone."""
    with open(os.path.join(scratch, "keep.txt"), "w") as f:
        f.write("not a report")
    code = (
        "import sys; from pyspark.sql import SparkSession; from fieldcensus.sources.report import *\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "write_report(s.createDataFrame([('old',) * 9], REPORT_SCHEMA), sys.argv[1], ',')"
    )
    subprocess.run([sys.executable, "-c", code, scratch], check=True, capture_output=True)
    assert [r[0] for r in read_report(spark, scratch, ",").collect()] == ["old"]
    write_report(spark.createDataFrame([("new",) * 9], REPORT_SCHEMA), scratch, ",")
    assert [r[0] for r in read_report(spark, scratch, ",").collect()] == ["new"]
    assert "keep.txt" in os.listdir(scratch)


def test_failed_source_is_tried_again_on_restart(spark, lake, scratch):
    data = os.path.join(scratch, "my table [1]")  # appears after the first run
    entries = [
        SourceEntry("parquet", os.path.join(lake, "turnaround_events.parquet"), "OPS", "T", "GRND", 100, 1),
        SourceEntry("parquet", data, "OPS", "T", "GRND", 10, 2),
    ]
    job, work = JobConfig("j", "out", "|", RULES), os.path.join(scratch, "work")
    first = run_inventory_job(spark, job, entries, work_dir=work)
    assert [r["status"] for r in first.status.collect()] == ["ok", "missing"]
    spark.read.parquet(entries[0].modelled_path).repartition(3).write.parquet(data)
    redone = []
    again = run_inventory_job(spark, job, entries, work_dir=work, on_source_done=lambda slot, e: redone.append(slot))
    assert [r["status"] for r in again.status.collect()] == ["ok", "ok"] and redone == [1]
    assert again.inventory.where(F.col("MODELLED_PATH") == data).count() > 0


def test_bounded_scan_of_a_partitioned_table_opens_the_leading_files(spark, scratch):
    path = os.path.join(scratch, "by day")
    spark.range(400).selectExpr("id", "id div 100 as day").repartition(1).write.partitionBy("day").parquet(path)
    df = leading_files(spark, "parquet", spark.read.parquet(path), 50, path)
    assert len(df.inputFiles()) == 1 and df.columns == ["id", "day"]
    assert bounded_scan(df, 50).count() == 50


def test_stored_inventory_is_refreshed_in_place(spark, lake, scratch):
    entry = SourceEntry("parquet", "turnaround_events.parquet", "OPS", "Turnaround", "GRND", 10, 3)
    store_inventory(inventory_source(spark, entry, RULES, lake), scratch)
    fresh = inventory_source(spark, SourceEntry(**{**entry.__dict__, "records_to_scan": 1000}), RULES, lake)
    key = ("OPS", "Turnaround", "turnaround_events.parquet", "GRND")
    for _ in range(2):
        refresh_stored_inventory(spark, scratch, [(key, fresh)])
        assert sorted(map(tuple, read_stored_inventory(spark, scratch).collect())) == sorted(map(tuple, fresh.collect()))


def test_resume_after_stop_equals_uninterrupted_run(spark, lake, scratch):
    class Stop(Exception):
        pass

    def stop_after_first(slot, entry):
        if slot == 0:
            raise Stop()

    work = os.path.join(scratch, "work")
    reports = os.path.join(scratch, "reports")
    with pytest.raises(Stop):
        lake_jobs.run_lake_job(spark, lake, "lake_nightly", report_root=reports, work_dir=work,
                               on_source_done=stop_after_first, concurrent_sources=1)
    done_before = sorted(os.listdir(os.path.join(work, "status")))
    assert [d.split("-")[0] for d in done_before] == ["s00000"]
    resumed = lake_jobs.run_lake_job(spark, lake, "lake_nightly", report_root=reports, work_dir=work)
    again = lake_jobs.run_lake_job(spark, lake, "lake_nightly", report_root=reports, work_dir=work)
    fresh = lake_jobs.run_lake_job(spark, lake, "lake_nightly", report_root=os.path.join(scratch, "fresh"))
    assert report_rows(resumed.report) == report_rows(fresh.report)
    assert report_rows(again.report) == report_rows(fresh.report)
    written = read_report(spark, os.path.join(reports, "report/nightly"), ",")
    assert report_rows(written) == report_rows(fresh.report)


def test_refresh_replaces_only_refreshed_sources(spark, lake):
    e2 = SourceEntry("parquet", "loyalty_accounts.parquet", "LOY", "Account", "LOYX", 100, 2)
    e3 = SourceEntry("parquet", "turnaround_events.parquet", "OPS", "Turnaround", "GRND", 100, 3)
    stored = union_inventories(spark, [inventory_source(spark, e, RULES, lake) for e in (e2, e3)])
    # A stale row of source 3 for a field that no longer exists.
    stale = stored.where(F.col("SATELLITE_TABLE") == "OPS").limit(1).withColumn("name", F.lit(".gone"))
    stored = stored.unionByName(stale)
    fresh3 = inventory_source(spark, SourceEntry(**{**e3.__dict__, "records_to_scan": 1000}), RULES, lake)
    key = ("OPS", "Turnaround", "turnaround_events.parquet", "GRND")
    once = refresh_sources(spark, stored, [(key, fresh3)])
    twice = refresh_sources(spark, once, [(key, fresh3)])
    expected = stored.where(F.col("SATELLITE_TABLE") == "LOY").unionByName(fresh3)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, expected.collect()))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_union_of_nothing(spark):
    empty = union_inventories(spark, [])
    assert empty.columns == list(INVENTORY_COLUMNS) and empty.count() == 0


def test_manifest_problems(spark, lake):
    got = {(r["job_name"], r["source_id"], r["problem"], r["job_fails"]) for r in lake_jobs.manifest_check(spark, lake).collect()}
    assert ("lake_partial", 8, "repeated", False) in got
    assert ("lake_badformat", 10, "bad_format", True) in got
    assert ("lake_badformat", 11, "bad_format", True) in got


def test_leading_files_read_only_what_the_window_needs(spark, scratch):
    from fieldcensus.sources.readers import leading_files, read_source

    folder = os.path.join(scratch, "many")
    df = spark.range(0, 1000, numPartitions=10).selectExpr("id", "cast(id as string) AS s")
    df.write.parquet(folder)
    full = read_source(spark, "parquet", folder)
    few = leading_files(spark, "parquet", full, 50, folder)
    assert len(few.inputFiles()) < len(full.inputFiles())
    from fieldcensus.operators.catalog import witness_records

    assert sorted(map(tuple, witness_records(few, 50).collect())) == sorted(
        map(tuple, witness_records(full, 50).collect())
    )


def test_manifest_problems_on_built_rows(spark):
    cols = ("source_id bigint, job_name string, file_type string, satellite_table string, "
            "message_type string, modelled_path string, source_system string, records_to_scan int")
    sources = spark.createDataFrame(
        [
            (1, "a", "parquet", "T", "M", "p", "S", 100),
            (1, "a", "parquet", "T", "M", "p", "S", 100),
            (1, "a", "parquet", "T", "M", "p", "S", 100),
            (2, "a", None, "T", "M", "p", None, None),
            (3, "ghost", "avro", "T", "M", "p", "S", -1),
            (4, "b", " parquet", "T", "M", "p", "S", 0),
            (5, "c", "avro", "T", "M", "p", "S", None),
        ],
        cols,
    )
    jobs = spark.createDataFrame([("a",), ("b",), ("c",)], "job_name string")
    got = sorted(tuple(r) for r in manifest_problems(sources, jobs).collect())
    assert got == sorted([
        ("a", 1, "repeated", True),
        ("a", 1, "repeated", True),
        ("a", 2, "bad_format", True),
        ("b", 4, "bad_format", True),
        ("ghost", 3, "bad_bound", False),
        ("ghost", 3, "unknown_job", False),
    ])


def test_shared_lake_inventory_flags(spark, lake):
    inv = lake_jobs.shared_lake_inventory(spark, lake)
    rows = inv.collect()
    assert len(rows) == 51
    flagged = sorted((r["SATELLITE_TABLE"], r["name"]) for r in rows if r["PERSONAL_DATA"] == "Y")
    assert flagged == sorted([
        ("customer", ".c_name"),
        ("supplier", ".s_name"),
        ("events", ".user_id"),
        ("documents", ".doc_id"),
        ("labels", ".doc_id"),
        ("embeddings", ".vec_id"),
    ])
    whole = lake_jobs.shared_lake_whole_inventory(spark, lake)
    assert sorted((r["SATELLITE_TABLE"], r["name"], r["DATA_TYPE"]) for r in whole.collect()) == sorted(
        (r["SATELLITE_TABLE"], r["name"], r["DATA_TYPE"]) for r in rows
    )


def test_table_scope_job_lists_everything_the_witness_job_lists(spark, lake):
    witness = lake_jobs.run_lake_job(spark, lake, "lake_nightly")
    table = lake_jobs.run_lake_job(spark, lake, "lake_nightly", scope="table")
    keys = lambda run: {(r["SATELLITE_TABLE"], r["SOURCE_ELEMENT"], r["DATA_TYPE"]) for r in run.report.collect()}
    assert keys(witness) <= keys(table)
    filled = lambda run: {
        (r["SATELLITE_TABLE"], r["SOURCE_ELEMENT"], r["DATA_TYPE"]) for r in run.report.collect() if r["SAMPLE_DATA"]
    }
    assert filled(witness) <= filled(table)
