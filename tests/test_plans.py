"""Plan shape: native expressions only, one scan per source, pruned reads."""

import io
import os
import shutil
from contextlib import redirect_stdout

import pytest

from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.plans.inventory import inventory_dataframe
from fieldcensus.plans import lake_jobs
from fieldcensus.plans.lake_jobs import booking_map_key_counts, extras_keys

RULES = KeywordRules.of("given,family", "name,num", "contact")


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_inventory_is_native_and_scans_once(spark, lake):
    df = spark.read.parquet(os.path.join(lake, "booking_messages.parquet"))
    for kw in ({}, {"records_to_scan": None}, {"records_to_scan": None, "scope": "table"}):
        text = plan_text(inventory_dataframe(df, RULES, **kw))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        scans = plan_text(inventory_dataframe(df, RULES, **kw), "simple").count("FileScan parquet")
        assert scans == (2 if kw.get("scope") == "table" else 1), kw


def test_core_inventory_prunes_other_types(spark, lake):
    df = spark.read.parquet(os.path.join(lake, "booking_messages.parquet"))
    text = plan_text(inventory_dataframe(df, RULES))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for skipped in ("fareAmount", "travelDate", "isGroup", "msgTs"):
        assert skipped not in read_schema
    assert "PushedFilters: [LessThan(_tmp_metadata_row_index,100)]" in text


def test_discovery_reads_only_the_map(spark, lake):
    text = plan_text(extras_keys(spark, lake))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "extras" in read_schema and "givenName" not in read_schema
    assert "partial_min_by" in text
    text = plan_text(booking_map_key_counts(spark, lake))
    assert "partial_approx_count_distinct" in text or "HashAggregate" in text


BOUNDED = {
    "turnaround_events": [lake_jobs.turnaround_string_samples, lake_jobs.turnaround_window],
    "loyalty_accounts": [lake_jobs.contact_struct_window_inventory, lake_jobs.loyalty_parquet_inventory],
    "wide_profiles": [lake_jobs.wide_profile_core_fields],
    "booking_messages": [
        lake_jobs.booking_int_samples,
        lake_jobs.booking_long_samples,
        lake_jobs.booking_string_arrays,
        lake_jobs.traveller_arrays,
        lake_jobs.ssr_array_maps,
        lake_jobs.contact_maps,
        lake_jobs.itinerary_catalog,
        lake_jobs.booking_inventory,
        lake_jobs.booking_all_types_inventory,
        lake_jobs.booking_report_columns,
    ],
}


@pytest.fixture(scope="module")
def lake_of_many_files(spark, data_root, tmp_path_factory):
    """The lake with ten copies of its own tables, as folders of many files."""
    root, lake = tmp_path_factory.mktemp("lake"), os.path.join(data_root, "sf0.01")
    for table in BOUNDED:
        rows = spark.read.parquet(os.path.join(lake, f"{table}.parquet"))
        rows.crossJoin(spark.range(10).select("id")).drop("id").repartition(40).write.parquet(str(root / f"{table}.parquet"))
    for table in ("inventory_jobs", "lake_sources"):
        shutil.copy(os.path.join(lake, f"{table}.parquet"), root)
    return str(root)


@pytest.mark.parametrize(("table", "query"), [(t, q) for t, found in BOUNDED.items() for q in found])
def test_bounded_queries_open_only_the_leading_files(spark, lake_of_many_files, table, query):
    result = query(spark, lake_of_many_files)
    opened = [f for f in result.inputFiles() if f"{table}.parquet" in f]
    assert len(opened) < 40 and "row_index,100)" in plan_text(result)
