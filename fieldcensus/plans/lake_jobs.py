"""Inventory jobs over a lake folder laid out as named Parquet tables.

The folder holds the lake's datasets (``booking_messages.parquet``,
``loyalty_accounts.parquet``, ``turnaround_events.parquet``,
``wide_profiles.parquet`` and shared tables) next to two small
configuration tables: ``inventory_jobs`` (one row per job: report folder,
delimiter, keyword lists) and ``lake_sources`` (the job's source entries).
Every function here takes the session and the lake folder and returns a
DataFrame; each answers one question a data team asks of its lake, from a single
column's samples up to a whole job's report.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcensus.functions.classify import (
    keyword_pair_match,
    parent_keyword_match,
    personal_data_flag,
)
from fieldcensus.functions.keywords import KeywordRules, keyword_rows, rules_by_job, rules_for_job
from fieldcensus.functions.paths import attribute_name, source_element
from fieldcensus.operators.catalog import schema_catalog, table_records, witness_records
from fieldcensus.operators.discovery import (
    array_map_key_discovery,
    first_non_null,
    map_key_count_approx,
    map_key_discovery,
)
from fieldcensus.operators.values import redact
from fieldcensus.operators.window import bounded_scan
from fieldcensus.plans.inventory import LineageTags, inventory_dataframe
from fieldcensus.plans.job import (
    JobRun,
    inventory_source,
    run_inventory_job,
    tags_of,
)
from fieldcensus.plans.maintenance import union_inventories
from fieldcensus.plans.references import discover_references
from fieldcensus.plans.summaries import personal_field_counts, personal_field_report, sampling_gaps
from fieldcensus.plans.value_reports import fill_profile, hidden_personal_values, personal_values, value_shapes
from fieldcensus.scratch import scratch_dir, stored
from fieldcensus.sources.manifest import (
    JobConfig,
    load_job,
    load_sources,
    manifest_problems,
    validate_entries,
)
from fieldcensus.sources.readers import SourceEntry, leading_files, resolve_path
from fieldcensus.sources.report import REPORT_COLUMNS, read_report, report_columns
from fieldcensus.streaming.field_catalog import StreamingInventory, file_stream
from fieldcensus.streaming.map_keys import MapKeyTracker, map_key_activity

NIGHTLY = "lake_nightly"
PARTIAL = "lake_partial"

# The lake's own datasets, whose fields are inventoried by name.
LAKE_TABLES = ("booking_messages", "loyalty_accounts", "turnaround_events", "wide_profiles")

# Shared tables inventoried as one lake.
SHARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)

# Keywords for the shared tables: prefixes, suffixes and parents.
SHARED_RULES = KeywordRules.of("c_,s_,user", "name,_id", "contact")


# ---------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------


def table_path(lake: str, name: str) -> str:
    return posixpath.join(lake, f"{name}.parquet")


def read_table(spark: SparkSession, lake: str, name: str, leading: int | None = None) -> DataFrame:
    """A table of the lake, or what may be among its first ``leading`` rows, from its leading files."""
    path = table_path(lake, name)
    return leading_files(spark, "parquet", spark.read.parquet(path), leading, path)


def jobs_table(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "inventory_jobs")


def sources_table(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "lake_sources")


def job_rules(spark: SparkSession, lake: str, job_name: str) -> KeywordRules:
    return rules_for_job(jobs_table(spark, lake), job_name)


def source_entry(spark: SparkSession, lake: str, source_id: int) -> SourceEntry:
    """The configured entry with this source_id (copies of an entry are identical)."""
    rows = sources_table(spark, lake).where(F.col("source_id") == source_id).limit(1).collect()
    if not rows:
        raise KeyError(f"no source {source_id}")
    r = rows[0]
    return SourceEntry(
        r["file_type"],
        r["modelled_path"],
        r["satellite_table"],
        r["message_type"],
        r["source_system"],
        r["records_to_scan"],
        r["source_id"],
    )


def _job_of_source(spark: SparkSession, lake: str, source_id: int) -> str:
    return sources_table(spark, lake).where(F.col("source_id") == source_id).first()["job_name"]


def _records(df: DataFrame, columns: list[str], records_to_scan: int | None) -> DataFrame:
    return witness_records(df.select(*columns), records_to_scan)


# ---------------------------------------------------------------------------
# Samples and flattening of single columns (bound 100 unless stated)
# ---------------------------------------------------------------------------


def turnaround_string_samples(spark: SparkSession, lake: str) -> DataFrame:
    """Each top-level string column of turnaround_events with its witness in the first 100 rows."""
    df = read_table(spark, lake, "turnaround_events", 100)
    cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return _records(df, cols, 100)


def booking_int_samples(spark: SparkSession, lake: str) -> DataFrame:
    """birthYear and seatNum of booking_messages sampled as decimal text."""
    return _records(read_table(spark, lake, "booking_messages", 100), ["birthYear", "seatNum"], 100)


def booking_long_samples(spark: SparkSession, lake: str) -> DataFrame:
    """msg_id, loyaltyId and milesBal of booking_messages sampled as decimal text."""
    return _records(
        read_table(spark, lake, "booking_messages", 100), ["msg_id", "loyaltyId", "milesBal"], 100
    )


def contact_struct_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """loyalty_accounts.contact with no bound: every field sampled from the first non-null contact."""
    return _records(read_table(spark, lake, "loyalty_accounts"), ["contact"], None)


def contact_struct_window_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """loyalty_accounts.contact within the first 100 rows, where it has no witness."""
    return _records(read_table(spark, lake, "loyalty_accounts", 100), ["contact"], 100)


def booking_string_arrays(spark: SparkSession, lake: str) -> DataFrame:
    """The string arrays legs and remarks: container rows and first-element rows."""
    return _records(read_table(spark, lake, "booking_messages", 100), ["legs", "remarks"], 100)


def traveller_arrays(spark: SparkSession, lake: str) -> DataFrame:
    """The array of structs travellers, fields sampled from the witness's first element."""
    return _records(read_table(spark, lake, "booking_messages", 100), ["travellers"], 100)


def ssr_array_maps(spark: SparkSession, lake: str) -> DataFrame:
    """The array of maps ssr: one row per key over all maps of the witness array."""
    return _records(read_table(spark, lake, "booking_messages", 100), ["ssr"], 100)


def contact_maps(spark: SparkSession, lake: str) -> DataFrame:
    """The maps contactPhone and contactMail: one row per key of the witness map."""
    return _records(read_table(spark, lake, "booking_messages", 100), ["contactPhone", "contactMail"], 100)


def itinerary_catalog(spark: SparkSession, lake: str) -> DataFrame:
    """The deeply nested itinerary (struct, array of structs, map) at every level."""
    return _records(read_table(spark, lake, "booking_messages", 100), ["itinerary"], 100)


def wide_profile_core_fields(spark: SparkSession, lake: str) -> DataFrame:
    """Core-type columns of wide_profiles with their witnesses; other types give no row."""
    recs = witness_records(read_table(spark, lake, "wide_profiles", 100), 100, types="core")
    return recs.select("name", "SAMPLE_DATA", "DATA_TYPE")


def booking_field_catalog(spark: SparkSession, lake: str) -> DataFrame:
    """The declared fields of booking_messages (core types), read from its schema."""
    return schema_catalog(spark, read_table(spark, lake, "booking_messages").schema, "core")


# ---------------------------------------------------------------------------
# Full inventories of one dataset
# ---------------------------------------------------------------------------


def _booking_inventory(
    spark: SparkSession,
    lake: str,
    source_id: int = 1,
    records_to_scan: int | None = 100,
    **kwargs,
) -> DataFrame:
    entry = source_entry(spark, lake, source_id)
    df = read_table(spark, lake, "booking_messages", None if "order_by" in kwargs else records_to_scan)
    return inventory_dataframe(
        df, job_rules(spark, lake, NIGHTLY), tags_of(entry), records_to_scan, **kwargs
    )


def booking_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """The 11-column inventory of booking_messages: first 100 rows, nightly keywords."""
    return _booking_inventory(spark, lake)


def booking_all_types_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """As booking_inventory, also listing doubles, dates, booleans and timestamps."""
    inv = _booking_inventory(spark, lake, types="all")
    return inv.select("name", "parent", "SAMPLE_DATA", "DATA_TYPE", "PERSONAL_DATA")


def booking_inventory_by_event_time(spark: SparkSession, lake: str) -> DataFrame:
    """booking_messages inventoried with 'first' meaning earliest msgTs, then msg_id."""
    return _booking_inventory(spark, lake, order_by=["msgTs", "msg_id"])


def booking_whole_table_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """booking_messages with no scan bound: witnesses are first non-null values anywhere."""
    entry = source_entry(spark, lake, 5)
    return _booking_inventory(spark, lake, 5, entry.records_to_scan)


def booking_table_scope_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """booking_messages in table scope: each leaf and map key has its own first value."""
    return _booking_inventory(spark, lake, 1, None, scope="table")


def booking_report_columns(spark: SparkSession, lake: str) -> DataFrame:
    """booking_inventory projected to the nine report columns in report order."""
    return report_columns(booking_inventory(spark, lake))


def booking_source_elements(spark: SparkSession, lake: str) -> DataFrame:
    """Each distinct inventory path of booking_messages with its SOURCE_ELEMENT."""
    names = witness_records(read_table(spark, lake, "booking_messages", 100), 100).select("name").distinct()
    return names.select("name", source_element("name").alias("SOURCE_ELEMENT"))


def booking_attribute_names(spark: SparkSession, lake: str) -> DataFrame:
    """Each distinct inventory path of booking_messages with its ATTRIBUTE."""
    names = witness_records(read_table(spark, lake, "booking_messages", 100), 100).select("name").distinct()
    return names.select("name", attribute_name("name").alias("ATTRIBUTE"))


def loyalty_source_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """The configured source 2 (loyalty_accounts, Parquet, bound 100) inventoried."""
    entry = source_entry(spark, lake, 2)
    return inventory_source(spark, entry, job_rules(spark, lake, NIGHTLY), lake)


def loyalty_parquet_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """The Parquet data at loyalty_accounts.parquet inventoried with source 2's labels."""
    entry = source_entry(spark, lake, 2)
    path = resolve_path(entry.modelled_path, lake)
    df = leading_files(spark, "parquet", spark.read.parquet(path), entry.records_to_scan, path)
    return inventory_dataframe(df, job_rules(spark, lake, NIGHTLY), tags_of(entry), entry.records_to_scan)


def wide_profile_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """The configured source 4 (wide_profiles, bound 1000): hundreds of columns."""
    entry = source_entry(spark, lake, 4)
    return inventory_source(spark, entry, job_rules(spark, lake, NIGHTLY), lake)


def source_labels(spark: SparkSession, lake: str) -> DataFrame:
    """Source 13's labels on every inventory row, copied exactly (a null label stays null)."""
    entry = source_entry(spark, lake, 13)
    rules = job_rules(spark, lake, _job_of_source(spark, lake, 13))
    inv = inventory_source(spark, entry, rules, lake)
    return inv.select(
        "name", "DATA_TYPE", "SATELLITE_TABLE", "MESSAGE_TYPE", "MODELLED_PATH", "SOURCE_SYSTEM"
    )


def union_of_sources(spark: SparkSession, lake: str) -> DataFrame:
    """Sources 2, 3 and 2 again appended by column name, repeats kept."""
    rules = job_rules(spark, lake, NIGHTLY)
    invs = [inventory_source(spark, source_entry(spark, lake, i), rules, lake) for i in (2, 3, 2)]
    # Columns in different orders still line up by name.
    invs[1] = invs[1].select(*reversed(invs[1].columns))
    return union_inventories(spark, invs)


# ---------------------------------------------------------------------------
# Whole-table discovery
# ---------------------------------------------------------------------------


def turnaround_window(spark: SparkSession, lake: str) -> DataFrame:
    """The first 100 rows of turnaround_events in file order, all columns."""
    return bounded_scan(read_table(spark, lake, "turnaround_events", 100), 100)


def booking_first_non_null(spark: SparkSession, lake: str) -> DataFrame:
    """Each string, int and bigint column of booking_messages: first non-null value and position."""
    return first_non_null(read_table(spark, lake, "booking_messages"))


def extras_keys(spark: SparkSession, lake: str) -> DataFrame:
    """Every key of booking_messages.extras with its first value and first position."""
    return map_key_discovery(read_table(spark, lake, "booking_messages"), "extras")


def ssr_keys(spark: SparkSession, lake: str) -> DataFrame:
    """Every key of the maps inside booking_messages.ssr with its first value."""
    return array_map_key_discovery(read_table(spark, lake, "booking_messages"), "ssr")


def booking_map_key_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Estimated distinct keys of every map field of booking_messages at any depth."""
    return map_key_count_approx(read_table(spark, lake, "booking_messages"))


def sparse_leaf_samples(spark: SparkSession, lake: str) -> DataFrame:
    """Leaves of loyalty_accounts.contact and booking_messages.passenger, each with its own first value."""
    parts = []
    for table, column in (("loyalty_accounts", "contact"), ("booking_messages", "passenger")):
        recs = table_records(read_table(spark, lake, table).select(column), "core")
        leaves = recs.where(F.col("DATA_TYPE").isin("StringType", "IntegerType", "LongType"))
        parts.append(leaves.select(F.lit(table).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def booking_sampling_gaps(spark: SparkSession, lake: str) -> DataFrame:
    """Fields and map keys of booking_messages that a 100-row dictionary misses or leaves blank."""
    first = witness_records(read_table(spark, lake, "booking_messages", 100), 100)
    return sampling_gaps(first, table_records(read_table(spark, lake, "booking_messages"), "core"))


# ---------------------------------------------------------------------------
# Rules
# ---------------------------------------------------------------------------


def job_keyword_rows(spark: SparkSession, lake: str) -> DataFrame:
    """Every job's keyword lists as clean (job_name, list, keyword) rows."""
    return keyword_rows(jobs_table(spark, lake))


def _lake_names(spark: SparkSession, lake: str, with_types: bool = False) -> DataFrame:
    cols = ["name", "DATA_TYPE"] if with_types else ["name"]
    parts = [witness_records(read_table(spark, lake, t, 100), 100).select(*cols) for t in LAKE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _per_job(spark: SparkSession, lake: str, names: DataFrame, build) -> DataFrame:
    """Evaluate ``build(rules)`` for every job in one projection over ``names``.

    The names are read once; each row fans out to one row per job.
    """
    rules = rules_by_job(jobs_table(spark, lake))
    per_job = F.array(
        *[
            F.struct(F.lit(job_name).alias("job_name"), build(rules[job_name]))
            for job_name in sorted(rules)
        ]
    )
    return names.select("*", F.inline(per_job))


def keyword_pair_matches(spark: SparkSession, lake: str) -> DataFrame:
    """For every job and lake field path: does the path hold a prefix and a suffix keyword?"""
    names = _lake_names(spark, lake)
    matches = _per_job(spark, lake, names, lambda r: keyword_pair_match("name", r).alias("matched"))
    return matches.select("job_name", "name", "matched")


def parent_keyword_matches(spark: SparkSession, lake: str) -> DataFrame:
    """For every job and lake field path: a parent keyword before the last segment and a suffix in it?"""
    names = _lake_names(spark, lake)
    matches = _per_job(spark, lake, names, lambda r: parent_keyword_match("name", r).alias("matched"))
    return matches.select("job_name", "name", "matched")


def personal_data_flags(spark: SparkSession, lake: str) -> DataFrame:
    """For every job and lake field (path and type): the Y / N / - personal-data flag."""
    names = _lake_names(spark, lake, with_types=True)
    return _per_job(
        spark, lake, names, lambda r: personal_data_flag("name", "DATA_TYPE", r).alias("PERSONAL_DATA")
    ).select("job_name", "name", "DATA_TYPE", "PERSONAL_DATA")


def _shared_inventory(spark: SparkSession, lake: str, records_to_scan: int | None) -> DataFrame:
    """The shared tables as one job: one source per table, run concurrently, all required."""
    entries = [
        SourceEntry("parquet", f"{t}.parquet", t, "shared", "testdata", records_to_scan, i)
        for i, t in enumerate(SHARED_TABLES)
    ]
    job = JobConfig("shared_lake", "shared", ",", SHARED_RULES)
    run = run_inventory_job(spark, job, entries, base_dir=lake, concurrent_sources=8)
    failed = [(r["modelled_path"], r["status"]) for r in run.status.collect() if r["status"] != "ok"]
    if failed:
        raise RuntimeError(f"shared tables could not be inventoried: {failed}")
    return run.inventory.select(*REPORT_COLUMNS, "name")


def shared_lake_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """The fourteen shared tables inventoried as one lake with the shared keywords (bound 100)."""
    return _shared_inventory(spark, lake, 100)


def shared_lake_whole_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """The fourteen shared tables with no bound: every witness is a first non-null value anywhere."""
    return _shared_inventory(spark, lake, None)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def manifest_check(spark: SparkSession, lake: str) -> DataFrame:
    """Every configured source entry that would stop or spoil its job, before any scan."""
    return manifest_problems(sources_table(spark, lake), jobs_table(spark, lake))


def run_lake_job(
    spark: SparkSession,
    lake: str,
    job_name: str,
    strict: bool = True,
    report_root: str | None = None,
    work_dir: str | None = None,
    on_source_done=None,
    concurrent_sources: int = 8,
    scope: str = "witness",
) -> JobRun:
    """Run one configured job over the lake; reports go under ``report_root``."""
    job = load_job(jobs_table(spark, lake), job_name)
    entries = load_sources(sources_table(spark, lake), job_name)
    return run_inventory_job(
        spark,
        job,
        entries,
        base_dir=lake,
        report_root=report_root,
        work_dir=work_dir,
        strict=strict,
        on_source_done=on_source_done,
        concurrent_sources=concurrent_sources,
        scope=scope,
    )


def nightly_manifest_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """Every source of the nightly job, each with its own format, labels and bound.

    The manifest is validated before any scan; the inventories are appended
    with repeats kept.
    """
    job = load_job(jobs_table(spark, lake), NIGHTLY)
    entries = load_sources(sources_table(spark, lake), NIGHTLY)
    validate_entries(entries)
    invs = [inventory_source(spark, e, job.rules, lake) for e in entries]
    return union_inventories(spark, invs)


def partial_job_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """The partial job's inventory with failing sources isolated and skipped."""
    return run_lake_job(spark, lake, PARTIAL).inventory


def partial_job_status(spark: SparkSession, lake: str) -> DataFrame:
    """Per source entry of the partial job: ok, missing, unreadable or bad_format, with row counts."""
    return run_lake_job(spark, lake, PARTIAL, strict=False).status


def nightly_report(spark: SparkSession, lake: str) -> DataFrame:
    """Run the nightly job end to end, write its report and return the report rows."""
    run = run_lake_job(spark, lake, NIGHTLY, report_root=scratch_dir(spark, "reports"))
    return run.report


def nightly_table_scope_report(spark: SparkSession, lake: str) -> DataFrame:
    """The nightly job in table scope: every leaf and map key of each source sampled on its own
    over the rows its bound allows, written as the usual report."""
    run = run_lake_job(spark, lake, NIGHTLY, report_root=scratch_dir(spark, "reports"), scope="table")
    return run.report


def partial_report_csv(spark: SparkSession, lake: str) -> DataFrame:
    """Write the partial job's report as one delimited file and read it back."""
    root = scratch_dir(spark, "reports")
    job = load_job(jobs_table(spark, lake), PARTIAL)
    run_lake_job(spark, lake, PARTIAL, report_root=root)
    return read_report(spark, resolve_path(job.output_path, root), job.delimiter)


def nightly_personal_fields(spark: SparkSession, lake: str) -> DataFrame:
    """Fields of the nightly report flagged as likely personal data."""
    return personal_field_report(nightly_report(spark, lake))


def nightly_flag_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Per source of the nightly report: fields flagged Y, N and not classified."""
    return personal_field_counts(nightly_report(spark, lake))


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def booking_stream_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """booking_messages read as a stream of files, with a table-scope inventory kept current."""
    schema = read_table(spark, lake, "booking_messages").schema
    entry = source_entry(spark, lake, 1)
    keeper = StreamingInventory(
        spark, scratch_dir(spark, "streams"), job_rules(spark, lake, NIGHTLY), tags_of(entry)
    )
    stream = file_stream(spark, table_path(lake, "booking_messages"), schema)
    keeper.start(stream).awaitTermination()
    return keeper.inventory()


def booking_stream_extras_keys(spark: SparkSession, lake: str) -> DataFrame:
    """Keys of booking_messages.extras tracked over a stream: first and last msgTs, distinct messages."""
    schema = read_table(spark, lake, "booking_messages").schema
    stream = file_stream(spark, table_path(lake, "booking_messages"), schema)
    tracker = MapKeyTracker(spark, scratch_dir(spark, "streams"))
    tracker.start(map_key_activity(stream, "extras", "msg_id", "msgTs")).awaitTermination()
    return tracker.result()


# ---------------------------------------------------------------------------
# Reports over all values
# ---------------------------------------------------------------------------


def _per_table(spark: SparkSession, lake: str, tables: tuple[str, ...], report) -> DataFrame:
    """The report of each table, with the table's name as first column."""
    parts = [report(read_table(spark, lake, t)).select(F.lit(t).alias("table_name"), "*") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def lake_fill_profile(spark: SparkSession, lake: str) -> DataFrame:
    """How often each field and map key of the lake's own datasets is filled, and with how many values."""
    return _per_table(spark, lake, LAKE_TABLES, fill_profile)


def lake_value_shapes(spark: SparkSession, lake: str) -> DataFrame:
    """The formats that text values of the lake's own datasets follow, to spot mixed notations and placeholders."""
    return _per_table(spark, lake, LAKE_TABLES, value_shapes)


def lake_references(spark: SparkSession, lake: str) -> DataFrame:
    """Which columns of the lake hold values of another table's key, though no schema says so."""
    names = (*LAKE_TABLES, "booking_messages_v1", *SHARED_TABLES)
    return discover_references({n: read_table(spark, lake, n) for n in names})


def lake_hidden_personal_values(spark: SparkSession, lake: str) -> DataFrame:
    """Fields that the nightly keywords leave unflagged although they hold addresses or phone numbers."""
    rules = job_rules(spark, lake, NIGHTLY)
    tables = (*LAKE_TABLES, "documents", "pages", "conversations", "events")
    return _per_table(spark, lake, tables, lambda df: hidden_personal_values(df, rules))


def redacted_bookings(spark: SparkSession, lake: str) -> DataFrame:
    """A copy of the booking messages, written as a table, in which personal values are blank."""
    return stored(redact(read_table(spark, lake, "booking_messages"), job_rules(spark, lake, NIGHTLY)), "redacted")


def member_access_export(spark: SparkSession, lake: str) -> DataFrame:
    """Every personal value that the lake holds on each loyalty member, and where."""
    rules = job_rules(spark, lake, NIGHTLY)
    members = read_table(spark, lake, "loyalty_accounts")
    own = personal_values(members, "account_id", "account_id", rules)
    booked = personal_values(read_table(spark, lake, "booking_messages"), "loyaltyId", "msg_id", rules)
    booked = booked.join(members.select(F.col("account_id").alias("person")), "person", "left_semi")
    named = [df.withColumn("source", F.lit(t)) for df, t in ((own, "loyalty_accounts"), (booked, "booking_messages"))]
    return named[0].unionByName(named[1]).select(F.col("person").alias("account_id"), "source", "name", "value", "records")
