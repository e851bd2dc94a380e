"""File order across several files: windows, witness positions and key positions."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from fieldcensus.operators.catalog import witness_records
from fieldcensus.operators.discovery import first_non_null, map_key_discovery
from fieldcensus.operators.window import bounded_scan
from fieldcensus.plans.inventory import field_records_of


@pytest.fixture(scope="module")
def split_lake(spark, lake, tmp_path_factory):
    """booking_messages rewritten as several files; file order is name order, then row."""
    folder = str(tmp_path_factory.mktemp("split") / "booking")
    bm = spark.read.parquet(os.path.join(lake, "booking_messages.parquet"))
    bm.repartition(5).write.parquet(folder)
    files = sorted(glob.glob(os.path.join(folder, "*.parquet")))
    rows = []
    for f in files:
        rows.extend(pq.read_table(f).to_pylist())
    return folder, rows


def test_window_is_first_rows_in_file_order(spark, split_lake):
    folder, rows = split_lake
    df = spark.read.parquet(folder)
    got = sorted(r["msg_id"] for r in bounded_scan(df, 120).select("msg_id").collect())
    assert got == sorted(r["msg_id"] for r in rows[:120])


def test_witness_positions_across_files(spark, split_lake):
    folder, rows = split_lake
    got = {r["column_name"]: (r["witness_pos"], r["witness"]) for r in first_non_null(spark.read.parquet(folder)).collect()}
    for col in ("seatNum", "docExpiry", "givenName", "milesBal"):
        pos = next((i for i, r in enumerate(rows) if r[col] is not None), None)
        expected = (pos, None if pos is None else str(rows[pos][col]))
        assert got[col] == expected, col


def test_map_key_first_positions_across_files(spark, split_lake):
    folder, rows = split_lake
    got = {r["name"]: (r["first_pos"], r["SAMPLE_DATA"]) for r in map_key_discovery(spark.read.parquet(folder), "extras").collect()}
    first: dict[str, list] = {}
    for i, r in enumerate(rows):
        for k, v in (r["extras"] or []):
            entry = first.setdefault(k, [i, None])
            if entry[1] is None and v is not None:
                entry[1] = v
    assert got == {f".extras.{k}": (p, v or "") for k, (p, v) in first.items()}


def test_witness_samples_across_files(spark, split_lake):
    folder, rows = split_lake
    got = {(r["name"], r["DATA_TYPE"]): r["SAMPLE_DATA"] for r in witness_records(spark.read.parquet(folder), 100).collect()}
    window = rows[:100]
    for col in ("givenName", "seatNum", "bookingRef"):
        first = next((r[col] for r in window if r[col] is not None), None)
        assert got[(f".{col}", "StringType" if col != "seatNum" else "IntegerType")] == ("" if first is None else str(first))


def test_window_of_a_filtered_table_is_full(spark, lake):
    """Rows that pass a filter late in their file still count among the first."""
    df = spark.read.parquet(os.path.join(lake, "booking_messages.parquet")).where("seatNum is not null")
    assert bounded_scan(df, 100).count() == 100
    for scope in ("witness", "table"):
        samples = {r["name"]: r["SAMPLE_DATA"] for r in field_records_of(df, 100, scope=scope).collect()}
        assert samples[".seatNum"] == str(df.first()["seatNum"])
