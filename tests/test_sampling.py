"""Witness rules, scan bounds, table scope and types beyond the core ones. Values are invented."""

from pyspark.sql import functions as F

from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.operators.catalog import schema_fields, table_records, witness_records
from fieldcensus.operators.discovery import map_key_count_approx
from fieldcensus.operators.window import bounded_scan
from fieldcensus.plans.inventory import inventory_dataframe


def recs(df, **kw):
    return sorted(
        (r["name"], r["parent"], r["SAMPLE_DATA"], r["DATA_TYPE"]) for r in witness_records(df, **kw).collect()
    )


def samples(df, **kw):
    return {(r["name"], r["DATA_TYPE"]): r["SAMPLE_DATA"] for r in witness_records(df, **kw).collect()}


def table_samples(df, **kw):
    return {(r["name"], r["DATA_TYPE"]): r["SAMPLE_DATA"] for r in table_records(df, **kw).collect()}


def one(spark, data, schema):
    return spark.createDataFrame(data, schema).coalesce(1)


def test_witnesses_are_independent(spark):
    df = one(spark, [(None, "x"), ("y", "z")], "a string, b string")
    assert samples(df) == {(".a", "StringType"): "y", (".b", "StringType"): "x"}


def test_empty_string_is_a_witness(spark):
    df = one(spark, [("",), ("y",)], "a string")
    assert samples(df) == {(".a", "StringType"): ""}


def test_scan_bound(spark):
    data = [(None,)] * 100 + [("late",)]
    df = one(spark, data, "a string")
    assert samples(df, records_to_scan=100) == {(".a", "StringType"): ""}
    assert samples(df, records_to_scan=None) == {(".a", "StringType"): "late"}
    assert samples(df, records_to_scan=0) == {(".a", "StringType"): ""}


def test_bound_is_repeatable_across_partitions(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(1000)], "k int, v string").repartition(7)
    got = samples(df, records_to_scan=10, order_by=["k"])
    assert got[(".v", "StringType")] == "v0"
    window = bounded_scan(df, 10, order_by=["k"])
    assert sorted(r["k"] for r in window.collect()) == list(range(10))


def test_array_starting_with_null(spark):
    df = one(spark, [([None, "x"],)], "a array<string>")
    assert recs(df) == [(".a", "", "", "ArrayType(StringType,true)")]
    assert table_samples(df) == {
        (".a", "ArrayType(StringType,true)"): "",
        (".a", "StringType"): "x",
    }


def test_sparse_child_in_witness_and_table_scope(spark):
    df = one(spark, [((None,),), (("x",),)], "s struct<a:string>")
    assert samples(df)[(".s.a", "StringType")] == ""
    assert table_samples(df)[(".s.a", "StringType")] == "x"


def test_late_map_key(spark):
    df = one(spark, [({"a": "1"},), ({"b": "2"},)], "m map<string,string>")
    assert set(samples(df)) == {(".m", "MapType(StringType,StringType,true)"), (".m.a", "StringType")}
    assert table_samples(df) == {
        (".m", "MapType(StringType,StringType,true)"): "",
        (".m.a", "StringType"): "1",
        (".m.b", "StringType"): "2",
    }


def test_null_maps(spark):
    df = one(spark, [(None, [{"a": "1"}, None])], "m map<string,string>, am array<map<string,string>>")
    assert recs(df) == sorted([
        (".m", "", "", "MapType(StringType,StringType,true)"),
        (".am", "", "", "ArrayType(MapType(StringType,StringType,true),true)"),
        (".am.a", "am", "1", "StringType"),
    ])


def test_array_of_maps_last_value_wins(spark):
    df = one(spark, [([{"a": "1", "b": "x"}, {"a": "2"}],)], "am array<map<string,string>>")
    got = samples(df)
    assert got[(".am.a", "StringType")] == "2"
    assert got[(".am.b", "StringType")] == "x"


DEEP = "d struct<s:struct<xs:array<struct<n:int, m:map<string,string>>>>>"


def test_deep_nesting_full_paths(spark):
    df = one(spark, [(((([(7, {"k": "v"})]),),),)], DEEP)
    assert recs(df) == sorted([
        (".d", "", "", "StructType(StructField(s,StructType(StructField(xs,ArrayType(StructType("
         "StructField(n,IntegerType,true), StructField(m,MapType(StringType,StringType,true),true)),true),"
         "true)),true))"),
        (".d.s", "d", "", "StructType(StructField(xs,ArrayType(StructType(StructField(n,IntegerType,true), "
         "StructField(m,MapType(StringType,StringType,true),true)),true),true))"),
        (".d.s.xs", "s", "", "ArrayType(StructType(StructField(n,IntegerType,true), "
         "StructField(m,MapType(StringType,StringType,true),true)),true)"),
        (".d.s.xs.n", "xs", "7", "IntegerType"),
        (".d.s.xs.m", "xs", "", "MapType(StringType,StringType,true)"),
        (".d.s.xs.m.k", "m", "v", "StringType"),
    ])
    table = table_samples(df)
    assert table[(".d.s.xs.n", "IntegerType")] == "7"
    assert table[(".d.s.xs.m.k", "StringType")] == "v"


def test_table_scope_first_by_row_then_element(spark):
    df = one(
        spark,
        [([None, ("a", None)],), ([("b", 1), ("c", 2)],)],
        "xs array<struct<s:string, n:int>>",
    )
    got = table_samples(df)
    assert got[(".xs.s", "StringType")] == "a"
    assert got[(".xs.n", "IntegerType")] == "1"


def test_other_types_listed_with_real_types(spark):
    df = spark.sql(
        "SELECT DATE'2026-03-01' AS d, CAST(12.50 AS DECIMAL(10,2)) AS dec, true AS b, "
        "array(1, 2) AS ai, map('k', 5) AS mi, TIMESTAMP_NTZ'2026-03-01 10:11:12' AS t"
    )
    got = samples(df, types="all")
    assert got[(".d", "DateType")] == "2026-03-01"
    assert got[(".dec", "DecimalType(10,2)")] == "12.50"
    assert got[(".b", "BooleanType")] == "true"
    assert got[(".t", "TimestampNTZType")] == "2026-03-01 10:11:12"
    assert got[(".ai", "ArrayType(IntegerType,false)")] == ""
    assert got[(".mi.k", "IntegerType")] == "5"
    core = samples(df, types="core")
    assert set(core) == {
        (".ai", "ArrayType(IntegerType,false)"),
        (".mi", "MapType(StringType,IntegerType,false)"),
        (".mi.k", "IntegerType"),
    }
    inv = inventory_dataframe(df, KeywordRules.of("d", "d"), types="all")
    assert {r["PERSONAL_DATA"] for r in inv.where(F.col("name") == ".d").collect()} == {"-"}


def test_schema_listing_is_data_free():
    from pyspark.sql import types as T

    st = T.StructType.fromDDL("a array<string>, b array<int>, m map<string,string>, s struct<x:double, y:string>")
    assert schema_fields(st) == [
        (".a", "", "ArrayType(StringType,true)"),
        (".a", "a", "StringType"),
        (".b", "", "ArrayType(IntegerType,true)"),
        (".m", "", "MapType(StringType,StringType,true)"),
        (".s", "", "StructType(StructField(x,DoubleType,true), StructField(y,StringType,true))"),
        (".s.y", "s", "StringType"),
    ]


def test_wide_bounded_window_matches_per_column_aggregate(spark):
    # 60 flat columns takes the unpivoted path; the unbounded scan takes the wide aggregate.
    cols = [f"c{i}" for i in range(60)]
    data = [tuple((f"r{r}c{i}" if (r + i) % 3 == 0 else None) for i in range(60)) for r in range(20)]
    df = one(spark, data, ", ".join(f"{c} string" for c in cols))
    bounded = samples(df, records_to_scan=1000)
    unbounded = samples(df, records_to_scan=None)
    assert bounded == unbounded
    for i, c in enumerate(cols):
        first = next((row[i] for row in data if row[i] is not None), "")
        assert bounded[(f".{c}", "StringType")] == first


def test_sampling_gaps(spark):
    from fieldcensus.plans.summaries import sampling_gaps

    rows = [({"a": "1"}, None, "x")] * 3 + [({"b": "2"}, "late", "y")]
    df = one(spark, rows, "m map<string,string>, s string, t string")
    gaps = sampling_gaps(witness_records(df, records_to_scan=2), table_records(df))
    got = sorted((r["name"], r["window_sample"], r["table_sample"], r["gap"]) for r in gaps.collect())
    assert got == [(".m.b", None, "2", "missing"), (".s", "", "late", "blank")]


def test_map_of_structs_in_witness_scope(spark):
    df = one(spark, [({"k1": ("x", 1), "k2": None},)], "m map<string, struct<a:string, n:int>>")
    assert recs(df) == sorted([
        (".m", "", "", "MapType(StringType,StructType(StructField(a,StringType,true), "
         "StructField(n,IntegerType,true)),true)"),
        (".m.k1", "m", "", "StructType(StructField(a,StringType,true), StructField(n,IntegerType,true))"),
        (".m.k1.a", "k1", "x", "StringType"),
        (".m.k1.n", "k1", "1", "IntegerType"),
        (".m.k2", "m", "", "StructType(StructField(a,StringType,true), StructField(n,IntegerType,true))"),
        (".m.k2.a", "k2", "", "StringType"),
        (".m.k2.n", "k2", "", "IntegerType"),
    ])


def test_map_of_structs_in_table_scope(spark):
    rows = [({"k1": (None, 1)},), ({"k1": ("x", 2), "k2": None},)]
    df = one(spark, rows, "m map<string, struct<a:string, n:int>>")
    label = "StructType(StructField(a,StringType,true), StructField(n,IntegerType,true))"
    assert table_samples(df) == {
        (".m", f"MapType(StringType,{label},true)"): "",
        (".m.k1", label): "",
        (".m.k1.a", "StringType"): "x",
        (".m.k1.n", "IntegerType"): "1",
        (".m.k2", label): "",
        (".m.k2.a", "StringType"): "",
        (".m.k2.n", "IntegerType"): "",
    }
    parents = {r["name"]: r["parent"] for r in table_records(df).collect()}
    assert parents[".m.k1"] == "m" and parents[".m.k1.a"] == "k1"


def test_keys_after_a_leading_null_map_are_listed(spark):
    df = spark.createDataFrame([([None, {"k": "v"}],)], "m array<map<string,string>>")
    assert [(r["name"], r["SAMPLE_DATA"]) for r in witness_records(df).collect()] == [(".m", ""), (".m.k", "v")]
    only_null = spark.createDataFrame([([None, None],)], "m array<map<string,string>>")
    assert [r["name"] for r in witness_records(only_null).collect()] == [".m"]


def test_estimated_key_counts_are_close(spark, lake):
    df = spark.read.parquet(f"{lake}/booking_messages.parquet").select("extras")
    exact = len({k for r in df.collect() for k in (r["extras"] or {})})
    [found] = map_key_count_approx(df).collect()
    assert abs(found["approx_keys"] - exact) <= 0.05 * exact
