from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.functions.classify import (
    keyword_pair_match,
    parent_keyword_match,
    personal_data_flag,
)
from fieldcensus.functions.keywords import KeywordRules, keyword_rows
from fieldcensus.functions.paths import attribute_name, source_element
from fieldcensus.functions.types import type_label

# Keywords that overlap and that other words hold.
SAMPLE = KeywordRules.of("owner,ice,mail", "label,mail,rank", "crew,harbour")


def test_type_labels():
    assert type_label(T.StringType()) == "StringType"
    assert type_label(T.LongType()) == "LongType"
    assert type_label(T.ArrayType(T.StringType())) == "ArrayType(StringType,true)"
    assert type_label(T.MapType(T.StringType(), T.StringType())) == "MapType(StringType,StringType,true)"
    st = T.StructType([T.StructField("firstName", T.StringType()), T.StructField("age", T.IntegerType())])
    assert type_label(st) == (
        "StructType(StructField(firstName,StringType,true), StructField(age,IntegerType,true))"
    )
    assert type_label(T.ArrayType(T.LongType(), False)) == "ArrayType(LongType,false)"
    assert type_label(T.TimestampNTZType()) == "TimestampNTZType"
    assert type_label(T.DecimalType(10, 2)) == "DecimalType(10,2)"


def _eval(spark, names, expr):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    return {r["name"]: r["v"] for r in df.select("name", expr.alias("v")).collect()}


def test_source_element_and_attribute(spark):
    names = [".a.b", "a", ".contactPhone.alt.mobile", ".contactMail. billing", ".x.", "..y"]
    se = _eval(spark, names, source_element("name"))
    at = _eval(spark, names, attribute_name("name"))
    assert se == {
        ".a.b": "a.b",
        "a": "a",
        ".contactPhone.alt.mobile": "contactPhone.alt.mobile",
        ".contactMail. billing": "contactMail. billing",
        ".x.": "x.",
        "..y": ".y",
    }
    assert at[".contactPhone.alt.mobile"] == "mobile"
    assert at[".contactMail. billing"] == " billing"
    assert at["a"] == "a"
    assert at[".x."] == ""


def test_classifier_table(spark):
    expected = {
        ".crew.label": "Y",
        ".crew.deck.rank": "Y",
        ".crewLabel": "N",
        ".label.crew": "N",
        ".harbour.label.kind": "N",
        ".mail": "Y",
        ".serviceLabel": "Y",
        ".OWNER.rank": "Y",
        ".label": "N",
        ".owner": "N",
        ".owner.labelled": "Y",
        ".harbour.owner": "N",
    }
    df = spark.createDataFrame([(n, "StringType") for n in expected], "name string, DATA_TYPE string")
    got = {
        r["name"]: r["f"]
        for r in df.select("name", personal_data_flag("name", "DATA_TYPE", SAMPLE).alias("f")).collect()
    }
    assert got == expected


def test_rules_separately(spark):
    pair = _eval(spark, [".contactMail", ".phone.number"], keyword_pair_match("name", KeywordRules.of("mail", "mail")))
    assert pair == {".contactMail": True, ".phone.number": False}
    rules = KeywordRules.of("", "num", "contact")
    parent = _eval(spark, [".contact.phone.number", ".phoneNumber", ".contactNumber"], parent_keyword_match("name", rules))
    assert parent == {".contact.phone.number": True, ".phoneNumber": False, ".contactNumber": False}


def test_containers_and_other_types_are_not_classified(spark):
    df = spark.createDataFrame(
        [(".mail", "ArrayType(StringType,true)"), (".mail", "DoubleType"), (".mail", "LongType")],
        "name string, DATA_TYPE string",
    )
    got = [r["f"] for r in df.select(personal_data_flag("name", "DATA_TYPE", SAMPLE).alias("f")).collect()]
    assert got == ["-", "-", "Y"]


def test_empty_lists_match_nothing(spark):
    rules = KeywordRules.of("", "", None)
    assert rules == KeywordRules()
    got = _eval(spark, [".email", ""], personal_data_flag("name", F.lit("StringType"), rules))
    assert set(got.values()) == {"N"}


def test_keyword_cleaning_python_and_spark_agree(spark):
    raw = (" Given,FAMILY ,,pass,doc , mail", "Name, num,,DOB", "")
    rules = KeywordRules.of(*raw)
    assert rules.prefixes == ("given", "family", "pass", "doc", "mail")
    assert rules.suffixes == ("name", "num", "dob")
    assert rules.parents == ()
    jobs = spark.createDataFrame(
        [("j", *raw), ("k", "a,a,A", "b", None)],
        "job_name string, prefix_keywords string, suffix_keywords string, parent_keywords string",
    )
    got = sorted(tuple(r) for r in keyword_rows(jobs).collect())
    expected = sorted(
        [("j", "prefix", k) for k in rules.prefixes]
        + [("j", "suffix", k) for k in rules.suffixes]
        + [("k", "prefix", "a"), ("k", "suffix", "b")]
    )
    assert got == expected
