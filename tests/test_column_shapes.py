"""What an inventory lists for every shape of column, on a small made-up shipping ledger."""

import os

import pytest
from pyspark.errors import AnalysisException

from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.plans.inventory import LineageTags, inventory_dataframe
from fieldcensus.plans.job import inventory_source
from fieldcensus.sources.readers import InvalidFileType, SourceEntry, write_avro

RULES = KeywordRules.of("owner,driver", "label,licence", "consignee")
TAGS = LineageTags("LEDGER", "Shipment", "/yard/shipments", "YARD")


def listed(spark, schema, *rows, **options):
    """{(path, type): (parent, sample, flag)} of the inventory of these rows, in their order."""
    df = spark.createDataFrame(list(rows), schema).coalesce(1)
    found = inventory_dataframe(df, RULES, TAGS, **options).collect()
    return {(r["name"], r["DATA_TYPE"].split("(")[0]): (r["parent"], r["SAMPLE_DATA"], r["PERSONAL_DATA"]) for r in found}


def test_plain_columns_take_their_first_value(spark):
    got = listed(spark, "crate long, ownerLabel string, bay int", (None, None, 7), (2**40, "", None), (5, "Q", 8))
    assert got == {
        (".crate", "LongType"): ("", str(2**40), "N"),
        (".ownerLabel", "StringType"): ("", "", "Y"),
        (".bay", "IntegerType"): ("", "7", "N"),
    }


def test_every_row_carries_the_labels_of_its_source(spark):
    row = inventory_dataframe(spark.createDataFrame([((1,),)], "hull struct<deck:int>"), RULES, TAGS).where("parent = 'hull'").first()
    labels = (row["SATELLITE_TABLE"], row["MESSAGE_TYPE"], row["MODELLED_PATH"], row["SOURCE_SYSTEM"])
    assert labels == ("LEDGER", "Shipment", "/yard/shipments", "YARD")
    assert (row["SOURCE_ELEMENT"], row["ATTRIBUTE"]) == ("hull.deck", "deck")


def test_structs_list_their_fields_even_without_a_value(spark):
    schema = "consignee struct<licence:string,dock:struct<row:int>>"
    fields = {(".consignee", "StructType"): ("", "", "-"), (".consignee.dock", "StructType"): ("consignee", "", "-")}
    licence, row = (".consignee.licence", "StringType"), (".consignee.dock.row", "IntegerType")
    assert listed(spark, schema, (None,), (("L9", (4,)),)) == fields | {licence: ("consignee", "L9", "Y"), row: ("dock", "4", "N")}
    assert listed(spark, schema, (None,)) == fields | {licence: ("consignee", "", "Y"), row: ("dock", "", "N")}
    # Fields come from the first struct there is, even where a later one holds more.
    assert listed(spark, schema, ((None, None),), (("L9", (4,)),))[licence] == ("consignee", "", "Y")


def test_maps_list_the_keys_of_their_first_value(spark):
    got = listed(spark, "seals map<string,string>", (None,), ({"front": "a1", "driver.label": None},), ({"rear": "b2"},))
    assert got == {
        (".seals", "MapType"): ("", "", "-"),
        (".seals.front", "StringType"): ("seals", "a1", "N"),
        (".seals.driver.label", "StringType"): ("seals", "", "Y"),
    }


@pytest.mark.parametrize("stops", [None, [], [None, "Oslo"]])
def test_arrays_that_start_with_nothing_list_no_element(spark, stops):
    assert listed(spark, "stops array<string>", (stops,)) == {(".stops", "ArrayType"): ("", "", "-")}


def test_arrays_list_what_their_elements_hold(spark):
    schema = "stops array<string>, crew array<struct<driver:string,licence:string>>, tolls array<map<string,string>>"
    got = listed(spark, schema, (["Riga", "Oslo"], [("Mo", None), ("Di", "L2")], [{"road": "3"}, {"road": "4", "sea": "9"}]))
    assert got == {
        (".stops", "ArrayType"): ("", "", "-"),
        (".stops", "StringType"): ("stops", "Riga", "N"),
        (".crew", "ArrayType"): ("", "", "-"),
        (".crew.driver", "StringType"): ("crew", "Mo", "N"),
        (".crew.licence", "StringType"): ("crew", "", "N"),
        (".tolls", "ArrayType"): ("", "", "-"),
        (".tolls.road", "StringType"): ("tolls", "4", "N"),
        (".tolls.sea", "StringType"): ("tolls", "9", "N"),
    }
    blank = {k: (p, "", f) for k, (p, _, f) in got.items() if k[0].startswith(".crew") or k[1] == "ArrayType"}
    assert listed(spark, schema) == blank


def test_other_types_are_listed_on_request(spark):
    schema, row = "tare double, sealed boolean, lot int", (12.5, True, 3)
    lot = {(".lot", "IntegerType"): ("", "3", "N")}
    assert listed(spark, schema, row) == lot
    others = {(".tare", "DoubleType"): ("", "12.5", "-"), (".sealed", "BooleanType"): ("", "true", "-")}
    assert listed(spark, schema, row, types="all") == lot | others


def test_avro_sources(spark, scratch):
    path = os.path.join(scratch, "ledger")
    write_avro(spark.createDataFrame([("K1", None), (None, 3)], "keel string, ribs int").coalesce(1), path)
    found = inventory_source(spark, SourceEntry("avro", path), RULES).collect()
    assert sorted((r["name"], r["SAMPLE_DATA"]) for r in found) == [(".keel", "K1"), (".ribs", "3")]
    with pytest.raises(AnalysisException):
        inventory_source(spark, SourceEntry("avro", path + "-gone"), RULES).collect()


@pytest.mark.parametrize("file_type", ["AVRO", "orc", "", None])
def test_only_two_formats_are_known(spark, file_type):
    with pytest.raises(InvalidFileType):
        inventory_source(spark, SourceEntry(file_type, "/yard"), RULES)
