"""Reports over all values, on small rows made up for these tests."""

import pytest

from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.operators.values import redact
from fieldcensus.plans.maintenance import inventory_diff
from fieldcensus.plans.value_reports import fill_profile, hidden_personal_values, personal_values

RULES = KeywordRules.of("given,mail", "name,mail", "contact")
SCHEMA = """id bigint, givenName string, score double, notes array<string>,
    people array<struct<givenName:string,seq:int>>, extras map<string,string>, tags array<map<string,string>>"""
ROWS = [
    (1, "Ann", 0.0, ["a", "a", None], [("Ann", 1), ("Bob", None), None], {"mail": "x@y.zz", "k": None}, [None, {"t": "1"}]),
    (1, "Ann", -0.0, [], None, {"free": "call +49 (30) 12 34 56"}, []),
    (2, "", float("nan"), None, [], None, [{"t": "to a@b.c"}, {"t": "to a@b.c"}]),
    (None, None, float("nan"), ["+1234567", "a@b.1"], [("Cy", 3)], {}, None),
]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_fill_profile(people):
    got = {r["name"]: tuple(r)[1:] for r in fill_profile(people).collect()}
    assert got == {
        ".id": (4, 3, 2),
        ".givenName": (4, 3, 2),
        ".score": (4, 4, 2),
        ".notes": (4, 2, 3),
        ".people.givenName": (4, 2, 3),
        ".people.seq": (4, 2, 2),
        ".extras.mail": (4, 1, 1),
        ".extras.k": (4, 0, 0),
        ".extras.free": (4, 1, 1),
        ".tags.t": (4, 2, 2),
    }


def test_fill_profile_of_an_empty_table(people):
    assert {tuple(r)[1:] for r in fill_profile(people.where("false")).collect()} == {(0, 0, 0)}


def test_hidden_personal_values(people):
    got = sorted(map(tuple, hidden_personal_values(people, RULES).collect()))
    assert got == [(".extras.free", 0, 1), (".tags.t", 1, 0)]


def test_redact_blanks_flagged_values_only(people):
    once = redact(people, RULES)
    assert once.dtypes == people.dtypes
    first, second, third, last = once.drop("score").collect()
    assert first["givenName"] is None and first["notes"] == ["a", "a", None]
    assert first["people"] == [(None, 1), (None, None), None]
    assert first["extras"] == {"mail": None, "k": None} and first["tags"] == [None, {"t": "1"}]
    assert second["people"] is None and third["people"] == [] and last["extras"] == {}
    assert redact(once, RULES).drop("score").collect() == [first, second, third, last]


def test_personal_values_count_each_record_once(people):
    got = sorted(map(tuple, personal_values(people, "id", "id", RULES).collect()))
    assert got == [
        (1, ".extras.mail", "x@y.zz", 1),
        (1, ".givenName", "Ann", 1),
        (1, ".people.givenName", "Ann", 1),
        (1, ".people.givenName", "Bob", 1),
        (2, ".givenName", "", 1),
    ]


def test_inventory_diff(spark):
    def inventory(*rows):
        return spark.createDataFrame(rows, "name string, DATA_TYPE string, PERSONAL_DATA string")

    texts = "ArrayType(StringType,true)"
    stored = inventory((".a", "StringType", "Y"), (".b", "LongType", "N"), (".l", texts, "-"), (".l", "StringType", "N"))
    fresh = inventory((".A", "StringType", "N"), (".b", "StringType", "Y"), (".l", texts, "-"))
    assert sorted(map(tuple, inventory_diff(stored, fresh).collect())) == [
        (".A", "appeared", None, "StringType", False),
        (".a", "vanished", "StringType", None, True),
        (".b", "retyped", "LongType", "StringType", True),
    ]
