"""Personal data in texts: patterns propose spans, check digits confirm them, words nearby weigh in.

Everything is a Spark expression on the row, with no shuffle. E-mail addresses, IP
addresses, card numbers and international phone numbers are kept whenever their pattern
and check hold. Account numbers (IBAN, by the remainder 97) and national identity numbers
are added if their score, raised by words that speak of them, reaches ``LEAST_SCORE``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.6
#: Characters before a span in which context words count.
CONTEXT = 48
_RUN = 256
#: Country codes of account numbers by the number's length, without spaces.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers as long as their country's are, so that a word behind one is not taken in.

    Numbers of any other country may have any length.
    """
    forms = []
    for length, codes in ACCOUNT_LENGTHS.items():
        fours, rest = divmod(length - 4, 4)
        end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}{end}")
    known = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    forms.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})\b"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` must occur in a text for the pattern to be tried.

    Patterns start only where a run of their first class starts, or where the last match
    ended, and do not backtrack, so that a long run of letters or digits takes linear time.
    """

    name: str
    hint: str
    pattern: str
    score: float
    words: str
    always: bool = True


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "e-?mail|contact|write"),
    Kind("ip", ".", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|server|host|login"),
    Kind("card", "", r"[0-9]++(?:[\x20-][0-9]++)*+", 0.7, "card|visa|credit|payment|pay"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", "", _account_pattern(), 0.7, "iban|account|bank", False),
    Kind("national_id", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, r"\bssn\b|social security|identity|national id", False),
)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one doubled."""
    digits = F.reverse(F.split(_digits(match), ""))
    values = F.transform(
        digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))
    )
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def _mod_97(match: Column) -> Column:
    """Whether an account number's remainder is 1, with its first four characters last and letters as 10 to 35."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        value = F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(turned, F.lit(0), step) == 1


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*+(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5]|(?<=0))"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(12, 19), _luhn(match)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return _mod_97(match) if kind == "iban" else F.lit(True)


def _places(gaps: Column, matches: Column) -> Column:
    """(start, end, match) of every match, from the texts between them, by running sums.

    Sums run within runs of matches and then over runs, so that a text with very many
    matches does not copy its whole result for each.
    """
    steps = F.transform(matches, lambda m, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("n"), m.alias("match")))
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / _RUN).cast("int")), lambda r: F.slice(steps, r * _RUN + 1, _RUN))
    kind = "array<struct<start:int,end:int,match:string>>"

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), (start + x["n"]).alias("end"), x["match"].alias("match"))
        return F.struct((start + x["n"]).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def place_run(state: Column, run: Column) -> Column:
        inner = F.aggregate(run, F.struct(state["at"].alias("at"), F.array().cast(kind).alias("spans")), place)
        return F.struct(inner["at"].alias("at"), F.concat(state["runs"], F.array(inner["spans"])).alias("runs"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("runs"))
    return F.flatten(F.aggregate(runs, start, place_run)["runs"])


def _some_valid(kind: str) -> Column:
    return F.exists(kind, lambda match: _valid(kind, match))


def _scored_spans(order: int, k: Kind) -> Column:
    """The confirmed spans of one kind with their scores, from its column of places."""

    def scored(x: Column) -> Column:
        before = F.substring(F.col("text"), F.greatest(x["start"] - CONTEXT, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT)))
        score = F.when(before.rlike(f"(?i){k.words}"), (1 + k.score) / 2).otherwise(k.score)
        return F.struct(
            x["start"].alias("start"), F.lit(order).alias("order"), F.lit(k.name).alias("kind"), x["end"].alias("end"), score.alias("score")
        )

    spans = F.transform(F.filter(k.name, lambda x: _valid(k.name, x["match"])), scored)
    return spans if k.always else F.filter(spans, lambda x: x["score"] >= LEAST_SCORE)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with a column ``spans``: array of (kind, start, end, score), in the text's order.

    start and end count code points, end exclusive. Spans of one kind never overlap; a
    match that fails its check is dropped and its characters are not tried again. Spans
    at one start come in the order of ``KINDS``. Null and empty texts have an empty array.
    All rows and columns stay; an existing column ``spans`` is replaced.
    """
    kept = [f"`{c}`" for c in docs.columns if c != "spans"]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    found = docs.select(F.struct(*kept).alias("row"), text.alias("text"))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    for k in KINDS:
        pattern = F.lit(k.pattern)
        matches = F.regexp_extract_all("text", pattern, F.lit(0))
        if k.hint:
            matches = F.when(F.contains("text", F.lit(k.hint)), matches)
        found = found.withColumn(k.name, matches)
    for k in KINDS:
        places = _places(F.split("text", k.pattern, -1), F.col(k.name))
        found = found.withColumn(k.name, F.when(_some_valid(k.name), places).otherwise(none))
    spans = F.array_sort(F.concat(*[_scored_spans(order, k) for order, k in enumerate(KINDS)]))
    ordered = F.transform(spans, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["score"].alias("score")))
    return found.select(ordered.alias("spans"), "row").select("row.*", "spans")


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Counts of the four certain kinds in every document, their digest, and all spans as text."""
    certain = [k.name for k in KINDS if k.always]
    found = find_personal_data(docs.select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed(F.filter("spans", lambda x: x["kind"].isin(certain)))
    return found.select("doc_id", *map(count, certain), F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
