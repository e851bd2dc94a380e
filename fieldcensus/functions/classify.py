"""Personal-data rules over field paths.

The flag looks only at a field's path and type, never at its values. Both
rules are built as native expressions with the job's keywords as literals, so
they stay inside whole-stage codegen and constant-fold.

* keyword pair: the lower-cased path contains some prefix keyword and some
  suffix keyword, as substrings anywhere (one occurrence may serve both).
* parent keyword: some parent keyword first occurs before the last dot, and the
  text from the last dot to the end contains a suffix keyword.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.functions.types import CORE_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any(conds: list[Column]) -> Column:
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conds)


def contains_any(text: Column, keywords: tuple[str, ...]) -> Column:
    return _any([F.instr(text, k) > 0 for k in keywords])


def keyword_pair_match(name: Column | str, rules: KeywordRules) -> Column:
    """True when the lower-cased path holds a prefix keyword and a suffix keyword."""
    p = F.lower(_col(name))
    return contains_any(p, rules.prefixes) & contains_any(p, rules.suffixes)


def parent_keyword_match(name: Column | str, rules: KeywordRules) -> Column:
    """True when a parent keyword starts before the last dot and the last segment
    (dot included) holds a suffix keyword."""
    if not rules.parents or not rules.suffixes:
        return F.lit(False)
    p = F.lower(_col(name))
    leaf = F.substring_index(p, ".", -1)
    # 1-based position of the last dot, 0 when there is none.
    last_dot = F.length(p) - F.length(leaf)
    before_last_dot = _any([(F.instr(p, k) > 0) & (F.instr(p, k) < last_dot) for k in rules.parents])
    tail = F.concat(F.lit("."), leaf)
    return before_last_dot & contains_any(tail, rules.suffixes)


def personal_data_flag(name: Column | str, data_type: Column | str, rules: KeywordRules) -> Column:
    """'-' for types other than string, int and bigint; else 'Y' if either rule matches, else 'N'."""
    matched = keyword_pair_match(name, rules) | parent_keyword_match(name, rules)
    return (
        F.when(~_col(data_type).isin(*CORE_LABELS), F.lit("-"))
        .when(matched, F.lit("Y"))
        .otherwise(F.lit("N"))
    )
