"""Column functions over inventory paths such as ``.contact.phone.number``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def source_element(name: Column | str) -> Column:
    """The path without its one leading dot; other dots, spaces and case stay."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(c, r"^\.", "")


def attribute_name(name: Column | str) -> Column:
    """The text after the last dot, the whole path without dots, '' after a trailing dot.

    Dots inside map keys are not escaped, so '.contactPhone.alt.mobile' gives 'mobile'.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.substring_index(c, ".", -1)
