"""Small text helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: Column | str) -> Column:
    """Null reads as the empty string; every other value is kept as stored."""
    return F.coalesce(_col(c), F.lit(""))


def null_if_blank(c: Column | str) -> Column:
    """The empty string becomes null; every other value is kept as stored."""
    c = _col(c)
    return F.when(c != "", c)


def is_present(c: Column | str) -> Column:
    """True when a value is neither null nor ''."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def digits_value(c: Column | str, type_name: str = "bigint") -> Column:
    """The integer of text made only of ASCII digits; null for anything else or on overflow."""
    c = _col(c)
    return F.when(c.rlike(ASCII_DIGITS_PATTERN), c.try_cast(type_name))


def aircraft_label(manufacturer: Column | str, model: Column | str, flights: Column | str) -> Column:
    """``manufacturer model count``; a blank type shows as two spaces and the count."""
    return F.concat_ws(" ", blank(manufacturer), blank(model), _col(flights).cast("string"))


def bracketed_list(items: Column) -> Column:
    """``[a, b, c]`` from an array of strings."""
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
