"""Date text handling for flight records.

Flight dates arrive as free text. Most rows read ``YYYY-MM-DD``, but the feed also carries
``DD/MM/YY``, ``YYYY-MM-DD 00:00:00`` and junk. The yearly reports only look at the first
four characters of the text, so ``year_of`` and ``year_is`` are the year test that every
yearly report shares.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year prefix is four ASCII digits, or a sign followed by three ASCII digits.
YEAR_PREFIX_PATTERN = r"^([0-9]{4}|[+-][0-9]{3})"
# The last two characters of a date read as a two-digit year: two digits, or a sign and one digit.
TWO_DIGIT_YEAR_PATTERN = r"^([0-9]{2}|[+-][0-9])\z"
# An ISO calendar date at the start of the text; year 0000 is not a calendar year.
ISO_DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(date: Column | str) -> Column:
    """The integer of the first four characters, or null when they are no year.

    ``'1997-01-05'`` gives 1997, ``'+199-'`` gives 199, and ``' 199-'``, ``'199'``,
    ``'14/10/97'``, ``''`` and null give null. Only the prefix is read, so an impossible
    date such as ``'1997-13-45'`` still has the year 1997.
    """
    prefix = F.regexp_extract(_col(date), YEAR_PREFIX_PATTERN, 1)
    return F.when(prefix != "", prefix.cast("int"))


def year_is(date: Column | str, year: int) -> Column:
    """``year_of(date) == year`` written as prefix tests.

    ``startswith`` predicates reach the Parquet reader as pushed filters, so row groups
    whose date statistics exclude the year are skipped instead of being parsed row by row.
    """
    d = _col(date)
    year = int(year)
    if 1000 <= year <= 9999:
        return d.startswith(f"{year:04d}")
    if 0 <= year <= 999:
        signs = ("+", "-") if year == 0 else ("+",)
        return reduce(or_, (d.startswith(f"{sign}{year:03d}") for sign in signs), d.startswith(f"{year:04d}"))
    if -999 <= year <= -1:
        return d.startswith(f"-{-year:03d}")
    return F.lit(False)


def two_digit_year(date: Column | str) -> Column:
    """The integer of the last two characters, with no century inferred.

    ``'14/10/97'`` gives 97 and ``'2019-03-17'`` gives 17, because the format is not
    checked. Texts shorter than two characters, or ending in anything but two digits (or a
    sign and a digit), give null.
    """
    d = _col(date)
    tail = F.substring(d, -2, 2)
    return F.when((F.length(d) >= 2) & tail.rlike(TWO_DIGIT_YEAR_PATTERN), tail.cast("int"))


def iso_date_prefix(date: Column | str) -> Column:
    """The first ten characters as a DATE when they name a real ``YYYY-MM-DD`` day, else null."""
    head = F.substring(_col(date), 1, 10)
    return F.when(head.rlike(ISO_DATE_PREFIX_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def iso_year_month(date: Column | str) -> tuple[Column, Column]:
    """Year and month of text starting ``YYYY-MM`` with a month from 01 to 12 (else nulls)."""
    d = _col(date)
    ok = d.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])")
    return (
        F.when(ok, F.substring(d, 1, 4).cast("int")),
        F.when(ok, F.substring(d, 6, 2).cast("int")),
    )


def parse_flight_date(date: Column | str) -> Column:
    """A DATE from the spellings the feed uses, or null.

    Accepted: exactly ``YYYY-MM-DD`` or ``YYYY-MM-DD 00:00:00`` naming a real day, and
    ``DD/MM/YY`` naming a real day in 20YY. Anything else, blanks included, is null.
    """
    d = _col(date)
    iso = d.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z")
    dmy = d.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z")
    return (
        F.when(iso, F.try_to_date(F.substring(d, 1, 10), "yyyy-MM-dd"))
        .when(
            dmy,
            F.try_to_date(
                F.concat(F.substring(d, 1, 6), F.lit("20"), F.substring(d, 7, 2)),
                "dd/MM/yyyy",
            ),
        )
    )


def date_text_kind(date: Column | str) -> Column:
    """The first matching kind of a date text.

    ``empty`` (null or ''), ``iso`` (exactly a real ``YYYY-MM-DD`` day), ``year_prefix``
    (a year can be read from the prefix), ``day_month_year`` (``NN/NN/NN``), else ``other``.
    """
    d = _col(date)
    exact_iso = d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & iso_date_prefix(d).isNotNull()
    return (
        F.when(d.isNull() | (d == ""), F.lit("empty"))
        .when(exact_iso, F.lit("iso"))
        .when(year_of(d).isNotNull(), F.lit("year_prefix"))
        .when(d.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z"), F.lit("day_month_year"))
        .otherwise(F.lit("other"))
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
