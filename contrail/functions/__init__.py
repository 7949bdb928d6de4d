"""Column expressions: date and clock parsing, delay arithmetic and text helpers.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from contrail.functions.clocks import (
    arrival_lateness,
    clock_minutes,
    clock_shape,
    departure_lateness,
    flight_delay,
    lateness,
    strict_clock_minutes,
)
from contrail.functions.dates import (
    date_text_kind,
    iso_date_prefix,
    iso_year_month,
    parse_flight_date,
    two_digit_year,
    utc_date,
    year_is,
    year_of,
)
from contrail.functions.text import (
    aircraft_label,
    blank,
    bracketed_list,
    digits_value,
    is_present,
    null_if_blank,
)

__all__ = [
    "aircraft_label",
    "arrival_lateness",
    "blank",
    "bracketed_list",
    "clock_minutes",
    "clock_shape",
    "date_text_kind",
    "departure_lateness",
    "digits_value",
    "flight_delay",
    "is_present",
    "iso_date_prefix",
    "iso_year_month",
    "lateness",
    "null_if_blank",
    "parse_flight_date",
    "strict_clock_minutes",
    "two_digit_year",
    "utc_date",
    "year_is",
    "year_of",
]
