"""Clock text and delay arithmetic.

Clocks are ``H:M:S`` text. The delay reports read them leniently, which distorts some
statistics on purpose so that figures stay comparable from run to run:

* a clock that does not split into exactly three tokens counts as 0 minutes, so a missing
  scheduled arrival turns the whole actual arrival time into delay;
* seconds are ignored and ranges are not checked (``24:00:00`` is 1440, ``99:99:zz`` 6039);
* midnight is not handled: scheduled 23:50 and actual 00:20 is 0 minutes late, scheduled
  00:05 and actual 23:58 is 1433 minutes late;
* early running earns no credit, and a cancelled flight adds 0.

``strict_clock_minutes`` is the checked reading used for the typed table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three tokens after trailing colons are dropped, the first two (hours, minutes) integers.
THREE_TOKEN_CLOCK_PATTERN = r"^[+-]?[0-9]+:[+-]?[0-9]+:[^:]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_tokens(clock: Column | str) -> Column:
    """The ``:``-separated tokens of a clock after dropping trailing colons (null reads as '')."""
    trimmed = F.rtrim(F.coalesce(_col(clock), F.lit("")), F.lit(":"))
    return F.split(trimmed, ":", -1)


def clock_minutes(clock: Column | str) -> Column:
    """Minutes of a clock: ``60 * hours + minutes`` with exactly three tokens, else 0.

    ``'08:10:59'`` is 490, ``'10:30:00:'`` 630, ``'10:30'`` and ``'10:30:'`` 0, ``''`` 0.

    One regular expression checks the shape and both integer tokens; the tokens are then cut
    out with ``substring_index``. Each clock is read once with plain string functions
    rather than split into an array for every use, which keeps the four-clock delay
    expression small enough for compiled code.
    """
    trimmed = F.rtrim(F.coalesce(_col(clock), F.lit("")), F.lit(":"))
    colons = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(":"), F.lit("")))
    hours = F.substring_index(trimmed, ":", 1)
    minutes = F.substring_index(F.substring_index(trimmed, ":", 2), ":", -1)
    return (
        F.when(trimmed.rlike(THREE_TOKEN_CLOCK_PATTERN), hours.cast("int") * 60 + minutes.cast("int"))
        # Three tokens whose hour or minute is no integer are a data error: raise instead
        # of silently reading the clock as a number.
        .when(colons == 2, F.raise_error(F.concat(F.lit("clock token is not an integer: '"), trimmed, F.lit("'"))))
        .otherwise(F.lit(0))
    )


def clock_shape(clock: Column | str) -> Column:
    """``empty`` for null or '', ``hms`` for three tokens after dropping trailing colons, else ``other``."""
    c = _col(clock)
    return (
        F.when(c.isNull() | (c == ""), F.lit("empty"))
        .when(F.size(clock_tokens(c)) == 3, F.lit("hms"))
        .otherwise(F.lit("other"))
    )


def lateness(actual: Column | str, scheduled: Column | str) -> Column:
    """Minutes late, floored at zero: early running earns no credit."""
    return F.greatest(clock_minutes(actual) - clock_minutes(scheduled), F.lit(0))


def departure_lateness() -> Column:
    return lateness("actual_dep", "sched_dep")


def arrival_lateness() -> Column:
    return lateness("actual_arr", "sched_arr")


def flight_delay() -> Column:
    """A flight's delay: departure lateness plus arrival lateness, each floored at zero."""
    return departure_lateness() + arrival_lateness()


def strict_clock_minutes(clock: Column | str) -> Column:
    """Checked minutes of a clock, or null.

    Two or three tokens of one or two ASCII digits (after dropping trailing colons), with
    hours 0-23 and minutes 0-59, or exactly 24 and 0, give ``60 * hours + minutes``.
    """
    c = _col(clock)
    trimmed = F.rtrim(c, F.lit(":"))
    shaped = trimmed.rlike(r"^[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?\z")
    t = F.split(trimmed, ":", -1)
    hours = t[0].cast("int")
    minutes = t[1].cast("int")
    in_range = ((hours <= 23) & (minutes <= 59)) | ((hours == 24) & (minutes == 0))
    return F.when(shaped, F.when(in_range, hours * 60 + minutes))
