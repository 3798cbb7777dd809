"""Parsing and printing of ISO-8601 times, always as UTC instants.

Every parse builds the instant from text that carries an explicit ``+00:00``
offset, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def parse_utc_iso(text: Column, max_fraction_digits: int = 6) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.f][Z|+00:00]`` as a UTC timestamp.

    Leading and trailing spaces are ignored and the fraction has 1 to
    ``max_fraction_digits`` digits (cut to microseconds). An explicit ``Z``
    or ``+00:00`` is replaced by ``+00:00`` and a missing zone gets one, so
    the strict parser reads every accepted text as UTC whatever the session
    time zone; anything else, an impossible date (day 31 of a 30-day month)
    or a null gives null.
    """
    s = F.trim(text)
    core = (
        F.when(s.endswith("Z"), s.substr(F.lit(1), F.length(s) - 1))
        .when(s.endswith("+00:00"), s.substr(F.lit(1), F.length(s) - 6))
        .otherwise(s)
    )
    pattern = "yyyy-MM-dd'T'HH:mm:ss[." + "S" * max_fraction_digits + "]XXX"
    return F.try_to_timestamp(F.concat(core, F.lit("+00:00")), F.lit(pattern))


def iso_utc_text(ts: Column) -> Column:
    """Print a timestamp as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` in UTC.

    The fraction appears only when the microseconds are not zero, as
    Python's ``datetime.isoformat`` writes it.
    """
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    seconds = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(utc, "SSSSSS")
    return F.concat(
        seconds,
        F.when(micros != F.lit("000000"), F.concat(F.lit("."), micros)).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def utc_month(ts: Column) -> Column:
    """``YYYY-MM`` of a timestamp in UTC."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_trunc(unit: str, ts: Column) -> Column:
    """Truncate a timestamp to a UTC ``hour``, ``minute``, ``second``, ``day`` or ``month``."""
    local = F.date_trunc(unit, F.to_utc_timestamp(ts, F.current_timezone()))
    return F.from_utc_timestamp(local, F.current_timezone())


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, whatever the session time zone."""
    stamp = text if text.endswith(("Z", "+00:00")) else text + "+00:00"
    return F.to_timestamp(F.lit(stamp.replace("Z", "+00:00")), "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)
