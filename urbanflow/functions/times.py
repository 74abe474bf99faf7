"""ISO-8601 time parsing and formatting as column expressions.

Spark's own string-to-timestamp cast is lenient (it accepts ``2025`` or a bare
``06:00:00``), so every parse is guarded by a regular expression that admits
exactly ``yyyy-MM-dd`` optionally followed by ``T`` (or a space) and
``HH:mm:ss[.fraction]`` and an optional ``Z`` or ``+HH:MM``/``-HH:MM`` zone.
The cast then rejects impossible dates and times (``02-30``, ``24:00``).
Each row is parsed on its own, so mixed forms in one column all parse.

Only the zone-free wall-clock part is ever cast; an offset is applied with
interval arithmetic and instants are formed from microseconds.  Casting text
that carries a zone makes Spark resolve a zone id for every row, which costs
far more than the arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year 0000 is refused: it has no place in the Gregorian calendar used downstream.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_CLOCK = r"\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_SHORT_CLOCK = r"\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?"
_ZONE = r"(?:Z|[+-]\d{2}:\d{2})"

ISO_DATETIME = rf"^{_DATE}T{_CLOCK}{_ZONE}?$"
ISO_DATE = rf"^{_DATE}$"
ISO_NAIVE_DATETIME = rf"^{_DATE}T{_CLOCK}$"

ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_WHITESPACE = " \t\n\r\f\u000b"


def _normalise(c: Column | str, trim: bool) -> Column:
    """Text with surrounding white space removed (when ``trim``) and spaces read as ``T``."""
    s = _col(c).cast("string")
    if trim:
        s = F.btrim(s, F.lit(_WHITESPACE))
    return F.translate(s, " ", "T")


def _zone_parts(s: Column) -> tuple[Column, Column]:
    """(has ``±HH:MM`` suffix, has ``Z`` suffix) of text already known to be ISO-shaped."""
    has_offset = (F.length(s) > 10) & F.substring(s, -6, 1).isin("+", "-") & (F.substring(s, -3, 1) == ":")
    return has_offset, s.endswith("Z")


def parse_utc_instant(c: Column | str, trim: bool = True, allow_date: bool = True) -> Column:
    """Parse ISO text to an instant (TIMESTAMP).

    An offset or ``Z`` is honoured, text without a zone is taken as UTC and a
    date alone is midnight UTC.  The result does not depend on the session
    time zone.  Anything else is null.
    """
    return to_instant(parse_local_time(c, trim=trim, allow_date=allow_date, allow_zone=True))


def parse_local_time(c: Column | str, trim: bool = True, allow_date: bool = True,
                     allow_zone: bool = True, allow_short: bool = False) -> Column:
    """Parse ISO text to a zone-free TIMESTAMP_NTZ.

    Naive text keeps its wall-clock value.  With ``allow_zone`` an ``Z`` or
    ``±HH:MM`` suffix is accepted and the value is shifted to UTC wall-clock
    time; without it such text is null.  A date alone is midnight when
    ``allow_date`` is set.  With ``allow_short`` minutes and seconds may be left out.
    """
    s = _normalise(c, trim)
    zone = _ZONE + "?" if allow_zone else ""
    clock = _SHORT_CLOCK if allow_short else _CLOCK
    pattern = rf"^{_DATE}(?:T{clock}{zone})?\z" if allow_date else rf"^{_DATE}T{clock}{zone}\z"
    has_offset, has_z = _zone_parts(s)
    valid = s.rlike(pattern)
    n = F.length(s)
    # The validity test guards the first step only: a guard around the whole
    # expression would stop Spark from sharing the repeated sub-expressions.
    local_text = (F.when(valid & has_offset, s.substr(F.lit(1), n - 6))
                  .when(valid & has_z, s.substr(F.lit(1), n - 1))
                  .when(valid, s))
    if allow_short:
        local_text = F.concat(local_text, F.substring(F.lit("0000-00-00T00:00:00"), F.length(local_text) + 1, F.lit(19)))
    local = local_text.try_cast("timestamp_ntz")
    # Only cast digits: a failed string-to-int cast costs an exception per row.
    hours = F.when(has_offset, F.substring(s, -5, 2)).try_cast("int")
    minutes = F.when(has_offset, F.substring(s, -2, 2)).try_cast("int")
    sign = F.when(F.substring(s, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.make_dt_interval(F.lit(0), hours * sign, minutes * sign, F.lit(0))
    return (F.when(~has_offset, local)
            .when((hours < 24) & (minutes < 60), local - offset))


def _epoch() -> Column:
    return F.lit("1970-01-01T00:00:00").cast("timestamp_ntz")


def to_instant(c: Column | str) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as the instant it names (TIMESTAMP).

    Pure microsecond arithmetic: no time-zone lookup per row and no
    dependence on the session time zone.
    """
    t = _col(c)
    seconds = (F.unix_date(t.cast("date")).cast("long") * 86400
               + F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60)
    return F.timestamp_micros(seconds * 1_000_000
                              + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long"))


def utc_wall_clock(c: Column | str) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), _epoch())


def format_iso_seconds(c: Column | str, utc_instant: bool = False) -> Column:
    """Whole-second ISO text ``yyyy-MM-ddTHH:mm:ss`` without zone; fractions truncated.

    With ``utc_instant`` the input is an instant and is written in UTC.
    """
    c = _col(c)
    if utc_instant:
        c = utc_wall_clock(c)
    return F.date_format(c, ISO_SECONDS_FORMAT)
