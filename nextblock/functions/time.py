"""Zone-independent time expressions.

All times in the feeds are UTC and are stored as TIMESTAMP_NTZ.  Spark's
session time zone must never leak into them, so conversions go through
microsecond arithmetic on the zoneless epoch rather than through
``timestamp_seconds``, ``date_format`` or casts to TIMESTAMP.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59, the range a timestamp holds.
_MIN_EPOCH_S = -62135596800
_MAX_EPOCH_S = 253402300799

# A trailing zone designator of an ISO-8601 time (Z, +hh:mm, +hhmm or +hh).  It follows a
# time of day, so the end of a plain date is none.
_ZONE_SUFFIX = r":\d{2}(\.\d+)?(Z|z|[+-]\d{2}(:?\d{2})?)$"


def ntz_literal(moment: datetime) -> Column:
    """A zoneless time as a literal.  ``F.lit`` would make it an instant in the session's zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_ntz(seconds: Column | str) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ; NULL outside 0001-9999."""
    s = _col(seconds)
    return F.when(
        s.between(_MIN_EPOCH_S, _MAX_EPOCH_S), F.timestamp_add("SECOND", s, epoch_ntz())
    )


def micros_to_ntz(micros: Column | str) -> Column:
    return F.timestamp_add("MICROSECOND", _col(micros), epoch_ntz())


def ntz_to_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zoneless time, read as UTC."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a DOUBLE, exact to the microsecond."""
    return (ntz_to_micros(end) - ntz_to_micros(start)) / F.lit(1_000_000.0)


def utc_now() -> Column:
    """The current UTC time as TIMESTAMP_NTZ, whatever the session zone."""
    return micros_to_ntz(F.unix_micros(F.current_timestamp()))


def iso_text_to_ntz(text: Column | str) -> Column:
    """An ISO-8601 time text as a UTC TIMESTAMP_NTZ.

    A text with a zone designator is converted to UTC; a text without one is
    taken as UTC already.  Unreadable text gives NULL.
    """
    t = _col(text)
    with_zone = micros_to_ntz(F.unix_micros(t.try_cast("timestamp")))
    return F.when(t.rlike(_ZONE_SUFFIX), with_zone).otherwise(t.try_cast("timestamp_ntz"))


def ntz_to_iso_text(ts: Column | str) -> Column:
    """Format a UTC TIMESTAMP_NTZ as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``.

    The fraction is left out when it is zero, as Python's ``isoformat`` does.
    Built from the fields, not ``date_format``, so no session zone applies.
    """
    t = _col(ts)
    micros = F.pmod(ntz_to_micros(t), F.lit(1_000_000))
    base = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
        F.floor(F.second(t)).cast("int"),
    )
    frac = F.when(micros == 0, F.lit("")).otherwise(F.format_string(".%06d", micros))
    return F.when(t.isNotNull(), F.concat(base, frac, F.lit("+00:00")))


def floor_to_minutes(ts: Column | str, minutes: int) -> Column:
    """Floor a zoneless time to a multiple of ``minutes`` since midnight UTC."""
    step = minutes * 60 * 1_000_000
    m = ntz_to_micros(ts)
    return micros_to_ntz(m - F.pmod(m, F.lit(step)))
