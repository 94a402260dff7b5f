"""Time expressions: document timestamps, resolution steps, zoned labels.

All results are ``timestamp`` instants computed in a UTC session (see
``gridseries.session.ensure_utc``). Fixed-length steps are done in
microseconds; month and year steps use calendar arithmetic multiplied from the
start (a month after Jan 31 is Feb 29 in 2024), never added one by one.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from gridseries.functions.codes import resolution_parts

# Document time formats: interval bounds carry minutes, creation times seconds.
MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mmXXX"
SECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
# Landing-key and request labels.
LABEL_FORMAT = "yyyyMMddHHmm"

_MICROS_PER_MINUTE = 60_000_000
# Calendar months that a timestamp can lie from another; more would overflow.
_MONTHS_IN_RANGE = 12 * 290_000


def utc_lit(value) -> Column:
    """A Python datetime (naive means UTC) as a timestamp literal.

    Naive datetimes passed to ``F.lit`` are read in the Python process's
    local zone; formatting them as text and parsing in the UTC session keeps
    the instant independent of the machine. Columns pass through unchanged.
    """
    if isinstance(value, Column):
        return value
    if getattr(value, "tzinfo", None) is not None:
        import datetime as _dt
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mmZ`` or ``yyyy-MM-ddTHH:mm:ssZ``; null if neither."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit(MINUTE_FORMAT)),
        F.try_to_timestamp(text, F.lit(SECOND_FORMAT)),
    )


def step_instant(start: Column, resolution: Column, steps: Column) -> Column:
    """``start + steps x resolution``; null for unknown codes, negative steps and instants out of range."""
    months, days, minutes = resolution_parts(resolution)
    k = steps.cast("bigint")
    micros = (days.cast("bigint") * 1440 + minutes.cast("bigint")) * _MICROS_PER_MINUTE
    return instant_from_parts(start, months, micros, k)


def step_parts(resolution: Column) -> tuple[Column, Column]:
    """(calendar months, fixed microseconds) of one step; null for unknown
    codes. Resolve once per series, then use ``instant_from_parts`` per point."""
    months, days, minutes = resolution_parts(resolution)
    micros = (days.cast("bigint") * 1440 + minutes.cast("bigint")) * _MICROS_PER_MINUTE
    return months, micros


def instant_from_parts(start: Column, months: Column, micros: Column, steps: Column) -> Column:
    """``start + steps x step`` from pre-resolved step parts (cheap per row)."""
    k = steps.cast("bigint")
    ok = (k >= 0) & months.isNotNull()
    moved = F.try_multiply(months.cast("bigint"), k)
    calendar = F.timestamp_add("MONTH", F.when(moved <= _MONTHS_IN_RANGE, moved).cast("int"), start)
    fixed = F.timestamp_micros(F.try_add(F.unix_micros(start), F.try_multiply(micros, k)))
    return F.when(ok & (months > 0), calendar).when(ok, fixed)


def position_instant(start: Column, resolution: Column, position: Column) -> Column:
    """Instant of a 1-based position: ``start + (position - 1) x resolution``."""
    return step_instant(start, resolution, position.cast("bigint") - 1)


def step_interval(resolution: Column) -> Column:
    """One resolution step as an interval value (for ``sequence``)."""
    months, days, minutes = resolution_parts(resolution)
    return F.make_interval(F.lit(0), months, F.lit(0), days, F.lit(0), minutes, F.lit(0))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, as double (microsecond exact)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


def slot_hours(measured_at: Column, resolution: Column) -> Column:
    """Length in hours of the slot starting at ``measured_at``."""
    return seconds_between(step_instant(measured_at, resolution, F.lit(1)), measured_at) / 3600.0


def label_to_utc(label: Column) -> Column:
    """Read a strict 12-digit ``yyyyMMddHHmm`` label as a UTC instant."""
    return F.when(label.rlike(r"^[0-9]{12}$"), F.try_to_timestamp(label, F.lit(LABEL_FORMAT)))


def utc_to_label(ts: Column) -> Column:
    return F.date_format(ts, LABEL_FORMAT)


def local_to_utc(label: Column, tz: Column) -> Column:
    """Read a wall-clock ``yyyyMMddHHmm`` label in zone ``tz`` as a UTC instant.

    A skipped local time (spring gap) moves forward by the gap length and a
    repeated local time (autumn) takes the earlier instant; unknown zones or
    bad labels give null.
    """
    wall = F.when(label.rlike(r"^[0-9]{12}$"), F.try_to_timestamp(label, F.lit(LABEL_FORMAT)))
    return F.when(is_known_zone(tz), F.to_utc_timestamp(wall, tz))


def is_known_zone(tz: Column) -> Column:
    """A region zone name or a fixed offset such as +01:00; unknown names
    would make the conversion fail, so they are first tried in a timestamp,
    which reads as null where Spark does not know the zone."""
    tried = F.try_to_timestamp(F.concat(F.lit("2024-01-01 00:00 "), tz), F.lit("yyyy-MM-dd HH:mm VV"))
    return tz.rlike(r"^([A-Za-z]+[A-Za-z0-9/_+-]*|[+-][0-9]{2}:[0-9]{2})$") & tried.isNotNull()


def request_bound(label: Column, tz: Column, shift_minutes: int) -> Column:
    """A label read in a zone, then moved by a fixed shift (the extract's bounds)."""
    return F.timestamp_add("MINUTE", F.lit(shift_minutes), local_to_utc(label, tz))
