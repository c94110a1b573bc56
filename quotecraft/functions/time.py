"""Zone-safe time arithmetic on Columns.

Quotes arrive as instants (``TIMESTAMP``) or epoch seconds, while every staged
and mart time is a local wall time stored without a zone (``TIMESTAMP_NTZ``).
Spark's casts between the two go through the session time zone, so these
helpers work on epoch microseconds instead: the results are the same whatever
``spark.sql.session.timeZone`` says, and every expression stays inside
whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Asia/Bangkok"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_from_micros(micros: Column) -> Column:
    """Wall time whose clock reading is ``micros`` after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def micros_of_ntz(wall: Column) -> Column:
    """Clock reading of a wall time as microseconds since 1970-01-01 00:00.

    Built from the wall time's own date and clock fields: differencing two
    wall times would cast them to instants through the session zone, which
    moves readings that fall in that zone's daylight-saving gap.
    """
    days = F.unix_date(wall.cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), wall)  # decimal(8,6): seconds with fraction
    return (days * F.lit(MICROS_PER_DAY)
            + F.hour(wall).cast("long") * F.lit(MICROS_PER_HOUR)
            + F.minute(wall).cast("long") * F.lit(60 * MICROS_PER_SECOND)
            + (seconds * F.lit(MICROS_PER_SECOND)).cast("long"))


def epoch_to_instant(seconds: Column) -> Column:
    """Epoch seconds to an instant (``TIMESTAMP``); null for a value out of range.

    One absurd epoch in a feed then gives a null time that the checks report,
    instead of an overflow error that stops the whole job.
    """
    return F.timestamp_micros(F.try_multiply(seconds.cast("long"), F.lit(MICROS_PER_SECOND)))


def local_micros(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock reading of an instant in ``zone``, as microseconds."""
    return F.unix_micros(F.from_utc_timestamp(instant, zone))


def to_local(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """An instant shown as wall time in ``zone`` (``AT TIME ZONE`` on an instant)."""
    return ntz_from_micros(local_micros(instant, zone))


def epoch_to_local(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Epoch seconds shown as wall time in ``zone``."""
    return to_local(epoch_to_instant(seconds), zone)


def from_local(wall: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall time in ``zone`` back to an instant (``AT TIME ZONE`` on wall time)."""
    return F.to_utc_timestamp(F.timestamp_micros(micros_of_ntz(wall)), zone)


def floor_micros(micros: Column, unit_micros: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit_micros))


def floor_hour(wall: Column) -> Column:
    """Floor a wall time to its hour (10:59:59 gives 10:00)."""
    return ntz_from_micros(floor_micros(micros_of_ntz(wall), MICROS_PER_HOUR))


def local_hour_of_instant(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local hour bucket of an instant, floored, as wall time."""
    return ntz_from_micros(floor_micros(local_micros(instant, zone), MICROS_PER_HOUR))


def hour_of(wall: Column) -> Column:
    """Hour of day (0-23) of a wall time."""
    return (F.pmod(micros_of_ntz(wall), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_key(instant: Column) -> Column:
    """An instant's UTC date and time written ``yyyy-MM-dd_HH-mm-ss`` (no colons).

    Composed from the date and the seconds of the day, so no session-zone
    rule can move it.
    """
    m = F.unix_micros(instant)
    day = F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).cast("int"))
    secs = (F.pmod(m, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("long")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("_"), two(F.floor(secs / 3600)), F.lit("-"),
                    two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit("-"), two(F.pmod(secs, F.lit(60))))


def whole_hours_between(later: Column, earlier: Column) -> Column:
    """Whole hours from wall time ``earlier`` to wall time ``later`` (floored)."""
    return F.floor((micros_of_ntz(later) - micros_of_ntz(earlier)) / F.lit(MICROS_PER_HOUR)).cast("long")


def utc_wall(instant: Column) -> Column:
    """An instant as UTC wall time without a zone."""
    return ntz_from_micros(F.unix_micros(instant))


def seconds_between(later_micros: Column, earlier_micros: Column) -> Column:
    """``later - earlier`` in whole seconds, truncating fractions toward zero.

    ``try_subtract`` gives null instead of failing the job (ANSI mode) on an
    absurd epoch value; the double quotient is exact for any difference
    below 2**53 microseconds, and the cast truncates toward zero.
    """
    diff = F.try_subtract(later_micros, earlier_micros)
    return (diff / F.lit(float(MICROS_PER_SECOND))).cast("long")


def epoch_micros(seconds: Column) -> Column:
    """Epoch seconds as microseconds, null instead of an overflow."""
    return F.try_multiply(seconds.cast("long"), F.lit(MICROS_PER_SECOND))


# ---------------------------------------------------------------------------
# Scalar anchors. The run clock ``as_of`` is a parameter, not data, so the
# anchors are computed once here and enter the plan as literals.
# ---------------------------------------------------------------------------

def as_utc(as_of: datetime) -> datetime:
    """Treat a naive clock value as UTC; convert an aware one to UTC."""
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def local_wall(as_of: datetime, zone: str = LOCAL_ZONE) -> datetime:
    """Wall time of the clock in ``zone``, naive."""
    return as_utc(as_of).astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def open_anchor(as_of: datetime, zone: str = LOCAL_ZONE) -> datetime:
    """Midnight of the clock's UTC date, shown as wall time in ``zone``.

    In Bangkok this is 07:00 local: the coin day opens at 00:00 UTC.
    """
    utc = as_utc(as_of)
    midnight = utc.replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight.astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def close_anchor(as_of: datetime, zone: str = LOCAL_ZONE, hour: int = 3) -> datetime:
    """``hour``:00 on the clock's local date in ``zone``, as wall time.

    Between local midnight and ``hour`` the anchor lies in the future, so the
    base of a day change is the current bucket itself.
    """
    wall = local_wall(as_of, zone)
    return wall.replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(hours=hour)


def ntz_literal(wall: datetime) -> Column:
    """A naive datetime as a ``TIMESTAMP_NTZ`` literal, independent of the session zone."""
    return F.expr(f"TIMESTAMP_NTZ'{wall.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def instant_literal(as_of: datetime) -> Column:
    """A clock value as a ``TIMESTAMP`` literal (naive values are read as UTC)."""
    utc = as_utc(as_of)
    micros = int((utc - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def instant_micros(as_of: datetime) -> int:
    utc = as_utc(as_of)
    return int((utc - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
