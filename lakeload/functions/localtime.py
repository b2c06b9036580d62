"""Danish local calendar values of UTC instants, independent of the session zone.

``from_utc_timestamp`` shifts an instant so that its UTC rendering shows the
local wall clock; the helpers below read the calendar fields from that shifted
value arithmetically, so they never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.session import LOCAL_ZONE

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _local_micros(ts: Column | str, zone: str) -> Column:
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def local_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The local calendar date of a UTC instant."""
    return F.date_from_unix_date(
        F.floor(_local_micros(ts, zone) / _MICROS_PER_DAY).cast("int"))


def local_month(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """First day of the local calendar month of a UTC instant."""
    return F.trunc(local_date(ts, zone), "month")


def local_year(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Local calendar year of a UTC instant."""
    return F.year(local_date(ts, zone))


def local_hour(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Local hour of day (0-23) of a UTC instant."""
    micros = _local_micros(ts, zone)
    return F.pmod(F.floor(micros / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def is_local_midnight(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """True when a UTC instant is exactly midnight on the local clock."""
    return F.pmod(_local_micros(ts, zone), F.lit(_MICROS_PER_DAY)) == 0


def local_midnight(day: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The UTC instant of local midnight at the start of ``day`` (a date)."""
    d = _col(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                            F.lit(0), F.lit(0), F.lit(0), F.lit(zone))


def utc_hour(ts: Column | str) -> Column:
    """A UTC instant truncated to its hour (zone-independent)."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_quarter_hour(ts: Column | str) -> Column:
    """A UTC instant truncated to its 15-minute interval."""
    step = _MICROS_PER_HOUR // 4
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / step) * step)


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours between two instants, as int."""
    secs = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    return F.floor(secs / 3600).cast("int")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in days, as double."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros / float(_MICROS_PER_DAY)
