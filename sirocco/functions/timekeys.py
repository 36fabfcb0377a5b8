"""Column expressions for the API's time keys and for UTC instants.

All expressions here are independent of the session time zone: instants
are built from epoch seconds, never by parsing local wall-clock text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hourly_key_parts(key) -> tuple[Column, Column, Column]:
    """``yyyyMMddHH`` text -> (date, ``HH:00:00`` text, UTC hour timestamp).

    All three are null unless the text is exactly ten digits forming a real
    calendar date and an hour from 00 to 23.
    """
    k = _col(key).cast("string")
    day = F.try_to_date(F.substring(k, 1, 8), "yyyyMMdd")
    hour = F.substring(k, 9, 2).try_cast("int")
    ok = k.rlike(r"^[0-9]{10}$") & day.isNotNull() & (hour <= 23)
    date = F.when(ok, day)
    heure = F.when(ok, F.concat(F.substring(k, 9, 2), F.lit(":00:00")))
    ts = F.when(ok, F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + hour * 3600))
    return date, heure, ts


def daily_key_date(key) -> Column:
    """``yyyyMMdd`` text -> date, null unless eight digits forming a real date."""
    k = _col(key).cast("string")
    return F.when(k.rlike(r"^[0-9]{8}$"), F.try_to_date(k, "yyyyMMdd"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (both instants)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 3.6e9


def stored_hour_ts(date, heure) -> Column:
    """UTC instant of a stored ``date`` and ``HH:00:00`` hour text."""
    hour = F.substring(_col(heure), 1, 2).try_cast("int")
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("long") * 86400 + hour * 3600)
