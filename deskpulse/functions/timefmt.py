"""Parsing of message creation times and formatting of send times."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
SEND_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_created_at(c) -> Column:
    """UTC timestamp of a ``Wed Oct 11 06:55:44 +0000 2017`` string, else null.

    Spark's parser does not read day names, so the time is parsed from the
    sixth character on and the day name is checked against the parsed date.
    Only the ``+0000`` offset is accepted.  Needs a UTC session time zone.
    """
    c = F.col(c) if isinstance(c, str) else c
    ts = F.try_to_timestamp(F.substring(c, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy"))
    ok = (
        (F.length(c) == 30)
        & (F.substring(c, 4, 1) == F.lit(" "))
        & (F.substring(c, 21, 5) == F.lit("+0000"))
        & (F.date_format(ts, "EEE") == F.substring(c, 1, 3))
    )
    return F.when(ok, ts)


def as_utc(as_of: datetime | str | None) -> datetime:
    """A naive UTC datetime for a run's reference time (now when None)."""
    if as_of is None:
        return datetime.now(timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    return as_of


def plus_minutes_text(as_of: datetime, minutes: Column) -> Column:
    """``as_of`` plus whole minutes, as ISO-8601 text with six fractional digits and Z."""
    base = F.unix_micros(F.lit(as_of).cast("timestamp"))
    return F.date_format(F.timestamp_micros(base + minutes.cast("bigint") * F.lit(60_000_000)),
                         SEND_TIME_FORMAT)
