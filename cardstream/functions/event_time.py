"""Event time from the transaction's own device time text (``UTime``).

Accepted form: ``yyyy-M-d H:m:s`` with one or two digits for every part but
the four-digit year, one space between date and time and an optional
fraction of 1 to 9 digits. The wall time is read as UTC and cut (not
rounded) to milliseconds. Other forms and impossible dates or times give
null. The result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTIME_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]{1,9})?\z"


def payload_timestamp(utime: Column) -> Column:
    """Parse ``utime`` to a UTC timestamp cut to milliseconds; null if invalid."""
    pattern = F.lit(UTIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(utime, UTIME_PATTERN, i).try_cast("int")

    fraction = F.regexp_extract(utime, UTIME_PATTERN, 7)
    millis = F.rpad(F.substring(fraction, 2, 3), 3, "0").try_cast("int")
    hour, minute, second = part(4), part(5), part(6)
    seconds = second.cast("decimal(9,3)") + millis.cast("decimal(9,3)") / F.lit(1000)
    valid = (
        utime.isNotNull()
        & F.regexp_like(utime, pattern)
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    ts = F.try_make_timestamp(part(1), part(2), part(3), hour, minute, seconds, F.lit("UTC"))
    return F.when(valid, ts)
