"""Vote times: strict parsing of message text and UTC formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a vote time: the recorder's 'yyyy-MM-dd HH:mm:ss' in
# UTC, and ISO-8601 with 'T' and a 'Z' zone (optionally with a fraction).
PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"


def parse_vote_time(text: Column) -> Column:
    """A vote time from its text, read as UTC whatever the session zone.

    Any other text, or an impossible date, gives NULL.  The explicit 'Z' makes
    the result independent of ``spark.sql.session.timeZone``.
    """
    return (F.when(text.rlike(PLAIN_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp"))
            .when(text.rlike(ISO_UTC_TIME), text.try_cast("timestamp")))


def utc_text(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def whole_seconds(ts: Column) -> Column:
    """The instant truncated to the whole second."""
    return F.date_trunc("second", ts)
