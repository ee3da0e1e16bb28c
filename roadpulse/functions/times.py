"""Time parsing and time labels as native column expressions.

Camera clocks write ``yyyy-MM-dd HH:mm:ss`` with hours 01 to 24, so hour 24
is accepted and rolled into hour 00 of the next day.  Anything else that is
not exactly that shape, or not a real calendar date, becomes null instead of
failing the job.  Labels are formatted in the session time zone, which the
jobs set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.text import as_col

# Exactly ``yyyy-MM-dd HH:mm:ss`` in ASCII digits.
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_MINUTE_KEY_SHAPE = r"^[0-9]{12}\z"


def event_time(c) -> Column:
    """``action_time`` text to a UTC timestamp; null unless strictly valid.

    Valid means the exact shape above, a real calendar date, hour 00 to 24,
    minute and second 00 to 59.  Hour 24 is hour 00 of the following day.
    """
    s = as_col(c)
    day = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    hour = F.substring(s, 12, 2).try_cast("int")
    minute = F.substring(s, 15, 2).try_cast("int")
    second = F.substring(s, 18, 2).try_cast("int")
    valid = s.rlike(_EVENT_TIME_SHAPE) & day.isNotNull() & (hour <= 24) & (minute <= 59) & (second <= 59)
    epoch = F.unix_date(day).cast("long") * 86400 + hour * 3600 + minute * 60 + second
    return F.when(valid, F.timestamp_seconds(epoch))


def is_valid_event_time(c) -> Column:
    return event_time(c).isNotNull()


def second_key(ts) -> Column:
    """``yyyyMMddHHmmss``: the staging folder label of an instant."""
    return F.date_format(as_col(ts), "yyyyMMddHHmmss")


def minute_key(ts) -> Column:
    """``yyyyMMddHHmm``: the fact-table partition label of an instant."""
    return F.date_format(as_col(ts), "yyyyMMddHHmm")


def hour_key(ts) -> Column:
    """``yyyy-MM-dd_HH``."""
    return F.date_format(as_col(ts), "yyyy-MM-dd_HH")


def day_key(ts) -> Column:
    """``yyyyMMdd``."""
    return F.date_format(as_col(ts), "yyyyMMdd")


def parse_day_key(c) -> Column:
    """``yyyyMMdd`` text to a date; null unless a real date."""
    s = as_col(c)
    return F.when(s.rlike(r"^[0-9]{8}\z"), F.try_to_date(s, "yyyyMMdd"))


def parse_minute_key(c) -> Column:
    """``yyyyMMddHHmm`` text to a timestamp; null unless a real minute."""
    s = as_col(c)
    return F.when(s.rlike(_MINUTE_KEY_SHAPE), F.try_to_timestamp(s, F.lit("yyyyMMddHHmm")))


def previous_minute(c) -> Column:
    """The minute key before a minute key; null for an invalid key."""
    return minute_key(parse_minute_key(c) - F.expr("INTERVAL 1 MINUTE"))


def range5(ts) -> Column:
    """Half-open five-minute bucket label ``yyyy-MM-dd HH:mm~yyyy-MM-dd HH:mm``.

    The last bucket of a day ends at ``24:00`` of the same date rather than
    ``00:00`` of the next one.
    """
    t = as_col(ts)
    start = F.timestamp_seconds(F.floor(F.unix_seconds(t) / 300) * 300)
    end = start + F.expr("INTERVAL 5 MINUTES")
    end_label = F.when(
        F.date_format(start, "HH:mm") == "23:55",
        F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit(" 24:00")),
    ).otherwise(F.date_format(end, "yyyy-MM-dd HH:mm"))
    return F.when(
        t.isNotNull(),
        F.concat(F.date_format(start, "yyyy-MM-dd HH:mm"), F.lit("~"), end_label),
    )


def whole_seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")
