"""Time arithmetic on UTC instants.

Everything works on microseconds since the epoch, so neither the session time zone nor daylight
saving can move a window, a date or a printed time.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdall.functions.values import ColumnLike, as_column, integer_divide

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)

_LOCAL_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def as_utc(moment: datetime) -> datetime:
    """The same instant in UTC; a time without a zone is taken to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def epoch_micros(moment: datetime) -> int:
    return to_micros(as_utc(moment) - EPOCH)


def from_epoch_micros(value: int) -> datetime:
    return EPOCH + timedelta(microseconds=value)


def to_interval_string(span: timedelta) -> str:
    """A span in the form that windows, watermarks and triggers take."""
    return f"{to_micros(span)} microseconds"


def timestamp_lit(moment: datetime) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def is_after_epoch(time: ColumnLike) -> Column:
    """A filter for plausible times: a reader with an unset clock reports null or the epoch."""
    return as_column(time) > timestamp_lit(EPOCH)


def shift_time(time: ColumnLike, span: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + to_micros(span))


def floor_time(time: ColumnLike, step: timedelta) -> Column:
    """The last epoch-aligned multiple of `step` at or before `time`."""
    value = F.unix_micros(time)
    return F.timestamp_micros(value - F.pmod(value, F.lit(to_micros(step))))


def ceil_time(time: ColumnLike, step: timedelta) -> Column:
    """The first epoch-aligned multiple of `step` at or after `time`."""
    value = F.unix_micros(time)
    return F.timestamp_micros(value + F.pmod(-value, F.lit(to_micros(step))))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Seconds from `start` to `end`, fraction kept."""
    return micros_between(start, end) / to_micros(SECOND)


def whole_units_between(
    start: ColumnLike, end: ColumnLike, unit: timedelta = SECOND
) -> Column:
    """Whole units from `start` to `end`, truncated toward zero."""
    return integer_divide(micros_between(start, end), to_micros(unit))


def utc_date(time: ColumnLike) -> Column:
    days = integer_divide(F.unix_micros(floor_time(time, DAY)), to_micros(DAY))
    return F.date_from_unix_date(days.cast("int"))


def format_time(time: ColumnLike) -> Column:
    """A time as `yyyy-MM-dd HH:mm:ss` in UTC."""
    origin = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(time), origin).cast("string")


def parse_time(text: Column) -> Column:
    """Read ISO-8601 text (`T` or a space, any offset, UTC if none); anything else is null.

    A bare cast would also accept '2026' or '12:00', and would apply the session time zone.
    """
    zoned = F.when(text.rlike(_LOCAL_TIME + _OFFSET + r"\z"), text).when(
        text.rlike(_LOCAL_TIME + r"\z"), F.concat(text, F.lit("Z"))
    )
    return zoned.try_cast("timestamp")
