"""Date and TIMESTAMP_NTZ (UTC) helpers. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, column
from pubsync.policy import FISCAL_YEAR_FIRST_MONTH

MICROS_PER_MILLISECOND = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = date(1970, 1, 1)
_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def date_literal(day: date) -> Column:
    """Return a DATE literal that supports predicate pushdown."""
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_literal(value: date) -> Column:
    """Return a TIMESTAMP_NTZ literal. A plain date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the fiscal year of a date, labeled by the calendar year in which it ends."""
    return F.year(F.add_months(day, 13 - FISCAL_YEAR_FIRST_MONTH))


def format_registry_date(day: ColumnOrName) -> Column:
    """Format a date as ``MM/dd/yyyy``, as required by the registry."""
    return F.date_format(day, "MM/dd/yyyy")


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds."""
    elapsed = column(timestamp) - timestamp_literal(_EPOCH)
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `to_micros`."""
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def to_millis(timestamp: ColumnOrName) -> Column:
    """Convert to whole epoch milliseconds, the precision used to compare modification times."""
    return floor_div(to_micros(timestamp), MICROS_PER_MILLISECOND)


def truncate_timestamp(timestamp: ColumnOrName, step_micros: int) -> Column:
    """Floor a timestamp to a multiple of ``step_micros``."""
    remainder = F.pmod(to_micros(timestamp), F.lit(step_micros))
    return F.timestamp_add("MICROSECOND", -remainder, timestamp)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, avoiding date_format's time zone conversion."""
    text = column(timestamp).cast("string")
    fraction = F.split_part(text, F.lit("."), F.lit(2))
    return F.concat(
        F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0")
    )


def parse_instant_micros(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset to epoch microseconds, else null."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.when(
        text.rlike(_ISO_INSTANT_PATTERN),
        F.unix_micros(with_seconds.try_cast("timestamp")),
    )


def format_report_time(text: ColumnOrName) -> Column:
    """Truncate an ISO-8601 string for reports. It is not parsed, so invalid values stay visible."""
    return F.translate(F.regexp_extract(text, r"^[^+.]*", 0), "T", " ")
