"""Typed reads of text payload values, built only from Spark expressions.

Every value in the event payload is text.  These helpers turn it into typed
columns and give null for anything malformed, so one bad event never fails a job.
None of them depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, which Java's String.trim strips from both ends.
_CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# A base-10 integer with optional sign, surrounded by optional white space.
_LONG_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
_DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
# A calendar date at the start of the text, followed by the end, 'T' or a space.
_WRITTEN_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]|$)"
# An explicit offset at the end of a date-time: 'Z' or +hh:mm / -hh:mm.
_OFFSET_PATTERN = r"(?:[Zz]|[+-][0-9]{2}:[0-9]{2})$"

# Room for any 64-bit number and for 18 digits after the point.
DECIMAL_TYPE = "decimal(38,18)"


def parse_long(col: Column) -> Column:
    """Trimmed base-10 64-bit integer, else null (empty, fractional, overflowing text)."""
    digits = F.regexp_extract(col, _LONG_PATTERN, 1)
    return F.when(digits != "", digits).try_cast("bigint")


def parse_decimal(col: Column) -> Column:
    """Plain decimal number below 10**20, else null ('', '-', 'n/a').

    Digits after the eighteenth decimal are cut, never rounded up.
    """
    number = F.regexp_replace(F.regexp_extract(col, _DECIMAL_PATTERN, 1), r"(\.[0-9]{18})[0-9]+$", "$1")
    return F.when(number != "", number).try_cast(DECIMAL_TYPE)


def exact_total(col: Column) -> Column:
    """Exact sum of decimals in which nulls add 0; null only when it exceeds the type."""
    return F.try_sum(F.coalesce(col, F.lit(0).cast(DECIMAL_TYPE)))


def parse_bool(col: Column) -> Column:
    """'true' / 'false' in any case, else null."""
    lowered = F.lower(col)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def written_date(col: Column) -> Column:
    """The yyyy-MM-dd date a text begins with; any time or offset after it is ignored."""
    day = F.regexp_extract(col, _WRITTEN_DATE_PATTERN, 1)
    return F.when(day != "", day).try_cast("date")


def parse_instant(col: Column) -> Column:
    """ISO date-time text as an instant: offsets honoured, 'Z' or none means UTC."""
    with_zone = F.when(col.rlike(_OFFSET_PATTERN), col).otherwise(F.concat(col, F.lit("Z")))
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"),
                  with_zone.try_cast("timestamp"))


def java_trim(col: Column) -> Column:
    """Strip every character up to U+0020 from both ends, as Java's String.trim does."""
    return F.btrim(col, F.lit(_CONTROL_AND_SPACE))


def utc_date(col: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds(col: Column) -> Column:
    """Whole epoch seconds of a timestamp, truncated (floor) before any subtraction."""
    return F.floor(F.unix_micros(col) / F.lit(1_000_000))


def week_start(col: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(col, (F.dayofweek(col) + F.lit(5)) % F.lit(7))


def url_host(col: Column) -> Column:
    """Lower-cased host: text after the first '://' up to '/', '?', '#' or the end."""
    return F.lower(F.regexp_extract(col, r"(?s)^.*?://([^/?#]*)", 1))


def as_instant(value: str | _dt.datetime | None) -> Column | None:
    """A timestamp literal for a cutoff given as text or datetime; naive means UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value)


def as_date(value: str | _dt.date) -> Column:
    """A date literal from text or a date."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)
