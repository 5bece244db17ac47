"""Parse timestamps from legacy text.

All timestamps are local times without a time zone. The parsers return null on failure.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossdock.errors import InvalidInputError
from crossdock.functions.numbers import PADDING_PATTERN, UNSIGNED_PATTERN
from crossdock.functions.text import non_empty

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DASH_PATTERN = rf"\A{PADDING_PATTERN}{_YEAR_PATTERN}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?:\.\d++)?{PADDING_PATTERN}\z"
_SLASH_MINUTE_PATTERN = rf"{_YEAR_PATTERN}/\d\d?/\d\d? \d\d?:\d\d?"
_SLASH_PATTERN = rf"\A{PADDING_PATTERN}({_SLASH_MINUTE_PATTERN}(?::\d\d?)?)[^-]*+\z"
_SLASH_MILLIS_PATTERN = (
    rf"\A{PADDING_PATTERN}{_SLASH_MINUTE_PATTERN}:\d\d?\.(\d{{1,3}})"
)
_SERIAL_PATTERN = (
    rf"\A{PADDING_PATTERN}\+?{UNSIGNED_PATTERN}(?:[eE]\+?0*\d\d?)?{PADDING_PATTERN}\z"
)

# Spreadsheets count days from SERIAL_EPOCH; SERIAL_LIMIT is the first day of the year 10000.
SERIAL_EPOCH = "1899-12-30 00:00:00"
SERIAL_LIMIT = 2958466

# Sentinels that lenient parsing uses for a malformed date and for text that isn't date-like.
INVALID_DATE_SENTINEL = "1990-01-01 00:00:00"
MISSING_DATE_SENTINEL = "1900-01-01 00:00:00"

# The migration cutover time, which loads write to audit columns by default.
CUTOVER_TIME = "2026-04-01 00:00:00"


def timestamp_ntz_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def resolve_load_time(text: str) -> str:
    """Normalize a load time to the dash format.

    'now' is evaluated once, so that all rows of a job get the same timestamp.
    """
    try:
        load_time = datetime.now() if text == "now" else datetime.fromisoformat(text)
    except ValueError as error:
        raise InvalidInputError(f"not a load time: {text!r}") from error
    return load_time.replace(tzinfo=None).isoformat(" ")


def parse_dash_timestamp(text: Column) -> Column:
    """Parse ``2024-1-2 3:04:05``, with optional fractional seconds. Date-only input gives null."""
    return F.when(text.rlike(_DASH_PATTERN), text.try_cast("timestamp_ntz"))


def parse_slash_timestamp(text: Column) -> Column:
    """Parse ``2024/1/2 3:04``, with optional seconds and milliseconds (``.6`` is 6 ms).

    Free-text notes after the timestamp are ignored, unless they contain a '-'.
    """
    timestamp_text = F.replace(
        non_empty(F.regexp_extract(text, _SLASH_PATTERN, 1)), F.lit("/"), F.lit("-")
    )
    millis = F.lpad(F.regexp_extract(text, _SLASH_MILLIS_PATTERN, 1), 3, "0").cast(
        "int"
    )
    return F.timestamp_add(
        "MILLISECOND", millis, timestamp_text.try_cast("timestamp_ntz")
    )


def parse_serial_timestamp(text: Column) -> Column:
    """Parse a spreadsheet serial date, whose fraction is the time of day, truncating to seconds."""
    # Truncate to 25 decimals: the cast would round the rest and could carry into the next second.
    truncated_days = F.regexp_replace(text, r"(\.\d{25})\d++(?![eE])", "$1").try_cast(
        "decimal(32,25)"
    )
    # The cast also rejects large exponents even when the value is zero, so handle zero separately.
    zero_fallback = F.when(
        text.try_cast("double") == 0, F.lit(0).cast("decimal(32,25)")
    )
    days = F.when(
        text.rlike(_SERIAL_PATTERN), F.coalesce(truncated_days, zero_fallback)
    )
    seconds = F.when(days < SERIAL_LIMIT, F.floor(days * 86400).cast("bigint"))
    return F.timestamp_add("SECOND", seconds, timestamp_ntz_literal(SERIAL_EPOCH))


def strict_time(text: Column) -> Column:
    """Parse a host file timestamp in dash or slash format. Return null for anything else."""
    return F.when(text.contains("-"), parse_dash_timestamp(text)).when(
        text.contains("/"), parse_slash_timestamp(text)
    )


def parse_any_timestamp(text: Column) -> Column:
    return F.coalesce(strict_time(text), parse_serial_timestamp(text))


def sentinel_timestamp(text: Column) -> Column:
    """Return the sentinel that marks an unparseable value in a non-nullable column."""
    looks_like_date = text.contains("-") | text.contains("/")
    return F.when(
        looks_like_date, timestamp_ntz_literal(INVALID_DATE_SENTINEL)
    ).otherwise(timestamp_ntz_literal(MISSING_DATE_SENTINEL))


def lenient_time(text: Column) -> Column:
    """Parse a table dump timestamp in any of the three formats, using a sentinel instead of null."""
    return F.coalesce(parse_any_timestamp(text), sentinel_timestamp(text))


def detect_timestamp_format(text: Column) -> Column:
    """Classify the timestamp format as 'dash', 'slash', 'serial' or 'none'."""
    return (
        F.when(parse_dash_timestamp(text).isNotNull(), "dash")
        .when(parse_slash_timestamp(text).isNotNull(), "slash")
        .when(parse_serial_timestamp(text).isNotNull(), "serial")
        .otherwise("none")
    )


def fiscal_year(year_month: Column) -> Column:
    """Return the April-to-March fiscal year of ``yyMM``, or null if the text isn't four digits."""
    yymm = F.when(year_month.rlike(r"\A\d{4}\z"), year_month.try_cast("int"))
    before_april = (yymm % 100).between(1, 3).cast("int")
    return (2000 + F.floor(yymm / 100) - before_april).cast("int")
