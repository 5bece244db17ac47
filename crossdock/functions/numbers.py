"""Parse numbers and numeric codes from legacy text.

A number is an optional sign, ASCII digits with an optional decimal point, and an optional exponent.
Every cast is guarded by a regex: Spark would accept full-width digits and padding, and a failing
``try_cast`` costs an exception per cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossdock.functions.text import non_empty

PADDING_PATTERN = r"[\x00-\x20]*+"
UNSIGNED_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"

# With an exponent of more than four digits, a number either overflows any column or rounds to zero.
_CASTABLE_PATTERN = rf"[+-]?{UNSIGNED_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?"
_NUMBER_PARTS_PATTERN = r"([+-]?)(?=[\d.])(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?"


def _fullmatch(text: Column, pattern: str, trim: bool = True) -> Column:
    padding = PADDING_PATTERN if trim else ""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")


def is_number(text: Column) -> Column:
    """Check whether the trimmed text is a number, regardless of magnitude."""
    return _fullmatch(text, rf"[+-]?{UNSIGNED_PATTERN}(?:[eE][+-]?\d++)?")


def parse_number(
    text: Column, precision: int, scale: int = 0, *, trim: bool = True
) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    return F.when(
        _fullmatch(text, _CASTABLE_PATTERN, trim),
        text.try_cast(f"decimal({precision},{scale})"),
    )


def coalesce_zero(value: Column, precision: int, scale: int = 0) -> Column:
    """Replace null with zero, preserving the decimal type."""
    return F.coalesce(value, F.lit(0).cast(f"decimal({precision},{scale})"))


def number_or_zero(
    text: Column, precision: int, scale: int = 0, *, trim: bool = True
) -> Column:
    """Parse a decimal, defaulting to zero. The loaders use this rule for numeric cells."""
    return coalesce_zero(
        parse_number(text, precision, scale, trim=trim), precision, scale
    )


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an unpadded, optionally signed integer. Return null on invalid input or overflow."""
    return F.when(_fullmatch(text, r"[+-]?\d++", trim=False), text.try_cast(data_type))


def parse_implied(
    text: Column, precision: int, scale: int, *, exact: bool = False
) -> Column:
    """Parse a number with ``scale`` implied decimals. Return null on invalid input or overflow.

    The host system truncates the fraction toward zero, so 12345 at scale 2 is 123.00. With
    ``exact`` it is 123.45. The decimal point is shifted in the string to avoid double rounding.
    """
    target_type = f"decimal({precision},{scale})"
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, i) for i in range(1, 5)
    )
    shift = F.coalesce(non_empty(exponent).try_cast("int"), F.lit(0)) - scale
    if exact:
        shifted_text = F.concat(
            sign, integer_part, F.lit("."), fraction, F.lit("e"), shift.cast("string")
        )
        return F.when(
            _fullmatch(text, _CASTABLE_PATTERN), shifted_text.try_cast(target_type)
        )
    digits = F.rpad(
        F.concat(integer_part, fraction),
        F.greatest(F.length(integer_part) + shift, F.lit(0)),
        "0",
    )
    bigint_quotient = F.call_function(
        "div", text.try_cast("bigint"), F.lit(10 ** min(scale, 18))
    )
    return F.when(
        _fullmatch(text, r"[+-]?\d{1,18}"), bigint_quotient.try_cast(target_type)
    ).when(
        _fullmatch(text, _CASTABLE_PATTERN),
        F.concat(sign, F.lit("0"), digits).try_cast(target_type),
    )


def plain_code(text: Column | str) -> Column:
    """Extract a numeric code without leading zeros, so that 0012, 12 and 12.0 all give 12.

    Any other input gives null, which never matches as a join key.
    """
    return non_empty(F.regexp_extract(text, r"\A(?:0(?=\d))*+(\d++)(?:\.0)?\z", 1))


def normalize_numeric_code(text: Column | str) -> Column:
    """Normalize a numeric code with :func:`plain_code`, leaving other text unchanged."""
    return F.coalesce(plain_code(text), text)


def exact_sum(value: Column | str, scale: int = 0) -> Column:
    """Sum values as a 28-digit decimal for control totals. Return 0 if there are no values."""
    return coalesce_zero(F.sum(value).cast(f"decimal(28,{scale})"), 28, scale)
