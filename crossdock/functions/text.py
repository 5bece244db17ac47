"""Whitespace, padding and charset helpers. Characters are Unicode code points throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_CHARSET = "windows-31j"
EOF_MARKER = "\x1a"
FULL_WIDTH_SPACE = "\u3000"

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))

# Hiragana and katakana, half-width katakana, ASCII letters and the opening parenthesis.
_KANA_OR_LATIN = r"\u3040-\u30FF\uFF65-\uFF9FA-Za-z("


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null, so that they never match as a join key."""
    return F.nullif(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(_CONTROLS_AND_SPACE))


def stripped(text: Column | str) -> Column:
    """Like :func:`trimmed`, but also trim full-width spaces."""
    return F.btrim(text, F.lit(_CONTROLS_AND_SPACE + FULL_WIDTH_SPACE))


def remove_full_width_spaces(text: Column | str) -> Column:
    return F.replace(text, F.lit(FULL_WIDTH_SPACE))


def zeros_left(text: Column | str, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates longer text."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def zeros_right(text: Column | str, width: int) -> Column:
    """Right-pad with zeros. Unlike ``rpad``, this never truncates longer text."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def split_into_chunks(text: Column | str, width: int) -> Column:
    """Split text into an array of ``width``-character chunks; the last one may be shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{width}}}"), 0)


def distinct_ngrams(text: Column | str, *sizes: int) -> Column:
    """Return the distinct character n-grams of the given sizes. Size 0 gives the empty string."""
    ngrams = (
        (
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."))
            if size
            else F.lit([""])
        )
        for size in sizes
    )
    return F.array_distinct(F.concat(*ngrams))


def insert_after_first_kana(text: Column | str, marker: str) -> Column:
    """Insert ``marker`` after the first kana, Latin letter or '(', replacing any spaces there."""
    escaped_marker = "".join("\\" + char if char.isascii() else char for char in marker)
    return F.regexp_replace(
        text, rf"\A([^{_KANA_OR_LATIN}]*+[{_KANA_OR_LATIN}]) *", "$1" + escaped_marker
    )


def decoded(raw: Column | str, charset: str = HOST_CHARSET) -> Column:
    """Decode bytes to text. Truncated or unmapped byte sequences become U+FFFD."""
    return F.decode(raw, charset)


def is_encodable(text: Column, charset: str = HOST_CHARSET) -> Column:
    """Check whether the text round-trips through ``charset`` unchanged."""
    return F.decode(F.encode(text, charset), charset) == text


def is_eof_marker(raw: str) -> Column:
    """Check whether a raw host line consists only of the EOF marker."""
    return F.col(raw) == F.lit(EOF_MARKER.encode())


def contains_eof_marker(raw: Column | str) -> Column:
    """Check whether a raw host line contains the EOF marker.

    The marker is never the second byte of a multibyte character, so no decoding is needed.
    """
    return F.contains(raw, F.lit(EOF_MARKER.encode()))
