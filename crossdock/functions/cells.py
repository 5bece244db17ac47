"""Expressions for the cells of headerless delimited lines.

Cell indexes are 0-based. Quotes do not escape separators in these files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossdock.errors import InvalidInputError
from crossdock.functions.text import or_empty

COMMA = ","
TAB = "\t"
PIPE = "|"

# A target layout: each item is a source cell index, a literal, or a column expression.
Layout = Sequence[int | str | Column]


def split_cells(line: Column | str, separator: str) -> Column:
    """Split a line into cells, keeping trailing empty ones. An empty line has one cell."""
    return F.split(line, re.escape(separator), -1)


def strip_trailing_separators(line: Column | str, separator: str) -> Column:
    """Remove trailing separators from a line."""
    return F.rtrim(line, F.lit(separator))


def filled_cells(line: Column | str, separator: str) -> Column:
    """Split a line into cells, dropping trailing empty ones. An empty line has no cells."""
    stripped_line = strip_trailing_separators(line, separator)
    return F.when(stripped_line != "", split_cells(stripped_line, separator)).otherwise(
        F.array()
    )


def count_cells(line: Column | str, separator: str) -> Column:
    """Count the cells in a line without splitting it. The separator must be an ASCII character."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(separator))) + 1


def get_cell(cells: Column | str, index: int) -> Column:
    """Return the cell at ``index``, or an empty string if the index is out of range."""
    return or_empty(F.get(cells, index))


def get_first_cell(line: Column | str, separator: str) -> Column:
    return F.substring_index(line, separator, 1)


def get_last_nonempty_cell(line: Column | str, separator: str) -> Column:
    return F.substring_index(strip_trailing_separators(line, separator), separator, -1)


def splice_cells(
    cells: Column | str, index: int, *values: Column, drop: int = 1
) -> Column:
    """Replace the ``drop`` cells starting at ``index`` with ``values``."""
    tail = F.slice(cells, index + drop + 1, F.size(cells))
    return F.concat(F.slice(cells, 1, index), F.array(*values), tail)


def pad_cells(cells: Column | str, min_count: int) -> Column:
    """Right-pad the array with empty strings to at least ``min_count`` cells."""
    return F.concat(cells, F.array_repeat(F.lit(""), min_count - F.size(cells)))


def remap_cells(cells: Column | str, layout: Layout) -> list[Column]:
    """Project a line's cells onto a target layout."""
    return [
        get_cell(cells, item) if isinstance(item, int) else F.lit(item)
        for item in layout
    ]


def unquoted(text: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    return F.when(text.like('"%"'), F.substring(text, 2, F.length(text) - 2)).otherwise(
        text
    )


def column_letters_to_index(letters: str) -> int:
    """Convert spreadsheet column letters to a cell index: 0 for A, 32 for AG."""
    if not re.fullmatch("[A-Za-z]{1,3}", letters):
        raise InvalidInputError(f"not a spreadsheet column: {letters!r}")
    indexed_letters = enumerate(reversed(letters.upper()))
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in indexed_letters
        )
        - 1
    )


def column_index_to_letters(index: int) -> str:
    """Convert a cell index to column letters; the inverse of :func:`column_letters_to_index`."""
    quotient, remainder = divmod(index, 26)
    return (column_index_to_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def column_range(first: str, last: str) -> list[str]:
    """List the spreadsheet columns from ``first`` to ``last``, inclusive."""
    return [
        column_index_to_letters(i)
        for i in range(
            column_letters_to_index(first), column_letters_to_index(last) + 1
        )
    ]
