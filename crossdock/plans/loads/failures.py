"""Isolate the entries that cause a write to fail, so the remaining entries can still be loaded."""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def store_isolating_failures(
    parse: Callable[[Column], DataFrame],
    write: Callable[[DataFrame], None],
    deliveries: DataFrame,
) -> dict[int, str]:
    """Parse and write all entries; on failure, retry without those that cannot be evaluated.

    Returns the error for each excluded ``entry_no``. If the retry also fails, the error is not
    specific to an entry and is raised.
    """
    if _capture_error(lambda: write(parse(F.lit(True)))) is None:
        return {}
    errors = _bisect_failing_entries(parse, deliveries)
    write(parse(~F.col("entry_no").isin(*errors)))
    return errors


def _bisect_failing_entries(
    parse: Callable[[Column], DataFrame], deliveries: DataFrame
) -> dict[int, str]:
    """Bisect the ``entry_no`` range to find the entries whose lines fail to evaluate."""
    entry_no = F.col("entry_no")
    pending_filters, errors = [F.lit(True)], {}
    while pending_filters:
        entry_filter = pending_filters.pop()
        writer = parse(entry_filter).write.format("noop").mode("overwrite")
        if (error := _capture_error(writer.save)) is None:
            continue
        low, high = (
            deliveries.filter(entry_filter)
            .agg(F.min(entry_no), F.max(entry_no))
            .first()
        )
        if low == high:
            errors[low] = error
        else:
            middle = (low + high) // 2
            pending_filters += [
                entry_no.between(low, middle),
                entry_no.between(middle + 1, high),
            ]
    return errors


def _capture_error(action: Callable[[], None]) -> str | None:
    """Run a Spark action and return the first line of its error, or None if it succeeds."""
    try:
        action()
    except Py4JJavaError as error:
        return error.java_exception.toString().partition("\n")[0]
    except PySparkException as error:
        return f"{type(error).__name__}: {str(error).strip()}".partition("\n")[0]
    return None
