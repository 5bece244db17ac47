"""Fuzzy-match names to their nearest known spelling by edit distance, avoiding a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.operators.joins import skew_join


def _segment_probes(max_edits: int) -> list[list[int]]:
    """Return every (length difference, segment, shift) to probe for an unedited segment.

    At least one unedited segment has no more edits before it than segments before it, and no more
    edits after it than segments after it. This bounds how far it can have shifted.
    """
    return [
        [length_diff, segment, shift]
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def find_nearest_names(
    query_df: DataFrame, known_df: DataFrame, group_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Match each ``name`` to the ``known_name`` in its group with the smallest edit distance.

    Returns ``group_cols``, ``name``, ``distance`` and the remaining columns of ``known_df``. Ties
    are broken by the smallest known name. Names with no match within ``max_edits`` are dropped.

    The join misses no matches. Each known name is split into ``max_edits + 1`` segments, so at least
    one is unedited, and only names that share a segment are compared (Li, Deng, Wang and Feng,
    "Pass-Join", VLDB 2012).
    """
    num_segments = max_edits + 1
    known_length = F.col("size")
    segment = F.col("piece")
    start, end = (
        F.floor(known_length * i / num_segments).cast("int")
        for i in (segment, segment + 1)
    )

    def extract_segment(name_col: str, shift: Column | int) -> Column:
        return F.substring(name_col, start + shift + 1, end - start)

    segments_df = known_df.withColumns(
        {
            "size": F.length("known_name"),
            "piece": F.explode(F.lit(list(range(num_segments)))),
        }
    ).withColumn("text", extract_segment("known_name", 0))
    probe = F.col("probe")
    probes_df = (
        query_df.select(
            *group_cols,
            "name",
            F.explode(F.lit(_segment_probes(max_edits))).alias("probe"),
        )
        .withColumns({"size": F.length("name") - probe[0], "piece": probe[1]})
        .withColumn("text", extract_segment("name", probe[2]))
        .drop("probe")
    )

    extra_cols = [
        name for name in known_df.columns if name not in (*group_cols, "known_name")
    ]
    return (
        skew_join(probes_df, segments_df, [*group_cols, "size", "piece", "text"])
        .withColumn("distance", F.levenshtein("name", "known_name", max_edits))
        .filter(F.col("distance") >= 0)
        .groupBy(*group_cols, "name")
        .agg(F.min(F.struct("distance", "known_name", *extra_cols)).alias("nearest"))
        .select(*group_cols, "name", "nearest.*")
    )
