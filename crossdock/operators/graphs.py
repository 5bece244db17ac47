"""Chain resolution and connected components over codes, in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which keeps query plans short and limits the
cost of a lost executor to the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.operators.joins import skew_join
from crossdock.storage import materialize, materialize_with_count


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Resolve ``node -> successor`` edges (one row per node) to chain ends by pointer doubling.

    A chain ends at a node that has no row or is its own successor. Returns ``node``, its ``last``
    node and the ``hops`` to it; both are null if the node is part of a cycle or leads into one.
    """
    is_self_loop = F.col("node") == F.col("successor")
    is_resolved = F.col("ended")
    initial_df = edges_df.select(
        "node",
        F.col("successor").alias("last"),
        (~is_self_loop).cast("bigint").alias("hops"),
        is_self_loop.alias("ended"),
    )
    # Resolved paths are not rewritten, so each iteration materializes fewer rows.
    current_df, unresolved_count = materialize_with_count(
        initial_df, "chains", ~is_resolved
    )
    resolved_df = current_df.limit(0)
    while unresolved_count:
        previous_count = unresolved_count
        extended_df = _extend_paths(
            current_df.filter(~is_resolved), resolved_df.union(current_df)
        )
        resolved_df = resolved_df.union(current_df.filter(is_resolved))
        current_df, unresolved_count = materialize_with_count(
            extended_df, "chains", ~is_resolved
        )
        # Each iteration resolves at least one more path per unresolved acyclic chain, so no
        # progress means only cycles remain.
        if unresolved_count == previous_count:
            break
    result_cols = (
        F.when(is_resolved, F.col(name)).alias(name) for name in ("last", "hops")
    )
    return resolved_df.union(current_df).select("node", *result_cols)


def _extend_paths(unresolved_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its last node."""
    next_paths_df = all_paths_df.select(
        F.col("node").alias("last"), F.struct("last", "hops", "ended").alias("onward")
    )
    return skew_join(unresolved_df, next_paths_df, ["last"], "left").selectExpr(
        "node",
        "coalesce(onward.last, last) AS last",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.ended, true) AS ended",
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` of undirected edges ``(a, b)`` to ``root``, its component's smallest node.

    Root nodes themselves are omitted from the result.

    Each iteration points every node at its smallest lower neighbour, flattens the resulting trees
    and contracts each tree into its root. A root that gains no nodes in one iteration has only
    lower neighbours in the next, so the number of linked nodes halves every two iterations.
    """
    mappings = []
    edges_df, edge_count = _canonicalize_edges(links_df)
    while edge_count:
        parents_df = edges_df.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("successor")
        )
        mapping_df = resolve_chains(parents_df).select(
            "node", F.col("last").alias("root")
        )
        mappings.append(mapping_df)
        edges_df, edge_count = _canonicalize_edges(
            _replace_with_roots(
                _replace_with_roots(edges_df, "a", mapping_df), "b", mapping_df
            )
        )

    if not mappings:
        return edges_df.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots_df = mappings.pop()
    for mapping_df in reversed(mappings):
        roots_df = materialize(
            roots_df.unionByName(_replace_with_roots(mapping_df, "root", roots_df)),
            "roots",
        )
    return roots_df


def _canonicalize_edges(links_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated edges with ``a > b`` (dropping self-loops) and their count."""
    edges_df = links_df.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    distinct_df = edges_df.filter(F.col("a") != F.col("b")).distinct()
    return materialize_with_count(distinct_df, "edges", F.lit(True))


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    mapping_df = roots_df.select(
        F.col("node").alias(column), F.col("root").alias("moved_to")
    )
    joined_df = skew_join(df, mapping_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")
