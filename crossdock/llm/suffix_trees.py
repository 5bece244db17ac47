"""Exact substring deduplication on words, using a suffix tree partitioned into subtrees.

Suffixes are partitioned by their first word. If a group is too large for a task's memory, its prefix
is lengthened repeatedly (Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings", 2011). Each group is the subtree under its prefix. A deep
internal node is a right-maximal repeat, and extending it to the left for as long as two of its
leaves match gives a maximal repeat.

The tree is sparse: its leaves are the anchored suffixes from :mod:`crossdock.llm.repeats`, truncated
to one window, so a longer repeat is found as a chain of overlapping ones. Leaves that diverge within
their head (a fixed-length prefix) can't be under a deep node, and are pruned before any text is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossdock.llm import repeats
from crossdock.llm.batches import (
    SLICE_BYTES,
    WordSequence,
    hash_ngrams,
    hash_values,
    find_segment_indices,
)
from crossdock.llm.frames import Batches, compute_and_checkpoint, map_batches, require
from crossdock.llm.repeats import (
    WindowConfig,
    SortedRuns,
    ExcessCopyTracker,
    iter_anchors,
)
from crossdock.operators.joins import skew_join


def remove_repeated_words(
    documents: DataFrame,
    window: int = 35,
    *,
    group_suffixes: int = repeats.MAX_GROUP_SUFFIXES,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace (space and codes 9 to 13) and compared without normalization.
    All occurrences are removed, including those within one document, and n-grams never span
    documents. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` (word offsets with 0-based ``start`` and exclusive ``end``) and ``text``, the remaining
    words joined by single spaces.

    Null text has no words. Long text is processed in full, about ``slice_bytes`` at a time; the
    slice size doesn't affect the result. Duplicate rows count as repeats of each other, null ids are
    preserved, other columns are ignored, and empty input yields empty output.
    """
    require(
        min(window, group_suffixes, slice_bytes) > 0,
        "the window and sizes must be positive",
    )
    config = WindowConfig(
        WordSequence, window, head=max(window // 2 - 1, 1), slice_bytes=slice_bytes
    )

    def find_repeated_spans() -> DataFrame:
        positions = _find_candidate_positions(documents, config)
        leaves, known_spans, limit = repeats.fetch_suffixes(
            documents, positions, config, group_suffixes
        )
        subtrees, skewed_spans = split_by_prefix(leaves, config, limit)
        group_spans = repeats.find_spans_by_group(subtrees, config, maximal_repeats)
        return reduce(DataFrame.union, [group_spans, known_spans, *skewed_spans])

    spans = compute_and_checkpoint(
        documents.sparkSession, "word-spans", find_repeated_spans
    )
    return repeats.remove_spans(documents, spans, config).selectExpr(
        "doc_id",
        "n_symbols AS n_words",
        "n_removed",
        "spans",
        "CAST(kept AS string) AS text",
    )


def _find_candidate_positions(documents: DataFrame, grain: WindowConfig) -> DataFrame:
    """Return the positions of anchored suffixes whose head hash occurs more than once.

    An anchor selected by two slices of the same text is also returned. This false positive only
    costs an extra comparison.
    """

    def hash_heads(batches: Batches) -> Iterator[list]:
        excess_copies = ExcessCopyTracker()
        for batch, texts, slice_start, _ in grain.slices(batches, grain.window):
            words = WordSequence(texts)
            word_ids, vocabulary = words.numbered()
            symbols = hash_values(vocabulary)[word_ids]
            head_hashes = hash_ngrams(symbols, grain.head).view(np.int64)
            for positions in iter_anchors(symbols, words.offsets, grain):
                row_indices = find_segment_indices(positions, words.offsets)
                hashes = head_hashes[positions]
                document_keys = batch["document_key"].to_numpy()[row_indices]
                salts = np.where(
                    excess_copies.among(hashes.tolist()),
                    (document_keys + positions) | 1,
                    0,
                )
                yield [
                    hashes,
                    salts,
                    document_keys,
                    slice_start + positions - words.offsets[row_indices],
                ]

    texts = repeats.select_keyed_texts(documents)
    schema = dict.fromkeys(("head", "salt", "document_key", "position"), pa.int64())
    head_count = F.count("*").over(Window.partitionBy("head", "salt"))
    with_counts = map_batches(texts, hash_heads, schema).withColumn(
        "copies", head_count
    )
    return with_counts.filter("copies > 1 OR salt != 0").select(
        "document_key", "position"
    )


def split_by_prefix(
    leaves: DataFrame, grain: WindowConfig, limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each leaf a ``group`` based on its shortest prefix shared by at most ``limit`` leaves.

    Prefix lengths double up to the head length, and all are counted in a single pass. Returns the
    grouped leaves, plus the repeated spans of any leaves too skewed to be grouped.
    """
    lengths = [
        *(1 << power for power in range((grain.head - 1).bit_length())),
        grain.head,
    ]
    suffix = F.col("suffix").cast("string")
    prefix_hashes = [
        F.xxhash64(F.substring_index(suffix, " ", n_words)) for n_words in lengths
    ]
    skewed = repeats.find_skewed_prefixes(leaves, prefix_hashes, limit)
    leaves, skewed_spans = repeats.split_skewed_suffixes(
        leaves, prefix_hashes[-1], skewed, grain
    )
    leaves = leaves.withColumn("group", prefix_hashes[0])
    for longer_prefix in prefix_hashes[1:] if skewed.prefixes else ():
        flagged = skew_join(leaves, skewed.prefixes, ["group"], "left")
        group = F.when(F.isnull("level"), F.col("group")).otherwise(longer_prefix)
        leaves = flagged.withColumn("group", group).drop("level")
    return leaves, skewed_spans


def iter_deep_nodes(
    tree: SortedRuns, min_depth: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(depth, leaves, node id per leaf)`` for internal nodes at ``min_depth`` or deeper.

    The tree is stored as its sorted leaves and the longest common prefix (LCP) of each adjacent
    pair. A node is a maximal interval of leaves whose minimum LCP equals the node's depth.
    """
    for depth in np.unique(tree.shared[tree.shared >= min_depth]).tolist():
        interval_ids = np.append(0, np.cumsum(tree.shared < depth))
        is_node = np.zeros(interval_ids[-1] + 1, bool)
        is_node[interval_ids[1:][tree.shared == depth]] = True
        leaf_mask = is_node[interval_ids]
        yield depth, tree.order[leaf_mask], interval_ids[leaf_mask]


def maximal_repeats(
    before: SortedRuns, tree: SortedRuns, grain: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far maximal repeats of at least one window extend left and right of each leaf.

    Once a node's leaves are sorted by left context, each leaf's longest left match is with an
    adjacent leaf, so only neighbors need to be compared.
    """
    left_rank = np.argsort(before.order)
    left_extent, right_extent = np.zeros((2, len(left_rank)), np.int64)
    for depth, leaves, nodes in iter_deep_nodes(tree, grain.head):
        leaves = leaves[np.lexsort((left_rank[leaves], nodes))]
        siblings = np.flatnonzero(nodes[:-1] == nodes[1:])
        extension = before.common(leaves[siblings], leaves[siblings + 1])
        is_long_enough = extension + depth >= grain.window
        siblings = siblings[is_long_enough]
        extension = extension[is_long_enough]
        for duplicates in leaves[siblings], leaves[siblings + 1]:
            left_extent[duplicates] = np.maximum(left_extent[duplicates], extension)
            right_extent[duplicates] = depth
    return left_extent, right_extent
