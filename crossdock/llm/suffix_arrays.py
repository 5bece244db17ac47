"""Exact substring deduplication on bytes, using an incrementally built suffix array index.

Each new batch gets its own suffix array, which is merge-scanned against the existing levels to find
long matches. Levels holding the same number of batches are then merged, like carries in a binary
counter (Bentley and Saxe, "Decomposable Searching Problems", 1980). As a result, ``n`` batches occupy
at most ``log2(n) + 1`` levels, and each suffix is rewritten at most that many times.

The arrays are sparse: they contain only the anchored suffixes from :mod:`crossdock.llm.repeats`,
each with its head (a fixed-length prefix). Each array is a bucketed, sorted Parquet table, so scans
and merges run as sort-merge joins with no shuffle or sort. Matching heads are then extended against
the source texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossdock import storage
from crossdock.llm import repeats
from crossdock.llm.batches import ByteSequence, find_segment_indices, iter_text_slices
from crossdock.llm.frames import (
    Batches,
    compute_and_checkpoint,
    map_batches,
    require,
    settings,
)
from crossdock.llm.repeats import (
    WindowConfig,
    SortedRuns,
    ExcessCopyTracker,
    iter_anchors,
)
from crossdock.operators.partitions import get_shuffle_partitions
from crossdock.sources.literals import create_local_df

# The salt is 0 except for excess copies of a head, which it spreads across buckets to avoid skew.
_JOIN_KEY = ["head", "salt"]
_POSITION_COLUMNS = ["document_key", "position"]
# ``stands_in`` marks one representative suffix per head; the others are already known matches.
_SUFFIX_ARRAY_SCHEMA = """head binary, salt bigint, document_key bigint, position bigint,
    stands_in boolean, repeated boolean"""
_MATCH_SCHEMA = "head_hash bigint, document_key bigint, position bigint"

# Heads are nearly all unique, so dictionary encoding doesn't help. Levels are soon rewritten, so
# favor write speed.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

# Lets Spark use the existing sort order within buckets instead of re-sorting them.
_ORDERED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

_NO_LEVEL = "closed"


def _build_window_config(window: int) -> WindowConfig:
    """Choose the head length. Longer heads give fewer false positives but denser, wider arrays."""
    return WindowConfig(ByteSequence, window, head=max(window * 8 // 25, 1))


class SuffixArrayIndex:
    """A persistent index in ``folder`` for repeats of ``window`` bytes, appendable across sessions.

    A batch is committed once its matches are written, so an interrupted batch can simply be retried.
    Superseded levels are deleted only if this instance wrote them. Concurrent writers are not
    supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: int, buckets: int
    ) -> None:
        require(window > 0 and buckets > 0, "window and buckets must be positive")
        layout = f"window-{window}-buckets-{buckets}"
        unexpected_entries = set(storage.list_visible_names(spark, folder)) - {layout}
        require(
            not unexpected_entries,
            f"{folder} holds something else than an index with {layout}",
        )
        self.spark, self.buckets = spark, buckets
        self.grain = _build_window_config(window)
        self._root = f"{storage.qualify_path(spark, folder)}/{layout}"
        self._written: set[str] = set()

    def _batches(self) -> list[str]:
        """List committed batches as ``NUMBER-LEVEL``, where ``LEVEL`` is the level each produced."""
        return sorted(storage.list_visible_names(self.spark, f"{self._root}/matches"))

    def levels(self) -> dict[int, str]:
        """Return level names keyed by their batch count, which is always a power of two."""
        batches, levels = self._batches(), {}
        n_remaining = len(batches)
        while n_remaining:
            size = n_remaining & -n_remaining
            levels[size] = batches[n_remaining - 1].partition("-")[2]
            n_remaining -= size
        return levels

    def matches(self) -> DataFrame:
        """Return the positions of all indexed suffixes that share a head with another suffix."""
        if not self._batches():
            return create_local_df(self.spark, [], _MATCH_SCHEMA)
        paths = (f"{self._root}/matches/{batch}" for batch in self._batches())
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(*paths)

    def add(self, documents: DataFrame, *, is_last: bool = False) -> DataFrame:
        """Index a batch and return the :meth:`matches`, existing and new, that involve it.

        Merged levels are only used by later batches, so merging is skipped if ``is_last`` is set.
        """
        levels = self.levels()
        batch_number = len(self._batches()) + 1
        require(_NO_LEVEL not in levels.values(), "this family has had its last batch")
        with settings(self.spark, _ORDERED_SCAN_CONF):
            level = self._store(self._suffix_array(documents))
            new_array = self._open(level)
            level_matches = [
                _merge_scan(new_array, self._open(name)) for name in levels.values()
            ]
            new_matches = reduce(
                DataFrame.union, level_matches, _places(new_array.filter("repeated"))
            )
            size = 1
            while size in levels and not is_last:
                level = self._store(
                    _merge_suffix_arrays(self._open(levels[size]), self._open(level))
                )
                size *= 2
            path = f"{self._root}/matches/{batch_number:09d}-{_NO_LEVEL if is_last else level}"
            storage.write_if_absent(new_matches, path)
        for name in self._written - set(self.levels().values()):
            storage.remove_made(self.spark, f"{self._root}/levels/{name}")
            self._written.remove(name)
        head_hashes = (
            self.spark.read.schema(_MATCH_SCHEMA)
            .parquet(path)
            .select("head_hash")
            .distinct()
        )
        return self.matches().join(head_hashes, "head_hash", "left_semi")

    def _suffix_array(self, documents: DataFrame) -> DataFrame:
        config = self.grain

        def extract_suffixes(batches: Batches) -> Iterator[list]:
            excess_copies = ExcessCopyTracker()
            for batch in iter_text_slices(batches):
                texts = ByteSequence(batch["text"].to_pylist())
                for positions in iter_anchors(texts.symbols(), texts.offsets, config):
                    heads = texts.runs(positions, positions + config.head)
                    row_indices = find_segment_indices(positions, texts.offsets)
                    document_keys = batch["document_key"].to_numpy()[row_indices]
                    salts = np.where(
                        excess_copies.among(heads), (document_keys + positions) | 1, 0
                    )
                    yield [
                        heads,
                        salts,
                        document_keys,
                        positions - texts.offsets[row_indices],
                    ]

        texts = repeats.select_keyed_texts(documents)
        schema = {"head": pa.binary()} | dict.fromkeys(
            ("salt", *_POSITION_COLUMNS), pa.int64()
        )
        bucketed = map_batches(texts, extract_suffixes, schema).repartition(
            self.buckets, *_JOIN_KEY
        )
        key_window = Window.partitionBy(*_JOIN_KEY).orderBy(*_POSITION_COLUMNS)
        is_representative = (F.col("salt") == 0) & F.isnull(
            F.lag("position").over(key_window)
        )
        is_repeated = ~is_representative | F.isnotnull(
            F.lead("position").over(key_window)
        )
        return bucketed.withColumns(
            {"stands_in": is_representative, "repeated": is_repeated}
        )

    def _store(self, suffix_array: DataFrame) -> str:
        name = f"suffixes_{uuid.uuid4().hex}"
        self._written.add(name)
        writer = (
            suffix_array.write.bucketBy(self.buckets, *_JOIN_KEY)
            .sortBy(*_JOIN_KEY)
            .format("parquet")
        )
        writer.saveAsTable(name, path=f"{self._root}/levels/{name}", **_WRITE_OPTIONS)
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def _open(self, name: str) -> DataFrame:
        """Read a level, registering it temporarily as Spark gets bucket specs only from the catalog."""
        location = f"{self._root}/levels/{name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        key = ", ".join(_JOIN_KEY)
        self.spark.sql(
            f"CREATE TABLE {name} ({_SUFFIX_ARRAY_SCHEMA}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
            f"INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def _places(suffixes: DataFrame) -> DataFrame:
    return suffixes.select(F.xxhash64("head").alias("head_hash"), *_POSITION_COLUMNS)


def _sort_merge_join(older: DataFrame, newer: DataFrame, how: str) -> DataFrame:
    left, right = (
        array.filter("stands_in").select(
            *_JOIN_KEY, F.struct(*_POSITION_COLUMNS).alias(side)
        )
        for array, side in ((older, "older"), (newer, "newer"))
    )
    return left.hint("merge").join(right, _JOIN_KEY, how)


def _merge_scan(new_array: DataFrame, level: DataFrame) -> DataFrame:
    matched = _sort_merge_join(level, new_array, "inner")
    return _places(matched.select("head", F.inline(F.array("older", "newer"))))


def _merge_suffix_arrays(older: DataFrame, newer: DataFrame) -> DataFrame:
    merged = _sort_merge_join(older, newer, "full").withColumn(
        "place", F.coalesce("older", "newer")
    )
    return merged.selectExpr(
        *_JOIN_KEY, "place.*", "true AS stands_in", "false AS repeated"
    )


def extend_matches(
    before: SortedRuns, suffixes: SortedRuns, grain: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far duplicated windows extend to the left and right of each suffix's start.

    Two windows that start ``shift`` bytes before their suffixes are equal if the suffixes share a
    longest-common-prefix (LCP) interval in ``suffixes`` and their left contexts share one in
    ``before``.
    """
    suffix_rank = np.argsort(suffixes.order)
    left_rank = np.argsort(before.order)
    left_extent, right_extent = np.zeros((2, len(suffix_rank)), np.int64)
    for shift in range(grain.slack + 1):
        right_interval = np.append(
            0, np.cumsum(suffixes.shared < grain.window - shift)
        )[suffix_rank]
        left_interval = np.append(0, np.cumsum(before.shared < shift))[left_rank]
        window_keys = right_interval << 32 | left_interval
        order = np.argsort(window_keys)
        equal_pairs = np.flatnonzero(np.diff(window_keys[order]) == 0)
        duplicates = order[np.append(equal_pairs, equal_pairs + 1)]
        left_extent[duplicates] = shift
        right_extent[duplicates] = np.maximum(
            right_extent[duplicates], grain.window - shift
        )
    return left_extent, right_extent


def remove_matches(
    documents: DataFrame,
    matches: DataFrame,
    window: int,
    *,
    group_suffixes: int = repeats.MAX_GROUP_SUFFIXES,
) -> DataFrame:
    """Extend an index's ``matches`` against the indexed ``documents`` and remove repeated spans.

    The output is the same as that of :func:`remove_repeated_bytes`.
    """
    config = _build_window_config(window)

    def find_repeated_spans() -> DataFrame:
        suffixes, known_spans, limit = repeats.fetch_suffixes(
            documents, matches, config, group_suffixes
        )
        head_hash = F.xxhash64(F.substring("suffix", 1, config.head))
        skewed = repeats.find_skewed_prefixes(suffixes, [head_hash], limit)
        suffixes, skewed_spans = repeats.split_skewed_suffixes(
            suffixes, head_hash, skewed, config
        )
        group_spans = repeats.find_spans_by_group(
            suffixes.withColumn("group", head_hash), config, extend_matches
        )
        return reduce(DataFrame.union, [group_spans, known_spans, *skewed_spans])

    spans = compute_and_checkpoint(
        documents.sparkSession, "byte-spans", find_repeated_spans
    )
    return repeats.remove_spans(documents, spans, config).withColumnRenamed(
        "n_symbols", "n_bytes"
    )


def remove_repeated_bytes(
    documents: DataFrame,
    window: int = 200,
    *,
    batches: int = 4,
    group_suffixes: int = repeats.MAX_GROUP_SUFFIXES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that occurs more than once.

    Documents are hash-partitioned into ``batches`` and added to a new index. All occurrences are
    removed, including those within one document, and substrings never span documents. Returns one
    row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (0-based
    ``start``, exclusive ``end``) and the ``kept`` bytes, which may contain partial characters.

    Null text is treated as empty, and long text is never truncated. Duplicate rows count as repeats
    of each other, null ids are preserved, other columns are ignored, and empty input yields empty
    output.
    """
    require(
        batches > 0 and group_suffixes > 0,
        "batches and group_suffixes must be positive",
    )
    spark = documents.sparkSession
    batch_col = F.pmod(F.xxhash64("doc_id"), F.lit(batches))

    def find_all_matches() -> DataFrame:
        folder = storage.new_scratch_path(spark, "family")
        index = SuffixArrayIndex(spark, folder, window, get_shuffle_partitions(spark))
        for batch_id in range(batches):
            index.add(
                documents.filter(batch_col == batch_id), is_last=batch_id == batches - 1
            )
        return index.matches().select(*_POSITION_COLUMNS)

    matches = compute_and_checkpoint(spark, "matches", find_all_matches)
    return remove_matches(documents, matches, window, group_suffixes=group_suffixes)
