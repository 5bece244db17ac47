"""An append-only table built from versioned, atomic commits.

Each commit is a Parquet folder that is written to a hidden staging path and then renamed, so an
interrupted write needs no rollback. Folders are immutable. Consecutive small folders are compacted
into a new one, which supersedes them as soon as it exists::

    versions=000000001-000000008/   versions=000000009-000000009/
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossdock import storage
from crossdock.errors import ConcurrentModificationError, InvalidInputError
from crossdock.sources.literals import create_local_df

VERSION_COLUMN = "version"

# Minimum number of folders that makes compaction worthwhile.
FEWEST_MERGED = 8

_VERSIONS_DIR = "versions"


def count_folders_to_compact(sizes: Sequence[int]) -> int:
    """Return the number of trailing folders to compact, or 0 if compaction isn't needed.

    Picks the longest suffix in which no folder is larger than all the others combined, so a row
    only moves into a folder at least twice the size. This keeps both the folder count and write
    amplification logarithmic.
    """
    counts = range(len(sizes), FEWEST_MERGED - 1, -1)
    return next((n for n in counts if 2 * max(sizes[-n:]) <= sum(sizes[-n:])), 0)


class _VersionRange(NamedTuple):
    first: int
    last: int


class CommitLog:
    """A commit log stored under ``folder``. Each row carries its 1-based commit ``version``.

    Without a ``schema``, the log can only be read after its first commit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ) -> None:
        storage.require_safe_overwrite(spark, folder, _VERSIONS_DIR)
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._made: set[_VersionRange] = set()

    def _path(self, span: _VersionRange) -> str:
        return f"{self._folder}/{_VERSIONS_DIR}={span.first:09}-{span.last:09}"

    def _spans(self) -> list[_VersionRange]:
        """List the stored version ranges in order, skipping those superseded by compaction."""
        names = storage.list_visible_names(self._spark, self._folder)
        stored_spans = (
            _VersionRange(*map(int, name.partition("=")[2].split("-")))
            for name in names
        )
        spans = []
        for span in sorted(stored_spans, key=lambda span: (span.first, -span.last)):
            if not spans or span.first > spans[-1].last:
                spans.append(span)
        return spans

    def _read(self, spans: Sequence[_VersionRange]) -> DataFrame:
        if not spans:
            return create_local_df(self._spark, [], self._schema)
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*map(self._path, spans))

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max((span.last for span in self._spans()), default=0)

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows. Later commits don't affect the result."""
        return self._read(self._spans())

    def kept_versions(self) -> list[int]:
        """List the retained versions, starting at 0. A compacted range retains only its last."""
        return [0, *(span.last for span in self._spans())]

    def between(self, start_version: int, end_version: int) -> DataFrame:
        """Return the rows committed in ``(start_version, end_version]``.

        Both versions must still be retained. Folders outside the range are not scanned.
        """
        if missing_versions := {start_version, end_version}.difference(
            self.kept_versions()
        ):
            raise InvalidInputError(
                f"{self._folder} keeps no version {min(missing_versions)}"
            )
        spans = [
            span
            for span in self._spans()
            if start_version < span.first and span.last <= end_version
        ]
        return self._read(spans) if spans else self.read().limit(0)

    def commit(self, rows: DataFrame, version: int) -> None:
        """Commit the rows as ``version``.

        Raises ``ConcurrentModificationError`` if that isn't the next version.
        """
        with storage.hidden_folder(self._spark, self._folder) as staging_dir:
            rows.withColumn(VERSION_COLUMN, F.lit(version)).write.parquet(staging_dir)
            self._publish(staging_dir, version)

    def commit_each(self, rows: DataFrame, versions: range) -> None:
        """Stage the rows of several versions in one Spark job, then commit each in order."""
        with storage.hidden_folder(self._spark, self._folder) as staging_dir:
            rows.withColumn("of", F.col(VERSION_COLUMN)).write.partitionBy(
                "of"
            ).parquet(staging_dir)
            for version in versions:
                storage.make_folder(self._spark, f"{staging_dir}/of={version}")
                self._publish(f"{staging_dir}/of={version}", version)

    def _publish(self, staging_dir: str, version: int) -> None:
        if self.version() != version - 1:
            raise ConcurrentModificationError(f"another job has changed {self._folder}")
        span = _VersionRange(version, version)
        storage.publish(self._spark, staging_dir, self._path(span))
        self._made.add(span)

    def merge(self, compact_fn: Callable[[DataFrame, bool], DataFrame]) -> None:
        """Compact the trailing folders if needed, then delete those created by this instance.

        ``compact_fn`` receives their rows and a flag indicating whether the range starts at the
        first commit. It returns the rows to retain.
        """
        spans = self._spans()
        if not (
            count := count_folders_to_compact(
                [span.last - span.first + 1 for span in spans]
            )
        ):
            return
        old_spans = spans[-count:]
        merged_span = _VersionRange(spans[-count].first, spans[-1].last)
        compacted_df = compact_fn(self._read(old_spans), merged_span.first == 1)
        storage.write_if_absent(compacted_df.hint("rebalance"), self._path(merged_span))
        for span in self._made.intersection(old_spans):
            storage.remove_made(self._spark, self._path(span))
        self._made = self._made.difference(old_spans) | {merged_span}
