"""Job inputs: the tables of one source and common views of its landing tables."""

from __future__ import annotations

from copy import copy
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock import storage
from crossdock.errors import InvalidInputError
from crossdock.functions.branches import tag_branch
from crossdock.functions.text import decoded, is_eof_marker
from crossdock.session import prepare_session, run_concurrently
from crossdock.sources.database import Database, is_jdbc_url
from crossdock.sources.parquet import ParquetFolder
from crossdock.sources.schemas import LANDING_SCHEMAS

TableStore = ParquetFolder | Database


def open_store(spark: SparkSession, location: str | TableStore) -> TableStore:
    """Open the table store at a JDBC URL or folder path."""
    if isinstance(location, TableStore):
        return location
    if not location:
        raise InvalidInputError("a folder or a JDBC URL is needed")
    if is_jdbc_url(location):
        return Database(spark, location)
    return ParquetFolder(spark, location)


class Inputs:
    """Reader for the tables of a source.

    A missing table is always an error. With ``require_rows``, so is a work folder, host file,
    code map or catalog schema that has no rows; otherwise these are treated as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | TableStore,
        *,
        require_rows: bool = False,
    ) -> None:
        prepare_session(spark)
        self.spark = spark
        self.store = open_store(spark, source)
        self.require_rows = require_rows
        self._elsewhere: dict[str, TableStore] = {}
        if isinstance(self.store, ParquetFolder):
            storage.require_folder(spark, self.store.location, "the source")

    def table(self, name: str) -> DataFrame:
        return self._elsewhere.get(name, self.store).read(
            name, LANDING_SCHEMAS.get(name)
        )

    def with_table(self, name: str, source: str | TableStore) -> Inputs:
        """Return a copy that reads the named table from a different source."""
        inputs = copy(self)
        inputs._elsewhere = {**self._elsewhere, name: open_store(self.spark, source)}
        return inputs

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables, resolving their schemas concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in names)
        )

    def stream(self, name: str, schema: str, files_per_batch: int) -> DataFrame:
        if not isinstance(self.store, ParquetFolder):
            raise InvalidInputError("only a folder of tables can be read as a stream")
        return self.store.stream(name, schema, files_per_batch)

    def expect(self, df: DataFrame, description: str) -> DataFrame:
        if self.require_rows and df.isEmpty():
            raise InvalidInputError(f"{description} is missing or empty")
        return df

    def work_folder(self, *folders: str) -> DataFrame:
        """Return the lines of the migration team's text files in the given folders."""
        lines = self.table("work_lines")
        for folder in folders if self.require_rows else ():
            self.expect(
                lines.filter(F.col("folder") == folder), f"work folder {folder!r}"
            )
        return lines.filter(F.col("folder").isin(*folders))

    def work_stream(self, *folders: str, files_per_batch: int) -> DataFrame:
        """Like :meth:`work_folder`, but return a streaming DataFrame."""
        if self.require_rows:
            self.work_folder(*folders)
        lines = self.stream(
            "work_lines", LANDING_SCHEMAS["work_lines"], files_per_batch
        )
        return lines.filter(F.col("folder").isin(*folders))

    def host_folder(
        self,
        folder: str,
        file_filter: Column | None = None,
        *,
        keep_end_marks: bool = False,
    ) -> DataFrame:
        """Return ``file_name``, ``line_no`` and decoded ``line_text`` for a folder's host files.

        ``file_filter`` is a predicate on ``file_name``. Lines containing only an EOF marker are
        dropped unless ``keep_end_marks`` is set.
        """
        lines = self.table("host_lines").filter(F.col("folder") == folder)
        if file_filter is not None:
            lines = lines.filter(file_filter)
        self.expect(lines, f"a file of host folder {folder!r}")
        if not keep_end_marks:
            lines = lines.filter(~is_eof_marker("line_bytes"))
        return lines.select(
            "file_name", "line_no", decoded("line_bytes").alias("line_text")
        )

    def host_file(self, path: str) -> DataFrame:
        """Like :meth:`host_folder`, but for the single file at ``folder/name``."""
        folder, _, name = path.rpartition("/")
        return self.host_folder(folder, F.col("file_name") == name)

    def code_map(self, *kinds: str) -> DataFrame:
        """Return complete code mappings of the given kinds (default: all), with ``branch_code``."""
        mappings = self.table("code_maps").filter("old_code != '' AND new_code != ''")
        for kind in kinds if self.require_rows else ():
            self.expect(mappings.filter(F.col("map_kind") == kind), f"the {kind} map")
        if kinds:
            mappings = mappings.filter(F.col("map_kind").isin(*kinds))
        return mappings.withColumn("branch_code", tag_branch("file_name"))
