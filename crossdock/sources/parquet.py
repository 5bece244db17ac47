"""A folder of Parquet tables, named ``table`` or ``schema.table``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from crossdock import storage
from crossdock.commits import VERSION_COLUMN, CommitLog
from crossdock.errors import InvalidInputError
from crossdock.functions.render import named
from crossdock.sources.literals import create_local_df
from crossdock.sources.patches import apply_patches
from crossdock.sources.schemas import as_struct

# Tables written by this module store their files in ``load_part=...`` partitions, because Spark
# overwrites a partition only after its replacement is fully written.
PART_COLUMN = "load_part"
DEFAULT_PART = "all"

# Table subfolders for the patch log and for snapshots with all patches up to a version applied.
_CHANGES, _FOLDED = "_changes", "_folded"

_TABLE_NAME = re.compile(r"\w+(\.\w+)?")


def is_table_name(name: str) -> bool:
    return bool(_TABLE_NAME.fullmatch(name))


def validate_table_name(name: str) -> str:
    """Check that the name is safe to use in paths and SQL, and return it in lowercase."""
    if not is_table_name(name):
        raise InvalidInputError(f"not a table or schema.table name: {name!r}")
    return name.lower()


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a recursive stream reader for files of any age, as copies keep their old timestamps."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxFilesPerTrigger=files_per_batch,
    )


class ParquetFolder:
    """Tables stored as ``folder/table.parquet`` or ``folder/schema/table.parquet``.

    A table is a single file or a directory. Top-level tables can also be qualified with
    ``TOP_SCHEMA``. Tables written by other tools are read-only. A table may have patches, which
    only :meth:`read` applies: other tools reading its files see the unpatched rows.
    """

    TOP_SCHEMA = "live"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.location = storage.qualify_path(spark, folder)

    def path(self, name: str) -> str:
        relative_path = (
            validate_table_name(name)
            .removeprefix(f"{self.TOP_SCHEMA}.")
            .replace(".", "/")
        )
        return f"{self.location}/{relative_path}.parquet"

    def has(self, name: str) -> bool:
        return self._has_files(name) or self._is_patched(name)

    def _has_files(self, name: str) -> bool:
        return any(storage.list_visible_names(self.spark, self.path(name)))

    def _is_patched(self, name: str) -> bool:
        folder = f"{self.path(name)}/{_CHANGES}"
        is_folder = storage.is_folder(self.spark, self.path(name))
        return is_folder and any(storage.list_visible_names(self.spark, folder))

    def changes(self, name: str) -> CommitLog:
        """Return the table's patch log. Committing to it modifies the table."""
        storage.require_safe_overwrite(
            self.spark, self.path(name), PART_COLUMN, _CHANGES, _FOLDED
        )
        return CommitLog(self.spark, f"{self.path(name)}/{_CHANGES}")

    def _require_unpatched(self, name: str) -> None:
        if self._is_patched(name):
            raise InvalidInputError(
                f"{self.path(name)} has patches; copy it to a plain table first"
            )

    def _existing_path(self, name: str) -> str:
        if not storage.exists(self.spark, self.path(name)):
            raise InvalidInputError(f"no table {name} in {self.location}")
        return self.path(name)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. Passing a known ``schema`` avoids a schema inference job."""
        if not self._is_patched(name):
            return self._read_files(name, schema)
        df = self.read_version(name, self.version(name))
        return df.select(*map(named, as_struct(schema).names)) if schema else df

    def version(self, name: str) -> int:
        """Return the table's current version, which is the number of committed patches."""
        return self.changes(name).version() if self._is_patched(name) else 0

    def read_version(self, name: str, version: int) -> DataFrame:
        """Read the table as of ``version``, replaying only patches since the preceding snapshot."""
        if not self._is_patched(name):
            if version:
                raise InvalidInputError(f"{self.path(name)} keeps no version {version}")
            return self._read_files(name)
        log = self.changes(name)
        folders = storage.list_visible_names(self.spark, f"{self.path(name)}/{_FOLDED}")
        snapshot_versions = {int(folder.partition("=")[2]) for folder in folders} & {
            *log.kept_versions()
        }
        base_version = max((v for v in snapshot_versions if v <= version), default=0)
        if base_version:
            base_df = self.spark.read.parquet(self._fold_path(name, base_version))
        else:
            base_df = self._read_files(name) if self._has_files(name) else None
        if base_version == version and base_df is not None:
            return base_df
        return apply_patches(base_df, log.between(base_version, version))

    def _fold_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/{_FOLDED}/{VERSION_COLUMN}={version:09}"

    def fold(self, name: str) -> str:
        """Compact any patches into a snapshot for later reads and return the plain Parquet path.

        The snapshot is written atomically for a single version, so concurrent patches are safe.
        """
        if not (version := self.version(name)):
            return self._existing_path(name)
        storage.write_if_absent(
            self.read_version(name, version), self._fold_path(name, version)
        )
        return self._fold_path(name, version)

    def _read_files(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self._existing_path(name)).drop(PART_COLUMN)

    def row_count(self, name: str) -> DataFrame:
        """Return one row with the table's ``row_count``, without requiring a schema."""
        if self._is_patched(name):
            return self.read(name).agg(F.count("*").alias("row_count"))
        empty_schema_df = self.spark.read.schema(StructType()).parquet(
            self._existing_path(name)
        )
        return empty_schema_df.agg(F.count("*").alias("row_count"))

    def stream(self, name: str, schema: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        self._require_unpatched(name)
        path = self._existing_path(name)
        if not storage.is_folder(self.spark, path):
            # A file stream requires a directory or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return (
            create_file_stream_reader(self.spark, files_per_batch)
            .schema(schema)
            .parquet(path)
        )

    def _part_path(self, name: str, partition: str) -> str:
        if not re.fullmatch(r"[\w-]+", partition):
            raise InvalidInputError(
                f"a part is named with letters, digits and '-': {partition!r}"
            )
        self._require_unpatched(name)
        storage.require_safe_overwrite(self.spark, self.path(name), PART_COLUMN)
        return f"{self.path(name)}/{PART_COLUMN}={partition}"

    def append_once(self, name: str, df: DataFrame, partition: str) -> None:
        """Append the rows as a named partition, unless an earlier attempt already wrote it."""
        storage.write_if_absent(df, self._part_path(name, partition))

    def append(self, name: str, df: DataFrame) -> None:
        partition_path = self._part_path(name, DEFAULT_PART)
        if storage.exists(self.spark, partition_path):
            df.write.mode("append").parquet(partition_path)
        else:
            storage.write_if_absent(df, partition_path)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may derive from it. A failure keeps the old rows."""
        partition_path = self._part_path(name, DEFAULT_PART)
        partitions = list(storage.list_visible_names(self.spark, self.path(name)))
        if not partitions:
            storage.write_if_absent(df, partition_path)
            return
        if partitions != [f"{PART_COLUMN}={DEFAULT_PART}"]:
            raise InvalidInputError(
                f"{self.path(name)} is filled part by part and can't be replaced"
            )
        observation = Observation()
        (
            df.observe(observation, F.count("*").alias("rows"))
            .withColumn(PART_COLUMN, F.lit(DEFAULT_PART))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART_COLUMN)
            .parquet(self.path(name))
        )
        if not observation.get.get("rows"):
            create_local_df(self.spark, [], df.schema).write.mode("overwrite").parquet(
                partition_path
            )
