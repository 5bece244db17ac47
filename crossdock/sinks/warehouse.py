"""Target table storage: typed rows, quarantined rows, and the claims that determine visibility.

Rows are stored as partitioned Parquet in immutable folders::

    load_layout=DIGEST/load_batch=ID/load_state=loaded|quarantine/load_table=KEY/load_part=RUN/

Tables that share a layout are written by a single Spark job, along with their quarantined rows.
Each row records its lineage in the ``load_origin`` struct column.

Written rows become visible only when a commit to the ``_claims`` log claims them, and the same
commit ends the claims they supersede. Replacement is therefore atomic: if a job is interrupted,
every file, year and snapshot has either its old rows or its new ones. Readers scan only partitions
with claimed rows, and apply a row filter only to those that also contain other rows.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossdock import storage
from crossdock.commits import CommitLog, count_folders_to_compact
from crossdock.errors import InvalidInputError
from crossdock.functions.render import format_pipe_line, named
from crossdock.layouts import TableSpec
from crossdock.operators.joins import look_up
from crossdock.operators.typed_rows import BAD_CELLS_TYPE, bad_cells
from crossdock.session import run_concurrently, clone_session
from crossdock.sinks import claims as rules
from crossdock.sinks.claims import (
    LOADED,
    QUARANTINE,
    delivery_key,
    is_current,
    is_loaded,
)
from crossdock.sources.literals import create_local_df

# Partitions with at least this many rows are excluded from compaction.
FULL_PART_ROWS = 5_000_000

# Readers receive explicit partition paths. Above this limit, read the warehouse table by table.
MAX_PARTS = 1_000_000

# These settings let Spark compute per-partition counts from Parquet footers without scanning rows.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

ORIGIN = "load_origin"
_ORIGIN_FIELDS = {
    "target_table": "string",
    "entry_no": "bigint",
    "load_no": "int",
    "run_no": "int",
    "folder": "string",
    "file_name": "string",
    "source_path": "string",
    "line_no": "bigint",
    "seq_no": "bigint",
    "refusal": "string",
    "bad_cells": BAD_CELLS_TYPE,
    "line_text": "string",
}
_PARTITION_COLUMNS = [
    "load_layout",
    "load_batch",
    "load_state",
    "load_table",
    "load_part",
]
_METADATA_SCHEMA = (
    f"{ORIGIN} struct<{', '.join(f'{name}: {data_type}' for name, data_type in _ORIGIN_FIELDS.items())}>, "
    + ", ".join(f"{name} string" for name in _PARTITION_COLUMNS)
)


def table_key(name: Column) -> Column:
    """Return a table's partition value: its name if short and path-safe, otherwise a hash of it."""
    digest = F.concat(F.lit("sha-"), F.sha2(name, 256))
    return F.when(name.rlike(r"\A[a-z_][a-z0-9_.]{0,79}\z"), name).otherwise(digest)


def _run_part() -> Column:
    return F.concat(F.lit("run-"), F.col("run_no").cast("string"))


def _folder(*values: Column | str) -> Column:
    partition_spec = zip(_PARTITION_COLUMNS, values, strict=True)
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{column}="), value) for column, value in partition_spec)
    )


def part_folder(batch_id: str, part: Column | None = None) -> Column:
    """Return a claim's partition path relative to the warehouse. ``part`` defaults to its run."""
    table = table_key(F.col("target_table"))
    part = _run_part() if part is None else part
    return _folder("load_layout", F.lit(batch_id), "load_state", table, part)


def to_storage_format(typed_df: DataFrame) -> DataFrame:
    """Convert ``cast_rows`` output, which must include the delivery columns, to the storage format.

    Missing lineage fields are set to null. The raw line text is retained only for rejected rows.
    """
    input_columns = set(typed_df.columns)
    origin_exprs = {
        name: f"CAST({name if name in input_columns else 'NULL'} AS {data_type})"
        for name, data_type in _ORIGIN_FIELDS.items()
    }
    origin_exprs["line_text"] = f"IF(rejected, {origin_exprs['line_text']}, NULL)"
    fields_sql = ", ".join(f"{expr} AS {name}" for name, expr in origin_exprs.items())
    return typed_df.select(
        "row.*",
        F.expr(f"struct({fields_sql})").alias(ORIGIN),
        F.when(F.col("rejected"), QUARANTINE).otherwise(LOADED).alias("load_state"),
        table_key(F.col("target_table")).alias("load_table"),
        _run_part().alias("load_part"),
    )


class ClaimSelection:
    """Rows whose claims match ``predicate``. ``claims`` must include all claims for its tables."""

    def __init__(
        self, warehouse: Warehouse, claims: DataFrame, predicate: Column
    ) -> None:
        self._warehouse = warehouse
        row_count = F.col("row_count")
        parts_df = claims.groupBy(
            "load_layout", "load_state", "target_table", "part"
        ).agg(
            F.sum(F.when(predicate, row_count).otherwise(0)).alias("wanted_rows"),
            F.sum(row_count).alias("all_rows"),
            F.max(F.struct(*rules.RUN_KEY_COLUMNS)).alias("last_run"),
        )
        self._known = parts_df.limit(MAX_PARTS + 1).collect()
        if len(self._known) > MAX_PARTS:
            raise InvalidInputError(
                f"more than {MAX_PARTS} folders; read or compact table by table"
            )
        self.parts = [part for part in self._known if part.wanted_rows]
        self._unwanted = claims.filter(~predicate & (row_count > 0)).select(
            "part", *rules.DELIVERY_KEY_COLUMNS
        )
        if any(part.wanted_rows < part.all_rows for part in self.parts):
            self._unwanted = storage.materialize(self._unwanted, "unwanted")

    def _scans(
        self, parts: Iterable[Row], schema: StructType | str
    ) -> dict[bool, DataFrame]:
        """Return unfiltered scans of the partitions, keyed by whether they contain excluded rows."""
        spark = self._warehouse.spark
        root = self._warehouse.root
        paths = defaultdict(list)
        for part in parts:
            paths[part.wanted_rows < part.all_rows].append(f"{root}/{part.part}")
        return {
            needs_filter: spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*folders)
            for needs_filter, folders in paths.items()
        }

    def read(self, parts: Iterable[Row], data_schema: StructType) -> DataFrame:
        """Read the selected rows from ``parts``, with the ``data_schema`` and metadata columns."""
        spark, dfs = self._warehouse.spark, []
        schema = StructType([*data_schema, *StructType.fromDDL(_METADATA_SCHEMA)])
        for needs_filter, df in self._scans(parts, schema).items():
            if needs_filter:
                join_keys = _folder(*_PARTITION_COLUMNS), delivery_key(f"{ORIGIN}.")
                df = look_up(
                    df, join_keys, self._unwanted, ("part", delivery_key()), "left_anti"
                )
            dfs.append(df.select(*map(named, schema.names)))
        return (
            reduce(DataFrame.union, dfs) if dfs else create_local_df(spark, [], schema)
        )

    def row_counts(self) -> DataFrame:
        """Compute ``row_count`` from the data files for each ``target_table`` with selected rows.

        Only partitions that also contain excluded rows are scanned. Their rows are pre-aggregated
        by delivery, so only the counts are anti-joined against the excluded claims.
        """
        fully_selected_parts = [
            part for part in self.parts if part.wanted_rows == part.all_rows
        ]
        partially_selected_parts = [
            part for part in self.parts if part.wanted_rows < part.all_rows
        ]
        dfs = [self._footer_counts(fully_selected_parts)]
        for df in self._scans(partially_selected_parts, _METADATA_SCHEMA).values():
            counts_df = (
                df.select(*_PARTITION_COLUMNS, f"{ORIGIN}.*")
                .groupBy(*_PARTITION_COLUMNS, *rules.DELIVERY_KEY_COLUMNS)
                .count()
            )
            # Materialize the counts, or Spark pushes the join back down below the aggregate.
            counts_df = storage.materialize(counts_df, "counts")
            join_keys = {
                "part": _folder(*_PARTITION_COLUMNS),
                "delivery": delivery_key(),
            }
            excluded_df = self._unwanted.select(
                "part", delivery_key().alias("delivery")
            )
            counts_df = counts_df.withColumns(join_keys).join(
                excluded_df, [*join_keys], "left_anti"
            )
            dfs.append(counts_df.select("target_table", "count"))
        grouped_by_table = reduce(DataFrame.union, dfs).groupBy("target_table")
        return grouped_by_table.agg(F.sum("count").alias("row_count"))

    def _footer_counts(self, parts: Iterable[Row]) -> DataFrame:
        """Return each partition's ``target_table`` and total row ``count`` from Parquet footers."""
        spark = self._warehouse.spark
        root = self._warehouse.root
        counts = []
        if table_by_path := {part.part: part.target_table for part in parts}:
            reader = clone_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS).read.schema(
                _METADATA_SCHEMA
            )
            df = reader.option("basePath", root).parquet(
                *(f"{root}/{part}" for part in table_by_path)
            )
            counts_df = (
                df.groupBy(*_PARTITION_COLUMNS)
                .count()
                .select(_folder(*_PARTITION_COLUMNS), "count")
            )
            counts = [
                (table_by_path[path], count)
                for path, count in counts_df.collect()
                if count
            ]
        return create_local_df(spark, counts, "target_table string, count bigint")

    def of_layout(self, spec: TableSpec) -> DataFrame:
        digest = spec.digest
        return self.read(
            (part for part in self.parts if part.load_layout == digest), spec.schema
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's selected loaded rows, matching columns by name across schema versions."""
        table_parts = [
            p for p in self._known if (p.target_table, p.load_state) == (name, LOADED)
        ]
        if not table_parts:
            raise InvalidInputError(f"no table {name!r} in {self._warehouse.root}")
        table_parts.sort(key=lambda part: part.last_run, reverse=True)
        selected_parts = [part for part in table_parts if part.wanted_rows]

        def read_layout(digest: str) -> DataFrame:
            parts = (part for part in selected_parts if part.load_layout == digest)
            return self.read(parts, self._warehouse.fields(digest)).drop(
                ORIGIN, *_PARTITION_COLUMNS
            )

        digests = dict.fromkeys(
            part.load_layout for part in selected_parts or table_parts[:1]
        )
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union_by_name, map(read_layout, digests))


class Warehouse:
    """The target tables stored under a single root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        storage.require_safe_overwrite(spark, root, "load_layout", "_claims")
        self.spark, self.root = spark, root
        self.log = CommitLog(spark, f"{root}/_claims", rules.CLAIMS_SCHEMA)
        self._own_batches: set[str] = set()

    def claims(self) -> DataFrame:
        """Return the latest state of every claim ever committed."""
        return rules.get_latest_states(self.log.read())

    def _current(self, predicate: Column | str = "true") -> ClaimSelection:
        return ClaimSelection(self, self.claims().filter(predicate), is_current())

    def _schema_path(self, digest: str) -> str:
        return f"{self.root}/load_layout={digest}/_schema.json"

    def fields(self, digest: str) -> StructType:
        """Read the stored schema of a layout."""
        schema_json = storage.read_text(self.spark, self._schema_path(digest))
        return StructType.fromJson(json.loads(schema_json))

    def rows(self, spec: TableSpec) -> DataFrame:
        """Return a layout's loaded and quarantined rows, including metadata columns."""
        return self._current(F.col("load_layout") == spec.digest).of_layout(spec)

    def row_texts(
        self, specs: Iterable[TableSpec], *extra_columns: Column | str
    ) -> DataFrame:
        """Union the rows of multiple layouts as text. ``row_text`` is null for quarantined rows."""
        selection = self._current()
        stored_digests = {part.load_layout for part in selection.parts}
        specs_by_digest = {
            spec.digest: spec for spec in set(specs) if spec.digest in stored_digests
        }
        dfs = (
            selection.of_layout(spec).select(
                *extra_columns,
                F.when(is_loaded(), format_pipe_line(spec.schema)).alias("row_text"),
            )
            for spec in specs_by_digest.values() or [TableSpec(())]
        )
        return reduce(DataFrame.union, dfs)

    def table_names(self) -> list[str]:
        """List the tables that have, or previously had, loaded rows."""
        loaded_claims = self.log.read().filter(is_loaded() & (F.col("row_count") > 0))
        return sorted(
            name
            for (name,) in loaded_claims.select("target_table").distinct().collect()
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's typed rows, matching columns by name across schema versions."""
        return self._current(F.col("target_table") == name).table(name)

    def table_after(
        self, name: str, load_no: int, run_no: int | None = None
    ) -> DataFrame:
        """Return a table as of the end of a run or load, provided its partitions are retained."""
        table_claims = self.claims().filter(F.col("target_table") == name)
        historical_claims = rules.get_states_as_of(
            table_claims, rules.run_struct(load_no, run_no)
        )
        return ClaimSelection(self, historical_claims, is_current()).table(name)

    def origins(self, *states: str) -> DataFrame:
        """Return the lineage of rows in the given load states, across all tables."""
        selection = self._current(F.col("load_state").isin(*states))
        return selection.read(selection.parts, StructType()).select(f"{ORIGIN}.*")

    def row_counts(self) -> DataFrame:
        """Compute ``row_count`` from the data files for each non-empty ``target_table``."""
        return self._current(is_loaded()).row_counts()

    def quarantine(self) -> DataFrame:
        """Return quarantined lines with their raw text and their bad cells or rejection reason."""
        return self.origins(QUARANTINE)

    def bad_cells(self) -> DataFrame:
        """Return cells that were coerced to 0, null or a placeholder, or caused a line's rejection."""
        location_columns = ("target_table", "entry_no", "source_path", "line_no")
        return bad_cells(self.origins(LOADED, QUARANTINE), *location_columns)

    def write(self, digest: str, batch_id: str, rows: DataFrame) -> None:
        """Write the output of :func:`to_storage_format` as a new, uncommitted batch."""
        batch_path = f"load_layout={digest}/load_batch={batch_id}"
        with storage.staged_folder(
            self.spark, f"{self.root}/{batch_path}"
        ) as staging_folder:
            rows.write.partitionBy(*_PARTITION_COLUMNS[2:]).parquet(staging_folder)
        self._own_batches.add(batch_path)
        if not storage.exists(self.spark, self._schema_path(digest)):
            data_schema = rows.drop(ORIGIN, *_PARTITION_COLUMNS).schema.toNullable()
            storage.write_text(
                self.spark, self._schema_path(digest), data_schema.json()
            )

    def quarantined_in(self, batch_id: str) -> DataFrame:
        """Return the lineage of the lines that this instance quarantined in a batch."""
        batch_paths = (
            batch_path
            for batch_path in self._own_batches
            if batch_path.endswith(batch_id)
        )
        folders = [
            f"{self.root}/{batch_path}/load_state={QUARANTINE}"
            for batch_path in batch_paths
        ]
        df = create_local_df(self.spark, [], _METADATA_SCHEMA)
        if folders := [
            folder for folder in folders if storage.exists(self.spark, folder)
        ]:
            df = self.spark.read.schema(_METADATA_SCHEMA).parquet(
                *folders, recursiveFileLookup=True
            )
        return df.select(f"{ORIGIN}.*")

    def compact(self, tables: Iterable[str] = ()) -> None:
        """Compact small partitions of ``tables`` (default: all) and update their claims atomically.

        Partitions that are no longer referenced are deleted only if this instance wrote them.
        """
        version = self.log.version()
        batch_id = uuid.uuid4().hex
        claims = self.claims()
        if tables := list(tables):
            claims = claims.filter(F.col("target_table").isin(tables))
        selection = ClaimSelection(self, claims, is_current())
        parts_by_layout = defaultdict(list)
        for part in _select_parts_to_compact(selection.parts):
            parts_by_layout[part.load_layout].append(part)

        def compact_layout(digest: str) -> None:
            df = selection.read(parts_by_layout[digest], self.fields(digest)).drop(
                *_PARTITION_COLUMNS[:2]
            )
            merged_df = df.withColumn("load_part", F.lit("merged"))
            self.write(
                digest,
                batch_id,
                merged_df.hint("rebalance", "load_state", "load_table"),
            )

        if source_paths := {
            part.part for parts in parts_by_layout.values() for part in parts
        }:
            run_concurrently(
                self.spark,
                *(partial(compact_layout, digest) for digest in parts_by_layout),
            )
            claims_to_move = claims.filter(
                is_current() & F.col("part").isin(source_paths)
            )
            target_path = part_folder(batch_id, F.lit("merged"))
            # Superseded rows left in a partition are read again to publish or restore a run.
            paths_with_superseded_rows = {
                part.part
                for part in selection.parts
                if part.wanted_rows < part.all_rows
            }
            tombstones = rules.build_tombstone_claims(
                claims_to_move.filter(
                    F.col("part").isin(source_paths & paths_with_superseded_rows)
                ),
                batch_id,
            )
            self.log.commit(
                claims_to_move.withColumn("part", target_path).union(tombstones),
                version + 1,
            )
            active_batches = {
                _get_batch_path(part.part)
                for part in selection.parts
                if part.part not in source_paths
            }
            owned_paths = {
                part
                for part in source_paths
                if _get_batch_path(part) in self._own_batches
            }
            for folder in {
                (
                    part
                    if _get_batch_path(part) in active_batches
                    else _get_batch_path(part)
                )
                for part in owned_paths
            }:
                storage.remove_made(self.spark, f"{self.root}/{folder}")
                self._own_batches.discard(folder)
        self.log.merge(lambda records, _: rules.get_latest_states(records))

    def unused_folders(self) -> list[str]:
        """List batch folders with no current rows, such as those orphaned by an interrupted job."""
        active_batches = {_get_batch_path(part.part) for part in self._current().parts}
        batches = (
            f"{layout}/{batch}"
            for layout in storage.list_visible_names(self.spark, self.root)
            for batch in storage.list_visible_names(self.spark, f"{self.root}/{layout}")
        )
        return sorted(
            f"{self.root}/{batch}" for batch in batches if batch not in active_batches
        )


def _get_batch_path(partition_path: str) -> str:
    return partition_path.partition("/load_state=")[0]


def _select_parts_to_compact(parts: Iterable[Row]) -> Iterator[Row]:
    small_part_groups = defaultdict(list)
    for part in sorted(parts, key=lambda part: part.wanted_rows, reverse=True):
        if part.wanted_rows < FULL_PART_ROWS:
            small_part_groups[
                part.load_layout, part.load_state, part.target_table
            ].append(part)
    for group in small_part_groups.values():
        yield from group[
            len(group)
            - count_folders_to_compact([part.wanted_rows for part in group]) :
        ]
