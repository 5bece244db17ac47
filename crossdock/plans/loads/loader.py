"""Shared logic for all manifest loads.

Host lines are scanned twice and shuffled once, regardless of the number of entries, files and
tables. The first scan counts each file's lines; the second numbers, casts and writes the selected
lines.

Each schema is cast and written once for all runs. With multiple parse specs, the numbered lines are
bundled and partitioned by spec, so each spec reads only its own partition. Runs are then committed
in ascending order. Deliveries already committed by an earlier job are skipped if their lines are
unchanged.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from crossdock.errors import InvalidInputError, LoadError
from crossdock.functions.text import non_empty
from crossdock.functions.times import CUTOVER_TIME, resolve_load_time
from crossdock.layouts import TableSpec
from crossdock.operators.sequence import (
    build_block_index,
    bundle_by_index,
    number_by_index,
    explode_bundles,
)
from crossdock.plans.loads.failures import store_isolating_failures
from crossdock.plans.loads.shapes import (
    ParseSpec,
    LineFormat,
    entry_line_format,
    sibling_name,
)
from crossdock.session import run_concurrently
from crossdock.sinks.claims import DELIVERY_KEY_COLUMNS, non_null_slots
from crossdock.sinks.loading import LoadTransaction
from crossdock.sinks.warehouse import Warehouse
from crossdock.sources.catalog import read_catalog
from crossdock.sources.inputs import Inputs
from crossdock.sources.literals import create_local_df
from crossdock.sources.manifest import (
    HOST_FILE_KEY,
    is_data_line,
    join_host_files,
    read_entries,
    filter_to_entry_range,
)
from crossdock.storage import materialize

# Fallback table for entries that have no target table name.
UNNAMED_TABLE = "(unnamed)"

# Scale the number of write tasks to each parse spec's line count to avoid small files.
LINES_PER_TASK = 20_000

# Maximum (run, table) pairs collected to the driver to plan a job. Larger jobs are rejected.
MAX_RUN_TABLES = 1_000_000

# Delivery-level columns that are not needed on individual lines.
_ROUTING_COLUMNS = ("job_type", "shape", "target", "slots", "load_layout")

_ERRORS_SCHEMA = "entry_no bigint, error string"


def read_schema_layouts(inputs: Inputs, schema: str) -> dict[str, TableSpec]:
    """Read the table specs of a catalog schema, keyed by table name."""
    if not schema:
        raise InvalidInputError("a schema name is needed")
    columns_df = inputs.table("catalog_columns").filter(
        F.col("table_schema") == schema.lower()
    )
    catalog = read_catalog(inputs.expect(columns_df, f"catalog schema {schema!r}"))
    return {table: spec for (_, table), spec in catalog.items()}


def build_parse_spec(
    line_format: LineFormat, table: str, layouts: Mapping[str, TableSpec]
) -> ParseSpec:
    if line_format is LineFormat.BUYER_SNAPSHOT:
        return ParseSpec(
            line_format, layouts[table], layouts.get(sibling_name(table), TableSpec(()))
        )
    return ParseSpec(line_format, layouts[table])


@dataclass(frozen=True)
class LoadOptions:
    """Options shared by all manifest loads.

    Only runs from ``first_run`` to ``last_run`` are applied. ``truncate`` removes the rows loaded
    by earlier jobs when a table receives its first delivery. ``load_time`` ('now' or a timestamp)
    is written to audit columns. ``exact_decimals`` keeps the fractional part of implied decimals.

    A load's runs are ordered after all runs with a lower ``load_no``; reusing a number restarts
    that load. By default, a manifest restarts or resumes the latest load if it still lists
    everything its runs stored in that load. Otherwise it starts a new load.
    """

    first_run: int | None = None
    last_run: int | None = None
    truncate: bool = False
    load_time: str = CUTOVER_TIME
    exact_decimals: bool = False
    load_no: int | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.truncate, bool):
            raise InvalidInputError(f"truncate is true or false, not {self.truncate!r}")
        if self.load_no is not None and self.load_no < 1:
            raise InvalidInputError("loads are numbered from 1")


class HostLoader:
    """Reads the host files referenced by manifest entries and writes their parsed lines.

    ``entries`` holds the entries of the selected runs. ``deliveries`` holds those matching
    ``entry_filter``, joined to their files: one row per block of lines, with ``block_rows``
    counting the lines without an EOF marker. ``search`` is required for daily entries. After
    loading, ``load_no`` identifies the load that the deliveries belong to.
    """

    def __init__(
        self,
        inputs: Inputs,
        entry_filter: Column,
        options: LoadOptions,
        *,
        search: bool = False,
    ) -> None:
        self.options = options
        self.load_no = options.load_no
        self.load_time = resolve_load_time(options.load_time)
        entries = read_entries(inputs.table("job_manifest"))
        if options.first_run is not None:
            entries = entries.filter(F.col("run_no") >= options.first_run)
        if options.last_run is not None:
            entries = entries.filter(F.col("run_no") <= options.last_run)
        self.entries = inputs.expect(entries, "the manifest")

        table = F.coalesce(non_empty(F.col("target_table")), F.lit(UNNAMED_TABLE))
        entries = entries.filter(entry_filter).withColumns(
            {"shape": entry_line_format(), "target_table": table}
        )
        lines = filter_to_entry_range(inputs.table("host_lines"), entries)
        is_data = is_data_line()
        checksum = F.bit_xor(F.xxhash64("line_no", "line_bytes"))
        index = build_block_index(
            lines, HOST_FILE_KEY, "line_no", is_data.cast("int"), checksum=checksum
        )
        self.deliveries = materialize(
            join_host_files(entries, index, search=search), "deliveries"
        )
        self._lines = lines.filter(is_data)

    def numbered_lines(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries' lines without an EOF marker, numbered per file in ``seq_no``."""
        blocks = deliveries.drop("listing", "checksum")
        return number_by_index(
            self._lines, blocks, HOST_FILE_KEY, "line_no", per=["entry_no"]
        )

    def _filed_lines(self, deliveries: DataFrame) -> DataFrame:
        """Materialize :meth:`numbered_lines` as bundles, partitioned by the ``recipe`` column."""
        blocks = deliveries.drop("listing", "checksum", *_ROUTING_COLUMNS)
        bundles = bundle_by_index(
            self._lines, blocks, HOST_FILE_KEY, "line_no", per=["entry_no"]
        )
        return materialize(bundles, "lines", ["recipe"])

    def load_as(
        self, parse_spec: ParseSpec, warehouse: Warehouse, *slots: Column
    ) -> None:
        """Load all deliveries with one parse spec. Optional ``slots`` set the overwrite scope."""
        raise_if_failed(self._load(F.lit(""), lambda _: parse_spec, warehouse, slots))

    def load_by_catalog(
        self, layouts: Mapping[str, TableSpec], warehouse: Warehouse, *slots: Column
    ) -> DataFrame:
        """Load each delivery using its line format and its target table's schema.

        Returns the ``entry_no`` and ``error`` of the entries that failed.
        """

        def get_parse_spec(target: str) -> ParseSpec:
            line_format, _, table = target.partition("/")
            return build_parse_spec(LineFormat(line_format), table, layouts)

        target = F.concat_ws("/", "shape", F.lower("listed_table"))
        return self._load(target, get_parse_spec, warehouse, slots)

    def _load(
        self,
        target: Column,
        get_parse_spec: Callable[[str], ParseSpec],
        warehouse: Warehouse,
        slots: Sequence[Column],
    ) -> DataFrame:
        """Write and commit pending deliveries, resolving each one's parse spec from ``target``."""
        spark, options = warehouse.spark, self.options
        txn = LoadTransaction(warehouse, F.lit(True) if options.truncate else None)
        self.load_no = options.load_no or txn.number_for(self.entries)
        load_cols = {
            "target": target,
            "load_no": F.lit(self.load_no),
            "slots": non_null_slots(slots),
        }
        blocks = self.deliveries.withColumns(load_cols)
        all_counts = pending_counts = _line_counts(blocks)

        # Truncation requires a full reload, so include the attempt to invalidate earlier digests.
        settings = (
            options.load_time,
            options.exact_decimals,
            options.truncate and txn.attempt,
        )
        specs_by_target = {name: get_parse_spec(name) for _, name, _ in pending_counts}
        spec_ids = {
            parse_spec: _digest((parse_spec, settings))
            for parse_spec in set(specs_by_target.values())
        }
        blocks = blocks.withColumns(
            {
                "recipe": _lookup_by_target(specs_by_target, spec_ids.get),
                "load_layout": _lookup_by_target(
                    specs_by_target, lambda parse_spec: parse_spec.spec.digest
                ),
            }
        )
        deliveries = blocks.groupBy(
            *DELIVERY_KEY_COLUMNS, "slots", "listing", "load_layout", "recipe"
        ).agg(
            F.sum("block_rows").alias("line_count"),
            F.xxhash64("recipe", F.bit_xor("checksum")).alias("content"),
        )
        if not txn.is_first:
            deliveries = materialize(txn.unstored(deliveries), "unstored")
            blocks = blocks.join(deliveries, ["entry_no", *HOST_FILE_KEY], "left_semi")
            pending_counts = _line_counts(blocks := materialize(blocks, "blocks"))

        counts_by_spec = Counter()
        for _, name, line_count in pending_counts:
            counts_by_spec[specs_by_target[name]] += line_count
        errors = self._store(txn, blocks, spec_ids, counts_by_spec)
        failed_df = create_local_df(spark, errors.items(), _ERRORS_SCHEMA)
        if errors:
            if (
                pending_counts == all_counts
                and 1 < len(errors) == blocks.select("entry_no").distinct().count()
            ):
                raise LoadError(f"no entry could be loaded: {errors[min(errors)]}")
            deliveries = txn.with_errors(deliveries, failed_df)
            failed_df = deliveries.select(*failed_df.columns).dropna().distinct()
        txn.commit(
            deliveries,
            {run_no for run_no, _, _ in pending_counts},
            replacing=bool(slots),
        )
        return failed_df

    def _store(
        self,
        txn: LoadTransaction,
        blocks: DataFrame,
        spec_ids: Mapping[ParseSpec, str],
        line_counts: Counter[ParseSpec],
    ) -> dict[int, str]:
        """Parse and write the lines of all schemas concurrently; return errors by ``entry_no``."""
        if is_bundled := len(line_counts) > 1:
            lines = self._filed_lines(blocks)
        else:
            lines = self.numbered_lines(blocks).drop(*_ROUTING_COLUMNS)

        @cache
        def get_parser(parse_spec: ParseSpec) -> Callable[[DataFrame], DataFrame]:
            return parse_spec.prepared(self.load_time, self.options.exact_decimals)

        def parse_lines(parse_spec: ParseSpec, entry_filter: Column) -> DataFrame:
            spec_lines = lines.filter(
                (F.col("recipe") == spec_ids[parse_spec]) & entry_filter
            )
            if is_bundled:
                spec_lines = explode_bundles(
                    spec_lines.coalesce(
                        max(math.ceil(line_counts[parse_spec] / LINES_PER_TASK), 1)
                    )
                )
            return get_parser(parse_spec)(spec_lines)

        def write_layout(
            digest: str, parse_specs: Sequence[ParseSpec]
        ) -> dict[int, str]:
            return store_isolating_failures(
                lambda entry_filter: reduce(
                    DataFrame.union, (parse_lines(s, entry_filter) for s in parse_specs)
                ),
                partial(txn.store, digest),
                blocks.filter(F.col("load_layout") == digest),
            )

        # Start the schema with the most lines first.
        specs_by_layout: dict[str, list[ParseSpec]] = {}
        for parse_spec, _ in line_counts.most_common():
            specs_by_layout.setdefault(parse_spec.spec.digest, []).append(parse_spec)
        write_jobs = (
            partial(write_layout, *layout) for layout in specs_by_layout.items()
        )
        return reduce(
            dict.__or__, run_concurrently(blocks.sparkSession, *write_jobs), {}
        )


def _line_counts(blocks: DataFrame) -> set[Row]:
    """Collect the line count for each run and target."""
    counts_df = blocks.groupBy("run_no", "target").sum("block_rows")
    if len(rows := counts_df.limit(MAX_RUN_TABLES + 1).collect()) > MAX_RUN_TABLES:
        raise InvalidInputError(
            "too many runs for one job; choose some by first_run and last_run"
        )
    return set(rows)


def _lookup_by_target(
    parse_specs: Mapping[str, ParseSpec], get_value: Callable[[ParseSpec], str]
) -> Column:
    lookup_json = json.dumps(
        {target: get_value(spec) for target, spec in parse_specs.items()}
    )
    return F.from_json(F.lit(lookup_json), "map<string, string>")[F.col("target")]


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def raise_if_failed(failed_df: DataFrame) -> None:
    """Raise the error of the first failed entry, if there is one."""
    if failure := failed_df.orderBy("entry_no").first():
        raise LoadError(f"entry {failure.entry_no} was not loaded: {failure.error}")
