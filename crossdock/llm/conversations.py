"""Repair conversation structure using minimum-cost edits.

A conversation is well formed if, after an optional system turn, user and assistant turns alternate
and the last turn is the assistant's. Spark sorts the rows, detects faults and encodes each row as
one symbol. Only the symbols are sent to the auction algorithm in Python, and the edits it returns
are then applied to the texts.

Long conversations are split into *parts* of bounded length, and their repair is still exact. The
auction algorithm computes a table of minimum state-to-state costs for each part. The min-plus
product of the later parts' tables gives a part's exit costs, and the shortest paths through the
earlier parts give its start state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import accumulate, groupby
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from crossdock.llm import auction
from crossdock.llm.auction import (
    CLOSING_COSTS,
    DELETE,
    INSERT,
    START,
    STATES,
    EditLattice,
)
from crossdock.llm.frames import Batches, map_batches, require
from crossdock.operators.joins import skew_join
from crossdock.operators.sequence import number_in_order, with_lag
from crossdock.storage import materialize, materialize_with_metrics

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

# Allowed role transitions, as pairs of role initials.
VALID_ROLE_PAIRS = ("su", "ua", "au")
SENTENCE_TERMINATORS = (".", "!", "?")
_WHITESPACE = " \t\n\x0b\x0c\r"

_SORT_COLUMNS = ("turn", "role", "text")
_PART_KEY = ["key", "part"]

# Number of part tables multiplied in one task. The block products are combined recursively.
TABLES_PER_TASK = 4096

# Identity matrix for min-plus multiplication.
_MIN_PLUS_IDENTITY = np.where(np.eye(len(STATES)), 0, inf)

_TABLE_TYPE = pa.list_(pa.float64())
_STEPS_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_PLAN_TYPE = pa.struct({"cost": pa.int64(), "audit": pa.string(), "steps": _STEPS_TYPE})


def repair_conversations(
    turns_df: DataFrame, *, part_rows: int = 1024, part_bytes: int = 16 * 2**20
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A row's fault is the first that applies of ``blank``, ``duplicate`` (an earlier row has the same
    role and text) and ``truncated`` (no sentence terminator at the end). Keeping a row costs 0,
    changing its role 1, deleting it 2 and inserting an empty turn 5. Blank and duplicate rows are
    always deleted, and retaining a truncated row costs an extra 5. Roles are compared by their
    first letter.

    Returns one row per ``part`` of at most ``part_rows`` input rows, numbered from 0. Nearly all
    conversations fit in one part, which is flagged as ``whole``. Each row contains the counts of
    faults, ``gaps`` in the turn numbers and ``illegal`` role transitions; the ``cost``; the
    ``audit`` string, with one initial per edit; and the repaired ``turns``. Ties in cost are broken
    by the lexicographically smallest audit. Parts have fewer rows when texts are long, so only a
    single-row part can exceed ``part_bytes``. Neither limit affects which repair is chosen.

    A null role or text is treated as a single space. Null turn numbers sort first, rows with the
    same turn number are ordered by role and text, and a repeated row counts as a duplicate. Rows
    with a null ``conv_id`` form one conversation. Texts are preserved regardless of length, other
    columns are ignored, and empty input produces empty output.
    """
    require(
        part_rows > 0 and part_bytes > 0, "part_rows and part_bytes must be positive"
    )
    rows_df = turns_df.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").cast("bigint"),
        *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")),
    )
    max_rows_by_bytes = F.expr(
        f"greatest({part_bytes} DIV greatest(max(octet_length(text)), 1), 1)"
    )
    sizes_df = rows_df.groupBy("key").agg(
        F.count("*").alias("n"),
        F.least(max_rows_by_bytes, F.lit(part_rows)).alias("part_rows"),
    )
    last_part = F.expr("max(n DIV part_rows)")
    long_sizes_df, metrics = materialize_with_metrics(
        sizes_df.where("n > part_rows"), "long", last=last_part
    )
    if not metrics.get("last"):
        return _repair_single_part(rows_df)
    short_df, long_df = (
        skew_join(rows_df, long_sizes_df, ["key"], how)
        for how in ("left_anti", "inner")
    )
    return _repair_single_part(short_df).union(
        _repair_multi_part(long_df.drop("n"), metrics["last"])
    )


def build_repair_report(parts_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, full ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns, formatted as ``role:text`` and joined by newlines. SHA-256
    digests cannot be merged, so a long conversation's parts are streamed through the hash in order.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
    )
    texts_df = parts_df.withColumn("text", F.array_join(lines, "\n"))
    report_cols = ["conv_id", *COUNT_COLUMNS, "audit"]
    single_part_df = texts_df.where("whole").select(
        *report_cols, F.sha2("text", 256).alias("repaired_sha256")
    )

    def aggregate_parts(batches: Batches) -> Iterator[list]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, lambda row: row["conv_id"]):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                sha256(),
                b"",
            )
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                audits.append(part["audit"])
                if part["text"]:
                    digest.update(separator + part["text"])
                    separator = b"\n"
            yield [
                [x]
                for x in (
                    conv_id,
                    *totals.values(),
                    "".join(audits),
                    digest.hexdigest(),
                )
            ]

    multi_part_df = texts_df.where("NOT whole").repartition("conv_id")
    sorted_df = multi_part_df.sortWithinPartitions("conv_id", "part")
    input_cols = (
        F.col("conv_id").cast("string"),
        *report_cols[1:],
        F.col("text").cast("binary"),
    )
    schema = {
        name: pa.int64() if name in COUNT_COLUMNS else pa.string()
        for name in single_part_df.columns
    }
    aggregated_df = map_batches(sorted_df.select(*input_cols), aggregate_parts, schema)
    conv_id = F.col("conv_id").cast(parts_df.schema["conv_id"].dataType)
    return single_part_df.union(aggregated_df.withColumn("conv_id", conv_id))


def _repair_single_part(rows_df: DataFrame) -> DataFrame:
    """Repair single-part conversations. Both windows and the aggregation share one shuffle."""
    turn_window = Window.partitionBy("key").orderBy(*_SORT_COLUMNS)
    duplicate_window = Window.partitionBy("key", "role", "text").orderBy("place")
    numbered_df = rows_df.withColumns(
        {
            "place": F.row_number().over(turn_window),
            "before": F.lag(_turn_summary()).over(turn_window),
        }
    )
    flagged_df = numbered_df.withColumn(
        "repeated", F.row_number().over(duplicate_window) > 1
    )
    parts_df = _parts(flagged_df.withColumn("part", F.lit(0).cast("bigint")))
    return _apply_repairs(
        parts_df, F.lit(START), F.lit(None).cast("array<double>"), whole=True
    )


def _repair_multi_part(rows_df: DataFrame, last_part: int) -> DataFrame:
    """Repair long conversations in parts sized by their per-conversation ``part_rows`` column."""
    # Add a unique tiebreaker so the sort can distribute identical rows across tasks.
    with_id_df = materialize(
        rows_df.withColumn("place", F.monotonically_increasing_id()), "turns"
    )
    sorted_df = with_id_df.orderBy("key", *_SORT_COLUMNS, "place")
    sorted_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id()), "ordered"
    )
    first_seen_df = sorted_df.groupBy("key", "role", F.sha2("text", 256)).agg(
        F.min("place").alias("first")
    )
    flagged_df = sorted_df.join(
        first_seen_df.select("first"), F.col("place") == F.col("first"), "left"
    )
    flagged_df = materialize(
        flagged_df.withColumn("repeated", F.isnull("first")), "marked"
    )
    numbered_df = number_in_order(flagged_df, ["key"], "place", "number")
    lagged_df = with_lag(numbered_df, ["key"], "number", _turn_summary(), "before")
    with_part_df = lagged_df.withColumn("part", F.expr("(number - 1) DIV part_rows"))
    parts_df = materialize(_parts(with_part_df), "parts")

    costs_df = parts_df.select(
        *_PART_KEY,
        _memoized_udf(_compute_cost_table, _TABLE_TYPE)("symbols").alias("table"),
    )
    suffix_df = _compute_prefix_products(
        costs_df, last_part, backwards=True
    ).withColumnRenamed("product", "later")
    parts_df = parts_df.join(materialize(suffix_df, "later"), _PART_KEY)
    transitions = _memoized_udf(_compute_transition_table, _TABLE_TYPE)(
        "symbols", "later"
    )
    prefix_df = _compute_prefix_products(
        parts_df.select(*_PART_KEY, transitions.alias("table")),
        last_part,
        backwards=False,
    )
    # The first row of the prefix product has a single 0, at the state reached from START.
    state = F.coalesce(F.array_position("product", 0.0) - 1, F.lit(START))
    return _apply_repairs(
        parts_df.join(prefix_df, _PART_KEY), state, F.col("later"), whole=False
    )


def _turn_summary() -> Column:
    return F.struct("turn", F.substring("role", 1, 1).alias("initial"))


def _parts(rows_df: DataFrame) -> DataFrame:
    """Aggregate each part into its sorted ``rows``, their ``symbols`` and its counts."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault_expr = (
        F.when(last_char == "", "blank")
        .when(F.col("repeated"), "duplicate")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    role_initial = F.substring("role", 1, 1)
    fault_col = F.col("fault")
    role_symbol = F.when(role_initial.isin(*"sua"), role_initial).otherwise(
        auction.OTHER_ROLE
    )
    symbol = F.when(fault_col.isNull(), role_symbol).when(
        fault_col == "truncated", F.upper(role_symbol)
    )
    row = F.struct(
        "place", symbol.otherwise(auction.UNUSABLE).alias("symbol"), *_SORT_COLUMNS
    )
    parts_df = (
        rows_df.withColumn("fault", fault_expr)
        .groupBy(*_PART_KEY)
        .agg(
            F.sum(F.greatest(F.col("turn") - F.col("before.turn") - 1, F.lit(0))).alias(
                "gaps"
            ),
            *(F.count_if(fault_col == name).alias(name) for name in FAULT_TYPES),
            F.count_if(
                ~F.concat("before.initial", role_initial).isin(*VALID_ROLE_PAIRS)
            ).alias("illegal"),
            F.sort_array(F.collect_list(row)).alias("rows"),
        )
    )
    return parts_df.withColumn("symbols", F.array_join("rows.symbol", ""))


def _apply_repairs(
    parts_df: DataFrame, state: Column, later: Column, *, whole: bool
) -> DataFrame:
    def build_turn(step: Column) -> Column:
        row = F.get("rows", step.row)
        role = F.coalesce(step.role, row.role)
        text = F.coalesce(row.text, F.lit(""))
        return F.struct(row.turn.alias("turn"), role.alias("role"), text.alias("text"))

    return parts_df.withColumn(
        "plan", _memoized_udf(_plan_repair, _PLAN_TYPE)("symbols", state, later)
    ).select(
        "key.conv_id",
        "part",
        F.lit(whole).alias("whole"),
        *COUNT_COLUMNS[:-1],
        "plan.cost",
        "plan.audit",
        F.transform("plan.steps", build_turn).alias("turns"),
    )


def _memoized_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that caches results per batch, since most inputs repeat."""

    def apply(*columns: pa.Array) -> pa.Array:
        cached_func = cache(func)
        rows = zip(*(column.to_pylist() for column in columns))
        hashable_rows = (
            [tuple(x) if isinstance(x, list) else x for x in row] for row in rows
        )
        return pa.array([cached_func(*row) for row in hashable_rows], return_type)

    return F.arrow_udf(apply, from_arrow_type(return_type))


def _build_lattice(symbols: str, later: tuple[float, ...] | None) -> EditLattice:
    """Build a part's lattice from ``later``, the combined cost table of any subsequent parts."""
    suffix_costs = (
        _MIN_PLUS_IDENTITY
        if later is None
        else np.reshape(later, _MIN_PLUS_IDENTITY.shape)
    )
    return EditLattice(symbols, (suffix_costs + CLOSING_COSTS).min(axis=1).tolist())


def _plan_repair(
    symbols: str, state: int, later: tuple[float, ...] | None
) -> tuple[int, str, list]:
    """Return a part's cost, audit, and each repaired turn's source row and new role, if any."""
    path = _build_lattice(symbols, later).trace(state)
    closing_roles = auction.CLOSING_ROLES[path[-1].state] if later is None else ()
    steps = [
        (None if edit == INSERT else row_index, role)
        for row_index, arc in enumerate(path)
        for edit, role in zip(arc.edits, arc.roles)
        if edit != DELETE
    ]
    cost = sum(arc.cost for arc in path) + auction.EDIT_COSTS[INSERT] * len(
        closing_roles
    )
    audit = "".join(arc.edits for arc in path) + INSERT * len(closing_roles)
    return cost, audit, steps + [(None, role) for role in closing_roles]


def _compute_cost_table(symbols: str) -> list[float]:
    lattices = [
        EditLattice(symbols, exit_costs) for exit_costs in _MIN_PLUS_IDENTITY.tolist()
    ]
    return [lattice.cost(state) for state in STATES for lattice in lattices]


def _compute_transition_table(
    symbols: str, later: tuple[float, ...] | None
) -> list[float]:
    """Return a table with 0 from each state to its best path's end state and infinity elsewhere."""
    lattice = _build_lattice(symbols, later)
    return (
        _MIN_PLUS_IDENTITY[[lattice.trace(state)[-1].state for state in STATES]]
        .ravel()
        .tolist()
    )


def _compute_prefix_products(
    tables_df: DataFrame, last_part: int, *, backwards: bool
) -> DataFrame:
    """Compute the min-plus ``product`` of the tables before each part, or null if there are none.

    If ``backwards`` is set, use the tables after each part instead.
    """
    tables_df = materialize(tables_df, "tables")
    blocks_df = tables_df.withColumn("block", F.expr(f"part DIV {TABLES_PER_TASK}"))
    blocks_df = blocks_df.groupBy("key", "block").agg(
        F.sort_array(F.collect_list(F.struct("part", "table")), not backwards).alias(
            "parts"
        )
    )
    scan_udf = _running_products_udf(backwards)
    initial_product = F.lit(None).cast("array<double>")
    if last_part >= TABLES_PER_TASK:
        block_total = F.element_at(scan_udf(initial_product, "parts.table"), -1)
        totals_df = blocks_df.select(
            "key", F.col("block").alias("part"), block_total.alias("table")
        )
        block_prefix_df = _compute_prefix_products(
            totals_df, last_part // TABLES_PER_TASK, backwards=backwards
        )
        blocks_df = blocks_df.join(
            block_prefix_df.withColumnRenamed("part", "block"), ["key", "block"]
        )
        initial_product = F.col("product")
    products_df = blocks_df.select(
        "key", "parts.part", scan_udf(initial_product, "parts.table").alias("product")
    )
    return products_df.select("key", F.inline(F.arrays_zip("part", "product"))).dropna(
        subset="part"
    )


def _running_products_udf(backwards: bool) -> Callable[..., Column]:
    """Return a UDF that maps an initial product and a block's tables to all running products."""

    def min_plus_multiply(
        product: list[float] | None, table: list[float]
    ) -> list[float]:
        if product is None:
            return table
        factors = (table, product) if backwards else (product, table)
        left, right = (
            np.reshape(factor, _MIN_PLUS_IDENTITY.shape) for factor in factors
        )
        return (left[:, :, None] + right).min(axis=1).ravel().tolist()

    def scan_blocks(initial_products: pa.Array, blocks: pa.Array) -> pa.Array:
        pairs = zip(initial_products.to_pylist(), blocks.to_pylist())
        products = [
            list(accumulate([initial, *tables], min_plus_multiply))
            for initial, tables in pairs
        ]
        return pa.array(products, pa.list_(_TABLE_TYPE))

    return F.arrow_udf(scan_blocks, "array<array<double>>")
