"""Claims: metadata recording what each delivery wrote to a warehouse and what invalidated it.

A *delivery* is one file, listed by one manifest entry in one run of one load. It creates one claim
for its loaded rows, and another if it has quarantined lines. A claim has *slots* (overwrite scopes,
such as its file name or fiscal year) and replaces the loaded rows of all earlier runs that share
one of them. The ``WHOLE_TABLE`` slot replaces those of all earlier runs. A claim is *dropped* when
its delivery is reloaded or its table is truncated, and *rolled back* when its run is reverted. A
table contains only the rows of claims that are neither replaced nor dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossdock.commits import VERSION_COLUMN
from crossdock.operators.joins import latest_per_key
from crossdock.storage import materialize

WHOLE_TABLE = "snapshot"
YEAR_SLOT = "year-"
FILE_SLOT = "file-"
LOADED, QUARANTINE = "loaded", "quarantine"

RUN_KEY_COLUMNS = ["load_no", "run_no"]
DELIVERY_KEY_COLUMNS = [
    "target_table",
    *RUN_KEY_COLUMNS,
    "entry_no",
    "folder",
    "file_name",
]

RUN_TYPE = "struct<load_no: int, run_no: int>"

# ``listing`` is a digest of the manifest entry, and ``content`` of the lines and how they are cast.
# ``attempt`` identifies the job that created the claim, and ``part`` is the folder with its rows.
CLAIMS_SCHEMA = f"""target_table string, load_no int, run_no int, entry_no bigint, folder string,
    file_name string, load_state string, attempt string, slots array<string>, listing bigint,
    content bigint, row_count bigint, load_layout string, part string, has_failed boolean,
    replaced_by {RUN_TYPE}, dropped_by {RUN_TYPE}, {VERSION_COLUMN} int"""

_CLAIM_KEY_COLUMNS = [*DELIVERY_KEY_COLUMNS, "load_state", "attempt"]

# Sentinel ``dropped_by`` for rolled-back claims. Loads start at 1, so they count as never active.
BEFORE_ALL_RUNS = 0, 0

_MAX_RUN_NO = 2**31 - 1


def run_struct(load_no: int, run_no: int | None = None) -> Column:
    """Build the run key used in claims. Without ``run_no``, it sorts after all runs of its load."""
    key_values = load_no, _MAX_RUN_NO if run_no is None else run_no
    return F.struct(
        *(F.lit(value).alias(name) for name, value in zip(RUN_KEY_COLUMNS, key_values))
    )


def file_slot() -> Column:
    """Return the slot for a delivery that replaces earlier deliveries of the same file."""
    return F.concat(F.lit(FILE_SLOT), "source_path")


def year_slot(year: Column) -> Column:
    """Return the slot for a delivery that restates a whole fiscal year, or null without a year."""
    return F.concat(F.lit(YEAR_SLOT), year.cast("string"))


def non_null_slots(slots: Iterable[Column]) -> Column:
    """Return an array of the non-null slots. Pass them from broadest to narrowest scope."""
    return F.array_compact(F.array(*slots).cast("array<string>"))


def replaceable_slots() -> Column:
    """Return the slots through which a claim can be replaced: its own plus ``WHOLE_TABLE``."""
    return F.array_union("slots", F.lit([WHOLE_TABLE]))


def delivery_key(prefix: str = "") -> Column:
    """Pack the delivery key columns into a struct for use as a null-safe join key."""
    return F.struct(*(f"{prefix}{name}" for name in DELIVERY_KEY_COLUMNS))


def is_loaded() -> Column:
    return F.col("load_state") == LOADED


def is_current() -> Column:
    return F.isnull("replaced_by") & F.isnull("dropped_by")


def is_rolled_back() -> Column:
    return F.col("dropped_by").eqNullSafe(run_struct(*BEFORE_ALL_RUNS))


def build_tombstone_claims(claims_df: DataFrame, attempt_id: str) -> DataFrame:
    """Build tombstones that hide the old rows of relocated claims by marking them as failed."""
    tombstone_cols = {
        "attempt": F.lit(attempt_id),
        "has_failed": F.lit(True),
        "dropped_by": F.struct(*RUN_KEY_COLUMNS),
    }
    return claims_df.withColumns(tombstone_cols)


def get_latest_states(records_df: DataFrame) -> DataFrame:
    """Return each claim's latest record. A claim can be created and replaced in the same commit."""
    sortable_df = records_df.withColumn(
        "order", F.struct(VERSION_COLUMN, "replaced_by")
    )
    return latest_per_key(sortable_df, _CLAIM_KEY_COLUMNS, ["order"]).drop("order")


def find_superseded_claims(
    current_df: DataFrame, replacements_df: DataFrame
) -> DataFrame:
    """Return the claims in ``current_df`` that a later run in ``replacements_df`` supersedes.

    Sets ``replaced_by`` to the earliest such run, and the version to the first that contains both
    the claim and a replacement. Slots are first aggregated to one row per run, so each claim joins
    to at most one row per slot.
    """
    slot_keys = ["target_table", "slot"]
    run_key = F.struct(*RUN_KEY_COLUMNS).alias("run")
    replaceable_df = current_df.filter(is_loaded()).select(
        "*", run_key, F.explode(replaceable_slots()).alias("slot")
    )
    claimed_slots_df = replacements_df.select(
        "target_table", F.explode("slots").alias("slot"), run_key, VERSION_COLUMN
    )
    runs_df = claimed_slots_df.unionByName(
        replaceable_df.select(*slot_keys, "run"), allowMissingColumns=True
    )
    runs_df = runs_df.groupBy(*slot_keys, "run").agg(
        F.min(VERSION_COLUMN).alias("taken_at")
    )
    slot_window = Window.partitionBy(*slot_keys).orderBy(F.desc("run"))
    later_runs_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    successors_df = runs_df.select(
        *slot_keys,
        "run",
        F.min(F.when(F.isnotnull("taken_at"), F.col("run")))
        .over(later_runs_window)
        .alias("ending_run"),
        F.min("taken_at").over(later_runs_window).alias("ended_at"),
    )
    superseded_df = replaceable_df.join(
        successors_df.filter(F.isnotnull("ended_at")), [*slot_keys, "run"]
    )
    first_successor_df = superseded_df.groupBy(*current_df.columns).agg(
        F.min("ending_run").alias("ending_run"), F.min("ended_at").alias("ended_at")
    )
    updates = {
        "replaced_by": F.col("ending_run"),
        VERSION_COLUMN: F.greatest(VERSION_COLUMN, "ended_at"),
    }
    return first_successor_df.withColumns(updates).select(*current_df.columns)


def get_states_as_of(claims_df: DataFrame, as_of_run: Column) -> DataFrame:
    """Return all claims as if no run after ``as_of_run`` had been loaded, preserving other columns.

    Claims from later runs are rolled back, and the claims they replaced or dropped are restored. A
    restored claim may still be superseded by a late-arriving delivery from an earlier run.
    """
    is_later = F.struct(*RUN_KEY_COLUMNS) > as_of_run
    is_stored = ~F.col("has_failed")
    replaced_by = F.col("replaced_by")
    dropped_by = F.col("dropped_by")
    is_retained = is_stored & F.coalesce(dropped_by > as_of_run, F.lit(True))
    sort_key = F.when(is_retained, F.struct(dropped_by.isNull(), VERSION_COLUMN))
    is_latest_attempt = F.col("attempt") == F.max_by("attempt", sort_key).over(
        Window.partitionBy(*DELIVERY_KEY_COLUMNS)
    )
    should_restore = (
        ~is_later
        & is_retained
        & is_latest_attempt
        & (F.greatest(replaced_by, dropped_by) > as_of_run)
    )
    flagged_df = claims_df.withColumn("stays", ~should_restore.eqNullSafe(True))
    skip_restore = F.col("stays")
    rollback_marker = F.when(is_later & is_stored, run_struct(*BEFORE_ALL_RUNS))
    updates = {
        "replaced_by": F.when(skip_restore | (replaced_by <= as_of_run), replaced_by),
        "dropped_by": rollback_marker.when(skip_restore, dropped_by),
    }
    states_df = materialize(flagged_df.withColumns(updates), "states")
    superseded_df = find_superseded_claims(
        states_df.filter(~skip_restore & is_current()),
        states_df.filter(dropped_by.isNull()),
    )
    return get_latest_states(states_df.unionByName(superseded_df)).select(
        *claims_df.columns
    )
