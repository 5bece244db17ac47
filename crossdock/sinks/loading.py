"""Transactional warehouse loads: write all rows, then commit each run by writing only claims."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.commits import VERSION_COLUMN
from crossdock.sinks.claims import (
    LOADED,
    QUARANTINE,
    RUN_KEY_COLUMNS,
    RUN_TYPE,
    delivery_key,
    replaceable_slots,
    is_current,
    is_loaded,
    find_superseded_claims,
    non_null_slots,
)
from crossdock.sinks.warehouse import Warehouse, part_folder, to_storage_format
from crossdock.sources.literals import create_local_df
from crossdock.storage import materialize, materialize_with_count


class LoadTransaction:
    """Loads deliveries into a warehouse. No table changes are visible until :meth:`commit`.

    A deliveries DataFrame has the ``DELIVERY_KEY_COLUMNS`` plus ``slots``, ``listing``,
    ``content``, ``load_layout`` and ``line_count``. Existing claims that match
    ``truncate_condition`` are dropped from every table that receives a delivery.
    """

    def __init__(
        self, warehouse: Warehouse, truncate_condition: Column | None = None
    ) -> None:
        self._warehouse = warehouse
        self._truncating = truncate_condition
        self.attempt = uuid.uuid4().hex
        self._version = warehouse.log.version()
        self._known = warehouse.claims().filter(F.isnull("dropped_by"))

    @property
    def is_first(self) -> bool:
        return not self._version

    def number_for(self, entries_df: DataFrame) -> int:
        """Return the last load's number if the entries retry or resume it, otherwise the next one.

        The entries start a new load if any of their runs has stored a delivery they don't list.
        """
        if self.is_first or not (
            last_load_no := self._known.agg(F.max("load_no")).first()[0]
        ):
            return 1
        stored_df = self._known.filter(F.col("load_no") == last_load_no).join(
            entries_df, "run_no", "left_semi"
        )
        unlisted_df = stored_df.join(
            entries_df, ["run_no", "entry_no", "listing"], "left_anti"
        )
        return last_load_no if unlisted_df.isEmpty() else last_load_no + 1

    def unstored(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the deliveries that no earlier job has committed with the same content."""
        join_keys = ["delivery", "listing", "content"]
        return (
            _with_delivery_key(deliveries_df)
            .join(_with_delivery_key(self._known), join_keys, "left_anti")
            .drop("delivery")
        )

    def store(self, layout_digest: str, typed_df: DataFrame) -> None:
        """Write all typed rows for one layout. Safe to retry on failure."""
        self._warehouse.write(layout_digest, self.attempt, to_storage_format(typed_df))

    def with_errors(self, deliveries_df: DataFrame, errors_df: DataFrame) -> DataFrame:
        """Add the ``error`` of each failed ``entry_no`` and propagate it to dependent entries.

        When several entries of a run jointly replace a year, a snapshot or a file, the existing
        rows are retained until all of those entries can be loaded.
        """
        slot_keys = ["target_table", "slot"]
        run_key = F.struct(*RUN_KEY_COLUMNS).alias("run")
        slot_cols = (
            "target_table",
            F.explode(replaceable_slots()).alias("slot"),
            run_key,
        )
        current_slots_df = self._known.filter(is_current() & is_loaded()).select(
            *slot_cols
        )
        all_slots_df = current_slots_df.union(deliveries_df.select(*slot_cols))
        first_runs_df = all_slots_df.groupBy(*slot_keys).agg(
            F.min("run").alias("first")
        )
        broadest_slots_df = deliveries_df.select(
            "entry_no", "target_table", F.get("slots", 0).alias("slot"), run_key
        )
        replacements_df = materialize(
            broadest_slots_df.join(first_runs_df, slot_keys).filter("first < run"),
            "replacing",
        )
        error_count, previous_count = errors_df.count(), 0
        while error_count > previous_count:
            failed_groups = replacements_df.join(errors_df, "entry_no").groupBy(
                *slot_keys, "run"
            )
            error_prefix = F.format_string("held back with entry %d", F.min("entry_no"))
            slot_errors_df = failed_groups.agg(
                F.concat_ws(": ", error_prefix, F.min("error")).alias("error")
            )
            blocked_df = replacements_df.join(errors_df, "entry_no", "left_anti").join(
                slot_errors_df, [*slot_keys, "run"]
            )
            all_errors_df = errors_df.union(
                blocked_df.groupBy("entry_no").agg(F.min("error"))
            )
            previous_count, (errors_df, error_count) = (
                error_count,
                materialize_with_count(all_errors_df, "errors", F.lit(True)),
            )
        return deliveries_df.join(errors_df, "entry_no", "left")

    def commit(
        self, deliveries_df: DataFrame, run_numbers: Iterable[int], *, replacing: bool
    ) -> None:
        """Commit claims for the stored rows in ascending run order, one atomic commit per run.

        Deliveries with an ``error`` change no table. Set ``replacing`` if any delivery has slots.
        """
        version_by_run = {
            run_no: self._version + n
            for n, run_no in enumerate(sorted(run_numbers), start=1)
        }
        if not version_by_run:
            return
        versions_df = create_local_df(
            self._warehouse.spark,
            version_by_run.items(),
            f"run_no int, {VERSION_COLUMN} int",
        )
        records_df = self._claims_of(deliveries_df.join(versions_df, "run_no"))
        replacing &= not self.is_first or len(version_by_run) > 1
        if replacing or not self.is_first:
            records_df = materialize(records_df, "claims")
        new_df = current_df = replacements_df = records_df.filter("NOT has_failed")
        if not self.is_first:
            existing_df = self._with_drops(records_df)
            is_retained = F.isnull("dropped_by")
            records_df = records_df.unionByName(existing_df.filter(~is_retained))
            current_df = new_df.unionByName(existing_df.filter(is_current()))
            # A claim that is only being reloaded keeps its slots until its successor is committed.
            retained_df = (
                self._known
                if self._truncating is None
                else existing_df.filter(is_retained)
            )
            replacements_df = new_df.unionByName(retained_df)
        if replacing:
            records_df = records_df.unionByName(
                find_superseded_claims(current_df, replacements_df)
            )
        commit_versions = range(
            self._version + 1, self._version + len(version_by_run) + 1
        )
        self._warehouse.log.commit_each(
            records_df.hint("rebalance", VERSION_COLUMN), commit_versions
        )

    def _claims_of(self, deliveries_df: DataFrame) -> DataFrame:
        """Build claims, marking those of failed deliveries as dropped to hide any rows written."""
        quarantine_counts_df = (
            _with_delivery_key(self._warehouse.quarantined_in(self.attempt))
            .groupBy("delivery")
            .count()
        )
        with_counts_df = (
            _with_delivery_key(deliveries_df)
            .join(quarantine_counts_df, "delivery", "left")
            .fillna(0, ["count"])
        )
        counts_by_state = F.create_map(
            F.lit(LOADED),
            F.col("line_count") - F.col("count"),
            F.lit(QUARANTINE),
            F.col("count"),
        )
        has_failed = (
            F.isnotnull("error") if "error" in deliveries_df.columns else F.lit(False)
        )
        claim_cols = {
            "attempt": F.lit(self.attempt),
            "slots": F.when(is_loaded(), F.col("slots")).otherwise(F.array()),
            "part": part_folder(self.attempt),
            "has_failed": has_failed,
            "replaced_by": F.lit(None).cast(RUN_TYPE),
            "dropped_by": F.when(has_failed, F.struct(*RUN_KEY_COLUMNS)),
        }
        exploded_df = with_counts_df.select(
            "*", F.explode(counts_by_state).alias("load_state", "row_count")
        )
        claims_df = exploded_df.filter(
            is_loaded() | (F.col("row_count") > 0)
        ).withColumns(claim_cols)
        return claims_df.select(*self._known.columns)

    def _with_drops(self, claims_df: DataFrame) -> DataFrame:
        """Return the existing claims, marking as dropped those the new claims reload or truncate."""
        new_df = claims_df.filter("NOT has_failed")
        failed_df = claims_df.filter("has_failed")
        first_commit = F.min(
            F.struct(VERSION_COLUMN, F.struct(*RUN_KEY_COLUMNS).alias("run"))
        ).alias("ending")
        existing_df = _with_delivery_key(self._known)
        join_key = "delivery"
        is_droppable = F.lit(True)
        if self._truncating is not None:
            exempt_df = (
                _with_delivery_key(failed_df)
                .select("delivery", F.lit(True).alias("is_spared"))
                .distinct()
            )
            existing_df = existing_df.join(exempt_df, "delivery", "left")
            join_key = "target_table"
            is_droppable = self._truncating & F.isnull("is_spared")
        joined_df = existing_df.join(
            _with_delivery_key(new_df).groupBy(join_key).agg(first_commit),
            join_key,
            "left",
        )
        drop_commit = F.when(is_droppable, F.col("ending"))
        updates = {
            "dropped_by": drop_commit["run"],
            VERSION_COLUMN: F.coalesce(drop_commit[VERSION_COLUMN], VERSION_COLUMN),
        }
        return joined_df.withColumns(updates).select(*self._known.columns)


def build_unlisted_deliveries(files_df: DataFrame, *slots: Column) -> DataFrame:
    """Build deliveries with the given slots and null digests for files not in any manifest."""
    null_digests = dict.fromkeys(("listing", "content"), F.lit(None).cast("bigint"))
    return files_df.withColumns({**null_digests, "slots": non_null_slots(slots)})


def _with_delivery_key(df: DataFrame) -> DataFrame:
    return df.withColumn("delivery", delivery_key())
