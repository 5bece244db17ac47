"""Registry of all jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from crossdock.plans.codes import maps, recoding, sales
from crossdock.plans.exports import cutover, delivery, slices, transfers
from crossdock.plans.files import (
    handover,
    landing,
    rerouting,
    rewrites,
    searches,
    stocktaking,
)
from crossdock.plans.items import freight, master, xref
from crossdock.plans.loads import (
    catalog_loads,
    database_loads,
    declared_loads,
    history,
    rollback,
    vetting,
)
from crossdock.plans.masters import (
    arrivals,
    buyers,
    carriers,
    contacts,
    shippers,
    varieties,
)
from crossdock.plans.reconcile import (
    comparisons,
    estimates,
    repair,
    text_trips,
    versions,
)
from crossdock.streaming import dumps, ledger, lines

_ALL_JOBS = (
    stocktaking.delivery_file_inventory,
    landing.land_host_files,
    landing.land_work_files,
    landing.land_code_maps,
    landing.land_manifests,
    landing.land_workbook_files,
    landing.land_sheet_cells,
    landing.land_place_rules,
    landing.land_catalog,
    handover.text_output_assemble,
    handover.host_folder_read,
    rerouting.branch_file_reroute,
    rewrites.comma_to_space_rewrite,
    rewrites.blank_column_rewrite,
    rewrites.split_column_rewrite,
    rewrites.kana_text_insert,
    searches.master_key_extract,
    searches.master_code_search,
    searches.branch_code_search,
    catalog_loads.manifest_load,
    catalog_loads.manifest_table_contents,
    history.successive_manifest_load,
    rollback.warehouse_changes,
    rollback.warehouse_rollback,
    catalog_loads.catalog_typed_load,
    catalog_loads.fixed_width_load,
    catalog_loads.sibling_layout_load,
    declared_loads.layout_cutover_load,
    declared_loads.file_date_insert_load,
    declared_loads.carry_forward_load,
    declared_loads.daily_folder_load,
    declared_loads.fiscal_year_replace_load,
    declared_loads.snapshot_replace_load,
    declared_loads.file_replace_reload,
    database_loads.database_redelivery_replace,
    database_loads.database_master_migration,
    vetting.catalog_table_specs,
    vetting.host_file_intake_report,
    vetting.unlisted_file_report,
    vetting.load_reject_report,
    vetting.number_policy_compare,
    vetting.timestamp_policy_compare,
    vetting.redelivered_file_compare,
    maps.branch_code_map_load,
    maps.code_map_conflict_report,
    maps.code_chain_resolve,
    maps.partner_code_groups,
    recoding.unmapped_code_report,
    recoding.ledger_item_recode,
    sales.sales_migration_end_to_end,
    arrivals.arrival_master_recoded_build,
    arrivals.arrival_master_plain_build,
    arrivals.arrival_buyer_recode,
    arrivals.arrival_billing_carry,
    buyers.buyer_code_correction,
    buyers.buyer_diff_correction,
    buyers.staff_buyer_code_update,
    buyers.agent_code_pairing,
    carriers.carrier_master_build,
    carriers.carrier_master_uneven_union,
    contacts.partner_old_code_append,
    contacts.mail_master_build,
    contacts.mail_master_verify,
    shippers.shipper_group_code_default,
    shippers.place_longest_match,
    shippers.shipper_municipality_fill,
    shippers.shipper_payment_code_derive,
    varieties.variety_master_build,
    freight.workbook_cell_extract,
    freight.binary_xls_cell_extract,
    freight.freight_workbook_load,
    freight.freight_item_name_suggest,
    master.item_master_workbook_load,
    master.change_csv_load,
    master.change_csv_merge,
    master.item_class_suggest,
    xref.item_xref_workbook_load,
    xref.item_code_convert_append,
    slices.rule_file_export,
    slices.history_export_by_year,
    slices.history_export_business_year,
    slices.branch_export,
    slices.backup_and_whole_export,
    slices.full_table_dump,
    slices.ordered_table_readback,
    slices.changed_slice_reexport,
    delivery.export_file_handover,
    transfers.table_count_report,
    transfers.table_list_copy,
    transfers.database_batch_transfer,
    transfers.warehouse_publish,
    transfers.warehouse_compact,
    cutover.cross_database_cutover,
    comparisons.schema_compare,
    comparisons.table_compare,
    comparisons.table_compare_multiset,
    comparisons.table_checksum_tree,
    comparisons.checksum_tree_compare,
    comparisons.column_drift_report,
    comparisons.control_total_reconcile,
    repair.table_delta_repair,
    versions.table_patch_history,
    versions.table_repair_undo,
    versions.table_patch_fold,
    estimates.approx_code_cardinality,
    estimates.approx_amount_quantiles,
    estimates.approx_table_overlap,
    text_trips.charset_loss_report,
    text_trips.export_reload_reconcile,
    dumps.tsv_folder_stream_load,
    dumps.bar_folder_stream_load,
    dumps.database_dump_reload,
    dumps.resumable_dump_stream,
    ledger.ledger_recode_stream,
    ledger.slice_totals_stream,
    ledger.two_stream_difference,
    lines.land_work_stream,
    lines.address_chunk_stream,
    lines.key_difference_stream,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
