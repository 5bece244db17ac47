"""Pure-Python reference models of table contents after multiple loads or a repair."""

from __future__ import annotations

from collections import Counter, defaultdict, namedtuple
from copy import copy
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256
from itertools import count, groupby, zip_longest

from tests.models import items, loads
from tests.models import terms as t

Line = namedtuple("Line", "place status text year file amount")


def _texts(entry, columns, path, seq_no, line, before):
    """Return a line's string value per column, and its cells to pass as the next `before`."""
    job_type = entry.job_type.upper()
    type_code = entry.type_code.upper()
    type_code = type_code if job_type == "ADD_SEQ" else None
    cells = line.split(",")
    column_names = [column.column_name.lower() for column in columns]
    if type_code == "R05":
        cells = loads.normalize_sale_slip_cells(entry, cells)
    elif type_code == "R27" and len(cells) >= 4:
        cells.insert(3, loads.file_date(entry))
    elif type_code == "I34" and (
        t.get_cell(cells, 4),
        t.get_cell(cells, 7),
        t.get_cell(before, 4),
    ) == ("01", "00000", "00"):
        cells[7] = (
            t.get_cell(before, 7) if t.get_cell(before, 5) == cells[5] else cells[7]
        )
    values = loads.map_cells_by_position(entry, columns, path, seq_no, cells)
    if job_type == "ADD_SEQ_AND_DATE":
        year_index = max(
            index for index, name in enumerate(column_names) if name != "file_name"
        )
        values[year_index] = str(loads.fiscal_year(entry))
    for index, column in enumerate(columns):
        if (
            type_code in ("I34", "M03")
            and column.data_type == "numeric"
            and column.numeric_scale
        ):
            values[index] = str(t.implied(values[index], *loads.size(column)))
    return values, cells


def _get_lines_and_replace_keys(rows, entry, known):
    columns = rows.columns("stage", entry.table_name)
    column_names = [column.column_name.lower() for column in columns]
    job_type, year = entry.job_type.upper(), None
    reject_status = (
        "refused"
        if (job_type, entry.type_code.upper()) == ("ADD_SEQ", "M041")
        else None
    )
    if reject_status and loads.resolve_sibling_column_order(rows, entry) is not None:
        reject_status = None
    if job_type == "ADD_SEQ_AND_DATE" and not (year := loads.fiscal_year(entry)):
        reject_status = "no_date"
    amount_indexes = [
        i
        for i, c in enumerate(columns)
        if (column_names[i], c.data_type) == ("amount", "numeric")
    ]

    lines, file_keys = [], set()
    for folder, name, path in loads.get_entry_files(rows, entry):
        file_key = path if "file_name" in column_names else None
        previous_cells = []
        file_keys.add(file_key)
        for seq_no, line_no, line in rows.data_lines(folder, name):
            values, previous_cells = _texts(
                entry, columns, path, seq_no, line, previous_cells
            )
            key = entry.entry_no, seq_no if job_type == "ADD_SEQ_AND_GROUP" else line_no
            text = (
                None
                if reject_status
                else known.get(key, loads.row_text(columns, values))
            )
            if text is not None and key in known:
                values = text.split("|")
            amount = sum(
                t.decimal(values[i], *loads.size(columns[i]))
                for i in amount_indexes[:1]
            )
            status = reject_status or ("bad_cell" if text is None else "loaded")
            location = entry.entry_no, folder, name, line_no
            lines.append(Line(location, status, text, year, file_key, amount))
    is_full_refresh = entry.type_code.upper() in ("M03", "M04", "M32", "I34", "I28")
    return lines, (
        set() if reject_status else {year, *file_keys, is_full_refresh} - {None, False}
    )


def _replay_runs(rows):
    """Yield the existing, retained and incoming lines for each run and table."""
    special_layout_rows = (
        *loads.fixed_width_load(rows),
        *loads.sibling_layout_load(rows),
    )
    parsed_text_by_key = {row[:2]: row[2] for row in special_layout_rows}
    read_entry_nos = {row[0] for row in loads.manifest_load(rows) if row[2] == "read"}
    lines_by_table = defaultdict(list)

    def get_group_key(entry):
        return entry.run_no, entry.table_name.lower()

    entries = sorted(
        (entry for entry in rows.entries() if entry.entry_no in read_entry_nos),
        key=get_group_key,
    )
    for (run_no, table), group in groupby(entries, get_group_key):
        batches = [
            _get_lines_and_replace_keys(rows, entry, parsed_text_by_key)
            for entry in group
        ]
        replace_keys = set().union(*(keys for _, keys in batches))
        existing, incoming = lines_by_table[table], [
            line for lines, _ in batches for line in lines
        ]
        retained = [
            x
            for x in existing
            if x.text is None or not replace_keys & {True, x.year, x.file}
        ]
        lines_by_table[table] = retained + incoming
        yield run_no, table, existing, retained, incoming


def manifest_table_contents(rows):
    lines_by_table = {
        table: retained + incoming
        for _, table, _, retained, incoming in _replay_runs(rows)
    }
    return (
        (*x.place, table, x.status, x.text)
        for table, lines in lines_by_table.items()
        for x in lines
    )


def database_redelivery_replace(rows):
    for run_no, table, *groups in _replay_runs(rows):
        existing, retained, incoming = (
            [x.amount for x in lines if x.text is not None] for lines in groups
        )
        total_amount = Decimal(sum(retained + incoming)).to_integral_value(
            ROUND_HALF_UP
        )
        counts = (
            len(existing),
            len(existing) - len(retained),
            len(incoming),
            len(retained + incoming),
        )
        yield run_no, table, *counts, total_amount


def database_master_migration(rows):
    records = [row[3:12] for row in items.item_master_workbook_load(rows)]
    records += [row[3:12] for row in items.change_csv_load(rows)]
    item_cls = namedtuple("Item", "data_no code1 code2 item_name")
    migrated = copy(rows)
    item_master = [item_cls(*record[1:4], record[5]) for record in records]
    migrated.table = lambda name: (
        item_master if name == "item_master" else rows.table(name)
    )

    xref_rows = [row[1:] for row in rows.table("item_xref")]
    xref_rows += [row[2:] for row in items.item_xref_workbook_load(rows)]
    xref_rows += [
        r[3:] for r in items.item_code_convert_append(migrated) if r[2] == "insert"
    ]
    yield from (("item_master", t.to_pipe_delimited(record)) for record in records)
    yield from (("item_xref", t.to_pipe_delimited(xref_row)) for xref_row in xref_rows)
    for kind, branch, old_code, new_code, site in items.branch_code_map_load(rows):
        yield f"{kind}_map", t.to_pipe_delimited((site, branch, old_code, new_code))


def database_dump_reload(rows):
    rows_by_table = defaultdict(list)
    for load in (loads.tsv_folder_stream_load, loads.bar_folder_stream_load) * 2:
        lines = list(load(rows))
        for table in {table for _, _, table, _ in lines}:
            if load is loads.tsv_folder_stream_load or not table.startswith(
                "rendayall."
            ):
                rows_by_table[table] = []
        for _, _, table, text in lines:
            rows_by_table[table].append(text)
    return (
        (table, *item)
        for table, texts in rows_by_table.items()
        for item in Counter(texts).items()
    )


def table_delta_repair(rows):
    rows_by_key = defaultdict(lambda: ([], []))
    for side, name in enumerate(("trade_ledger", "trade_ledger_new")):
        for row in sorted(rows.table(name)):
            rows_by_key[row[1:15]][side].append(row)
    pairs = [pair for sides in rows_by_key.values() for pair in zip_longest(*sides)]
    for old, new in pairs:
        if new:
            yield new.seq_no, (
                "kept" if old else "deleted"
            ), old and old.seq_no, t.to_pipe_delimited(new[1:])
    seq_nos = count(
        max((row.seq_no for row in rows.table("trade_ledger_new")), default=0) + 1
    )
    for old in sorted(old for old, new in pairs if not new):
        yield next(seq_nos), "inserted", old.seq_no, t.to_pipe_delimited(old[1:])


def table_checksum_tree(rows):
    buckets = defaultdict(lambda: [0, 0, 0, 0])
    for side, name in enumerate(("trade_ledger", "trade_ledger_new")):
        for row in rows.table(name):
            cells = (
                "" if x is None else f"{len(t.shown(x))}:{t.shown(x)}"
                for x in row[1:15]
            )
            digest = sha256("|".join(cells).encode()).hexdigest()
            for level in range(5):
                buckets[level, digest[:level]][side] += 1
                buckets[level, digest[:level]][2 + side] += int(digest[-12:], 16)
    return (
        (*key, *totals, totals[::2] != totals[1::2]) for key, totals in buckets.items()
    )


def build_load_history(rows, manifests):
    """Return the load history after loading the manifests in order, each as a separate run."""
    entries = [
        entry._replace(run_no=load_no, entry_no=(load_no, entry.entry_no))
        for load_no, manifest in enumerate(manifests, start=1)
        for entry in manifest
    ]
    replay_inputs = copy(rows)
    replay_inputs.table = lambda name: (
        entries if name == "job_manifest" else rows.table(name)
    )
    loaded_counts, replaced_by = Counter(), {}
    for load_no, table, existing, retained, incoming in _replay_runs(replay_inputs):
        existing, retained, incoming = (
            [(*x.place[0], *x.place[1:3], table) for x in lines if x.text is not None]
            for lines in (existing, retained, incoming)
        )
        loaded_counts.update(incoming)
        replaced_by |= dict.fromkeys(set(existing) - set(retained), load_no)
    return [
        (*k, n, 0 if k in replaced_by else n, replaced_by.get(k))
        for k, n in loaded_counts.items()
    ]
