"""Reference manifest loads, dump loads and host file reports, computed per line and per run."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import groupby

from tests.models import terms as t
from tests.models.terms import EOF_MARKER, LOAD_TIME, get_cell

TIMESTAMP_TYPE = "timestamp without time zone"
JOB_TYPES = (
    "ADD_SEQ",
    "ADD_SEQ_AND_GROUP",
    "ADD_SEQ_AND_DATE",
    "ADD_SEQ_AND_JOIN_DAYS",
)
SPECIAL_TYPE_CODES = ("R05", "R27", "M041", "I34", "M03")


def size(column):
    return column.numeric_precision or 38, column.numeric_scale or 0


def row_text(columns, raw_values):
    values = []
    for column, text in zip(columns, raw_values, strict=True):
        value = text
        if column.data_type == "numeric":
            value = t.decimal(text, *size(column))
        elif column.data_type == "integer" and (value := t.parse_integer(text)) is None:
            return None
        elif column.data_type == TIMESTAMP_TYPE:
            if t.is_malformed_dash_time(text):
                return None
            value = t.parse_strict_time(text)
        values.append(value)
    return t.to_pipe_delimited(values)


def has_sequence(columns):
    return (
        columns[0].column_name.lower() == "seq_no"
        or "レコード" in columns[0].column_name
    )


def get_entry_lines(rows, entry):
    return rows.data_lines(entry.folder, entry.file_names)


def exists(rows, entry):
    return (entry.folder, entry.file_names) in rows.host_bytes


def get_entry_files(rows, entry):
    """Return (folder, name, source path) for each file referenced by a manifest entry."""
    if entry.job_type.upper() != "ADD_SEQ_AND_JOIN_DAYS":
        return [(entry.folder, entry.file_names, entry.file_names)] * exists(
            rows, entry
        )
    site_letter = entry.table_name[len(entry.type_code) :][:1].upper().replace("_", "H")
    prefix = f"{entry.folder}/" if entry.folder else ""
    root = prefix + t.SITE_NAME_BY_LETTER.get(site_letter, "その他")
    return [
        (folder, name, f"{folder}/{name}"[len(prefix) :])
        for folder, name in rows.host_bytes
        if f"{folder}/".startswith(f"{root}/")
        and name.lower() in entry.file_names.lower().split(",")
    ]


def manifest_load(rows):
    for entry in rows.entries():
        files, status = [], "ignored"
        if entry.job_type.upper() in JOB_TYPES:
            status = "no_table"
            if rows.columns("stage", entry.table_name):
                files = get_entry_files(rows, entry)
                status = "read" if files else "no_file"
        line_count = sum(
            len(rows.data_lines(folder, name)) for folder, name, _ in files
        )
        yield entry.entry_no, entry.table_name.lower(), status, len(files), line_count


def unlisted_file_report(rows):
    load_entries = (
        entry for entry in rows.entries() if entry.job_type.upper() in JOB_TYPES
    )
    listed_files = {
        file[:2] for entry in load_entries for file in get_entry_files(rows, entry)
    }
    return (
        (*file, len(rows.data_lines(*file)))
        for file in rows.host_bytes.keys() - listed_files
    )


def iter_standard_entries(rows):
    for entry in rows.entries("ADD_SEQ"):
        columns = rows.columns("stage", entry.table_name)
        if columns and entry.type_code.upper() not in SPECIAL_TYPE_CODES:
            yield entry, columns


def map_cells_by_position(entry, columns, path, seq_no, cells):
    defaults = dict.fromkeys(("insert_user_id", "partition_flag"), entry.table_name)
    defaults |= dict.fromkeys(("insert_sys_date", "upd_sys_date"), LOAD_TIME)
    cells = [str(seq_no), *cells] if has_sequence(columns) else [*cells, ""]
    values = []
    for index, column in enumerate(columns):
        name = column.column_name.lower()
        text = cells[index] if index < len(cells) else defaults.get(name, "")
        values.append(path if name == "file_name" else text)
    return values


def catalog_typed_load(rows):
    for entry, columns in iter_standard_entries(rows):
        for seq_no, _, line in get_entry_lines(rows, entry):
            values = map_cells_by_position(
                entry, columns, entry.file_names, seq_no, line.split(",")
            )
            yield entry.entry_no, seq_no, row_text(columns, values)


def normalize_sale_slip_cells(entry, cells):
    month = entry.file_names[4:8]
    if re.fullmatch("[0-9]{4}", month) and int(month) >= 2310 and len(cells) >= 30:
        return [
            *cells[:9],
            "0",
            cells[18],
            cells[19],
            "0",
            cells[20],
            cells[21],
            cells[25],
            cells[29],
        ]
    return cells


def layout_cutover_load(rows):
    for entry in rows.entries("ADD_SEQ", "R05"):
        for seq_no, _, line in get_entry_lines(rows, entry):
            cells = normalize_sale_slip_cells(entry, line.split(","))
            values = (
                t.decimal(get_cell(cells, i), 11) if 8 <= i < 15 else get_cell(cells, i)
                for i in range(17)
            )
            yield entry.entry_no, seq_no, entry.file_names, *values


def file_date(entry):
    date = entry.file_names[4:10]
    return date[:4] + "01" if date.endswith(".c") else date


def file_date_insert_load(rows):
    for entry in rows.entries("ADD_SEQ", "R27"):
        date = file_date(entry)
        for seq_no, _, line in get_entry_lines(rows, entry):
            cells = line.split(",")
            prefix = (
                get_cell(cells, 0),
                get_cell(cells, 1),
                get_cell(cells, 2),
                date if len(cells) >= 4 else "",
            )
            measures = t.decimal(get_cell(cells, 3), 11), t.decimal(
                get_cell(cells, 4), 11
            )
            yield entry.entry_no, seq_no, entry.file_names, *prefix, *measures


def _get_sibling_column_names(rows, entry):
    columns = rows.columns("stage", entry.table_name)
    return [column.column_name.lower().replace("m041", "m04") for column in columns[1:]]


def resolve_sibling_column_order(rows, entry):
    """Return the sibling table's column names, or None if one the target table needs is missing."""
    sibling_columns = rows.columns(
        "stage", entry.table_name.lower().replace("m041", "m04")
    )
    order = [column.column_name.lower() for column in sibling_columns]
    return (
        order
        if set(_get_sibling_column_names(rows, entry)) <= {*order, "file_name"}
        else None
    )


def sibling_layout_load(rows):
    for entry in rows.entries("ADD_SEQ", "M041"):
        columns = rows.columns("stage", entry.table_name)
        order, names = resolve_sibling_column_order(
            rows, entry
        ), _get_sibling_column_names(rows, entry)
        if not columns or order is None:
            continue
        for _, line_no, line in get_entry_lines(rows, entry):
            values = (
                (
                    entry.file_names
                    if name == "file_name"
                    else get_cell(line.split(","), order.index(name))
                )
                for name in names
            )
            date = "20" + entry.file_names[4:10]
            yield entry.entry_no, line_no, row_text(columns, [date, *values])


def carry_forward_load(rows):
    for entry in rows.entries("ADD_SEQ", "I34"):
        prev = None
        for seq_no, _, line in get_entry_lines(rows, entry):
            cells = [get_cell(line.split(","), i) for i in range(10)]
            if prev and (cells[4], cells[7], prev[4], prev[5]) == (
                "01",
                "00000",
                "00",
                cells[5],
            ):
                cells[7] = prev[7]
            yield entry.entry_no, seq_no, *cells[:8], t.implied(
                cells[8], 9, 1
            ), t.implied(cells[9], 9, 2)
            prev = cells


def _width(column):
    if column.character_maximum_length is not None:
        return column.character_maximum_length
    if column.data_type in ("date", "timestamp", "datetime"):
        return 10
    digits = column.numeric_precision, column.numeric_scale
    return (
        sum(digits)
        if column.data_type in ("numeric", "decimal") and None not in digits
        else 0
    )


def fixed_width_load(rows):
    for entry in rows.entries("ADD_SEQ_AND_GROUP"):
        columns = rows.columns("stage", entry.table_name)
        site = t.SITE_NAME_BY_LETTER.get(
            entry.file_names[len(entry.type_code) :][:1].upper(), "その他"
        )
        for seq_no, _, line in get_entry_lines(rows, entry) if columns else ():
            values = [str(seq_no), site][: len(columns)]
            for column in columns[2:]:
                values.append(line[: _width(column)])
                line = line[_width(column) :]
            yield entry.entry_no, seq_no, row_text(columns, values)


def _parse_totals(line):
    cells = line.split(",")
    return (
        get_cell(cells, 0),
        get_cell(cells, 1),
        t.decimal(get_cell(cells, 2), 11),
        t.decimal(get_cell(cells, 3), 11),
    )


def daily_folder_load(rows):
    for entry in rows.entries("ADD_SEQ_AND_JOIN_DAYS"):
        for folder, name, path in get_entry_files(rows, entry):
            for seq_no, _, line in rows.data_lines(folder, name):
                yield entry.entry_no, path, seq_no, *_parse_totals(line)


def _replay_replace_runs(rows, entries, partition_key_fn):
    """Yield the lines that remain after each run overwrites the partitions its entries target."""
    partitions = {}
    loadable = [entry for entry in entries if entry.table_name and exists(rows, entry)]
    for _, run_entries in groupby(
        sorted(loadable, key=lambda e: e.run_no), key=lambda e: e.run_no
    ):
        run_partitions = defaultdict(list)
        for entry in run_entries:
            run_partitions[entry.table_name.lower(), partition_key_fn(entry)].append(
                entry
            )
        partitions |= run_partitions
    for (table, partition_key), latest_entries in partitions.items():
        for entry in latest_entries:
            for seq_no, _, line in get_entry_lines(rows, entry):
                yield (entry.entry_no, seq_no, table), partition_key, line


def fiscal_year(entry):
    match = re.match(
        "([0-9]{2})([0-9]{2})", entry.file_names[len(entry.type_code) + 1 :]
    )
    return match and 2000 + int(match[1]) - (match[2] in ("01", "02", "03"))


def fiscal_year_replace_load(rows):
    dated_entries = filter(fiscal_year, rows.entries("ADD_SEQ_AND_DATE"))
    for prefix, year, line in _replay_replace_runs(rows, dated_entries, fiscal_year):
        yield *prefix, year, *_parse_totals(line)


def snapshot_replace_load(rows):
    for prefix, _, line in _replay_replace_runs(
        rows, rows.entries("ADD_SEQ", "M03"), lambda _: None
    ):
        cells = [get_cell(line.split(","), i) for i in range(6)]
        yield *prefix, *cells[:4], t.implied(cells[4], 5, 2), t.decimal(cells[5], 11)


def file_replace_reload(rows):
    arrivals = rows.entries("ADD_SEQ", "R03")
    for prefix, name, line in _replay_replace_runs(
        rows, arrivals, lambda entry: entry.file_names
    ):
        cells = [get_cell(line.split(","), i) for i in range(8)]
        if not t.is_malformed_dash_time(cells[6]):
            parsed = (
                t.decimal(cells[4], 9, 2),
                t.decimal(cells[5], 11),
                t.parse_strict_time(cells[6]),
            )
            yield *prefix, name, cells[0], t.decimal(cells[1], 8), *cells[
                2:4
            ], *parsed, cells[7]


def sales_migration_end_to_end(rows):
    amounts_by_key = defaultdict(list)
    for _, _, name, shipper, date, *rest in layout_cutover_load(rows):
        branch = t.BRANCH_CODE_BY_LETTER.get(name[3:4].upper(), "99")
        year = int(date[:4]) if re.fullmatch("[0-9]{8}", date) else None
        code, code_map = t.plain(shipper), rows.code_map("shipper", branch)
        candidates = (new for old, new in code_map if code and t.plain(old) == code)
        amounts_by_key[branch, year, min(candidates, default=None)].append(rest[9])
    for key, amounts in amounts_by_key.items():
        yield *key, len(amounts), sum(amounts)


def _get_reject_reason(column, text):
    if column.data_type == "integer":
        return t.parse_integer(text) is None and "bad_integer"
    if column.data_type == "numeric":
        value = t.parse_number(t.trim(text))
        if value is None:
            return t.trim(text) and "bad_number"
        return t.fit_decimal(value, *size(column)) is None and "too_large"
    if column.data_type == TIMESTAMP_TYPE:
        return t.trim(text) and not t.parse_strict_time(text) and "bad_time"
    max_length = column.character_maximum_length
    return max_length is not None and len(text) > max_length and "too_long"


def load_reject_report(rows):
    for entry, columns in iter_standard_entries(rows):
        for _, line_no, line in get_entry_lines(rows, entry):
            for column, text in zip(columns[has_sequence(columns) :], line.split(",")):
                if column.column_name.lower() != "file_name" and (
                    reason := _get_reject_reason(column, text)
                ):
                    location = (
                        entry.entry_no,
                        line_no,
                        column.ordinal_position,
                        column.column_name,
                    )
                    yield *location, reason, text


def host_file_intake_report(rows):
    for file, raw_lines in rows.host_bytes.items():
        lines = [line for _, _, line in rows.data_lines(*file)]
        cell_counts = [len(line.split(",")) for line in lines]
        yield (
            *file,
            len(raw_lines),
            len(raw_lines) - len(lines),
            lines.count(""),
            sum("\ufffd" in line for line in lines),
            len(lines)
            - len({raw for _, raw in raw_lines if EOF_MARKER.encode() not in raw}),
            min(cell_counts, default=None),
            max(cell_counts, default=None),
            max(
                (len(t.split_and_drop_trailing_empty(line, ",")) for line in lines),
                default=None,
            ),
            max(map(len, lines), default=None),
        )


def host_folder_read(rows):
    for file in rows.host_bytes:
        valid_lines = (
            line for _, line in rows.host_file(*file) if not re.search("[\r\n]", line)
        )
        for position, line in enumerate(valid_lines, start=1):
            yield *file, position, line


def _count_arrival_cells(rows, *indexes):
    return Counter(
        get_cell(line.split(","), index)
        for folder, name in rows.host_bytes
        if name.startswith("R03")
        for _, _, line in rows.data_lines(folder, name)
        for index in indexes
    ).items()


def number_policy_compare(rows):
    for text, count in _count_arrival_cells(rows, 4, 5):
        parsed = (
            t.decimal(text, 18, 2),
            t.decimal(text, 18, 2, trimmed=False),
            t.parse_integer(text),
        )
        yield text, count, *parsed, t.implied(text, 18, 2), t.implied(
            text, 18, 2, exact=True
        )


def timestamp_policy_compare(rows):
    parsers = {"dash": t.dash_time, "slash": t.slash_time, "serial": t.serial_time}
    for text, count in _count_arrival_cells(rows, 6):
        fmt = next((name for name, parse in parsers.items() if parse(text)), "none")
        yield text, count, fmt, t.parse_strict_time(text), t.is_malformed_dash_time(
            text
        ), t.parse_lenient_time(text)


def redelivered_file_compare(rows):
    def count_line_occurrences(entry):
        raw_lines = rows.host_bytes[entry.folder, entry.file_names]
        return Counter(raw for _, raw in raw_lines if EOF_MARKER.encode() not in raw)

    loadable = [entry for entry in rows.entries("ADD_SEQ") if exists(rows, entry)]
    for entry in loadable:
        earlier_entries = [
            other
            for other in loadable
            if other.run_no < entry.run_no and other.file_names == entry.file_names
            if other.table_name.lower() == entry.table_name.lower()
        ]
        if earlier_entries:
            previous = max(
                earlier_entries, key=lambda other: (other.run_no, other.entry_no)
            )
            old = count_line_occurrences(previous)
            new = count_line_occurrences(entry)
            counts = (old & new).total(), (old - new).total(), (new - old).total()
            yield entry.entry_no, previous.entry_no, entry.file_names, *counts


def _load_dump_files(rows, folder, separator, defaults, fill_blank_flag):
    for name, line_no, line in rows.work(folder):
        table_match = re.match("([^_]*)_([^_.]*)", name.lower())
        columns = rows.columns(*table_match.groups()) if table_match else []
        if not columns:
            continue
        cells = t.split_and_drop_trailing_empty(line, separator)
        values = []
        for index, column in enumerate(
            c for c in columns if c.column_name.lower() != "seq_no"
        ):
            key = column.column_name.lower()
            is_missing = index >= len(cells)
            value = defaults.get(key, "") if is_missing else cells[index]
            if key == "partition_flag" and (
                is_missing or fill_blank_flag and not t.strip(value)
            ):
                value = table_match[2].upper()
            if column.data_type == "numeric":
                value = t.decimal(value, *size(column), trimmed=False)
            elif column.data_type == TIMESTAMP_TYPE:
                value = t.parse_lenient_time(value)
            values.append(value)
        yield name, line_no, ".".join(table_match.groups()), t.to_pipe_delimited(values)


def tsv_folder_stream_load(rows):
    timestamps = dict.fromkeys(("insert_sys_date", "upd_sys_date"), LOAD_TIME)
    return _load_dump_files(
        rows, "tsv_dump", "\t", {"insert_job_id": "tsv_load", **timestamps}, True
    )


def bar_folder_stream_load(rows):
    return _load_dump_files(rows, "bar_dump", "|", {}, False)
