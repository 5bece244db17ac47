"""Reference item, workbook, code map and text round-trip jobs. Surrogate keys are omitted."""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter, defaultdict
from decimal import Context, Decimal
from functools import cache
from string import ascii_uppercase
from xml.etree import ElementTree

from tests.models import terms as t
from tests.models.terms import LOAD_TIME

COLUMN_LETTERS = [*ascii_uppercase, *("A" + letter for letter in ascii_uppercase)]


def _column_range(first, last):
    return COLUMN_LETTERS[COLUMN_LETTERS.index(first) : COLUMN_LETTERS.index(last) + 1]


def _strip_quotes(cell):
    return cell[1:-1] if len(cell) > 1 and cell[0] == cell[-1] == '"' else cell


def change_csv_load(rows):
    defaults = [None] * 10 + ["ITEM_MASTER", LOAD_TIME, "ITEM_MASTER"]
    for name, line_no, line in rows.work("change"):
        cells = line.split(",")
        cells = [*map(_strip_quotes, cells[cells[0] in ('"C"', '"U"') :])][:13]
        values = cells + defaults[len(cells) :]
        if t.parse_integer(values[0] or "", 64) is None or t.is_malformed_dash_time(
            values[11]
        ):
            continue
        values[0], values[11] = int(values[0]), t.parse_strict_time(values[11])
        for index, size in ((3, (12, 0)), (4, (12, 0)), (9, (7, 2))):
            values[index] = (
                None if values[index] is None else t.decimal(values[index], *size)
            )
        yield name, line_no, *values


def change_csv_merge(rows):
    items = {}
    for item in sorted(rows.table("item_master")):
        if None not in (key := (item.data_no, item.code1, item.code2)):
            items[key] = "kept", item.class_code, item.item_name, item.unit_weight
    existing_keys = set(items)
    for _, _, line in sorted(rows.work("change")):
        change_type, *_ = raw_cells = line.split(",")
        cells = [*map(_strip_quotes, raw_cells)]
        if len(cells) >= 11 and change_type in ('"C"', '"U"'):
            if all(re.fullmatch("[0-9]{1,12}", code) for code in cells[4:6]):
                key = cells[3], Decimal(cells[4]), Decimal(cells[5])
                action = "updated" if key in existing_keys else "inserted"
                items[key] = action, cells[6], cells[7], t.decimal(cells[10], 7, 2)
    return (key + values for key, values in items.items())


def item_master_workbook_load(rows):
    def parse_item(cells):
        values = list(cells)
        values[7] = values[7].rjust(48, "0")
        for index, size in ((2, (12, 0)), (3, (12, 0)), (8, (7, 2))):
            values[index] = t.decimal(values[index], *size, trimmed=False)
        return *values[:9], "\t".join(values[9:]), "ITEM_MASTER", "ITEM_MASTER"

    for workbook, sheet in rows.sheets("linked").items():
        for row_no, row in t.rows_while_nonempty(sheet, 3, "P"):
            yield workbook, "linked", row_no, *parse_item(
                row[c] for c in _column_range("P", "AV")
            )
    for workbook, sheet in rows.sheets("unlinked").items():
        for row_no, row in t.rows_until(sheet, 4, lambda row: row["L"] == "*"):
            row["L"], row["M"] = row["L"] or "HN", row["M"] or "D1"
            yield workbook, "unlinked", row_no, *parse_item(
                row[c] for c in _column_range("L", "AR")
            )


def item_xref_workbook_load(rows):
    change_sheets = [
        rows.sheets(name) for name in ("M05", "M05F", "M05K", "M05N", "M05Z")
    ]
    for name, start_row, columns in (
        ("linked", 3, "DEFKLMNO"),
        ("unlinked", 4, "NOQGHIJK"),
    ):
        for workbook, sheet in rows.sheets(name).items():
            for _, row in t.rows_until(sheet, start_row):
                code1, code2, item_name, *codes = (row[column] for column in columns)
                if "*" in (code1, code2):
                    break
                codes = [code or code1 for code in codes]
                item = t.decimal(code1, 12), t.decimal(code2, 12), item_name
                yield workbook, "base", *item, *(t.decimal(code, 12) for code in codes)
                for branch, code in enumerate(codes):
                    for _, change in t.rows_while_nonempty(
                        change_sheets[branch][workbook], 3, "A"
                    ):
                        old = t.plain(change["A"])
                        new = t.plain(change["E"])
                        if old and new and old == t.plain(code) and old != new:
                            extra_codes = [0] * 5
                            extra_codes[branch] = t.decimal(change["E"], 12)
                            yield workbook, "extra", *item, *extra_codes


def item_code_convert_append(rows):
    items = [
        i
        for i in rows.table("item_master")
        if i.data_no == "D1" and i.code1 is not None
    ]
    for name, line_no, line in rows.work("item_convert"):
        cells = t.split_and_drop_trailing_empty(line, "\t")
        matches = [
            item for item in items if len(cells) >= 5 and str(item.code1) == cells[3]
        ]
        if not matches:
            yield name, line_no, "short" if len(cells) < 5 else "unmatched", *[None] * 8
        for item in matches:
            code = cells[1].ljust(6, "0")
            valid = cells[0] in t.BRANCH_CODES and re.fullmatch("[0-9]{6,12}", code)
            codes = (
                int(code) if valid and branch == cells[0] else None
                for branch in t.BRANCH_CODES
            )
            status = "insert" if valid else "invalid"
            yield name, line_no, status, item.code1, item.code2, item.item_name, *codes


def _parse_cell_value(cell, shared_strings):
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "text", _extract_rich_text(cell.find("{*}is"))
    if not raw_value or cell_type == "e":
        return "text", ""
    if cell_type == "b":
        return "boolean", "true" if raw_value == "1" else "false"
    if cell_type == "n":
        context = Context(prec=400)
        value = Decimal(repr(float(raw_value))).quantize(
            Decimal("1e-16"), context=context
        )
        return "number", f"{context.normalize(context.plus(value)):f}"
    return "text", shared_strings[int(raw_value)] if cell_type == "s" else raw_value


def _extract_rich_text(elem):
    return "".join(
        node.text or "" for node in elem.findall("{*}t") + elem.findall("{*}r/{*}t")
    )


@cache
def _parse_workbook(content):
    """Return each sheet's cells keyed by (row, column letters), or None if the file is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ElementTree.ParseError):
        return None
    shared_strings = [
        _extract_rich_text(elem) for elem in parts.get("xl/sharedStrings.xml", ())
    ]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    sheets = {}
    for sheet in parts["xl/workbook.xml"].findall(".//{*}sheet"):
        rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
        cells = sheets[sheet.get("name")] = {}
        for cell in parts["xl/" + targets[rel_id].removeprefix("/xl/")].findall(
            ".//{*}c"
        ):
            column, row_no = re.fullmatch("([A-Z]+)([0-9]+)", cell.get("r")).groups()
            cell_type, text = _parse_cell_value(cell, shared_strings)
            if text:
                cells[int(row_no), column] = (
                    cell_type,
                    cell.find("{*}f") is not None,
                    text,
                )
    return sheets


def _iter_workbooks(rows):
    for name, content in rows.table("workbook_files"):
        if ".xls" in name and _parse_workbook(content):
            yield name, _parse_workbook(content)


def workbook_cell_extract(rows):
    for name, sheets in _iter_workbooks(rows):
        for sheet, cells in sheets.items():
            yield from (
                (name, sheet, *address, *value) for address, value in cells.items()
            )


def _iter_freight_workbooks(rows):
    def to_grid(cells):
        sheet = defaultdict(lambda: defaultdict(str))
        for (row_no, column), (_, _, text) in cells.items():
            sheet[row_no][column] = text
        return sheet

    for name, sheets in _iter_workbooks(rows):
        if {"運賃日報", "品目マスタ"} <= set(sheets):
            report = t.rows_until(
                to_grid(sheets["運賃日報"]), 4, lambda row: row["A"] == "300"
            )
            items = t.rows_until(to_grid(sheets["品目マスタ"]), 3)
            codes = {
                t.strip(row["C"]): row["D"] for _, row in items if t.strip(row["C"])
            }
            yield name, [(row_no, row) for row_no, row in report if row["C"]], codes


def freight_workbook_load(rows):
    for name, report, codes in _iter_freight_workbooks(rows):
        for seq_no, (row_no, row) in enumerate(report, start=1):
            date = t.serial_time(row["C"])
            prefix = name, row_no, seq_no, f"{date:%Y%m%d}" if date else "19000101"
            item = row["F"], codes.get(t.strip(row["F"]), "")
            measures = row["G"].replace(".", ","), t.decimal(row["H"], 11)
            yield *prefix, row["D"], row["E"], *item, *measures


def edit_distance(a, b):
    costs = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def freight_item_name_suggest(rows):
    for name, report, codes in _iter_freight_workbooks(rows):
        for item, count in Counter(t.strip(row["F"]) for _, row in report).items():
            if item and item not in codes:
                edits, best = min(
                    ((edit_distance(item, k), k) for k in codes), default=(9, "")
                )
                yield name, item, count, *(
                    (best, codes[best], edits) if edits < 3 else [None] * 3
                )


def branch_code_map_load(rows):
    site_names = dict(zip(t.BRANCH_CODES, t.SITE_NAME_BY_LETTER.values()))
    return {
        (
            kind,
            (branch := t.branch_code_from_tag(name)),
            old,
            new,
            site_names.get(branch, "未知"),
        )
        for kind, name, _, old, new in rows.table("code_maps")
        if kind in ("shipper", "buyer") and new
    }


def code_chain_resolve(rows):
    mappings = sorted(
        row for row in rows.table("code_maps") if row.old_code and row.new_code
    )
    successor = {
        row.old_code: row.new_code for row in mappings if row.map_kind == "renumber"
    }
    for start in successor:
        code, hops = start, 0
        while successor.get(code, code) != code and hops <= len(successor):
            code, hops = successor[code], hops + 1
        has_cycle = hops > len(successor)
        yield (
            (start, "loop", None, None)
            if has_cycle
            else (start, "resolved", code, hops)
        )


def partner_code_groups(rows):
    codes_by_member = defaultdict(set)
    for kind, name, _, old, new in rows.table("code_maps"):
        if kind in ("shipper", "buyer") and t.plain(old) and new:
            codes_by_member[kind, t.branch_code_from_tag(name), t.plain(old)].add(
                (kind, new)
            )
    while codes_by_member:
        seed, codes = codes_by_member.popitem()
        members = [seed]
        while neighbors := [
            member for member, mapped in codes_by_member.items() if mapped & codes
        ]:
            members += neighbors
            codes = codes.union(*map(codes_by_member.pop, neighbors))
        yield from (
            (*member, min(codes)[1], len(members), len(codes)) for member in members
        )


@cache
def _build_host_charset():
    sequences = [bytes([a]) for a in range(256)]
    sequences += [bytes([a, b]) for a in range(0x81, 0xFD) for b in range(0x40, 0xFD)]
    return {raw.decode("cp932", "ignore") for raw in sequences}


def charset_loss_report(rows):
    unencodable = defaultdict(list)
    for row in rows.table("trade_ledger"):
        for column, value in row._asdict().items():
            for char in (
                set(value) - _build_host_charset() if isinstance(value, str) else ()
            ):
                unencodable[column, ord(char)].append((value.count(char), row.seq_no))
    for key, hits in unencodable.items():
        yield *key, sum(count for count, _ in hits), len(hits), min(
            seq_no for _, seq_no in hits
        )


def export_reload_reconcile(rows):
    bits = {
        "trade_date": 32,
        "pay_year": 32,
        "pay_month": 32,
        "slip_no": 64,
        "slip_line": 32,
    }
    sizes = {"quantity": (9, 2), "unit_price": (9, 0), "amount": (13, 0)}

    def parse_field(name, text):
        if name in bits:
            return (
                t.parse_integer(str(t.decimal(text, 38, trimmed=False)), bits[name])
                or 0
            )
        return t.decimal(text, *sizes[name], trimmed=False) if name in sizes else text

    for row in rows.table("trade_ledger"):
        line = t.to_pipe_delimited(row[1:15])
        cells = zip(row._fields[1:15], row[1:15], line.split("|"))
        changed = ",".join(
            name for name, value, text in cells if parse_field(name, text) != value
        )
        if re.search("[\r\n]", line):
            yield row.seq_no, "line_break", None
        else:
            yield row.seq_no, "changed" if changed else "same", changed
