"""Reference master data builds, searches and host file rewrites, implemented with nested loops."""

from __future__ import annotations

import re

from tests.models import terms as t
from tests.models.terms import EOF_MARKER, get_cell


def _read_master_file(rows, name):
    return [
        (line_no, line)
        for line_no, line in rows.host_file("master", name)
        if line != EOF_MARKER
    ]


def place_longest_match(rows):
    rules = []
    for rule in sorted(rows.table("place_rules")):
        try:
            rules += (
                [(rule, re.compile(rule.name_regex))]
                if t.strip(rule.name_regex or "")
                else []
            )
        except re.error:
            continue
    for workbook, sheet in rows.sheets("postal").items():
        for row_no, row in t.rows_until(sheet, 2):
            longest_match, best_rule = "", None
            for rule, pattern in rules:
                match = pattern.search(row["I"])
                if match and len(match[0]) > len(longest_match):
                    longest_match, best_rule = match[0], rule
            if best_rule:
                codes = (
                    best_rule.rule_no,
                    t.plain(best_rule.prefecture_code),
                    best_rule.town_code,
                )
                yield workbook, row_no, row["B"], row["I"], *codes, longest_match, len(
                    longest_match
                )


def shipper_municipality_fill(rows):
    places = sorted(place_longest_match(rows), key=lambda place: place[4], reverse=True)
    codes_by_postal_code = {place[2]: place[5:7] for place in places if place[2]}
    for name, line_no, line in rows.work("shipper"):
        cells = t.split_and_drop_trailing_empty(line, "\t")
        matched_codes = codes_by_postal_code.get(
            t.trim(get_cell(cells, 9)), (None, None)
        )
        cells += [""] * (70 - len(cells))
        cells[68:70] = ("0" if code is None else code for code in matched_codes)
        yield name, line_no, *cells[68:70], "\t".join(cells)


def shipper_payment_code_derive(rows):
    code_map = rows.code_map("shipper", "34")
    payment_codes_by_flag = {
        flag: [new for old, new in code_map if old == code]
        for flag, code in (("6", "1286"), ("7", "1287"))
    }
    if any(len(codes) != 1 for codes in payment_codes_by_flag.values()):
        return
    shipper_flags = []
    for _, line in rows.host_file("master", "M28F.csv"):
        last_cell = (t.split_and_drop_trailing_empty(line, ",") or [""])[-1]
        if len(last_cell) >= 22 and last_cell[20] in payment_codes_by_flag:
            code = t.plain(line.split(",")[0])
            shipper_flags += [
                (new, last_cell[20]) for old, new in code_map if old == code
            ]
    for name, line_no, line in rows.work("shipper"):
        cells = line.split("\t")
        if t.branch_code_from_tag(name) == "34":
            matches = [
                (payment_codes_by_flag[flag][0], flag)
                for new, flag in shipper_flags
                if new == get_cell(cells, 5)
            ]
            for payment in matches or [(get_cell(cells, 41), None)]:
                yield name, line_no, cells[0], get_cell(cells, 5), *payment


def arrival_master_recoded_build(rows):
    def lookup_new_codes(kind, text):
        code = t.plain(text)
        return [
            new
            for old, new in rows.code_map(kind, "21")
            if code and t.plain(old) == code
        ]

    for line_no, line in _read_master_file(rows, "M10.csv"):
        cells = [get_cell(line.split(","), i) for i in range(5)]
        buyers = lookup_new_codes("buyer", cells[2])
        shippers = lookup_new_codes("shipper", cells[4])
        unmapped_flags = (
            not buyers and cells[2] != "0000",
            not shippers and cells[4] != "",
        )
        for buyer in buyers or [cells[2]]:
            for shipper in shippers or [cells[4]]:
                text = (
                    f"21\t999999\t{cells[0]}\t{cells[1]}\t{buyer}\t\t{cells[3]}\t\t{shipper}"
                    + "\t" * 5
                )
                yield line_no, text, *unmapped_flags


def arrival_master_plain_build(rows):
    for line_no, line in _read_master_file(rows, "M10Z.csv"):
        cells = [get_cell(line.split(","), i) for i in range(4)]
        yield line_no, f"22\t999999\t{cells[0]}\t{cells[1]}\t{cells[2]}\t\t\t{cells[3]}" + "\t" * 6


def _iter_carrier_records(rows):
    for name, line_no, line in rows.host_folder("master", "M09", "M25"):
        if branch := t.branch_code_from_letter(name):
            yield (name, line_no, branch), [
                get_cell(line.split(","), i) for i in range(6)
            ]


def carrier_master_build(rows):
    for prefix, cells in _iter_carrier_records(rows):
        attributes = [cells[2], "カナ", cells[3], cells[4], "2", cells[5]]
        if prefix[0].startswith("M09"):
            attributes = ["カナ", "", "", "", "1", cells[2]]
        yield *prefix, "\t".join(
            [prefix[2], cells[0], cells[1], *attributes, "", "", ""]
        )


def carrier_master_uneven_union(rows):
    for prefix, cells in _iter_carrier_records(rows):
        if prefix[0].startswith("M09"):
            yield *prefix, cells[0], cells[1], "", "", "", "", "1", cells[2], "", "", ""
        else:
            yield *prefix, cells[0], cells[1], "", cells[2], cells[3], cells[
                4
            ], "2", cells[5], "", "", None


def variety_master_build(rows):
    items = []
    for _, line in _read_master_file(rows, "M05F.csv"):
        cells = t.split_and_drop_trailing_empty(line, ",")
        items.append((cells[-2] if len(cells) > 1 else line, line.split(",")[0]))
    for line_no, line in _read_master_file(rows, "M63F.csv"):
        code, name = line.split(",")[0], get_cell(line.split(","), 1).replace(
            "\u3000", ""
        )
        for item in [item for key, item in items if code and key == code] or ["0"]:
            yield line_no, code, name, item, f"{code}\t{name}\t\t{item}\t0\t\t\t0"


def branch_file_reroute(rows):
    codes = {t.plain(line) for _, _, line in rows.work("route_codes")} - {None}
    for source, destination in zip(
        rows.entries(None, "R052F"), rows.entries(None, "R052Z")
    ):
        if any(
            (e.folder, e.file_names) not in rows.host_bytes
            for e in (source, destination)
        ):
            continue
        for entry in (source, destination):
            for line_no, line in rows.host_file(entry.folder, entry.file_names):
                is_rerouted = entry is source and t.plain(line.split(",")[0]) in codes
                if line != EOF_MARKER:
                    output_entry = destination if is_rerouted else entry
                    yield entry.entry_no, line_no, output_entry.file_names, is_rerouted, line


def master_code_search(rows):
    for name, line_no, line in rows.host_folder("master"):
        for _, _, code in rows.work("search_codes"):
            if code and line.split(",")[0] == code:
                yield code, name, line_no, line.rstrip(",")


def _extract_old_code(name, line):
    return get_cell(line.split(","), 3 if "M11" in name else 0)


def master_key_extract(rows):
    for name, line_no, line in rows.host_folder("master"):
        yield name, line_no, t.branch_code_from_letter(name), _extract_old_code(
            name, line
        )


def branch_code_search(rows):
    search_keys = [
        (row["A"], row["B"].rjust(8, "0"))
        for sheet in rows.sheets("shippers").values()
        for _, row in t.rows_until(sheet, 2)
        if row["B"]
    ]
    for name, line_no, line in rows.host_folder("master"):
        if "H.csv" not in name and (code := _extract_old_code(name, line)):
            key = t.branch_code_from_letter(name), code.rjust(8, "0")
            yield from [(name, line_no, *key, line)] * search_keys.count(key)


def comma_to_space_rewrite(rows):
    for name, line_no, line in rows.host_folder("notice", end_marks=True):
        yield name, line_no, name.replace("csv", "txt"), line.replace(",", " ")


def blank_column_rewrite(rows):
    for name, line_no, line in rows.host_folder("master", "M28", end_marks=True):
        text = ",".join(
            "" if i == 32 else cell for i, cell in enumerate(line.split(","))
        )
        yield name, line_no, text != line, text


def split_column_rewrite(rows):
    for name, line_no, line in rows.host_folder("master", "M29", "M31", end_marks=True):
        index, length = (6, 14) if name.startswith("M29") else (3, 4)
        cells, status = line.split(","), "no_cell"
        if index < len(cells):
            status = "short_cell" if len(cells[index]) < length else "split"
            cells[index] = f"{cells[index][:length]},{cells[index][length:]}"
        yield name, line_no, status, ",".join(cells)


def kana_text_insert(rows):
    def is_anchor_char(char):
        is_kana = "\u3040" <= char <= "\u30ff" or "\uff65" <= char <= "\uff9f"
        return is_kana or char == "(" or char.isascii() and char.isalpha()

    for name, line_no, line in rows.host_folder("master", "M28"):
        text = get_cell(line.split(","), 1)
        pos = next((i + 1 for i, char in enumerate(text) if is_anchor_char(char)), None)
        yield name, line_no, text, (
            f"{text[:pos]}*{text[pos:].lstrip(' ')}" if pos else text
        )
