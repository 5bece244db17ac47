"""Generate a small source dataset in which almost every row is an edge case.

All data is synthetic, including the corrupt bytes and the email addresses. Values are sampled
from short lists, so keys are duplicated and most joins match multiple rows.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from itertools import accumulate

from tests.models.items import COLUMN_LETTERS
from tests.support.tables import make_catalog_rows, host_file
from tests.support.workbooks import RawCell, build_xlsx

NUMBER_STRINGS = [
    *(
        "",
        " ",
        "0",
        "5",
        " 5",
        "5 ",
        "\t7",
        "+7",
        "-7",
        "5.",
        ".5",
        "-.5",
        "2.5",
        "-2.5",
        ".",
    ),
    *(
        "12345",
        "-12345",
        "-45",
        "1175",
        "199.999999999999999999999999999999999999999",
        "0.005",
    ),
    *(
        "1e3",
        "1E+3",
        "12.5e-1",
        "1e",
        "1e40",
        "0e50",
        "1e-40",
        "1e99999999",
        "1e-99999999",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "99999999999",
        "99999999999.5",
        "9" * 41,
    ),
    *(
        "0" * 45 + "7",
        "１２",
        "\u30005",
        "5-",
        "x",
        "NaN",
        "Infinity",
        "5d",
        "0x1F",
        "1 2",
    ),
]
TIMESTAMP_STRINGS = [
    *("", " ", "null", "未定", "2024-01-02", "2024-01-02 03:04", "2024-01-02 03:04:05"),
    *(" 2024-1-2 3:4:5 ", "2024-01-02 03:04:05.25", "2024-01-02 03:04:05.1234567891"),
    *(
        "2024-02-30 00:00:00",
        "2024-01-02 24:00:00",
        "2024-01-02T03:04:05",
        "0000-01-01 00:00:00",
    ),
    *("0001-01-01 00:00:00", "1582-10-10 12:00:00", "2024/01/02", "2024/01/02 03:04"),
    *("2024/1/2 3:4:5.6", "2024/01/02 03:04:05.06789", "2024/01/02 03:04:05 確定"),
    *("2024/01/02 03:04 a-b", "2024/02/30 00:00", "2024/01/02 03:60", "24/01/02 03:04"),
    *(
        "2024/03/10 02:30",
        "45000",
        "45000.75",
        "45000.00001",
        "+4.5e4",
        "-1",
        "0",
        "2958465.99999",
    ),
    "2958466",
]
CODES = [
    "",
    "0",
    "0000",
    "1",
    "01",
    "1.0",
    "2",
    "002",
    "3",
    "12",
    "00000012",
    " 12",
    "x",
    "１",
]
NEW_CODES = ["", "10", "100", "20", "30", "9"]
WORDS = [
    "",
    " ",
    "\u3000",
    "表",
    "ソ ソ",
    "山 ﾔﾏ  x",
    "(株)  A",
    "青\u3000果",
    "null",
    '"',
    "a|b",
]
BRANCHES = ["21", "21", "34", "34", "35", "23", "22", "99", "21 ", ""]
TAGGED_FILE_NAMES = [
    "a_cho.txt",
    "b_FUN.txt",
    "suz_from_fun.txt",
    "ich.txt",
    "misc.txt",
]
ITEM_NAMES = [
    "白菜",
    " 白菜\u3000",
    "白",
    "大根",
    "大大根",
    "青首大根",
    "青大根葉",
    "あいうえおか",
    "😀芋",
    " ",
]

AUDIT_COLUMNS = "insert_user_id:text:30 insert_sys_date:time upd_sys_date:text partition_flag:text:30"
CATALOG = {
    "stage.r03_data": "seq_no:int slip:text:4 day:num:8:0 shipper:text:8 item:text qty:num:9:2 "
    f"amount:num:: at:time note:text:2 {AUDIT_COLUMNS} FILE_NAME:text:3",
    "stage.r31_data": f"buyer:text:8 n:int amount:num:20:10 at:time note:text:60 {AUDIT_COLUMNS}",
    "stage.r31f_data": "R31_レコード:num:2:0 a.b:text File_Name:text A.B:num:5:2 `q`:time",
    "stage.r05_data": "seq_no:int shipper:text day:text n:num:11:0 file_name:text",
    "stage.r27_data": "seq_no:int a:text b:text c:text day:text balance:num:11:0 file_name:text",
    "stage.i34_data": "seq_no:int a:text b:text c:text d:text e:text f:text g:text item:text "
    "weight:num:9:1",
    "stage.m03_data": "seq_no:int a:text b:text c:text d:text rate:num:5:2 file_name:text",
    "stage.k39_data": "seq_no:int a:text b:text n:num:11:0 m:num:11:0 year:text:4 file_name:text",
    "stage.r26_data": "seq_no:int a:text b:text n:num:11:0 m:num:11:0 file_name:text",
    "stage.r26f_data": "seq_no:int a:text b:text n:num:11:0 m:num:11:0 file_name:text",
    "stage.i03_data": "seq_no:int site:text:9 name:text:3 qty:num:3:1 at:time n:num:4: z:text:5",
    "stage.i03f_data": "seq_no:num:9:2 site:text name:text:2 n:int",
    "stage.i03k_data": "seq_no:int",
    "stage.m041_data": "M041_day:num:8:0 m041_AT:time file_name:text M041_n:int M041_code:text",
    "stage.m04_data": "M04_code:text M04_n:int M04_N:text M04_at:time",
    "stage.m041f_data": "M041_day:text M041_code:text M041_rank:text",
    "stage.m04f_data": "M04_code:text",
    "trial.r31_data": "n:int buyer:text:8 amount:num:20: extra:date NOTE:text:60 note:datetime",
    "trial.only": "b:decimal:5:2 seq_no:int",
    "master.price": f"seq_no:int code:text price:num:9:2 at:time n:int insert_job_id:text {AUDIT_COLUMNS}",
    "rendayall.stock": "partition_flag:text SEQ_NO:int qty:num:9:1 at:time",
    "master.bare": "seq_no:int",
}


class _TableBuilder:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def line(self, separator: str, *choices: list[str]) -> str:
        """Build a line with one cell per list, randomly dropping or appending trailing cells."""
        cells = [self.pick(values) for values in choices]
        if self.random.random() < 0.2:
            cells = cells[: self.random.randrange(len(cells))]
        return separator.join(
            cells + self.pick([[], [], [], [], [""], ["", ""], ["more"]])
        )

    def numbered(self, file_key: tuple, lines: list) -> list[tuple]:
        """Assign line numbers with gaps, some larger than the block size used for row numbering."""
        line_nos = accumulate(self.pick([1, 1, 1, 2, 70_000]) for _ in lines)
        return [(*file_key, line_no, line) for line_no, line in zip(line_nos, lines)]

    def host(
        self, path: str, *choices: list[str], count: int = 20, separator: str = ","
    ) -> list:
        lines = [self.line(separator, *choices).encode("cp932") for _ in range(count)]
        lines += [b"", b",,", b"\x1a", lines[0], lines[1] + b"\x1a", lines[2] + b"\x82"]
        self.random.shuffle(lines)
        return self.numbered(path.rpartition("/")[::2], lines)

    def work(
        self, folder: str, file_names: list[str], *choices, count=25, separator="\t"
    ) -> list:
        rows = []
        for name in file_names:
            lines = [self.line(separator, *choices) for _ in range(count)]
            rows += self.numbered(
                (folder, name), [*lines, lines[0], "", separator, "\x1a"]
            )
        return rows

    def loaded_files(self) -> dict[tuple[str, str], tuple[list[str], list]]:
        """Return the candidate target tables and file lines for each (job type, type code)."""
        total_fields = CODES, CODES, NUMBER_STRINGS, NUMBER_STRINGS
        arrival_fields = (
            CODES,
            NUMBER_STRINGS,
            CODES,
            CODES,
            NUMBER_STRINGS,
            NUMBER_STRINGS,
            TIMESTAMP_STRINGS,
            WORDS,
            WORDS,
            TIMESTAMP_STRINGS,
        )
        receipt_fields = (
            CODES,
            ["1", "2", "+3", *NUMBER_STRINGS[:6]],
            NUMBER_STRINGS,
            TIMESTAMP_STRINGS,
            WORDS,
            WORDS,
        )
        slip_fields = (
            CODES,
            ["20231001", "20240230", "2024", "２０２４０１０１"],
            *[NUMBER_STRINGS] * 28,
        )
        tariff_fields = (
            *[["a"]] * 4,
            ["00", "01"],
            ["1", "01"],
            ["A"],
            ["00000", "7", ""],
            *total_fields[2:],
        )
        daily_paths = (
            "d/長野/R26A.csv",
            "d/長野/1/2/r26a.CSV",
            "d/長野旧/R26A.csv",
            "d/船橋/長野/R26B.csv",
        )
        file_specs = {
            "R03": (
                arrival_fields,
                "in/R03H_1.csv",
                "re/R03H_1.csv",
                "re/2/R03H_1.csv",
                "R03F.csv",
            ),
            "R31": (
                receipt_fields,
                "in/R31H.csv",
                "in/a b%2F+c/R31 =#.csv",
                "in/_R31.csv",
            ),
            "R05": (
                slip_fields,
                "in/R05H2309_1.csv",
                "in/R05f2310_1.csv",
                "in/R05X2401",
                "in/R05Kcopy",
            ),
            "R27": (
                (*total_fields, NUMBER_STRINGS),
                "in/R27_240105_1.csv",
                "in/R27_2401.csv",
                "in/R27_1.c",
            ),
            "M041": (receipt_fields, "in/M041240105_1.csv", "in/M041.csv"),
            "I34": (tariff_fields, "I34.csv", "I34F.csv"),
            "M03": (
                (CODES, WORDS, *total_fields),
                "master/M03.csv",
                "prior/M03.csv",
                "master/M03F.csv",
            ),
            "K39": (
                total_fields,
                "K39H2303.csv",
                "K39H2304.csv",
                "K39F2403.csv",
                "K39H2400",
                "K39Hcopy",
            ),
            "R26": (total_fields, *daily_paths, "d/その他/R26A.csv", "d/船橋/R26C.csv"),
            "I03": (
                (WORDS, NUMBER_STRINGS, WORDS, NUMBER_STRINGS),
                "I03H.txt",
                "I03f.txt",
                "I03",
            ),
        }
        job_suffixes = {
            "K39": "_AND_DATE",
            "R26": "_AND_JOIN_DAYS",
            "I03": "_AND_GROUP",
        }
        files = {}
        for type_code, (fields, *paths) in file_specs.items():
            separator = "" if type_code == "I03" else ","
            lines = [
                self.host(path, *fields, count=50, separator=separator)
                for path in paths
            ]
            tables = [
                f"{type_code.lower()}{suffix}"
                for suffix in ("_data", "_DATA", "f_data", "k_data", "q")
            ]
            files["ADD_SEQ" + job_suffixes.get(type_code, ""), type_code] = tables, sum(
                lines, []
            )
        files["ADD_SEQ_AND_DATE", "K39"][1].append(("void", "K39H2304.csv", 1, b"\x1a"))
        files["ADD_SEQ", "R03"][1].append(("void", "R03F.csv", 1, b"\x1a"))
        return files

    def manifest(self, files: dict) -> list[tuple]:
        entries = []
        for (job_type, type_code), (tables, lines) in files.items():
            file_keys = sorted({line[:2] for line in lines})
            if type_code == "R26":
                file_keys = [("d", "R26A.csv,r26b.csv,R26A.CSV"), ("d", "R26C.csv")]
                file_keys += [("d/船橋", "R26B.csv")]
            for folder, name in [*file_keys * 4, ("in", "never.csv")]:
                fields = [
                    type_code,
                    self.pick(tables),
                    name,
                    folder,
                    self.pick([job_type, job_type, job_type.lower()]),
                ]
                if self.random.random() < 0.15:
                    fields[self.random.randrange(5)] = self.pick(
                        [None, "", type_code.lower()]
                    )
                entries.append((self.pick([1, 1, 2, 3]), *fields))
        routes = [("R052F", f"F{n}.csv") for n in "01210"]
        routes += [("r052z", f"Z{n}.csv") for n in "0110"]
        entries += [
            (1, type_code, "", name, "route", None) for type_code, name in routes
        ]
        self.random.shuffle(entries)
        return [(index * 5000, *entry) for index, entry in enumerate(entries)]

    def other_host_files(self) -> list[tuple]:
        flags = ["0" * 20 + suffix for suffix in ("6", "60", "70", "7表", "50")]
        addresses = ["長" * n for n in (0, 3, 4, 5, 13, 14, 15)]
        file_specs = {
            ("M28F.csv", "M28.csv"): (CODES, WORDS, *[["", "a"]] * 32, flags),
            ("M29H.csv", "M31K.csv"): (CODES, *[addresses] * 6),
            ("M11N.csv", "M11.csv", "xM11F.csvH.csv", "M10.csv", "M10Z.csv"): [CODES]
            * 5,
            ("M09.csv", "M09Z.csv", "M09.CSV", "M25F.csv", "M25x.csv"): [
                CODES,
                *[WORDS] * 5,
            ],
            ("M63F.csv",): (CODES, WORDS),
            ("M05F.csv",): (CODES, CODES, WORDS),
        }
        rows = [
            self.host(f"master/{name}", *file_specs[names])
            for names in file_specs
            for name in names
        ]
        route_paths = ("route/F0.csv", "route/F1.csv", "route/Z0.csv", "route/Z1.csv")
        other_paths = (
            "master/x/M28.csv",
            "notice/a.csv",
            "notice/a.txt",
            "notice/csv_b.CSV",
        )
        rows += [self.host(path, CODES, WORDS) for path in (*route_paths, *other_paths)]
        return sum(rows, host_file("breaks/a.csv", "a\rb", "c", "\n"))

    def work_lines(self) -> list[tuple]:
        blank = [""]
        users = ["m04_data", "xm27", "M04", "op1", ""]
        shipper_fields = [
            CODES,
            *[blank] * 4,
            NEW_CODES,
            *[blank] * 3,
            ["1", " 2 ", "3", "", "9"],
        ]
        shipper_fields += [
            *[blank] * 31,
            CODES,
            *[blank] * 8,
            ["9999999", "9999999 ", "5", ""],
        ]
        shipper_fields += [["", "", "z"]] * 21
        document_types = [
            "売買仕切書",
            "売立通知書",
            "御買上明細書",
            "御買上データ",
            "他",
        ]
        mail_fields = (
            blank,
            document_types,
            ["PDFファイル", "CSVファイル", ""],
            CODES,
            ["a@example.invalid"],
            WORDS,
        )
        staff_fields = (
            CODES,
            blank,
            ["D1", "D1", ""],
            BRANCHES,
            ["1", "01", ""],
            *[blank] * 19,
            NEW_CODES,
        )
        arrival_fields = (
            BRANCHES,
            ["999999", ""],
            CODES[:6],
            ["倉庫", "倉庫 ", ""],
            blank,
            CODES,
            ["", "2"],
        )
        numbers_with_quotes = [*NUMBER_STRINGS[:12], '"5"', '""', '"']
        key_fields = (
            ['"D1"', "D1", "D2", ""],
            ["1", '"2"', "003", "4", "x", "1" * 13],
            ["0", "1", "1.0"],
        )
        seq_nos = ["1", '"2"', "+3", "9" * 19, " 4"]
        change_fields = (
            seq_nos,
            WORDS,
            *key_fields,
            *[WORDS] * 4,
            numbers_with_quotes,
            WORDS,
            TIMESTAMP_STRINGS,
        )
        dump_files = [
            "MASTER_PRICE.tsv",
            "master_price_2.v1",
            "rendayall_stock.x_y",
            "master_bare",
        ]
        dump_files += ["price.tsv", "master_gone.tsv", "_.tsv"]
        dump_fields = (
            WORDS,
            NUMBER_STRINGS,
            TIMESTAMP_STRINGS,
            NUMBER_STRINGS,
            WORDS,
            WORDS,
            TIMESTAMP_STRINGS,
            WORDS,
            WORDS,
        )
        partner_fields = *[CODES] * 4, NEW_CODES, ["masnin", "maskai", "MASNIN"]
        agent_fields = (
            *[blank] * 5,
            ["12", "34", "ab", "Zz", "１２", "1a", "123"],
            *[blank] * 3,
            CODES[:4],
        )
        conversion_fields = BRANCHES, [*CODES, "1" * 12, "1" * 13], blank, CODES, WORDS
        table_names = [
            "live.trade_ledger",
            "LIVE.Item_Xref",
            "live.item_master ",
            "live.x",
        ]
        files = [
            self.work("shipper", TAGGED_FILE_NAMES, *shipper_fields),
            self.work("account", TAGGED_FILE_NAMES, *partner_fields),
            self.work("fax", TAGGED_FILE_NAMES[:2], *partner_fields),
            self.work("mail", TAGGED_FILE_NAMES, *mail_fields, blank, WORDS),
            self.work("buyer_ref", TAGGED_FILE_NAMES, CODES, NEW_CODES, users),
            self.work(
                "buyer_diff",
                TAGGED_FILE_NAMES,
                ["NEW", "NEW", "OLD", "new"],
                CODES,
                NEW_CODES,
                users,
            ),
            self.work("staff", ["s.tsv"], *staff_fields, count=60),
            self.work("staff_fix", ["s.tsv"], *staff_fields, count=60),
            self.work("agent", TAGGED_FILE_NAMES[:2], *agent_fields),
            self.work("arrival_new", TAGGED_FILE_NAMES, *arrival_fields),
            self.work(
                "arrival_old",
                TAGGED_FILE_NAMES[1:],
                *arrival_fields,
                ["30", ""],
                count=8,
            ),
            self.work("item_convert", ["c.txt"], *conversion_fields, count=80),
            self.work(
                "change",
                ["b", "a"],
                ['"C"', '"U"', "U"],
                *change_fields,
                count=80,
                separator=",",
            ),
            self.work("change", ["plain"], *change_fields, separator=","),
            self.work("tsv_dump", dump_files, *dump_fields, count=40),
            self.work("bar_dump", dump_files, *dump_fields, count=40, separator="|"),
            self.work(
                "address",
                ["a"],
                [("😀 ,\n長" * 9)[:n] for n in (1, 13, 14, 15, 28, 29)],
            ),
            self.work("search_codes", ["c"], CODES, count=8),
            self.work("route_codes", ["c"], CODES[:7], count=8),
            self.numbered(("table_list", "t"), table_names * 2),
        ]
        return sum(files, [])

    def code_maps(self) -> list[tuple]:
        rows = [
            (
                kind,
                name,
                line_no,
                self.pick(CODES),
                self.pick([*NEW_CODES, None, str(line_no + 50)]),
            )
            for kind in ("shipper", "buyer", "buyer_fix")
            for name in TAGGED_FILE_NAMES
            for line_no in range(7)
        ]
        rows += [
            ("shipper", "fun", 1, "1286", "61"),
            ("shipper", "fun", 2, "1287", "71"),
        ]
        # Simulate a range pasted one row off, which chains its codes into one connected component.
        codes = [f"n{code}" for code in self.random.sample(range(100), 40)]
        rows += [
            ("buyer", "nak", n, str(500 + n // 2), codes[(n + 1) // 2])
            for n in range(78)
        ]
        edges = [(f"c{n}", f"c{n + 1}") for n in range(37)]
        edges += [(f"o{n}", f"o{(n + 1) % 4}") for n in range(4)]
        edges += [
            ("in", "o0"),
            ("self", "self"),
            ("to", "self"),
            ("", "c0"),
            ("gone", None),
        ]
        edges += [
            (self.pick("abcdef"), self.pick(["a", "b", "c", "c5", "z"]))
            for _ in range(12)
        ]
        return rows + [
            ("renumber", self.pick("xy"), n, *edge) for n, edge in enumerate(edges)
        ]

    def sheet(
        self, workbook: str, name: str, last_row: int, **columns: list
    ) -> list[tuple]:
        skipped_row = self.pick([3, last_row - 2, last_row - 4, 0])
        return [
            (workbook, name, row_no, letters, self.pick(values))
            for row_no in range(1, last_row + 1)
            for letters, values in columns.items()
            if row_no != skipped_row and self.random.random() < 0.97
        ]

    def sheet_cells(self) -> list[tuple]:
        mixed_values = [*CODES, *NUMBER_STRINGS[:14], None, "1" * 50]
        default_columns = dict.fromkeys(COLUMN_LETTERS[3:49], mixed_values)
        end_marker_letters = {"linked": "DE", "unlinked": "LNO"}
        place_names = [
            "東村山市",
            "西東京市東町",
            "北区",
            "南",
            "abAB",
            "😀市",
            "",
            None,
        ]
        mail_columns = {
            "D": ["D1", "D2", "d1"],
            "E": [*NEW_CODES, None],
            "F": [*WORDS, None],
        }
        sheets = []
        for workbook in ("a", "b", "c", "d"):
            for name, letters in end_marker_letters.items():
                marker_columns = dict.fromkeys(letters, [*mixed_values, "*"])
                sheets.append(
                    self.sheet(
                        workbook,
                        name,
                        16,
                        **{**default_columns, **marker_columns, "P": ["HN", " "]},
                    )
                )
            for name in ("M05", "M05F", "M05K", "M05Z"):
                sheets.append(
                    self.sheet(workbook, name, 12, A=CODES[1:], E=[*CODES, "1" * 13])
                )
            sheets += [
                self.sheet(workbook, name, 20, **mail_columns)
                for name in ("cho", "fun", "suz")
            ]
            sheets.append(
                self.sheet(workbook, "一覧表", 5, A=["cho", "fun"], D=[*CODES, None])
            )
            sheets.append(
                self.sheet(
                    workbook, "postal", 9, B=["1", "2", "3", "", None], I=place_names
                )
            )
            sheets.append(
                self.sheet(workbook, "shippers", 8, A=BRANCHES, B=[*CODES, None])
            )
        return sum(sheets, [("e", "unlinked", 9, "A", "only a remark")])

    def place_rules(self) -> list[tuple]:
        patterns = [
            None,
            "",
            "\u3000",
            "(東",
            "[",
            "x*",
            "東",
            "東村山?市",
            "(西)?東京[市区]",
            "市|東町",
        ]
        patterns += [
            "^北.$",
            "北区",
            "(?i)BA",
            r"\w{2}B",
            "😀.",
            "東.{1,2}市",
            "村+山",
            r"南",
        ]
        return [
            (
                index * 3,
                self.pick(["01", "2.0", "x", None]),
                self.pick(["007", "", None]),
                pattern,
            )
            for index, pattern in enumerate(patterns)
        ]

    def workbook_files(self) -> list[tuple]:
        special_cells = [
            RawCell("e", "<v>#N/A</v>"),
            RawCell("n", "<f>A1</f>"),
            RawCell("str", "<f>A1</f><v>式</v>"),
        ]
        special_cells += [True]
        special_cells += [
            RawCell("inlineStr", "<is><t> a&amp;b </t></is>"),
            RawCell("n", "<f>1</f><v>3E-07</v>"),
        ]
        numeric_values = [
            12.0,
            0.1 + 0.2,
            1e22,
            -0.0,
            -1e-20,
            2.5,
            " 7 ",
            "x",
            *special_cells,
        ]

        def make_report_sheet(end_row: int) -> dict:
            return {
                row_no: {
                    "A": self.pick([300, "300"]) if row_no in (2, end_row) else row_no,
                    "C": self.pick(
                        [45000, 45000.75, "45001", -1, 2958466, "", *special_cells[:3]]
                    ),
                    "D": self.pick(WORDS),
                    "F": self.pick(ITEM_NAMES),
                    "G": self.pick(numeric_values),
                    "H": self.pick(numeric_values),
                    self.pick(["Z", "AA", "AZ", "BA", "ZZ", "AAA", "XFD"]): False,
                }
                for row_no in range(1, 30)
            }

        def make_item_sheet() -> dict:
            return {
                n: {"C": self.pick(ITEM_NAMES), "D": self.pick([n, ""])}
                for n in range(1, 8)
            }

        workbooks = [
            {"品目マスタ": make_item_sheet(), "運賃日報": make_report_sheet(end_row)}
            for end_row in (4, 20, 25, 99)
        ]
        workbooks += [
            {"運賃日報": make_report_sheet(9), "品目マスタ": {}},
            {"運賃日報": make_report_sheet(9)},
        ]
        files = [
            (f"{index}.xlsx", build_xlsx(workbook))
            for index, workbook in enumerate(workbooks)
        ]
        valid_xlsx = files[1][1]
        return [
            *files,
            ("a.xls.bak", valid_xlsx),
            ("a.zip", valid_xlsx),
            ("cut.xlsx", valid_xlsx[:900]),
        ]

    def ledger_row(self) -> tuple:
        dates = [
            20211231,
            20220101,
            20230230,
            20240100,
            20241231,
            20241232,
            20250615,
            0,
            -1,
        ]
        timestamps = [datetime(2024, 3, 10, 2, 30), datetime(2025, 1, 2, 3, 4, 5, 60)]
        notes = [*WORDS, "é€😀é", "①㈱～〜", "a\nb", "a\r", "長" * 3000]
        column_choices = [
            *([*BRANCHES, "21|2024.5"], dates, [2021, 2022, 2024, 2025, 2**31 - 1]),
            *(
                [1, 11, 12, 0, 112, -5],
                [1, 2, 3, 4, 5, 6, 2**40],
                [1, 2],
                CODES,
                CODES,
                CODES,
            ),
            *([Decimal("0.50"), Decimal(-3)], [Decimal(0), Decimal(240)]),
            *([Decimal(n) for n in (0, -5, 70, 10**13 - 1)], WORDS, notes),
            *[*[["op", "€"]] * 3, timestamps] * 2,
            ["LEDGER"],
        ]
        return tuple(self.pick([*values, *values, None]) for values in column_choices)

    def ledgers(self) -> list[list[tuple]]:
        old_rows = [self.ledger_row() for _ in range(150)]
        # Cover null vs. empty string vs. 'null', and the same characters in different columns.
        ambiguous_pairs = [
            (None, "a"),
            ("a", None),
            ("null", "a"),
            ("", "a"),
            ("a|b", "c"),
            ("a", "b|c"),
        ]
        near_duplicates = [
            (*old_rows[0][:12], *pair, *old_rows[0][14:]) for pair in ambiguous_pairs
        ]
        new_rows = (
            old_rows[20:]
            + old_rows[30:40] * 2
            + near_duplicates[::2]
            + [self.ledger_row() for _ in range(20)]
        )
        old_rows += old_rows[25:35] + near_duplicates[1:]
        seq_nos = [
            self.random.sample(range(-9, 400_000), len(rows))
            for rows in (old_rows, new_rows)
        ]
        return [
            [(n, *row) for n, row in zip(*side)]
            for side in zip(seq_nos, (old_rows, new_rows))
        ]

    def item_tables(self) -> list[list[tuple]]:
        def pick_code() -> Decimal | None:
            return self.pick([None, *map(Decimal, (0, 1, 1, 2, 3, 12))])

        def make_item_row(seq_no: int) -> tuple:
            text_fields = (
                self.pick(["01", "02", None]),
                self.pick([*ITEM_NAMES, None]),
                "ｶﾅ",
                "01",
            )
            key = self.pick(["D1", "D1", "D2", None]), pick_code(), pick_code()
            return (
                seq_no,
                "HN",
                *key,
                *text_fields,
                Decimal("1.50"),
                "op",
                datetime(2024, 1, 2),
                None,
            )

        xref_rows = [
            (
                self.pick([1, 7, 40]),
                pick_code(),
                pick_code(),
                "x",
                *(pick_code() for _ in range(5)),
            )
            for _ in range(9)
        ]
        return [
            [make_item_row(seq_no) for seq_no in range(40)],
            xref_rows + xref_rows[:2],
        ]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every source table in shuffled order."""
    builder = _TableBuilder(seed)
    files = builder.loaded_files()
    tables = {
        "host_lines": sum(
            (lines for _, lines in files.values()), builder.other_host_files()
        ),
        "job_manifest": builder.manifest(files),
        "catalog_columns": [
            row for table in CATALOG.items() for row in make_catalog_rows(*table)
        ],
        "work_lines": builder.work_lines(),
        "code_maps": builder.code_maps(),
        "sheet_cells": builder.sheet_cells(),
        "place_rules": builder.place_rules(),
        "workbook_files": builder.workbook_files(),
        **dict(zip(("trade_ledger", "trade_ledger_new"), builder.ledgers())),
        **dict(zip(("item_master", "item_xref"), builder.item_tables())),
    }
    for rows in tables.values():
        builder.random.shuffle(rows)
    return tables
