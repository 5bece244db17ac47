"""A small three-run manifest covering every overwrite mode, with its expected output tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tests.support.tables import make_catalog_rows, host_file

CATALOG = {
    "stage.r03_data": "seq_no:int slip:text at:time insert_sys_date:time file_name:text",
    "stage.r31_data": "buyer:text n:int",
    "stage.m03_data": "seq_no:int code:text rate:num:5:2 file_name:text",
    "stage.k39_data": "seq_no:int code:text year:text:4 file_name:text",
    "stage.r26f_data": "seq_no:int code:text year:text:4 file_name:text",
    "stage.i03_data": "seq_no:int site:text code:text:2 n:num:2:1",
    "stage.m041_data": "M041_day:text M041_rank:text",
    "stage.m04_data": "M04_code:text",
}
FILES = {
    "in/a.csv": ["a1,2024/1/2 3:04", "a2,2024-01-02", "\x1a"],
    "in/b.csv": ["b1"],
    "in/c.csv": ["c1"],
    "again/a.csv": ["a1 fixed"],
    "again/c.csv": ["\x1a"],
    "in/r.csv": ["r1,1", "r2,x"],
    "prior/M03.csv": ["old,100"],
    "master/M03.csv": ["new,1175"],
    "K39H2303.csv": ["y22,"],
    "K39H2304.csv": ["y23,"],
    "K39H2403.csv": ["y23 restated,"],
    "K39Hcopy.csv": ["undated,"],
    "d/船橋/1/r26a.csv": ["d1"],
    "I03f.txt": ["表a1.5rest"],
    "M041240105.csv": ["m1"],
}
ENTRIES = [
    (1, "R03", "r03_data", "a.csv", "in", "ADD_SEQ"),
    (1, "R03", "r03_data", "b.csv", "in", "ADD_SEQ"),
    (1, "R31", "r31_data", "r.csv", "in", "ADD_SEQ"),
    (1, "M03", "m03_data", "M03.csv", "prior", "ADD_SEQ"),
    (1, "K39", "k39_data", "K39H2303.csv", "", "ADD_SEQ_AND_DATE"),
    (1, "K39", "k39_data", "K39H2304.csv", "", "ADD_SEQ_AND_DATE"),
    (1, "K39", "k39_data", "K39Hcopy.csv", "", "ADD_SEQ_AND_DATE"),
    (2, "R03", "R03_DATA", "a.csv", "again", "ADD_SEQ"),
    (2, "R03", "r03_data", "c.csv", "in", "ADD_SEQ"),
    (2, "R31", "r31_data", "r.csv", "in", "ADD_SEQ"),
    (2, "M03", "m03_data", "M03.csv", "master", "ADD_SEQ"),
    (2, "K39", "k39_data", "K39H2403.csv", "", "ADD_SEQ_AND_DATE"),
    (3, "R03", "r03_data", "c.csv", "again", "ADD_SEQ"),
    (3, "M03", "m03_data", "M03.csv", "never", "ADD_SEQ"),
    (3, "K39", "k39_data", "K39H2204.csv", "never", "ADD_SEQ_AND_DATE"),
    (3, "R26", "r26f_data", "R26A.csv", "d", "ADD_SEQ_AND_JOIN_DAYS"),
    (3, "I03", "i03_data", "I03f.txt", "", "ADD_SEQ_AND_GROUP"),
    (3, "M041", "m041_data", "M041240105.csv", "", "ADD_SEQ"),
    (3, "R90", "r90_data", "b.csv", "in", "ADD_SEQ"),
]
LOAD_TIMESTAMP = datetime(2026, 4, 1)
EXPECTED_TABLES = {
    "r03_data": [
        (1, "a1 fixed", None, LOAD_TIMESTAMP, "a.csv"),
        (1, "b1", None, LOAD_TIMESTAMP, "b.csv"),
    ],
    "r31_data": [("r1", 1), ("r1", 1)],
    "m03_data": [(1, "new", Decimal(11), "M03.csv")],
    "k39_data": [
        (1, "y22", "2022", "K39H2303.csv"),
        (1, "y23 restated", "2023", "K39H2403.csv"),
    ],
    "r26f_data": [(1, "d1", "", "船橋/1/r26a.csv")],
    "i03_data": [(1, "船橋", "表a", Decimal("1.5"))],
}
EXPECTED_QUARANTINE = [
    ("r03_data", "a2,2024-01-02", None),
    ("r31_data", "r2,x", None),
    ("r31_data", "r2,x", None),
    ("k39_data", "undated,", "the file name has no date"),
    ("m041_data", "m1", "the sibling table lacks m04_rank"),
]


def make_manifest_tables() -> dict[str, list[tuple]]:
    return {
        "catalog_columns": [
            row for table in CATALOG.items() for row in make_catalog_rows(*table)
        ],
        "host_lines": [
            row for path, lines in FILES.items() for row in host_file(path, *lines)
        ],
        "job_manifest": [
            (entry_no, *entry) for entry_no, entry in enumerate(ENTRIES, start=1)
        ],
    }
