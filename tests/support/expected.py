"""Reference SQL and brute-force models that define each job's expected output."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb

import crossdock
from crossdock.jobs import JOBS
from tests.models import items, loads, masters, stored
from tests.models.terms import InputTables

SQL_FILES = {path.stem: path for path in Path(crossdock.__file__).parent.rglob("*.sql")}
MODELS = {
    name: model
    for module in (items, loads, masters, stored)
    for name, model in vars(module).items()
    if name in JOBS
}
CHECKED_JOBS = sorted({*SQL_FILES, *MODELS})

load_input_tables = cache(InputTables)
