from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from crossdock.sources.literals import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "identity row digest holder n_tokens score fingerprint component_id document_key position "
    "size key taken origin range leaks spans group toxic first"
).split()


@pytest.fixture
def documents(spark):
    """Return a factory for documents (ID, text, optional source) with conflicting extra columns."""

    def create_documents(rows):
        extra_fields = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
        padded_rows = [(*row, None)[:3] + tuple(CONFLICTING_COLUMNS) for row in rows]
        return create_local_df(
            spark,
            padded_rows,
            f"doc_id bigint, text string, source string, {extra_fields}",
        )

    return create_documents


@pytest.fixture
def prose():
    """Return a factory for texts of random synthetic words, with no accidental long overlaps."""
    rng = random.Random(7)

    def generate_text(n_words: int) -> str:
        word_chars = (rng.choices("abcdefghilmnoprstuä", k=6) for _ in range(n_words))
        return " ".join(map("".join, word_chars))

    return generate_text


@pytest.fixture
def odd_rows(prose):
    """Return edge cases: nulls, empty and very long texts, duplicate rows and IDs, special characters."""
    text = prose(60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, text),
        (4, text),
        (4, prose(50)),
        (None, prose(40)),
        (None, None),
        (-5, "One"),
        (6, "ÄÖ no\xa0break 日本語 \U0001f600 nul\x00 <|endoftext|>  it's done\n\n"),
        (7, prose(40_000)),
        (2**62, "x" * 5000),
    ]


@pytest.fixture(scope="session")
def sample_rows(sample):
    return lambda name: pq.read_table(f"{sample}/{name}.parquet").to_pylist()
