"""Tests for scalar functions against literal expected values."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from crossdock.errors import InvalidInputError
from crossdock.functions import branches, cells, numbers, render, text, times
from crossdock.sources.literals import create_local_df


@pytest.fixture
def check(spark):
    def assert_outputs(function, expected: dict, data_type: str = "string") -> None:
        input_df = create_local_df(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        results = [
            result for (result,) in input_df.select(function(F.col("value"))).collect()
        ]
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def test_number_or_zero_rounds_half_up_and_defaults_on_invalid_input_or_overflow(check):
    expected = {
        "2.345": "2.35",
        "-2.345": "-2.35",
        " 5": "5",
        "1e2": "100",
        "999.994": "999.99",
    }
    invalid = dict.fromkeys(
        ["999.995", "", "x", "１２", "5-", "9" * 41, "1e99999999"], "0"
    )
    parse = partial(numbers.number_or_zero, precision=5, scale=2)
    check(parse, {raw: Decimal(value) for raw, value in (expected | invalid).items()})


def test_number_or_zero_treats_whitespace_as_invalid_without_trim(check):
    check(
        partial(numbers.number_or_zero, precision=5, trim=False),
        {"5": 5, " 5": 0, "5\n": 0},
    )


def test_parse_integer_accepts_only_sign_and_digits(check):
    expected = {
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 7": None,
        "7.0": None,
    }
    check(numbers.parse_integer, expected)


def test_implied_decimals_are_truncated_unless_exact(check):
    parse = partial(numbers.parse_implied, precision=5, scale=2)
    check(
        parse,
        {
            "12345": 123,
            "-12345": -123,
            "99": 0,
            "1.999e4": 199,
            "100000": None,
            "x": None,
        },
    )
    check(
        partial(parse, exact=True),
        {"-12345": Decimal("-123.45"), "1.5": Decimal("0.02")},
    )


def test_plain_code_normalizes_numeric_codes(check):
    expected = {"0012": "12", "12.0": "12", "000": "0", "0.0": "0", "1" * 50: "1" * 50}
    check(
        numbers.plain_code,
        expected | dict.fromkeys(["", " 12", "12.00", "-1", "12\n", None]),
    )


def test_very_long_cells_are_parsed_without_truncation(spark):
    zero_padded = F.concat(F.repeat(F.col("id").cast("string"), 2_000_000), F.lit("7"))
    result_df = spark.range(1).select(
        numbers.plain_code(zero_padded),
        numbers.number_or_zero(zero_padded, 5),
        numbers.number_or_zero(F.concat(zero_padded, F.lit("x")), 5),
        times.lenient_time(zero_padded),
        F.size(text.split_into_chunks(zero_padded, 14)),
    )
    assert result_df.first() == ("7", 7, 0, datetime(1900, 1, 6), 142_858)


def test_strict_time_parsing(check):
    check(
        times.strict_time,
        {
            " 2024-1-2 3:4:5.25 ": datetime(2024, 1, 2, 3, 4, 5, 250_000),
            "2024/1/2 3:4:5.6": datetime(2024, 1, 2, 3, 4, 5, 6_000),
            "2024/01/02 03:04 確定": datetime(2024, 1, 2, 3, 4),
            **dict.fromkeys(
                ["2024-01-02", "2024/02/30 00:00", "2024/01/02 03:04 -", "45000"]
            ),
        },
    )


def test_lenient_time_parses_excel_serials_and_never_returns_null(check):
    check(
        times.lenient_time,
        {
            "45000.75": datetime(2023, 3, 15, 18),
            **dict.fromkeys(["2024-01-02", "1/2", "-1"], datetime(1990, 1, 1)),
            **dict.fromkeys(["", "null", "2958466"], datetime(1900, 1, 1)),
        },
    )


def test_fiscal_years_start_in_april(check):
    check(
        times.fiscal_year,
        {"2303": 2022, "2304": 2023, "2401": 2023, "0001": 1999, "23x4": None},
    )


def test_load_times_are_validated():
    assert times.resolve_load_time("2026-04-01") == "2026-04-01 00:00:00"
    assert datetime.fromisoformat(times.resolve_load_time("now")) <= datetime.now()
    with pytest.raises(InvalidInputError):
        times.resolve_load_time("yesterday")


def test_zero_padding_never_truncates(check):
    check(
        partial(text.zeros_left, width=4), {"7": "0007", "12345": "12345", "": "0000"}
    )
    check(partial(text.zeros_right, width=4), {"7": "7000", "12345": "12345"})


def test_full_width_spaces_are_stripped_but_not_trimmed(check):
    check(text.trimmed, {"\t\u3000a\u3000 \x00": "\u3000a\u3000"})
    check(text.stripped, {"\t\u3000a\u3000b\u3000 ": "a\u3000b"})


def test_marker_is_inserted_literally(check):
    insert = partial(text.insert_after_first_kana, marker="$1\\株")
    check(insert, {"山の  上 の": "山の$1\\株上 の", "山": "山"})


def test_truncated_multibyte_character_does_not_consume_next_character(check):
    # The first two inputs are deliberately malformed. The third has '\' and '|' as trail bytes.
    expected = {b"\x82,a": "\ufffd,a", b"a\x82": "a\ufffd", b"\x95\x5c\x83\x7c": "表ポ"}
    check(text.decoded, expected, "binary")


def test_trailing_empty_cells_are_kept_or_dropped(check):
    check(partial(cells.split_cells, separator="|"), {"a||": ["a", "", ""], "": [""]})
    check(partial(cells.filled_cells, separator="|"), {"|a||": ["", "a"], "||": []})


def test_one_pair_of_quotes_is_removed(check):
    check(cells.unquoted, {'""a""': '"a"', '""': "", '"': '"', '"a': '"a'})


def test_spreadsheet_columns():
    assert [
        cells.column_letters_to_index(letters) for letters in ("A", "ag", "XFD")
    ] == [0, 32, 16383]
    assert cells.column_range("Y", "AB") == ["Y", "Z", "AA", "AB"]
    with pytest.raises(InvalidInputError):
        cells.column_letters_to_index("A1")


def test_file_name_resolves_to_first_matching_branch(check):
    check(branches.tag_branch, {"suz_from_FUN.txt": "34", "misc.txt": "99"})
    check(branches.letter_branch, {"M03.csv": "21", "M03Z.csv": "22", "M03Z.CSV": None})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rendering_does_not_depend_on_ansi_mode(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    row = (
        'a"b',
        None,
        Decimal(0),
        datetime(2024, 1, 2),
        datetime(2024, 1, 2, 3, 4, 5, 60),
    )
    df = create_local_df(
        spark,
        [row],
        "`a.b` string, n int, d decimal(12,8), t timestamp_ntz, u timestamp_ntz",
    )
    common_fields = (
        "null",
        "0.00000000",
        "2024-01-02 00:00:00.0",
        "2024-01-02 03:04:05.00006",
    )
    lines_df = df.select(
        render.format_pipe_line(df.schema), render.format_quoted_csv_line(df.schema)
    )
    assert lines_df.first() == (
        "|".join(['a"b', *common_fields]),
        ",".join(['"a""b"', *common_fields]),
    )
