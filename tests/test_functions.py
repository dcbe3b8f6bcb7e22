"""Edge case tests for column expressions."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from greenbar.functions import dates, host, names, text
from greenbar.functions.layout import Field, Layout
from tests.support import create_df, collect_rows


def assert_expression_results(spark, data_type, expression, expected):
    df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
    assert dict(collect_rows(df.select("x", expression))) == expected


def test_pad_text_does_not_truncate(spark):
    assert_expression_results(
        spark,
        "string",
        text.pad_text("x", 3),
        {None: "   ", "𠮷": "𠮷  ", "abcd": "abcd"},
    )
    assert_expression_results(
        spark,
        "int",
        text.pad_text("x", 3, "right"),
        {None: "   ", 0: "  0", 1234: "1234"},
    )


def test_truncation_counts_code_points(spark):
    assert_expression_results(
        spark,
        "string",
        text.pad_or_truncate("x", 2),
        {None: "  ", "a": "a ", "𠮷éx": "𠮷é"},
    )
    assert_expression_results(
        spark, "string", text.truncate_text("x", 3), {None: "", "ab cd": "ab"}
    )


def test_zero_fill_puts_sign_before_padding(spark):
    numbers = [0, 42, -5, -(10**10), 10**11, -(2**63)]
    expected = {None: None} | {number: f"{number:011d}" for number in numbers}
    assert_expression_results(spark, "bigint", text.zero_fill("x", 11), expected)


def test_null_to_empty_keeps_zero_unless_blank_zero_is_set(spark):
    assert_expression_results(spark, "int", text.null_to_empty("x"), {None: "", 0: "0"})
    assert_expression_results(
        spark,
        "int",
        text.null_to_empty("x", blank_zero=True),
        {None: "", 0: "", 7: "7"},
    )


def test_clean_text_trims_only_spaces(spark):
    assert_expression_results(
        spark,
        "string",
        text.clean_text("x"),
        {None: "", " a b ": "a b", "\ta\xa0": "\ta\xa0"},
    )


def test_trim_equals_ignores_all_surrounding_whitespace(spark):
    expected = {None: False, " \ta b\n　": True, "a  b": False, "A B": False}
    assert_expression_results(spark, "string", text.trim_equals("x", "a b"), expected)


def test_parse_number_accepts_only_plain_integers(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "+1", "1.0", "1e1", "1\n", "\t1", "٣", "9" * 19]
    )
    assert_expression_results(
        spark,
        "string",
        text.parse_number("x"),
        invalid_cases | {" 007 ": 7, "-0": 0, "-12": -12},
    )


def test_concat_line_treats_null_as_empty(spark):
    assert_expression_results(
        spark, "int", text.concat_line("<", F.col("x"), ">"), {None: "<>", 5: "<5>"}
    )


def test_recode_values_uses_default_for_unmapped_codes(spark):
    assert_expression_results(
        spark,
        "string",
        text.recode_values("x", {"1": "A"}),
        {"1": "A", "2": None, None: None},
    )
    assert_expression_results(
        spark, "string", text.recode_values("x", {}, ""), {"1": "", None: ""}
    )


def test_name_normalization_and_ngram_encoding(spark):
    assert_expression_results(
        spark,
        "string",
        names.normalize_name("x"),
        {" a  é\tß ": "A é\tß", "ii": "II", None: None},
    )
    assert_expression_results(
        spark,
        "string",
        names.normalize_name_unaccented("x"),
        {"dr. Ŕé-o ": "DR RE O", "澄 x": "澄 X"},
    )
    trigrams_by_value = {
        "ab": [],
        "aaaa": ["aaa"],
        "a𠮷\nb": ["a𠮷\n", "𠮷\nb"],
        "𠮷𠮷": [],
    }
    expected = {
        value: [ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in trigrams]
        for value, trigrams in (trigrams_by_value | {"": []}).items()
    }
    assert_expression_results(spark, "string", names.encode_ngrams("x", 3), expected)


def test_lenient_date_from_parts_matches_python_date(spark):
    def date_or_none(*parts):
        try:
            return date(*parts)
        except (TypeError, ValueError):
            return None

    years = [None, -(2**31), 0, 1, 1582, 1900, 2000, 2023, 2024, 9999, 10000]
    date_parts = list(
        product(years, [None, *range(14)], [None, 0, 1, 10, 28, 29, 30, 31, 32])
    )
    dates_df = create_df(spark, "y int, m int, d int", date_parts).select(
        dates.date_from_parts("y", "m", "d", strict=False)
    )
    assert collect_rows(dates_df) == [(date_or_none(*row),) for row in date_parts]


def test_strict_date_from_parts_raises_on_invalid_date(spark):
    date_expr = dates.date_from_parts(F.lit(2023), F.lit(2), "x")
    assert_expression_results(
        spark, "int", date_expr, {None: None, 28: date(2023, 2, 28)}
    )
    with pytest.raises(Exception, match="Not a date: year 2023, month 2, day 29"):
        assert_expression_results(spark, "int", date_expr, {29: None})


def test_format_batch_date_uses_previous_day(spark):
    expected = {date(2024, 3, 1): "29-02-2024", date(2024, 1, 1): "31-12-2023"}
    assert_expression_results(spark, "date", dates.format_batch_date("x"), expected)


def test_leap_day_has_anniversaries_in_leap_years_only(spark):
    expected = {date(2000, 2, 29): True} | dict.fromkeys(
        [date(2001, 2, 28), date(2001, 3, 1), date(1996, 2, 29), date(1992, 2, 29)],
        False,
    )
    assert_expression_results(
        spark, "date", dates.is_anniversary(F.lit(date(1996, 2, 29)), "x"), expected
    )


def test_truncate_to_hour_ignores_session_time_zone_dst_gap(spark):
    expected = {datetime(2024, 3, 10, 2, 59, 59): datetime(2024, 3, 10, 2), None: None}
    assert_expression_results(
        spark, "timestamp_ntz", dates.truncate_to_hour("x"), expected
    )


@pytest.mark.parametrize("code_page", ["cp037", "cp500", "cp1140", "latin-1"])
def test_all_bytes_round_trip_through_code_page(spark, code_page):
    all_bytes = bytes(range(256))
    decoded = host.decode_text("x", code_page)
    assert_expression_results(
        spark,
        "binary",
        decoded,
        {all_bytes: all_bytes.decode(code_page), " a ".encode(code_page): "a"},
    )
    assert_expression_results(
        spark, "binary", host.encode_text(decoded, code_page), {all_bytes: all_bytes}
    )


@pytest.mark.parametrize(("code_page", "char"), [("cp037", "澄"), ("cp1140", "¤")])
def test_encode_text_raises_on_unmappable_character(spark, code_page, char):
    with pytest.raises(Exception, match="MALFORMED_CHARACTER_CODING"):
        assert_expression_results(
            spark, "string", host.encode_text("x", code_page), {char: None}
        )


def test_decode_text_rejects_multibyte_encoding(spark):
    with pytest.raises(ValueError, match="single-byte"):
        host.decode_text("x", "utf-8")


def test_decodes_packed_decimals(spark):
    values_by_hex = {
        "00000012345C": 12345,
        "00000012345F": 12345,
        "00000012345A": 12345,
        "00000012345D": -12345,
        "00000012345B": -12345,
        "99999999999C": 99999999999,
        "404040404040": None,
        "0000001A345C": None,
        "00012345C": None,
    }
    expected = {
        bytes.fromhex(digits.zfill(10)): value
        for digits, value in values_by_hex.items()
    }
    assert_expression_results(spark, "binary", host.decode_packed("x", 6), expected)


LAYOUT = Layout(Field("name", 2, 3), Field("number", 6, 3, "zero_filled"), length=10)


def test_field_overflow_truncates_fixed_line_and_shifts_padded_line(spark):
    df = create_df(
        spark, "name string, number int", [("ab", -5), ("abcde", 1234), (None, None)]
    )
    assert collect_rows(df.select(LAYOUT.fixed_line(), LAYOUT.padded_line())) == [
        (" ab  -05  ", " ab  -05  "),
        (" abc      ", " abcde 1234  "),
        (" " * 10, " " * 10),
    ]


def test_fields_missing_from_short_lines_read_as_empty(spark):
    lines_df = create_df(spark, "line string", [("x a x007yy",), ("x𠮷",), ("",)])
    assert collect_rows(lines_df.select(LAYOUT.read_text("line"))) == [
        ("a", "007"),
        ("𠮷", ""),
        ("", ""),
    ]


@pytest.mark.parametrize(
    "second", [Field("b", 3, 1), Field("a", 4, 1), Field("b", 4, 0), Field("b", 9, 3)]
)
def test_layout_rejects_invalid_fields(second):
    with pytest.raises(ValueError):
        Layout(Field("a", 1, 3), second, length=10)
