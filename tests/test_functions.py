"""Tests comparing column functions with plain Python on boundary and random values."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import count

from firmscope.frames import create_literal_df
from firmscope.functions import dates, identifiers, labels, numbers, text
from tests.support import evaluate

NBSP = "\N{NO-BREAK SPACE}"


def assert_function_outputs(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    def try_make_date(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    cases = {
        f"{year:04d}{month:02d}{day:02d}": try_make_date(year, month, day)
        for year in (0, 1, 1582, 1900, 2000, 2023, 2024, 9999)
        for month in range(14)
        for day in range(33)
    }
    assert_function_outputs(spark, dates.parse_date, cases)


def test_parse_date_requires_exactly_eight_ascii_digits(spark):
    invalid_inputs = [
        None,
        "",
        "0",
        "2020011",
        "2020011 ",
        " 20200101",
        "20200101\n",
        "202001011",
        "+2020101",
        "2019-05-03",
        "SEM DATA",
        "２０２００１０１",
    ]
    assert_function_outputs(spark, dates.parse_date, dict.fromkeys(invalid_inputs))


def test_utc_day_ignores_the_session_time_zone(spark):
    cases = {
        datetime.fromisoformat("2026-08-31T23:59:59.999999Z"): date(2026, 8, 31),
        datetime.fromisoformat("2026-09-01T00:00:00Z"): date(2026, 9, 1),
        datetime.fromisoformat("1969-12-31T23:59:59.5Z"): date(1969, 12, 31),
    }
    assert_function_outputs(spark, dates.utc_day, cases, "timestamp")


def test_parse_amount(spark):
    valid_cases = {
        "1000,50": 1000.5,
        "000020,00": 20.0,
        "-500,00": -500.0,
        "+7": 7.0,
        " 1,5E3 ": 1500.0,
        ",5": 0.5,
        "5,": 5.0,
        "2.5": 2.5,
    }
    invalid_inputs = [
        None,
        "",
        ",",
        "1.000,50",
        "1,000,50",
        "N/D",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
    ]
    assert_function_outputs(
        spark, numbers.parse_amount, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_cleaning_strips_only_spaces(spark):
    cases = {
        f" {NBSP}a  b{NBSP} ": "a  b",
        "\ta\n": "\ta\n",
        f" {NBSP}": None,
        "": None,
        None: None,
    }
    assert_function_outputs(spark, text.cleaned, cases)


def test_divisions_compare_lexicographically(spark):
    cases = {
        "01": "Agropecuária",
        "03": "Agropecuária",
        "04": "Não classificado",
        "47": "Comércio",
        "7": "Serviços profissionais e técnicos",
        "99": "Organismos internacionais",
        "X1": "Não classificado",
        "": "Não classificado",
        None: "Não classificado",
    }
    assert_function_outputs(
        spark, lambda _: text.map_division_to_sector("value"), cases
    )


def test_is_real_name_requires_three_consecutive_letters(spark):
    cases = {
        "pão": True,
        "2 ÀÉÿ": True,
        "****": False,
        "JB": False,
        "A & B": False,
        "ΑΒΓ": False,
    }
    assert_function_outputs(spark, text.is_real_name, cases)


def test_email_domains(spark):
    assert_function_outputs(
        spark,
        text.email_domain,
        {"A@É.Example": "é.example", "a@b@c": "b", "a@": "", "@b": "b"},
    )


def test_code_sets(spark):
    assert_function_outputs(
        spark,
        text.code_set,
        {f"2, 1{NBSP},,2": ["2", "1"], " , ": [], "": [], None: []},
    )


def test_title_case_capitalizes_after_any_non_letter(spark):
    names = ["TAVEL-MIRIM D'OESTE", "D'CASA AÇAÍ-2X", "água,  ÉTER\nE 3M", "", "123"]
    assert_function_outputs(
        spark, labels.title_case, {name: name.title() for name in names} | {None: None}
    )


def test_long_labels_are_truncated_in_the_middle(spark):
    cases = {
        "é" * 52: "é" * 52,
        "a" * 32 + "-" * 5 + "z" * 16: "a" * 32 + "… " + "z" * 16,
        "a" * 30 + f"\t{NBSP}-----\n " + "z" * 14: "a" * 30 + "… " + "z" * 14,
        None: None,
    }
    assert_function_outputs(spark, labels.shortened, cases)


def test_number_labels(spark):
    cases = {0: "0", 999: "999", 1000: "1.000", -1234567: "-1.234.567"}
    assert_function_outputs(spark, labels.number_label, cases, "bigint")


@pytest.mark.parametrize("decimals", [0, 1])
def test_format_percent_matches_python_rounding_near_ties(spark, decimals):
    percentages = [100 * numerator / 2000 for numerator in range(2001)] + [
        1234.56,
        0.0499,
        1e-9,
    ]
    cases = {pct: f"{pct:.{decimals}f}%".replace(".", ",") for pct in percentages}
    assert_function_outputs(
        spark, lambda value: labels.format_percent(value, decimals), cases, "double"
    )


def test_exactly_one_pair_of_check_digits_is_valid(spark):
    def append_check_digit(digits: str) -> str:
        weights = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][-len(digits) :]
        remainder = (
            sum(int(digit) * weight for digit, weight in zip(digits, weights)) % 11
        )
        return digits + str(0 if remainder < 2 else 11 - remainder)

    rng = random.Random(0)
    prefixes = [
        "0" * 12,
        "9" * 12,
        *(f"{rng.randrange(10**12):012d}" for _ in range(50)),
    ]
    valid_cnpjs = {
        append_check_digit(append_check_digit(prefix)) for prefix in prefixes
    }
    candidates = [
        f"{prefix}{suffix:02d}" for prefix in prefixes for suffix in range(100)
    ]
    cases = {int(candidate): candidate in valid_cnpjs for candidate in candidates}
    assert_function_outputs(spark, identifiers.has_right_check_digits, cases, "bigint")


def test_row_fingerprint_distinguishes_column_positions_and_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    duplicated_df = create_literal_df(spark, rows * 2, "x string, y string")
    counts_df = duplicated_df.groupBy(identifiers.row_fingerprint(["x", "y"])).agg(
        count("*").alias("n")
    )
    assert [row.n for row in counts_df.collect()] == [2] * len(rows)
