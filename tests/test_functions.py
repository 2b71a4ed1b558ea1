"""Tests for column functions, using fixed cases and generated inputs checked against Python."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import expr

from macroseries.functions import arithmetic, labels, numbers, periods
from macroseries.functions.text import WHITE_SPACE, normalize_code
from macroseries.schemas import VALUE
from tests.support import make_df, collect_sorted_rows, collect_rows_as_text


def apply(spark, function, inputs, data_type="string"):
    """Map each input to the column function's result, with decimals and dates as strings."""
    inputs = list(inputs)
    df = make_df(
        spark,
        {"n": "int", "x": data_type},
        ({"n": n, "x": x} for n, x in enumerate(inputs)),
    )
    return {
        inputs[n]: y
        for n, y in collect_rows_as_text(df.select("n", function("x").alias("y")))
    }


def test_parse_period_formats(spark):
    expected = {
        "2022": "2022-01-01",
        "0001": "0001-01-01",
        "2023Q2": "2023-04-01",
        "2023q4": "2023-10-01",
        "2023-06": "2023-06-01",
        "2024M01": "2024-01-01",
        "2024m12": "2024-12-01",
        "2024-02-29": "2024-02-29",
        f"{WHITE_SPACE}2024{WHITE_SPACE}": "2024-01-01",
    }
    invalid_inputs = [
        "2023Q5",
        "2023-Q2",
        "2023-13",
        "2023M00",
        "2023-6",
        "2025-02-30",
        "0000",
        "",
    ]
    invalid_inputs += [
        None,
        "20231",
        "２０２３",
        "2023M01-05",
        "2023-01-01T00",
        "+2023",
        "20 23",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert apply(spark, periods.parse_period, expected) == expected


def test_parse_month_number_formats(spark):
    expected = {"SEP": 9, "september": 9, "09": 9, " 012\t": 12, "May": 5}
    expected |= dict.fromkeys(["Sept", "13", "0", "", "0may", "Total", "1.0", None])
    assert apply(spark, periods.parse_month_number, expected) == expected


def test_parse_millions(spark):
    expected = {"2,800.5": "2800500000", "3 100": "3100000000", "-5": "-5000000"}
    expected |= {"0.000000005": "0.01", "-0.000000005": "-0.01"}
    expected |= {"999999999999": "999999999999000000"}
    expected |= dict.fromkeys(["-", "..", "N/A", "", "(1.5)", "NaN", "1e12", None])
    assert apply(spark, numbers.parse_millions, expected) == expected


def test_separator_control_characters_are_stripped_only_at_the_ends(spark):
    assert set(WHITE_SPACE) == set(filter(str.isspace, map(chr, range(0x110000))))
    expected = {"\x1c\x1d1.5\x1e\x1f": "1.5", "1\x1f5": None, "\x1b1": None}
    expected |= {"\N{ZERO WIDTH SPACE}1": None}
    assert (
        apply(spark, lambda text: numbers.parse_decimal(text, VALUE), expected)
        == expected
    )
    assert apply(spark, numbers.parse_integer, ["\x1c7\x1f"]) == {"\x1c7\x1f": 7}


def test_extreme_exponents_do_not_fail_or_hang(spark):
    expected = {
        "0e99": "0",
        "1e-999999999": "0",
        "1e-99999999999": "0",
        "1e99999999999": None,
    }
    expected |= {"0." + "0" * 60 + "5e61": "5", "9" * 5000: None, "0" * 5000 + "1": "1"}
    assert (
        apply(spark, lambda text: numbers.parse_decimal(text, VALUE), expected)
        == expected
    )


def reference_parse_number(text):
    cleaned = text.strip().replace("_", "")
    if re.fullmatch(r"[+-]?(nan|inf|infinity)", cleaned.lower()):
        return None, "invalid"
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        return None, "unreadable"
    if Decimal(cleaned).copy_abs() >= Decimal("99999999999999.9999995"):
        return None, "invalid"
    return Decimal(cleaned).quantize(Decimal("1e-6"), ROUND_HALF_UP), "ok"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_matches_python_reference(spark, ansi):
    rng = Random(3)
    tokens = [
        *"0159.e-+_ ,",
        "E",
        "99999",
        "0000005",
        "\xa0",
        "nan",
        "Inf",
        "inity",
        "٣",
        "d",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(20_000)}
    texts |= {
        "99999999999999.9999994",
        "99999999999999.9999995",
        "1.2345675",
        "-1.2345675",
    }
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    parsed_df = (
        make_df(session, {"text": "string"}, ({"text": text} for text in texts))
        .withColumn("value", numbers.parse_decimal("text", VALUE))
        .withColumn("status", numbers.number_status("text", "value"))
    )
    assert collect_sorted_rows(parsed_df) == sorted(
        (text, *reference_parse_number(text)) for text in texts
    )


def test_percent_avoids_double_rounding(spark):
    rng = Random(4)

    def random_decimal():
        return Decimal(rng.randint(-(10 ** rng.randint(1, 19)), 10**19)).scaleb(-6)

    pairs = [(random_decimal(), random_decimal()) for _ in range(2000)]
    # Edge cases: an exact rounding tie, just below a tie, and the largest quotient VALUE allows.
    pairs += [(Decimal("2.01"), Decimal(200)), (Decimal("-2.01"), Decimal(200))]
    pairs += [(Decimal("4500000000"), Decimal("90000000000000.000001"))]
    pairs += [(Decimal("99999999999999.999999"), Decimal("0.000001"))]
    df = make_df(spark, {"a": VALUE, "b": VALUE}, ({"a": a, "b": b} for a, b in pairs))
    for a, b, actual in collect_sorted_rows(
        df.withColumn("pct", arithmetic.percent("a", "b"))
    ):
        basis_points = Fraction(a) / Fraction(b) * 10_000
        expected = int(abs(basis_points) + Fraction(1, 2)) * (
            1 if basis_points >= 0 else -1
        )
        assert actual.scaleb(2, Context(prec=40)) == expected


def test_percent_is_null_for_zero_denominator(spark):
    actual = apply(spark, lambda x: arithmetic.percent(x, x), [0, None, 5], VALUE)
    assert actual == {0: None, None: None, 5: "100"}


def test_label_formatting(spark):
    percents = {
        "5.6": "+5.6%",
        "8.85": "+8.8%",
        "0.25": "+0.2%",
        "0": "0.0%",
        "-0.04": "-0.0%",
    }
    percents |= {"0.04": "+0.0%", "1234.56": "+1234.6%", None: "—"}
    assert apply(spark, labels.percent_label, percents, VALUE) == percents
    billions = {"1234.5": "$1,234.5B", "-1.24": "$-1.2B", None: "—"}
    assert apply(spark, labels.billions_label, billions, VALUE) == billions
    dollars = {"3725.55": "$3,726", "2.5": "$2", "3.5": "$4", "-0.4": "$-0", None: "—"}
    assert apply(spark, labels.dollars_label, dollars, VALUE) == dollars


def test_billions_label_matches_python_near_rounding_ties(spark):
    ties = [str(Decimal(n) / 20) for n in range(-4001, 40_000, 2)]
    assert apply(spark, labels.billions_label, ties, VALUE) == {
        tie: f"${float(tie):,.1f}B" for tie in ties
    }


def test_normalize_code_trims_whitespace_and_uppercases(spark):
    expected = {"\xa0ny.gdp\t": "NY.GDP", " a b ": "A B", WHITE_SPACE: "", None: None}
    assert apply(spark, normalize_code, expected) == expected


def test_to_utc_date_ignores_session_time_zone(spark):
    end_of_day = expr("TIMESTAMP '2026-03-01 23:59:59.999999Z'")
    assert spark.range(1).select(periods.to_utc_date(end_of_day)).first()[0] == date(
        2026, 3, 1
    )
