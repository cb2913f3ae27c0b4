import datetime
import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from roadpulse.functions import clock
from roadpulse.functions.numbers import is_finite, is_positive, format_two_decimals
from roadpulse.functions.text import parse_decimal, parse_integer, strip_whitespace
from tests.support import FRIDAY_EPOCH_S, assert_same_rows, to_utc_datetime


def _assert_expression_results(spark, data_type: str, expression, cases: dict) -> None:
    input_df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    assert_same_rows(input_df.select("x", expression), cases.items())


def test_format_two_decimals_rounds_exact_binary_value(spark):
    rng = random.Random(0)
    values = [
        20.125,
        1.005,
        0.005,
        0.995,
        99.999,
        -0.001,
        -20.125,
        0.0,
        5e-324,
        1234567.891,
        1e14 + 0.125,
        2.0**61,
    ]
    values += [
        rng.randrange(-200_000, 200_000) / rng.choice([8, 200, 1000, 7])
        for _ in range(5000)
    ]
    values += [
        2.0**62,
        1.2345678901234567e20,
        1e21,
        1e23,
        -1e30,
        2.0**70 - 2.0**17,
        1.7976931348623157e308,
    ]
    values += [rng.random() * 10.0 ** rng.randrange(19, 308) for _ in range(50)]
    decimal_context = Context(prec=400, rounding=ROUND_HALF_UP)
    cases = {
        value: str(Decimal(value).quantize(Decimal("0.01"), context=decimal_context))
        for value in values
    }
    cases |= {math.nan: "NaN", math.inf: "Infinity", -math.inf: "-Infinity", None: None}
    _assert_expression_results(spark, "double", format_two_decimals(F.col("x")), cases)


def test_is_finite_and_is_positive(spark):
    special_cases = {math.nan: False, math.inf: False, -math.inf: False, None: None}
    _assert_expression_results(
        spark, "double", is_finite("x"), {**special_cases, 0.0: True, -1e308: True}
    )
    _assert_expression_results(
        spark,
        "double",
        is_positive("x"),
        {**special_cases, 0.0: False, -1.0: False, 5e-324: True},
    )


def test_strip_whitespace_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {"\t 1\r": "1", " 1　": "1", " a  b \n": "a  b", " \x85": "", "​1": "​1"}
    _assert_expression_results(spark, "string", strip_whitespace("x"), cases)


def test_parse_decimal(spark):
    valid = {
        "1": 1.0,
        " -2.5\n": -2.5,
        ".5": 0.5,
        "5.": 5.0,
        "+1E+2": 100.0,
        " 7": 7.0,
        "1e999": math.inf,
    }
    non_finite = {
        "nan": math.nan,
        "-NAN": math.nan,
        "iNf": math.inf,
        "+Infinity": math.inf,
        "-inf": -math.inf,
    }
    invalid = dict.fromkeys(
        [
            "",
            " ",
            "-",
            ".",
            "5d",
            "5f",
            "0x1p3",
            "1,5",
            "1_0",
            "1 0",
            "e5",
            "1e",
            "infinit",
            "١",
        ]
    )
    _assert_expression_results(
        spark, "string", parse_decimal("x"), valid | non_finite | invalid
    )


def test_parse_integer(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "-0": 0,
        "\n12 ": 12,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    _assert_expression_results(
        spark,
        "string",
        parse_integer("x"),
        valid | dict.fromkeys(["", "3.0", "1e2", "1_0", "7L", str(2**63)]),
    )


def test_calendar_functions_use_utc(spark):
    timestamps = [
        FRIDAY_EPOCH_S + offset
        for offset in (-1e-6, 0.0, 86399.9, 86400.0, 3 * 86400 - 0.5, 3 * 86400.0)
    ] + [-0.5]
    _assert_expression_results(
        spark,
        "double",
        clock.utc_day("x"),
        {x: to_utc_datetime(x).date() for x in timestamps},
    )
    _assert_expression_results(
        spark,
        "double",
        clock.hour_of_day("x"),
        {x: to_utc_datetime(x).hour for x in timestamps},
    )
    _assert_expression_results(
        spark,
        "double",
        clock.is_weekend("x"),
        {x: to_utc_datetime(x).weekday() >= 5 for x in timestamps},
    )


def test_out_of_range_timestamps_have_null_day_and_hour_but_clamped_partition_date(
    spark,
):
    for expression in (clock.utc_day("x"), clock.hour_start("x")):
        _assert_expression_results(
            spark, "double", expression, dict.fromkeys([1e19, 1e300, -1e300])
        )
    _assert_expression_results(
        spark,
        "double",
        clock.partition_date("x"),
        {1e300: datetime.date.max, -1e300: datetime.date.min},
    )
    assert (
        clock.filing_day_of(1e300) == clock.filing_day_of(math.inf) == datetime.date.max
    )
    assert list(map(clock.filing_day_of, (-0.5, 0))) == [
        datetime.date(1969, 12, 31),
        datetime.date(1970, 1, 1),
    ]
