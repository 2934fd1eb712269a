"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf
from random import Random

import pytest
from pyspark.sql import functions as F

from cardsift.functions import clock, measures, numbers, text
from cardsift.session import configured
from tests.builders import make_df
from tests.compare import collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Assert that a function maps each key of a dict to its value, with ANSI mode on and off."""

    def assert_mapping(column_fn, expected: dict, input_type: str = "string"):
        input_df = make_df(spark, [(value,) for value in expected], f"x {input_type}")
        assert (
            dict(
                zip(
                    expected,
                    (
                        row[0]
                        for row in collect_rows(input_df.select(column_fn(F.col("x"))))
                    ),
                )
            )
            == expected
        )

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_mapping


def test_to_double_parses_only_valid_numeric_strings(check):
    valid = {
        "1e3": 1000,
        " 12 ": 12,
        "+5": 5,
        ".5": 0.5,
        "5.": 5,
        "-1.234": -1.234,
        "+INF": inf,
        "-infinity": -inf,
    }
    invalid = [
        "1d",
        "7f",
        "1E5D",
        "0x10",
        "1_000",
        "1,000",
        "nan",
        "NaN",
        "",
        ".",
        "--5",
        "4 2",
        "5\n",
        "٥",
        None,
    ]
    check(numbers.to_double, valid | {"1e999": inf} | dict.fromkeys(invalid))


def test_to_money_rounds_without_floating_point_error(check):
    rounded = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.00499999999999999999": "0",
        "9999999999.994": "9999999999.99",
    }
    near_zero = {"1e-99999999": "0", "1e-99999999999": "0", "0e50": "0"}
    too_large = dict.fromkeys(["9999999999.995", "1e10", "1e99999999", "inf"])
    check(
        numbers.to_money,
        {raw: Decimal(value) for raw, value in (rounded | near_zero).items()}
        | too_large,
    )


def test_to_integer_truncates_and_returns_null_on_overflow(check):
    check(
        lambda x: numbers.to_integer(x, "smallint"),
        {"7.0": 7, "-7.9": -7, " 1e2 ": 100, "32768": None, "x": None},
    )
    check(
        lambda x: numbers.to_integer(x, "bigint"),
        {f"{2**63 - 1}.0": 2**63 - 1, str(2**63): None, "1e19": None},
    )
    nines = "9" * 25
    near_integers = {
        f"0.{nines}": 0,
        f"-7.{nines}": -7,
        f".0{nines}e3": 99,
        f"1{nines}e-25": 1,
    }
    near_integers[f"{2**63 - 1}.{nines}"] = 2**63 - 1
    check(
        lambda x: numbers.to_integer(x, "bigint"),
        near_integers | {f"0.{nines}x": None, f"{nines}.": None},
    )


def test_export_time_uses_december_2017_epoch_and_returns_null_out_of_range(check):
    first = clock.to_export_seconds(date.min)
    last = clock.to_export_seconds(date.max) + clock.DAY - 1
    in_range = {
        86400: datetime(2017, 12, 2),
        first: datetime.min,
        last: datetime(9999, 12, 31, 23, 59, 59),
    }
    check(
        clock.export_time,
        in_range | dict.fromkeys([first - 1, last + 1, 2**63 - 1, -(2**63), None]),
        "bigint",
    )


def test_calendar_fields_use_utc_including_before_unix_epoch(check):
    new_year = datetime(2018, 1, 1, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    check(
        clock.utc_month,
        {new_year: date(2018, 1, 1), before_epoch: date(1969, 12, 1)},
        "timestamp",
    )
    check(clock.utc_hour, {new_year: 0, before_epoch: 23}, "timestamp")


def test_period_returns_overlapping_months():
    assert clock.Period(date(2017, 12, 31), date(2018, 2, 1)).months() == [
        date(2017, 12, 1),
        date(2018, 1, 1),
    ]
    into_february = clock.Period(date(2018, 1, 5), datetime(2018, 2, 1, 0, 0, 1))
    assert into_february.months() == [date(2018, 1, 1), date(2018, 2, 1)]


def test_split_csv_line_enforces_strict_quoting(check):
    valid = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","""",\\': ["a,b", '"', "\\"],
        '""': [""],
    }
    long_lines = {
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        '"a",' * 20_000: ["a"] * 20_000 + [""],
    }
    malformed = dict.fromkeys(['a"b', '"a"b', ' "a"', '"a', '"""', '"a\\"b"'])
    check(
        lambda line: F.transform(text.split_csv_line(line), text.unquoted),
        valid | long_lines | malformed,
    )


def test_domain_normalization_lowercases_only_ascii(check):
    check(
        text.normal_domain,
        {" A.Test ": "a.test", "É.test": "É.test", "  ": "unknown", None: "unknown"},
    )


def test_amount_ratio_matches_exact_division_rounded_half_up(spark):
    rng, cent = Random(1), Decimal("0.01")
    cents = [
        1,
        -1,
        2,
        8,
        -8,
        200,
        10**12 - 1,
        *(rng.randrange(-(10**9), 10**9) for _ in range(30)),
    ]
    pairs = [(a * cent, b * cent) for a in [0, *cents] for b in [0, *cents]]
    amounts = make_df(spark, pairs, "a decimal(12,2), b decimal(12,2)")
    ratios = amounts.select(measures.amount_ratio(F.col("a"), F.col("b")))
    assert collect_rows(ratios) == [
        ((a / b).quantize(cent, ROUND_HALF_UP) if b else None,) for a, b in pairs
    ]


def test_mean_amount_avoids_double_rounding_just_below_half_a_cent(spark):
    amounts = spark.range(2_500_000).selectExpr(
        "CAST(if(id < 1249999, 0.01, 0) AS DECIMAL(12, 2)) AS transactionamt"
    )
    assert amounts.agg(measures.mean_amount()).first()[0] == 0
    assert amounts.filter("id BETWEEN 1249998 AND 1249999").agg(
        measures.mean_amount()
    ).first()[0] == Decimal("0.01")
