"""Boundary value tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, current_date, date_sub

from tillhouse.functions import codes, dates, money, text
from tillhouse.sources.inline import inline_table


@pytest.fixture
def assert_maps(spark):
    def check(function, expected: dict, data_type: str = "string") -> None:
        df = inline_table(spark, f"value {data_type}", [(value,) for value in expected])
        assert dict(df.select("value", function(col("value"))).collect()) == expected

    return check


def expect_nulls(*values: str | None) -> dict:
    return dict.fromkeys(values)


def test_dates_are_parsed_month_first(assert_maps):
    valid = {
        "01/04/2023": date(2023, 1, 4),
        " 1/6/2000  ": date(2000, 1, 6),
        "2/29/2024": date(2024, 2, 29),
        "1/1/1753": date(1753, 1, 1),
    }
    # Synthetic, deliberately invalid inputs.
    out_of_range = expect_nulls("2/29/2023", "13/1/2024", "0/1/2024", "12/31/1752")
    malformed = expect_nulls(
        "1/1/24", "2024-01-01", "1/1/2024\n", "\t1/1/2024", "１/1/2024", "", None
    )
    assert_maps(text.parse_date, valid | out_of_range | malformed)


def test_numbers_are_parsed_strictly(assert_maps):
    # Synthetic, deliberately invalid inputs.
    malformed = expect_nulls("+2", "1e3", "2\t", "３", "1,5", "-", "", None)
    quantities = {" -4 ": -4, "007": 7, "9999999999": 9_999_999_999}
    assert_maps(
        text.parse_quantity, quantities | malformed | expect_nulls("1.0", "12345678901")
    )
    prices = {"12": Decimal(12), "-99999999.9999": Decimal("-99999999.9999")}
    assert_maps(
        text.parse_price,
        prices | malformed | expect_nulls("1.", ".5", "1.00001", "123456789"),
    )


def test_to_cents_rounds_half_away_from_zero(assert_maps):
    cases = {"1.0050": "1.01", "-1.0050": "-1.01", "1.0049": "1.00", "2.0250": "2.03"}
    expected = {Decimal(amount): Decimal(rounded) for amount, rounded in cases.items()}
    assert_maps(money.to_cents, expected | {None: None}, money.EXACT_AMOUNT_TYPE)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    large_values_df = inline_table(spark, "quantity bigint", [(2**62,), (2**62,)])
    with pytest.raises(PySparkException, match="does not fit"):
        large_values_df.select(money.to_cents(col("quantity"))).collect()
    with pytest.raises(PySparkException, match="does not fit"):
        large_values_df.agg(money.checked_sum("quantity")).collect()


def test_date_key_is_null_outside_calendar_range(assert_maps):
    in_range = {date(2023, 1, 1): 20230101, date(2024, 12, 31): 20241231}
    out_of_range = dict.fromkeys([date(2022, 12, 31), date(2025, 1, 1)])
    assert_maps(dates.REPORTING_CALENDAR.key, in_range | out_of_range, "date")


def test_days_since_defaults_to_current_date(spark):
    yesterday = date_sub(current_date(), 1)
    assert spark.range(1).select(dates.days_since(yesterday)).first()[0] == 1


def test_unmapped_code_returns_null(assert_maps):
    groups = {7: [1, 2], 8: [3]}
    assert_maps(
        lambda code: codes.map_codes(code, groups), {2: 7, 3: 8, 4: None}, "bigint"
    )


def test_stored_length_counts_code_points_excluding_trailing_spaces(assert_maps):
    assert_maps(text.stored_length, {" a  ": 2, "a\t": 2, "😀": 1, "é": 2, None: None})


def test_placeholder_phone_numbers_return_null(assert_maps):
    # These phone numbers are fictitious.
    placeholders = expect_nulls(
        "(00) 0000-0000", "1234567", "none", "１２３４５６７８", None
    )
    assert_maps(text.phone_number, {"(55) 0100-0001": "5501000001"} | placeholders)


def test_comparable_name_normalizes_accents_case_and_spaces(assert_maps):
    expected = {"  JOÃO  Lu ": "joao lu", "João": "joao", "a\tb": "a\tb", None: None}
    assert_maps(text.comparable_name, expected)
