"""Tests for transfers using an embedded database or a user-defined row function."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.comparison import bag
from tillhouse.model.spec import decimal_field, text
from tillhouse.plans.transfer import transfer


def test_row_function_preserves_large_number_precision_with_nulls(table):
    large_row = {"quantity": 2**63 - 1, "unit_cost": "9999999999.99"}
    purchases = table("purchases", large_row, {"quantity": None})

    def compute_cost(row: dict) -> tuple:
        return row["quantity"], row["quantity"] and row["quantity"] * row["unit_cost"]

    expected_cost = Decimal(f"{(2**63 - 1) * 999999999999}e-2")
    result = transfer(
        purchases, bag, compute_cost, "quantity bigint, cost decimal(38,2)"
    )
    assert result == {(2**63 - 1, expected_cost): 1, (None, None): 1}
