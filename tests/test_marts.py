"""Tests for the purchasing star schema, role history, change feed and key range checks."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import bag
from tillhouse.model.warehouse import FACT
from tillhouse.plans import purchasing
from tillhouse.plans.changes import fact_changes
from tillhouse.plans.role_history import ROLE_HISTORY, merge_promotions
from tillhouse.plans.warehouse_load import build_warehouse, load_warehouse
from tillhouse.quality.key_ranges import MISFIT_KEYS, check_key_ranges
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.inline import inline_table


def test_every_purchase_is_counted_or_quarantined_unchanged(
    spark, source, awkward_folder, target
):
    purchasing.load_purchasing_mart(source(), target)
    extracts = Extracts(spark, awkward_folder)
    mart = purchasing.load_purchasing_mart(extracts, target)
    fact_rows = mart[purchasing.FACT_PURCHASES].collect()
    purchases = bag(extracts["purchases"])
    rejected = bag(mart[purchasing.QUARANTINE].drop("reasons"))
    assert rejected and rejected <= purchases
    assert (
        sum(row.line_count for row in fact_rows) + rejected.total() == purchases.total()
    )
    date_keys = {row.date_key for row in mart["dim_date"].collect()}
    assert {row.date_key for row in fact_rows} <= date_keys | {None}


def test_late_arriving_promotion_end_dates_overlapping_version(table, target):
    def merge_batch(batch_id: str, *promotions: tuple[int, str]):
        batch = table(
            "employee_roles", *[{"role_id": r, "promoted_at": t} for r, t in promotions]
        )
        return merge_promotions(batch, batch_id, table("roles", {}), target)

    merge_batch("first", (1, "2020-01-01"), (2, "2024-01-01T09:00"))
    for _ in range(2):
        stored = merge_batch("late", (3, "2022-06-01"), (4, "2024-01-01"))
    assert stored.version == 2
    assert sorted(row[1:6] for row in ROLE_HISTORY.read(stored).collect()) == [
        (1, date(2020, 1, 1), date(2022, 5, 31), 1, "Clerk"),
        (2, date(2022, 6, 1), date(2023, 12, 31), 3, None),
        (3, date(2024, 1, 1), None, 2, None),
    ]


def test_fact_changes_detects_update_when_total_is_unchanged(spark):
    def create_fact_df(*amounts: tuple[str, int]):
        rows = [
            (None, Decimal(n), None, None, None, key, None, "last_purchase")
            for key, n in amounts
        ]
        return inline_table(spark, FACT.schema, rows)

    old_df = create_fact_df(
        ("same", 1), ("same", 1), ("split", 1), ("split", 3), ("gone", 5)
    )
    new_df = create_fact_df(
        ("same", 1), ("same", 1), ("split", 2), ("split", 2), ("come", 6)
    )
    changes = fact_changes(old_df, new_df)[
        "customer_id", "change", "old_amount", "new_amount"
    ]
    expected = [
        ("split", "update", 4, 4),
        ("gone", "delete", 5, None),
        ("come", "insert", None, 6),
    ]
    assert bag(changes) == Counter(expected)


def test_keys_outside_int32_range_are_reported(spark, source, target):
    tables = source(categories=[{}, {"category_id": 2**31}, {"category_id": 2**31 - 1}])
    out_of_range_df = check_key_ranges(build_warehouse(spark, tables), target)[
        MISFIT_KEYS
    ]
    assert bag(out_of_range_df) == {("dim_category", "category_id", 2**31, 1): 1}
