"""Tests that the fact rows sorted or aggregated per task are bounded, regardless of compression."""

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    input_file_name,
    least,
    lit,
    spark_partition_id,
    when,
)

from tests.comparison import bag
from tests.work_done import work_of
from tillhouse.model.warehouse import FACT
from tillhouse.operators import tasks
from tillhouse.plans import facts, incremental, reports
from tillhouse.plans.changes import fact_changes
from tillhouse.plans.warehouse_load import load_warehouse, load_warehouse_strictly

STORES, DAYS, ROWS_PER_TASK = 20, 50, 100
# Rows are hash-partitioned, so partition sizes are only approximately equal.
MAX_ROWS = 1.5 * ROWS_PER_TASK
# A join co-locates all days of a store or seller, and each task also reads the other side's rows.
MAX_JOINED_ROWS = ROWS_PER_TASK + 4 * DAYS + STORES


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def no_broadcast(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def chain(source):
    """Build source tables with one sale line per store per day, using synthetic tax ids."""
    stores = [{"store_id": n, "tax_id": f"tax-{n}"} for n in range(STORES)]
    days = [str(date(2024, 1, 1) + timedelta(n)) for n in range(DAYS)]
    return source(
        stores=stores,
        employees=[store | {"employee_id": store["store_id"]} for store in stores],
        retail_sales=[
            {"employee_id": n, "sold_at": day} for n in range(STORES) for day in days
        ],
    )


def fact_inputs(tables: dict[str, DataFrame]) -> list[DataFrame]:
    return [tables[name] for name in ("retail_sales", "products", "employees")]


def assert_written_in_bounded_tasks(fact: DataFrame) -> None:
    rows_per_file = bag(fact.filter("grain = 'store_day'").select(input_file_name()))
    assert (
        rows_per_file.total() == STORES * DAYS
        and max(rows_per_file.values()) < MAX_ROWS
    )


def test_incremental_fact_is_written_in_bounded_tasks(chain, target):
    sales, *parents = fact_inputs(chain)
    initial = incremental.start_fact(sales, *parents, target)
    assert_written_in_bounded_tasks(incremental.read_merged_fact(initial))
    merged = incremental.read_merged_fact(
        incremental.merge_sales(sales, "again", *parents, target)
    )
    assert bag(merged) == bag(facts.fact_sales(sales.union(sales), *parents))


def test_incremental_warehouse_is_written_in_bounded_tasks(chain, target):
    initial = incremental.initialize_warehouse(chain, target)
    assert_written_in_bounded_tasks(incremental.read_merged_fact(initial))


def test_fact_changes_are_computed_in_bounded_tasks(spark, tmp_path):
    def make_fact(override_amount: int) -> DataFrame:
        # 1,000 product totals and a 30-line last purchase. One row per grain gets the override.
        row_id, is_line = col("id"), col("id") >= 1000
        return spark.range(1030).select(
            when(is_line, "last_purchase").otherwise("product").alias("grain"),
            when(~is_line, row_id).alias("product_id"),
            when(is_line, "7").alias("customer_id"),
            *[
                lit(None).cast("int").alias(c)
                for c in ("store_id", "date_key", "employee_id")
            ],
            lit(1).alias("quantity"),
            when(row_id % 1000 == 0, override_amount)
            .otherwise(row_id % 10)
            .cast("decimal")
            .alias("amount"),
        )

    def check_changes() -> None:
        changes = fact_changes(make_fact(0), make_fact(5))
        assert bag(
            changes["grain", "change", "new_rows", "old_amount", "new_amount"]
        ) == {
            ("product", "update", 1, 0, 5): 1,
            ("last_purchase", "update", 30, 135, 140): 1,
        }

    assert 0 < work_of(spark, tmp_path, check_changes).most_received < MAX_ROWS


def test_fact_is_written_in_bounded_tasks(chain, target):
    fact = facts.fact_sales(*fact_inputs(chain))
    assert_written_in_bounded_tasks(target.store("fact_sales", fact, "grain"))


@pytest.mark.parametrize("build", [facts.fact_sales, facts.fact_sales_untagged])
def test_task_size_does_not_change_fact_rows(chain, monkeypatch, build):
    repartitioned = build(*fact_inputs(chain))
    assert max(bag(repartitioned.select(spark_partition_id())).values()) < MAX_ROWS
    monkeypatch.undo()
    assert bag(repartitioned) == bag(build(*fact_inputs(chain)))


def test_unvalidated_load_uses_bounded_tasks_and_reports_all_rows(chain, target):
    warehouse = load_warehouse(chain, target, apply_rules=False)
    assert_written_in_bounded_tasks(warehouse["fact_sales"])
    visits = reports.all_reports(warehouse)["report_store_visits"]
    assert bag(visits.select("visits")) == {(1,): STORES * DAYS}


def test_validated_load_is_written_in_bounded_tasks(chain, target):
    store_days = load_warehouse(chain, target)["fact_sales"].filter(
        "grain = 'store_day'"
    )
    rows_per_file = bag(store_days.select(input_file_name()))
    # All days of a store share a partition, so partition sizes are less even.
    assert (
        rows_per_file.total() == STORES * DAYS
        and max(rows_per_file.values()) <= ROWS_PER_TASK + 4 * DAYS
    )


def test_restarted_load_keeps_fact_written_in_bounded_tasks(chain, target):
    def stop_after_fact(table_name: str) -> None:
        if table_name == "fact_sales":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_warehouse(
            chain, target, apply_rules=False, load_id="a", on_written=stop_after_fact
        )
    restarted = load_warehouse(chain, target, apply_rules=False, load_id="a")
    assert_written_in_bounded_tasks(restarted["fact_sales"])


def test_strict_load_is_written_in_bounded_tasks(chain, target):
    assert load_warehouse_strictly(chain, target).published
    assert_written_in_bounded_tasks(target.published()["fact_sales"])


def test_rejected_rows_are_written_in_bounded_tasks(chain, target):
    warehouse = load_warehouse(chain | {"stores": chain["stores"].limit(0)}, target)
    rejected = warehouse["fact_sales_quarantine"].filter("grain = 'store_day'")
    assert bag(rejected.select(explode("reasons"))) == {
        ("parent:store_id",): STORES * DAYS
    }
    assert (
        max(bag(rejected.select(input_file_name())).values())
        <= ROWS_PER_TASK + 4 * DAYS
    )


@pytest.mark.parametrize("sellers", [STORES, 1])
def test_store_day_visits_are_counted_in_bounded_tasks(
    spark, no_broadcast, tmp_path, sellers
):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(DAYS)]
    lines = [(n % sellers, day) for n in range(STORES) for day in days]
    lines += [(None, days[0]), (-1, days[0]), (0, None), (-2, days[0])]
    sales = spark.createDataFrame(lines, "employee_id long, sold_at date")
    employee_rows = [
        *[(n, n + 100) for n in range(STORES)],
        (-2, None),
        (-2, None),
        (None, 100),
    ]
    employees = spark.createDataFrame(employee_rows, "employee_id long, store_id long")
    expected = {
        (n + 100, day, STORES // sellers): 1 for n in range(sellers) for day in days
    }

    def check_visits() -> None:
        visits = facts.store_day_visits(sales, employees)
        assert bag(visits) == expected | {(100, None, 1): 1, (None, days[0], 2): 1}

    assert 0 < work_of(spark, tmp_path, check_visits).most_received <= MAX_JOINED_ROWS


@pytest.fixture
def last_purchases(spark):
    """Build 1,000 lines in one partition: five each for 100 customers, the rest for customer 100."""
    lines = spark.range(0, 1000, numPartitions=1).select(
        lit("last_purchase").alias("grain"),
        least(floor(col("id") / 5), lit(100)).cast("string").alias("customer_id"),
        col("id").cast("decimal(18,2)").alias("amount"),
    )
    return lines.to(FACT.schema)


@pytest.fixture
def known_keys(spark):
    """Build key-only dimension tables with keys from 10 to 100."""
    keys = spark.range(10, 101)
    parents = {
        f"dim_{name}": keys.toDF(f"{name}_id")
        for name in ("product", "store", "employee")
    }
    return parents | {
        "dim_customer": keys.select(col("id").cast("string").alias("customer_id"))
    }


def test_store_visits_report_joins_addresses_in_bounded_tasks(
    spark, no_broadcast, tmp_path
):
    days = [(n, date(2024, 1, 1) + timedelta(n)) for n in range(DAYS)]
    fact_rows = [("store_day", n, key, n + 1) for n in range(STORES) for key, _ in days]
    addresses = {n: f"street {n}" for n in range(1, STORES)}
    fact = spark.createDataFrame(
        fact_rows, "grain string, store_id long, date_key int, quantity long"
    )
    stores = spark.createDataFrame(
        list(addresses.items()), "store_id long, address string"
    )
    dates = spark.createDataFrame(days, "date_key int, calendar_date date")
    expected = {
        (addresses.get(n), n + 1, day): 1 for n in range(STORES) for _, day in days
    }

    def check_report() -> None:
        assert bag(reports.store_visits(fact, stores, dates)) == expected

    assert 0 < work_of(spark, tmp_path, check_report).most_received <= MAX_JOINED_ROWS
