"""Store analytics: time series, location and head office rollups, and seller rankings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    sequence,
    when,
    year,
)

from tillhouse.functions.dates import Calendar, date_parts
from tillhouse.functions.money import (
    sum_exact_amount,
    safe_divide,
    to_cents,
    with_amount,
)
from tillhouse.operators.chains import find_roots, sum_subtrees
from tillhouse.operators.joins import lookup_join, sum_by_attributes
from tillhouse.operators.ordered import running_sums
from tillhouse.operators.rollup import rollup_levels
from tillhouse.plans.facts import store_day_visits, totals_by, get_employee_stores
from tillhouse.sources.scratch import materialize

TRAILING_DAYS = (7, 28)


def visits_rollup(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Roll up sale line counts per store by day, month and year, with store and grand totals."""
    daily_visits = store_day_visits(sales, employees)
    return rollup_levels(
        daily_visits.select("store_id", *date_parts(col("sale_date")), "visits"),
        {"store": "store_id", "year": "year", "month": "month", "day": "day"},
        F.sum("visits").alias("visits"),
    )


def moving_visits(
    sales: DataFrame, employees: DataFrame, stores: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count sale lines per store for every calendar day, with rolling 7-day and 28-day totals.

    Only days with sales and one seed row per store in `stores` are shuffled. Each row is then
    exploded to fill the date gap up to the next row.
    """
    seed_date = calendar.first_day - timedelta(days=max(TRAILING_DAYS))
    day = col("sale_date")
    seed_rows = stores.select(
        "store_id", lit(seed_date).alias("sale_date"), lit(0).alias("visits")
    )
    sparse_visits = (
        store_day_visits(sales, employees)
        .filter((day > seed_date) & (day <= calendar.last_day))
        .unionByName(seed_rows)
    )
    day_window = Window.partitionBy("store_id").orderBy(day)
    gap_end = coalesce(date_sub(lead(day).over(day_window), 1), lit(calendar.last_day))
    dense_visits = (
        sparse_visits.withColumns(
            {"until": gap_end, "listed": F.min(day).over(day_window) == seed_date}
        )
        .filter("listed")
        .withColumn("calendar_date", explode(sequence(day, "until")))
        .withColumn(
            "visits", when(col("calendar_date") == day, col("visits")).otherwise(0)
        )
    )

    def rolling_sum(days: int) -> Column:
        window = (
            Window.partitionBy("store_id")
            .orderBy("calendar_date")
            .rowsBetween(1 - days, 0)
        )
        return F.sum("visits").over(window).alias(f"visits_{days}d")

    series = dense_visits.select(
        "store_id", "calendar_date", "visits", *map(rolling_sum, TRAILING_DAYS)
    )
    return series.filter(calendar.covers(col("calendar_date")))


def location_rollup(
    sales: DataFrame,
    employees: DataFrame,
    stores: DataFrame,
    addresses: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Roll up lines, exact distinct customers and revenue by store, city, state and overall."""
    city_keys = ["state_code", "city_id"]
    locations = stores.select("store_id", "address_id")
    locations = lookup_join(
        locations, addresses.select("address_id", *city_keys), "address_id", "inner"
    )
    locations = lookup_join(locations, cities, city_keys, "left_semi").drop(
        "address_id"
    )
    employee_locations = materialize(
        lookup_join(get_employee_stores(employees), locations, "store_id", "inner")
    )
    sales_totals = sales.groupBy("employee_id", "customer_id").agg(
        count("*").alias("visits"), sum_exact_amount()
    )
    return rollup_levels(
        lookup_join(
            sales_totals, employee_locations, "employee_id", "inner", skewed_like=sales
        ),
        {"state": "state_code", "city": "city_id", "store": "store_id"},
        F.sum("visits").alias("visits"),
        count_distinct("customer_id").alias("customer_count"),
        to_cents(F.sum("exact_amount")).alias("amount"),
    )


def seller_ranks(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Rank sellers by yearly revenue within each store, with their share of store revenue.

    Ties share a rank. Each distinct amount is ranked once, using range partitioning to scale to
    stores of any size.
    """
    group_keys = ["store_id", "year"]
    seller_totals = totals_by(sales, "employee_id", year("sold_at").alias("year"))
    totals_with_store = with_amount(seller_totals).join(
        get_employee_stores(employees), "employee_id"
    )
    yearly_revenue = materialize(
        totals_with_store.select(*group_keys, "employee_id", "amount")
    )
    tie_groups = yearly_revenue.groupBy(*group_keys, "amount").agg(
        count("*").alias("sellers"), F.sum("amount").alias("revenue")
    )
    amount_ranks = running_sums(
        tie_groups, group_keys, [desc("amount")], ["sellers", "revenue"]
    ).select(
        *group_keys,
        "amount",
        (col("sellers_so_far") - col("sellers") + 1).cast("int").alias("place"),
        safe_divide(col("amount"), col("revenue_in_all")).alias("store_share"),
    )
    ranked = lookup_join(yearly_revenue, amount_ranks, [*group_keys, "amount"], "inner")
    return ranked.select(*yearly_revenue.columns, "place", "store_share")


def head_office_roots(stores: DataFrame) -> DataFrame:
    """Find each store's root head office and label its chain "complete", "broken" or "loop"."""
    roots = find_roots(
        stores.select("store_id", "head_office_id").toDF("node", "parent")
    )
    state = (
        when(col("dangles"), "broken")
        .when(~col("dangles"), "complete")
        .otherwise("loop")
    )
    return roots.select(
        col("node").alias("store_id"),
        col("top").alias("top_store_id"),
        col("depth").cast("int"),
        state.alias("chain_state"),
    )


def head_office_rollup(
    stores: DataFrame, employees: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate store count, line count and revenue over each store and all its descendants."""
    seller_totals = sales.groupBy("employee_id").agg(
        count("*").alias("visits"), sum_exact_amount()
    )
    measures = ["visits", "exact_amount"]
    store_totals = sum_by_attributes(
        seller_totals, get_employee_stores(employees), "employee_id", measures
    )
    hierarchy = stores.join(store_totals, "store_id", "left").select(
        col("store_id").alias("node"),
        col("head_office_id").alias("parent"),
        lit(1).cast("bigint").alias("network_stores"),
        coalesce("visits", lit(0)).alias("visits"),
        coalesce("exact_amount", lit(0)).alias("exact_amount"),
    )
    return sum_subtrees(hierarchy, ["network_stores", *measures]).select(
        col("node").alias("store_id"),
        "network_stores",
        "visits",
        to_cents(col("exact_amount")).alias("amount"),
    )
