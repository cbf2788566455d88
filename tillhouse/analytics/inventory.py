"""Inventory analytics on sales and purchases: gross margin, stock and cost of goods sold."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    when,
)

from tillhouse.functions.dates import day_of, days_since, is_midnight, month_of
from tillhouse.functions.money import sum_exact_amount, to_cents
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import as_of_join, running_sums
from tillhouse.sources.scratch import materialize

_PURCHASE_ORDER = ["bought_at", "purchase_id", "supplier_id"]


def gross_margin(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute gross margin per product, using the latest purchase price as of each sale.

    Lines sold before any priced purchase are counted as uncosted and excluded from the amounts.
    Lines are pre-aggregated by product and day, unless an intraday purchase could change the cost.
    """
    prices = purchases.select("product_id", *_PURCHASE_ORDER, "unit_cost").dropna()
    intraday_purchase_days = materialize(
        prices.filter(~is_midnight("bought_at"))
        .select(
            "product_id", day_of("bought_at").alias("day"), lit(True).alias("is_split")
        )
        .distinct()
    )
    lines = sales.select("sale_id", "product_id", "sold_at", "quantity", "unit_price")
    midnight = col("day").cast("timestamp_ntz")
    as_of_time = when(col("is_split"), col("sold_at")).otherwise(midnight)
    sales_totals = (
        lookup_join(
            lines.withColumn("day", day_of("sold_at")),
            intraday_purchase_days,
            ["product_id", "day"],
        )
        .groupBy("product_id", as_of_time.alias("sold_at"))
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            sum_exact_amount(),
        )
    )
    has_cost = isnotnull("purchase")

    def sum_if(value: Column, condition: Column = has_cost) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        as_of_join(
            sales_totals, prices, ["product_id"], "sold_at", _PURCHASE_ORDER, "purchase"
        )
        .groupBy("product_id")
        .agg(
            sum_if(col("lines")).alias("costed_lines"),
            sum_if(col("lines"), ~has_cost).alias("uncosted_lines"),
            to_cents(sum_if(col("exact_amount"))).alias("revenue"),
            to_cents(sum_if(col("quantity") * col("purchase.unit_cost"))).alias("cost"),
        )
        .withColumn("margin", to_cents(col("revenue") - col("cost")))
    )


def stock_balance(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute monthly units in and out per product, with closing and minimum end-of-day stock.

    Movements are pre-aggregated by day, so the running total scans daily rows, not individual lines.
    """
    movement_cols = ["product_id", "day", "bought_units", "sold_units"]
    inbound = purchases.select("product_id", day_of("bought_at"), "quantity", lit(0))
    outbound = sales.select("product_id", day_of("sold_at"), lit(0), "quantity")
    unit_sums = [
        F.sum(column).alias(column) for column in ("bought_units", "sold_units")
    ]
    net_units = col("bought_units") - col("sold_units")
    return (
        inbound.toDF(*movement_cols)
        .dropna()
        .unionByName(outbound.toDF(*movement_cols))
        .groupBy("product_id", "day")
        .agg(*unit_sums)
        .withColumn(
            "stock",
            F.sum(net_units).over(Window.partitionBy("product_id").orderBy("day")),
        )
        .groupBy("product_id", month_of("day").alias("month_start"))
        .agg(
            *unit_sums,
            max_by("stock", "day").alias("closing_stock"),
            F.min("stock").alias("lowest_stock"),
        )
    )


def stock_near_expiry(
    items: DataFrame,
    sales: DataFrame,
    purchases: DataFrame,
    as_of: date,
    days: int = 30,
) -> DataFrame:
    """Return food products in stock on `as_of` with items expired or expiring within `days`.

    Items have no quantity, so stock is computed per product as units bought minus units sold
    through `as_of`.
    """
    days_left = -days_since(day_of("expires_at"), as_of)
    at_risk = (
        items.filter((col("family") == "food") & (days_left <= days))
        .groupBy("product_id")
        .agg(
            count_if(days_left < 0).alias("expired_items"),
            count_if(days_left >= 0).alias("expiring_items"),
            F.min(when(days_left >= 0, day_of("expires_at"))).alias("next_expiry"),
        )
    )
    inbound = purchases.filter(day_of("bought_at") <= as_of).select(
        "product_id", "quantity"
    )
    outbound = sales.filter(day_of("sold_at") <= as_of).select(
        "product_id", -col("quantity")
    )
    stock = (
        inbound.union(outbound)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("stock_units"))
    )
    return stock.filter(col("stock_units") > 0).join(at_risk, "product_id")


def fifo_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the monthly FIFO cost of goods sold per product.

    Uses cumulative sums instead of simulating a queue. Each lot covers a range of the product's
    cumulative purchased units, so the cost of the first u units is derived from the lot containing
    unit u, found with an as-of join. Monthly values are the differences between consecutive
    cumulative totals, and returns can make them negative.
    """
    valid_purchases = purchases.filter(col("quantity") > 0).dropna(
        subset=["bought_at", "unit_cost"]
    )
    with_value = valid_purchases.withColumn("value", col("quantity") * col("unit_cost"))
    lots = running_sums(
        with_value, ["product_id"], _PURCHASE_ORDER, ["quantity", "value"]
    ).select(
        "product_id",
        (col("quantity_so_far") - col("quantity")).alias("units_before"),
        (col("value_so_far") - col("value")).alias("cost_before"),
        "quantity",
        "unit_cost",
    )
    month_window = Window.partitionBy("product_id").orderBy("month_start")
    monthly_sales = (
        sales.groupBy("product_id", month_of("sold_at").alias("month_start"))
        .agg(F.sum("quantity").alias("sold_units"))
        .withColumn("sold_so_far", F.sum("sold_units").over(month_window))
    )
    sales_with_lot = as_of_join(
        monthly_sales,
        materialize(lots),
        ["product_id"],
        "sold_so_far",
        ["units_before"],
        "lot",
    )

    def monthly_delta(cumulative: Column) -> Column:
        current = coalesce(cumulative, lit(0))
        return current - coalesce(lag(current).over(month_window), lit(0))

    units_from_lot = least(
        col("sold_so_far") - col("lot.units_before"), col("lot.quantity")
    )
    cumulative_cost = col("lot.cost_before") + units_from_lot * col("lot.unit_cost")
    return sales_with_lot.select(
        "product_id",
        "month_start",
        "sold_units",
        monthly_delta(col("lot.units_before") + units_from_lot).alias("costed_units"),
        to_cents(monthly_delta(cumulative_cost)).alias("cost"),
    )
