"""Pricing analytics: discounts from list price and supplier cost benchmarking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from tillhouse.functions.dates import month_of
from tillhouse.functions.money import COST_TYPE, line_value, purchase_value, to_cents
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import top_per_group
from tillhouse.sources.scratch import materialize


def discounts(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Count the lines sold below list price and sum their discounts per product and month.

    Sales do not reference items, so a product's `list_price` is the minimum positive list price of
    its items. If there is none, `discounted_lines` and `discount` are null.
    """
    priced_items = items.filter(col("list_price") > 0)
    prices = materialize(
        priced_items.groupBy("product_id").agg(F.min("list_price").alias("list_price"))
    )
    sales_by_price = sales.groupBy(
        "product_id", month_of("sold_at").alias("month_start"), "unit_price"
    )
    sales_totals = sales_by_price.agg(
        count("*").alias("lines"), F.sum("quantity").alias("quantity")
    )
    unit_discount = col("list_price") - col("unit_price")

    def sum_if_discounted(value: Column) -> Column:
        return F.sum(when(unit_discount > 0, value).when(unit_discount <= 0, 0))

    return (
        lookup_join(sales_totals, prices, "product_id", skewed_like=sales)
        .groupBy("product_id", "month_start", "list_price")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_if_discounted(col("lines")).alias("discounted_lines"),
            to_cents(F.sum(line_value())).alias("revenue"),
            to_cents(sum_if_discounted(col("quantity") * unit_discount)).alias(
                "discount"
            ),
        )
    )


def supplier_comparison(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute each supplier's excess cost over its cheapest competitor by product and month.

    Only purchases with a date, a unit cost and a positive quantity are included, and lines with no
    competitor are not compared. The benchmark is always one of the two cheapest suppliers, which
    avoids a pairwise self-join.
    """
    group_keys = ["product_id", "month_start"]
    valid_purchases = purchases.filter(col("quantity") > 0).dropna(
        subset=["bought_at", "unit_cost"]
    )
    purchase_totals = materialize(
        valid_purchases.withColumn("month_start", month_of("bought_at"))
        .groupBy(*group_keys, "supplier_id", "unit_cost")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    min_costs = purchase_totals.groupBy(*group_keys, "supplier_id").agg(
        F.min("unit_cost").alias("cost")
    )
    cheapest_two = (
        top_per_group(min_costs, group_keys, ["cost", "supplier_id"], 2)
        .groupBy(*group_keys)
        .agg(
            min_by("supplier_id", "place").alias("best_supplier"),
            F.min("cost").alias("best_cost"),
            F.max(when(col("place") == 2, col("cost"))).alias("next_cost"),
        )
    )
    is_cheapest = col("supplier_id") == col("best_supplier")
    cost_diff = col("unit_cost") - when(is_cheapest, col("next_cost")).otherwise(
        col("best_cost")
    )
    measures = {
        "line_count": F.sum("lines"),
        "spend": F.sum(purchase_value()).cast(COST_TYPE),
        "compared_lines": F.sum(when(cost_diff.isNotNull(), col("lines"))),
        "cheapest_lines": F.sum(when(cost_diff <= 0, col("lines"))),
        "excess_cost": F.sum(col("quantity") * cost_diff).cast(COST_TYPE),
    }
    supplier_totals = (
        lookup_join(purchase_totals, cheapest_two, group_keys, "inner")
        .groupBy("supplier_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    supplier_names = suppliers.select("supplier_id", "legal_name")
    return supplier_names.join(supplier_totals, "supplier_id", "full").fillna(
        0, list(measures)
    )
