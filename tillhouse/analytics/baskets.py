"""Market basket analysis: products that are frequently bought together.

Sales have no basket id. A basket is the set of distinct products with the same seller, customer
and timestamp, excluding returns. If a store records only the date, a full day of walk-in customer
sales forms a single basket, so no step here assumes that baskets are small.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size, struct

from tillhouse.operators.itemsets import frequent_pairs, frequent_sets
from tillhouse.sources.scratch import materialize


def frequent_product_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their lift."""
    pairs = frequent_pairs(_basket_items(sales), min_baskets)
    return pairs.toDF("product_a", "product_b", "baskets", "lift")


def frequent_product_sets(
    sales: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(1, 5000)
) -> DataFrame:
    """Return all itemsets that meet both the `min_baskets` count and the `min_support` fraction."""
    items = _basket_items(sales)
    basket_count = items.select("basket").distinct().count()
    return frequent_sets(
        items, max(min_baskets, ceil(basket_count * min_support))
    ).select(
        array_join(col("members").cast("array<string>"), ",").alias("product_ids"),
        size("members").alias("set_size"),
        "baskets",
    )


def _basket_items(sales: DataFrame) -> DataFrame:
    basket_key = struct("customer_id", "employee_id", "sold_at").alias("basket")
    positive_sales = sales.filter(col("quantity") > 0)
    return materialize(
        positive_sales.select(basket_key, col("product_id").alias("item")).distinct()
    )
