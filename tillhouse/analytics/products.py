"""Product analytics: hierarchy rollup, category growth, ABC classification and the sales cube."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    grouping_id,
    lit,
    when,
    year,
)

from tillhouse.functions.dates import month_number, month_of
from tillhouse.functions.money import line_value, safe_divide, to_cents, with_amount
from tillhouse.operators.joins import lookup_join, sum_by_attributes
from tillhouse.operators.ordered import running_sums
from tillhouse.operators.rollup import rollup_levels
from tillhouse.plans.facts import totals_by, get_employee_stores
from tillhouse.plans.reports import rows_for


def select_product_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category_id")


def join_product_category(
    sales: DataFrame, products: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Select `columns` from sales and look up `category_id`. A left join keeps unknown products."""
    lines = sales.select("sale_id", "product_id", *columns)
    return lookup_join(lines, select_product_categories(products), "product_id", how)


def hierarchy_rollup(
    fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """Roll up units and revenue by product, category and type, with a grand total.

    Each parent's total equals the sum of its children.
    """
    valid_products = lookup_join(
        dim_product.drop("product_name"), dim_category, "category_id", "left_semi"
    )
    return rollup_levels(
        rows_for("category", fact).join(valid_products, "product_id"),
        {"type": "type_id", "category": "category_id", "product": "product_id"},
        F.sum("quantity").alias("total_quantity"),
        to_cents(F.sum("amount")).alias("total_amount"),
    )


def category_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year ratios."""
    month_window = Window.partitionBy("category_id").orderBy(
        month_number(col("month_start"))
    )

    def growth_ratio(months: int) -> Column:
        return safe_divide(
            col("amount"),
            F.max("amount").over(month_window.rangeBetween(-months, -months)),
        )

    month_start = month_of("sold_at").alias("month_start")
    lines = sales.select("product_id", month_start, line_value().alias("exact_amount"))
    monthly_revenue = sum_by_attributes(
        lines, select_product_categories(products), "product_id", ["exact_amount"]
    )
    ratios = growth_ratio(1).alias("month_ratio"), growth_ratio(12).alias("year_ratio")
    return with_amount(monthly_revenue).select(
        "category_id", "month_start", "amount", *ratios
    )


def abc_classes(
    products: DataFrame, sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C, or "none" if revenue is <= 0.

    A product is in class A if the cumulative revenue of higher-ranked products is less than
    `a_percent` of total positive revenue.
    """
    revenue = products.join(
        totals_by(sales, "product_id"), "product_id", "left"
    ).select("product_id", to_cents(coalesce("exact_amount", lit(0))).alias("amount"))
    with_measures = revenue.withColumns(
        {"products": lit(1), "earned": greatest("amount", lit(0))}
    )
    ranked = running_sums(
        with_measures, [], [desc("amount"), "product_id"], ["products", "earned"]
    )
    scaled_prior_revenue = (col("earned_so_far") - col("earned")) * 100
    abc_class = (
        when(col("amount") <= 0, "none")
        .when(scaled_prior_revenue < col("earned_in_all") * a_percent, "A")
        .when(scaled_prior_revenue < col("earned_in_all") * b_percent, "B")
        .otherwise("C")
    )
    rank = col("products_so_far").alias("place")
    return ranked.select("product_id", "amount", rank, abc_class.alias("abc_class"))


def sales_cube(
    sales: DataFrame, products: DataFrame, employees: DataFrame
) -> DataFrame:
    """Build a cube of line count, units and revenue over category, store and year.

    Unknown products and employees produce null dimension values. The grouping ID `summed_over`
    distinguishes these from subtotals, with bit values 4, 2 and 1 for an aggregated category, store
    and year. The cube expands each input row eightfold, so the lines are first pre-aggregated to
    its finest grain.
    """
    columns = ["employee_id", "sold_at", "quantity", "unit_price"]
    lines = join_product_category(sales, products, *columns, how="left").select(
        "category_id",
        "employee_id",
        year("sold_at").alias("year"),
        lit(1).alias("line_count"),
        "quantity",
        line_value().alias("exact_amount"),
    )
    dimensions = ["category_id", "store_id", "year"]
    measures = ["line_count", "quantity", "exact_amount"]
    base_totals = sum_by_attributes(
        lines, get_employee_stores(employees), "employee_id", measures, "left"
    )
    sums = [F.sum(measure).alias(measure) for measure in measures]
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("summed_over"), *sums
    )
    non_empty_cells = with_amount(cube.filter(col("line_count") > 0))
    return non_empty_cells.select(
        "summed_over", *dimensions, "line_count", "quantity", "amount"
    )
