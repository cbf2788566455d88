"""Entry points that run each analytics query against a folder of extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    estimates,
    inventory,
    pricing,
    products,
    stores,
)
from tillhouse.analytics.commissions import monthly_commissions
from tillhouse.functions.dates import CLOSING_DAY, PERIODS, REPORTING_CALENDAR
from tillhouse.operators.joins import union_all
from tillhouse.plans import dimensions, facts
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import Extracts, read_extracts
from tillhouse.sources.scratch import scratch_target


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 customers by purchases, with their names."""
    tables = read_extracts(
        spark, folder, "retail_sales", "customers", "legacy_customers"
    )
    return customers.top_customers(*tables)


def top_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 customers by purchases in each month."""
    return customers.top_customers_per_month(
        *read_extracts(spark, folder, "retail_sales")
    )


def customer_cumulative_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly and cumulative spend per customer."""
    return customers.cumulative_spend(*read_extracts(spark, folder, "retail_sales"))


def customer_leaders_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 customers by cumulative spend at each week, month, quarter and year end."""
    get_leaders = partial(
        customers.leaders_by_period, *read_extracts(spark, folder, "retail_sales")
    )
    return union_all(*run_concurrently(spark, get_leaders, PERIODS))


def customer_recency_frequency_value(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and value (RFM) as of the closing day."""
    return customers.rfm_scores(Extracts(spark, folder)["retail_sales"], CLOSING_DAY)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who are active in later months."""
    return customers.cohort_retention(*read_extracts(spark, folder, "retail_sales"))


def product_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up units and revenue by product, category and type, with a grand total."""
    tables = Extracts(spark, folder)
    return products.hierarchy_rollup(
        facts.product_grain(tables["retail_sales"], tables["products"]),
        dimensions.dim_product(tables["products"]),
        dimensions.dim_category(tables["categories"]),
    )


def category_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year ratios."""
    return products.category_growth(
        *read_extracts(spark, folder, "retail_sales", "products")
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes."""
    return products.abc_classes(
        *read_extracts(spark, folder, "products", "retail_sales")
    )


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of line count, units and revenue over category, store and year."""
    tables = read_extracts(spark, folder, "retail_sales", "products", "employees")
    return products.sales_cube(*tables)


def visits_time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sale line counts per store by day, month and year, with store and grand totals."""
    return stores.visits_rollup(
        *read_extracts(spark, folder, "retail_sales", "employees")
    )


def store_moving_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap-filled daily line counts per store, with rolling 7-day and 28-day totals."""
    tables = read_extracts(spark, folder, "retail_sales", "employees", "stores")
    return stores.moving_visits(*tables, REPORTING_CALENDAR)


def location_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up lines, distinct customers and revenue by store, city and state, with a grand total."""
    table_names = ("retail_sales", "employees", "stores", "addresses", "cities")
    return stores.location_rollup(*read_extracts(spark, folder, *table_names))


def employee_rank_in_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sellers by yearly revenue within each store, with their share of store revenue."""
    return stores.seller_ranks(
        *read_extracts(spark, folder, "retail_sales", "employees")
    )


def store_head_office_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find each store's root head office, flagging cycles and dangling references."""
    return stores.head_office_roots(*read_extracts(spark, folder, "stores"))


def head_office_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales over each store and all its descendants in the head office hierarchy."""
    tables = read_extracts(spark, folder, "stores", "employees", "retail_sales")
    return stores.head_office_rollup(*tables)


def product_gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gross margin per product, using the latest purchase price as of each sale."""
    return inventory.gross_margin(
        *read_extracts(spark, folder, "retail_sales", "purchases")
    )


def product_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly stock balances per product, including minimum stock to identify shortages."""
    return inventory.stock_balance(
        *read_extracts(spark, folder, "retail_sales", "purchases")
    )


def product_fifo_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly FIFO cost of goods sold per product."""
    return inventory.fifo_cost(
        *read_extracts(spark, folder, "retail_sales", "purchases")
    )


def stock_near_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Return food in stock on the closing day with items expired or expiring within 30 days."""
    tables = read_extracts(spark, folder, "product_items", "retail_sales", "purchases")
    return inventory.stock_near_expiry(*tables, CLOSING_DAY)


def list_price_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total discount from list price per product and month."""
    return pricing.discounts(
        *read_extracts(spark, folder, "retail_sales", "product_items")
    )


def supplier_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each supplier's costs with its cheapest competitor for the same product and month."""
    return pricing.supplier_comparison(
        *read_extracts(spark, folder, "purchases", "suppliers")
    )


def employee_commissions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly commission per seller, using the rate effective on each sale date."""
    tables = read_extracts(spark, folder, "retail_sales", "employee_roles", "roles")
    return monthly_commissions(*tables)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that are frequently bought together, with their lift."""
    return baskets.frequent_product_pairs(*read_extracts(spark, folder, "retail_sales"))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent product itemsets of any size."""
    return baskets.frequent_product_sets(*read_extracts(spark, folder, "retail_sales"))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products with the largest share of sale lines, with approximate counts."""
    return estimates.best_sellers(*read_extracts(spark, folder, "retail_sales"))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store sketches per category and month, then estimate distinct customers for each period."""
    tables = read_extracts(spark, folder, "retail_sales", "products")
    sketches = estimates.customer_sketches(*tables)
    stored_sketches = scratch_target(spark, "sketches").store(
        "customer_sketches", sketches
    )
    return estimates.distinct_customers(stored_sketches)


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of line values per category and year."""
    return estimates.line_value_quantiles(
        *read_extracts(spark, folder, "retail_sales", "products")
    )
