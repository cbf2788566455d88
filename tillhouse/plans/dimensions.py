"""Builders for the seven dimensions. Values pass through as is; the load handles validation."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, date_add, isnotnull, lit, year

from tillhouse.functions.codes import product_type
from tillhouse.functions.dates import Calendar, date_key, date_parts
from tillhouse.model.warehouse import DIMENSIONS, TYPE_CATEGORIES, TYPE_NAMES
from tillhouse.operators.joins import lookup_join, priority_union
from tillhouse.sources.database import Database
from tillhouse.sources.inline import inline_table

CUSTOMER_EXTRACT = """
    SELECT "customer_id", "customer_name" FROM customers
    UNION ALL
    SELECT former."customer_id", former."customer_name"
    FROM legacy_customers former
    LEFT JOIN customers present ON present."customer_id" = former."customer_id"
    WHERE present."customer_id" IS NULL
"""


def derive_calendar(df: DataFrame, time_col: str = "sold_at") -> Calendar:
    """Return a calendar of full years covering `time_col`, or an empty one if it has no values."""
    first_year, last_year = df.agg(year(F.min(time_col)), year(F.max(time_col))).first()
    if first_year is None:
        return Calendar(date.max, date.min)
    return Calendar(date(first_year, 1, 1), date(last_year, 12, 31))


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    day = date_add(lit(calendar.first_day), col("id").cast("int"))
    return spark.range(0, calendar.day_count, numPartitions=1).select(
        date_key(day).alias("date_key"), day.alias("calendar_date"), *date_parts(day)
    )


def dim_type(
    spark: SparkSession, type_names: Mapping[int, str] = TYPE_NAMES
) -> DataFrame:
    return inline_table(
        spark, DIMENSIONS["dim_type"].schema, type_names.items()
    ).coalesce(1)


def dim_category(categories: DataFrame) -> DataFrame:
    return categories.select(*DIMENSIONS["dim_category"].columns)


def dim_product(
    products: DataFrame, type_categories: Mapping[int, Sequence[int]] = TYPE_CATEGORIES
) -> DataFrame:
    """Build the product dimension with `type_id`, dropping products whose category has no type."""
    with_type = products.select(
        "product_id", "category_id", "product_name", product_type(type_categories)
    )
    return with_type.filter(isnotnull("type_id"))


def dim_store(
    stores: DataFrame, addresses: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Build the store dimension from stores with a matching address, city and state.

    `address` is formatted as "state, city, district, street complement". It omits the house number
    and has a trailing space if there is no complement.
    """
    joined = lookup_join(stores, addresses, "address_id", "inner")
    joined = lookup_join(joined, cities, ["city_id", "state_code"], "inner")
    joined = lookup_join(joined, states, "state_code", "inner")
    comma = lit(", ")
    base_address = concat(
        "state_name", comma, "city_name", comma, "district", comma, "street"
    )
    address = concat(base_address, lit(" "), coalesce("complement", lit("")))
    return joined.select(
        "store_id", "state_registration", address.alias("address"), "tax_id"
    )


def all_customers(customers: DataFrame, legacy_customers: DataFrame) -> DataFrame:
    """Return the id and name of current customers and of those found only in the legacy system."""
    columns = ["customer_id", "customer_name"]
    return priority_union(
        customers.select(*columns), legacy_customers.select(*columns), "customer_id"
    )


def query_all_customers(database: Database, query: str = CUSTOMER_EXTRACT) -> DataFrame:
    """Return the same result as `all_customers`, with the query pushed down to the database."""
    return database.read_query(query).toDF("customer_id", "customer_name")


def dim_customer(customers: DataFrame, legacy_customers: DataFrame) -> DataFrame:
    """Build the customer dimension from all customers, with the id as an unpadded string."""
    combined = all_customers(customers, legacy_customers)
    return combined.withColumn("customer_id", col("customer_id").cast("string"))


def dim_employee(employees: DataFrame) -> DataFrame:
    """Build the employee dimension, keeping past employments as the fact table has their sales."""
    return employees.select(*DIMENSIONS["dim_employee"].columns)
