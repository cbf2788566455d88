"""Warehouse schema: seven dimension tables and one fact table that combines five grains."""

from dataclasses import replace

from pyspark.sql.types import DateType, IntegerType

from tillhouse.model.spec import (
    Field,
    TableSpec,
    index_by_name,
    decimal_field,
    make_foreign_keys,
    text,
    integer_field,
)

# Name and category ids of each product type.
TYPE_NAMES = {1: "Alimento", 2: "Eletrodoméstico", 3: "Vestuário"}
TYPE_CATEGORIES = {1: (1, 2), 2: (3, 4, 5), 3: (6, 7, 8)}

# Fact columns populated at each grain; the others are null.
GRAIN_COLUMNS = {
    "product": ("product_id", "quantity", "amount"),
    "customer": ("customer_id", "amount"),
    "employee_store": ("employee_id", "store_id", "quantity", "amount"),
    "store_day": ("store_id", "date_key", "quantity"),
    "last_purchase": ("customer_id", "date_key", "amount"),
}

# A width is declared only where the warehouse column is narrower than its operational source.
DIMENSIONS = index_by_name(
    TableSpec(
        "dim_date",
        (
            Field("date_key", IntegerType()),
            Field("calendar_date", DateType()),
            Field("day", IntegerType()),
            Field("month", IntegerType()),
            Field("year", IntegerType()),
        ),
        key=("date_key",),
    ),
    TableSpec(
        "dim_type", (integer_field("type_id"), text("type_name")), key=("type_id",)
    ),
    TableSpec(
        "dim_category",
        (integer_field("category_id"), text("category_name")),
        key=("category_id",),
    ),
    TableSpec(
        "dim_product",
        (
            integer_field("product_id"),
            integer_field("category_id"),
            text("product_name"),
            integer_field("type_id"),
        ),
        key=("product_id",),
        foreign_keys=make_foreign_keys(category_id="dim_category", type_id="dim_type"),
    ),
    TableSpec(
        "dim_store",
        (
            integer_field("store_id"),
            text("state_registration", required=False),
            text("address", 255, required=False),
            text("tax_id"),
        ),
        key=("store_id",),
        unique=("tax_id",),
    ),
    TableSpec(
        "dim_customer",
        (text("customer_id", 11), text("customer_name", 100)),
        key=("customer_id",),
    ),
    TableSpec(
        "dim_employee",
        (integer_field("employee_id"), text("employee_name", 100), text("tax_id")),
        key=("employee_id",),
        unique=("tax_id",),
    ),
)

FACT = TableSpec(
    "fact_sales",
    (
        integer_field("quantity", required=False),
        decimal_field("amount", 18, 2, required=False),
        integer_field("product_id", required=False),
        integer_field("store_id", required=False),
        Field("date_key", IntegerType(), required=False),
        text("customer_id", required=False),
        integer_field("employee_id", required=False),
        text("grain"),
    ),
    foreign_keys=make_foreign_keys(
        product_id="dim_product",
        store_id="dim_store",
        date_key="dim_date",
        customer_id="dim_customer",
        employee_id="dim_employee",
    ),
)

WAREHOUSE_TABLES = {**DIMENSIONS, FACT.name: FACT}

# Measure types for a relational warehouse with narrow columns; values must fit them in a strict load.
NARROW_TYPES = {"quantity": "int", "amount": "decimal(10,2)"}
NARROW_FACT = replace(
    FACT,
    fields=tuple(
        replace(field, fits=NARROW_TYPES.get(field.name)) for field in FACT.fields
    ),
)
