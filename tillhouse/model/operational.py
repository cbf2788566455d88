"""Schemas for the retail chain's nineteen operational tables and the raw sales feed."""

from pyspark.sql.types import IntegerType

from tillhouse.model.spec import (
    Field,
    ForeignKey,
    TableSpec,
    index_by_name,
    decimal_field,
    timestamp_field,
    make_foreign_keys,
    text,
    integer_field,
)

# Composite key of a sale line. sale_id is an entry counter and is not unique on its own.
SALE_KEY = ("sale_id", "customer_id", "product_id", "employee_id")

# Column types, widths and keys as declared in the operational database.
OPERATIONAL_TABLES = index_by_name(
    TableSpec(
        "states", (text("state_code", 2), text("state_name", 255)), key=("state_code",)
    ),
    TableSpec(
        "cities",
        (integer_field("city_id", 10), text("state_code", 2), text("city_name", 255)),
        key=("city_id", "state_code"),
        foreign_keys=make_foreign_keys(state_code="states"),
        identity="city_id",
    ),
    TableSpec(
        "addresses",
        (
            integer_field("address_id", 10),
            text("state_code", 2),
            integer_field("city_id", 10),
            text("street", 255),
            text("house_number", 10),
            text("complement", 255, required=False),
            text("landmark", 255, required=False),
            text("district", 255),
            text("postal_code", 15),
        ),
        key=("address_id",),
        foreign_keys=(ForeignKey(("city_id", "state_code"), "cities"),),
        identity="address_id",
    ),
    TableSpec(
        "stores",
        (
            integer_field("store_id", 10),
            integer_field("address_id", 10, required=False),
            integer_field("head_office_id", 10, required=False),
            text("tax_id", 20),
            text("state_registration", 20, required=False),
        ),
        key=("store_id",),
        foreign_keys=make_foreign_keys(address_id="addresses"),
        identity="store_id",
    ),
    TableSpec(
        "employees",
        (
            integer_field("employee_id", 10),
            integer_field("store_id", 10),
            integer_field("address_id", 10),
            text("employee_name", 255),
            timestamp_field("born_at"),
            text("tax_id", 17),
            text("id_card", 15),
            text("status", 20),
            timestamp_field("hired_at"),
            timestamp_field("dismissed_at", required=False),
        ),
        key=("employee_id",),
        foreign_keys=make_foreign_keys(store_id="stores", address_id="addresses"),
        identity="employee_id",
    ),
    TableSpec(
        "roles",
        (integer_field("role_id", 10), text("role_name", 255)),
        key=("role_id",),
        identity="role_id",
    ),
    TableSpec(
        "employee_roles",
        (
            integer_field("employee_id", 10),
            integer_field("role_id", 10),
            decimal_field("salary", 10, 2),
            decimal_field("commission_rate", 5, 2),
            timestamp_field("promoted_at"),
        ),
        key=("employee_id", "role_id"),
        foreign_keys=make_foreign_keys(employee_id="employees", role_id="roles"),
    ),
    TableSpec(
        "customers",
        (
            integer_field("customer_id", 15),
            text("customer_name", 255),
            text("home_phone", 255),
            text("mobile_phone", 255, required=False),
        ),
        key=("customer_id",),
    ),
    TableSpec(
        "legacy_customers",
        (integer_field("customer_id", 15), text("customer_name", 255, required=False)),
        key=("customer_id",),
    ),
    TableSpec(
        "logins",
        (
            text("login", 255),
            integer_field("customer_id", 15),
            text("password", 255),
            timestamp_field("registered_at", required=False),
        ),
        key=("login",),
        foreign_keys=make_foreign_keys(customer_id="customers"),
    ),
    TableSpec(
        "categories",
        (integer_field("category_id", 10), text("category_name", 255)),
        key=("category_id",),
        identity="category_id",
    ),
    TableSpec(
        "products",
        (
            integer_field("product_id", 10),
            integer_field("category_id", 10),
            text("product_name", 255),
        ),
        key=("product_id",),
        foreign_keys=make_foreign_keys(category_id="categories"),
    ),
    TableSpec(
        "food_items",
        (
            integer_field("item_id", 10),
            integer_field("product_id", 10),
            text("detail", 255),
            text("unit", 255),
            text("lot", 255, required=False),
            timestamp_field("expires_at", required=False),
            decimal_field("list_price", 10, 2, required=False),
        ),
        key=("item_id", "product_id"),
        foreign_keys=make_foreign_keys(product_id="products"),
        identity="item_id",
    ),
    TableSpec(
        "appliance_items",
        (
            integer_field("item_id", 10),
            integer_field("product_id", 10),
            text("detail", 255),
            text("voltage", 255, required=False),
            text("energy_class", 1, required=False),
            decimal_field("list_price", 10, 2, required=False),
        ),
        key=("item_id", "product_id"),
        foreign_keys=make_foreign_keys(product_id="products"),
        identity="item_id",
    ),
    TableSpec(
        "apparel_items",
        (
            integer_field("item_id", 10),
            integer_field("product_id", 10),
            text("detail", 255),
            text("gender", 1),
            text("size_label", 255, required=False),
            Field("size_number", IntegerType(), required=False, width=3),
            decimal_field("list_price", 10, 2, required=False),
        ),
        key=("item_id", "product_id"),
        foreign_keys=make_foreign_keys(product_id="products"),
        identity="item_id",
    ),
    TableSpec(
        "suppliers",
        (
            integer_field("supplier_id", 10),
            text("legal_name", 255, required=False),
            text("trade_name", 255, required=False),
            text("phone", 15, required=False),
            integer_field("address_id", 10, required=False),
        ),
        key=("supplier_id",),
        foreign_keys=make_foreign_keys(address_id="addresses"),
        identity="supplier_id",
    ),
    TableSpec(
        "retail_sales",
        (
            integer_field("sale_id", 10),
            integer_field("customer_id", 15),
            integer_field("product_id", 10),
            integer_field("employee_id", 10),
            timestamp_field("sold_at"),
            integer_field("quantity", 10),
            decimal_field("unit_price", 12, 4),
        ),
        key=SALE_KEY,
        foreign_keys=make_foreign_keys(
            customer_id="customers", product_id="products", employee_id="employees"
        ),
        identity="sale_id",
    ),
    TableSpec(
        "purchases",
        (
            integer_field("purchase_id", 10),
            integer_field("product_id", 10),
            integer_field("supplier_id", 10),
            timestamp_field("bought_at", required=False),
            integer_field("quantity", 10, required=False),
            decimal_field("unit_cost", 12, 2, required=False),
        ),
        key=("purchase_id", "product_id", "supplier_id"),
        foreign_keys=make_foreign_keys(product_id="products", supplier_id="suppliers"),
        identity="purchase_id",
    ),
    TableSpec(
        "change_log",
        (
            integer_field("log_id", 10),
            text("object_name", 100),
            text("operation", 25),
            timestamp_field("logged_at"),
        ),
        key=("log_id",),
        identity="log_id",
    ),
)

# Union of the three item tables in one extract; `family` identifies each row's source table.
PRODUCT_ITEMS = TableSpec(
    "product_items",
    (
        integer_field("item_id", 10),
        integer_field("product_id", 10),
        text("family"),
        text("detail", 255),
        decimal_field("list_price", 10, 2, required=False),
        text("unit", 255, required=False),
        text("lot", 255, required=False),
        timestamp_field("expires_at", required=False),
        text("voltage", 255, required=False),
        text("energy_class", 1, required=False),
        text("gender", 1, required=False),
        text("size_label", 255, required=False),
        Field("size_number", IntegerType(), required=False, width=3),
    ),
    key=("item_id", "product_id", "family"),
    foreign_keys=make_foreign_keys(product_id="products"),
)

# Raw sale rows from the stores. Strings are unvalidated, and a line_no may be delivered more than once.
SALE_FEED = TableSpec(
    "sale_feed",
    (
        integer_field("line_no"),
        timestamp_field("sent_at"),
        integer_field("customer_id"),
        integer_field("product_id"),
        integer_field("employee_id"),
        text("sold_on"),
        text("quantity"),
        text("unit_price"),
    ),
)
