"""Synthetic test tables. All names, tax IDs and phone numbers are fictitious."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.extracts import EXTRACT_SPECS

Tables = dict[str, list[dict]]

# Defaults for all required columns, so tests only need to specify the relevant ones.
DEFAULTS = {
    "state_code": "AA",
    "state_name": "Northland",
    "city_id": 1,
    "city_name": "Milltown",
    "address_id": 1,
    "street": "High Street",
    "house_number": "7",
    "district": "Centre",
    "postal_code": "00000",
    "store_id": 1,
    "tax_id": "tax-1",
    "employee_id": 1,
    "employee_name": "Seller",
    "born_at": "1990-01-01",
    "id_card": "card",
    "status": "working",
    "hired_at": "2020-01-01",
    "customer_id": 1,
    "customer_name": "Buyer",
    "home_phone": "",
    "category_id": 1,
    "category_name": "Groceries",
    "product_id": 1,
    "product_name": "Oats",
    "sold_at": "2024-03-01",
    "quantity": 1,
    "unit_price": "1",
    "supplier_id": 1,
    "bought_at": "2024-01-01",
    "unit_cost": "1",
    "sent_at": "2024-12-01",
    "sold_on": "11/30/2024",
    "role_id": 1,
    "role_name": "Clerk",
    "salary": "1000",
    "commission_rate": "0.05",
    "promoted_at": "2020-01-01",
    "family": "food",
    "detail": "Plain",
}
_AUTO_INCREMENT_COLUMNS = ("sale_id", "purchase_id", "line_no", "item_id")


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of extract `name`.

    Timestamps and decimals may be given as strings. Omitted record IDs auto-increment.
    """
    schema = to_arrow_schema(EXTRACT_SPECS[name].schema)

    def cast_value(value: object, data_type: pa.DataType) -> object:
        if value is None:
            return None
        if pa.types.is_timestamp(data_type) and isinstance(value, str):
            return datetime.fromisoformat(value)
        if pa.types.is_decimal(data_type):
            return Decimal(value)
        return str(value) if pa.types.is_string(data_type) else value

    filled_rows = [
        DEFAULTS | dict.fromkeys(_AUTO_INCREMENT_COLUMNS, n) | row
        for n, row in enumerate(rows, 1)
    ]
    records = [
        {f.name: cast_value(row.get(f.name), f.type) for f in schema}
        for row in filled_rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(name, list(rows)), EXTRACT_SPECS[name].schema
    )


def write_extracts(output_dir: Path, tables: Tables) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def make_valid_tables(**overrides: list[dict]) -> Tables:
    """Return one valid row per extract table, replacing any tables given in `overrides`."""
    return {name: [{}] for name in make_edge_case_tables()} | overrides


def make_empty_tables() -> Tables:
    return {name: [] for name in make_edge_case_tables()}


def make_edge_case_tables(seed: int = 0) -> Tables:
    """Generate small tables with valid primary keys but many ties, hot keys, orphans and dirty strings."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_skewed_key(hot_key: int, other_keys: range) -> int:
        return hot_key if rng.random() < 1 / 3 else choice(other_keys)

    # Deliberately dirty strings: padded, Unicode-decomposed, too long or malformed.
    names = [
        "Ana Lu",
        "ANA  LÚ ",
        "Ana Lúa",
        "Ana Li",
        "Aa Lu",
        "Ana L😀",
        "O'Lu",
        "",
        " ",
    ]
    names += ["x" * 100, "x" * 101, "y" * 100 + "   ", " " + "z" * 100, "😀" * 100]
    phones = [f"(55) 0100-{n:04d}" for n in range(45)] + [
        f"550100{n:04d}" for n in range(45)
    ]
    phones += ["", "none", "0000-0000", "1234567", "１２３４５６７８"]
    dates = [
        "11/30/2024",
        "1/2/2024",
        " 12/01/2024 ",
        "30/11/2024",
        "1/12/2024",
        "2/29/2024",
    ] * 5
    dates += [
        "12/11/2024",
        "2/29/2023",
        "1/1/1753",
        "1/1/1752",
        "12/31/9999",
        "0/1/2024",
        None,
    ]
    dates += [
        "2024-11-30",
        "11/30/24",
        "11/30/2024\n",
        "\t1/2/2024",
        "１/2/2024",
        "001/2/2024",
        "",
    ]
    quantities = ["1", "-2", " 3 ", "007"] * 6 + [
        "-0",
        "9999999999",
        "12345678901",
        "+1",
        "1.0",
        None,
    ]
    prices = ["1.005", "-1.0050", " 12 ", "0"] * 6 + [
        "1.",
        ".5",
        "1,5",
        "1.00001",
        "123456789",
        "",
    ]

    days = [
        "2022-12-10",
        "2022-12-31",
        "2023-01-01",
        "2023-01-31",
        "2023-03-02",
        "2023-03-12",
    ]
    days += [
        "2023-09-20",
        "2023-11-05",
        "2024-01-31",
        "2024-02-29",
        "2024-03-10",
        "2024-04-09",
    ]
    days += [
        "2024-08-15",
        "2024-09-30",
        "2024-10-01",
        "2024-12-01",
        "2024-12-31",
        "2025-02-01",
    ]
    offsets = [timedelta(0)] * 3 + [
        timedelta(microseconds=1),
        timedelta(hours=23, minutes=59),
    ]
    timestamps = [
        datetime.fromisoformat(day) + offset for day in days for offset in offsets
    ]

    sales = {}
    for i in range(1500):
        customer_id = sample_skewed_key(99999999999, range(1, 130))
        key = (
            i // 3,
            customer_id,
            sample_skewed_key(1, range(1, 16)),
            sample_skewed_key(1, range(1, 34)),
        )
        sales[key] = dict(
            zip(EXTRACT_SPECS["retail_sales"].key, key, strict=True),
            sold_at=choice(timestamps),
            quantity=choice([1, 1, 1, 2, 5, 0, -1, -2]),
            unit_price=choice(
                ["1.0050"] * 3 + ["3.0150", "3.0151", "0.3350", "0", "20"]
            ),
        )
    sales = list(sales.values())
    sale_ids = count(1000)
    sales += [
        line | {"sale_id": next(sale_ids)} for line in rng.choices(sales[:60], k=90)
    ]
    sales += [
        {"sale_id": next(sale_ids), "customer_id": 200 + basket, "product_id": product}
        for basket in range(14)
        for product in (2, 3, 10, 14)
        if basket != product
    ]
    sales += [
        {"sale_id": next(sale_ids), "employee_id": 2, "quantity": 3_000_000_000},
        {"sale_id": next(sale_ids), "employee_id": 3, "quantity": -3_000_000_000},
    ]

    expiries = [
        "2025-01-14T23:59:59",
        "2025-01-15",
        "2025-02-14T23:59:59",
        "2025-02-15",
    ]
    head_offices = {1: None, 2: 777, 3: 3, 4: 5, 5: 6, 6: 4, 7: 6, 8: 7, 9: 2, 10: 1}
    return {
        "states": [
            {"state_code": "AA"},
            {"state_code": "BB", "state_name": "Southland"},
        ],
        "cities": [
            {"city_id": city, "state_code": state, "city_name": f"Town {city}{state}"}
            for city, state in [(1, "AA"), (1, "BB"), (2, "BB"), (3, "CC")]
        ],
        "addresses": [
            {
                "address_id": address,
                "city_id": choice([1, 1, 1, 1, 2, 3]),
                "state_code": choice(["AA", "AA", "BB", "BB", "BB", "aa", "CC"]),
                "complement": choice([None, None, "", "Flat 2 ", "c" * 230]),
            }
            for address in range(1, 16)
        ],
        "stores": [
            {
                "store_id": store,
                "address_id": choice([None, *range(1, 17)]),
                "head_office_id": head_offices.get(store, store - 1),
                "tax_id": f"store-{rng.randrange(60)}",
            }
            for store in range(1, 21)
        ],
        "employees": [
            {
                "employee_id": employee,
                "store_id": sample_skewed_key(10, range(1, 23)),
                "address_id": choice(range(1, 18)),
                "employee_name": choice(names),
                "tax_id": f"person-{rng.randrange(90)}",
                "hired_at": choice(timestamps[:25]),
                "dismissed_at": choice([None, choice(timestamps)]),
            }
            for employee in range(1, 31)
        ],
        "customers": [
            {
                "customer_id": customer,
                "customer_name": choice(names),
                "home_phone": choice(phones),
                "mobile_phone": choice([None, None, choice(phones)]),
            }
            for customer in [*range(1, 90), 99999999999, 123456789012]
        ],
        "legacy_customers": [
            {
                "customer_id": customer,
                "customer_name": choice([*names, None, "na lu", "Bob"]),
            }
            for customer in range(60, 120)
        ],
        "categories": [
            {"category_id": category} for category in (1, 2, 3, 5, 6, 7, 8, 9)
        ],
        "products": [
            {
                "product_id": product,
                "category_id": product % 11,
                "product_name": choice(names),
            }
            for product in [*range(1, 14), 40, 41]
        ],
        "retail_sales": sales,
        "purchases": [
            {
                "purchase_id": i // 4,
                "supplier_id": i % 4,
                "product_id": sample_skewed_key(1, range(3, 19)),
                "bought_at": choice([None, *timestamps[8:], *timestamps[8:]]),
                "quantity": choice([None, 0, -3, 1, 4, 9, 30]),
                "unit_cost": choice([None, "0", "0.55", "1.01", "7.25"]),
            }
            for i in range(200)
        ],
        "sale_feed": rng.choices(
            [
                {
                    "line_no": line,
                    "sent_at": choice(["2024-11-30T23:59", "2024-12-01", "2025-01-10"]),
                    "customer_id": choice([None, *[99999999999] * 30, *range(1, 95)]),
                    "product_id": choice([None, *range(1, 15), *range(1, 14)]),
                    "employee_id": choice([None, *range(1, 32)]),
                    "sold_on": choice(dates),
                    "quantity": choice(quantities),
                    "unit_price": choice(prices),
                }
                for line in range(1, 500)
            ],
            k=700,
        ),
        "suppliers": [
            {
                "supplier_id": supplier,
                "legal_name": choice([*names, None]),
                "address_id": address,
            }
            for supplier, address in [(1, 1), (2, 2), (3, 16), (7, None), (8, 3)]
        ],
        "roles": [
            {"role_id": role, "role_name": f"Role {role}"} for role in range(1, 6)
        ],
        "employee_roles": [
            {
                "employee_id": employee,
                "role_id": role,
                "commission_rate": choice(["0", "0.05", "0.13"]),
                "promoted_at": choice([*timestamps[10:20], *timestamps[::9]]),
            }
            for employee in range(1, 33)
            for role in rng.sample(range(1, 7), (employee + 4) % 6)
        ],
        "product_items": [
            {
                "product_id": sample_skewed_key(1, range(3, 19)),
                "family": choice(["food", "food", "food", "Food", "apparel"]),
                "list_price": choice([None, None, "0", "1.01", "3.02", "20"]),
                "expires_at": choice([None, "2099-12-31", *expiries]),
            }
            for _ in range(60)
        ],
    }
