"""Purchasing star schema: supplier, product and date dimensions, and a daily purchases fact."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, size

from tillhouse.functions.dates import date_key, day_of
from tillhouse.functions.money import COST_TYPE, checked_sum, purchase_value
from tillhouse.operators.constraints import REASONS, names_that_hold
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.plans.dimensions import derive_calendar, dim_date, dim_product
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import briefly_materialized
from tillhouse.sources.target import Snapshot, Target, quarantine_name

FACT_PURCHASES = "fact_purchases"
QUARANTINE = quarantine_name("purchases")
_DIMENSION_BY_KEY = {"supplier_id": "dim_supplier", "product_id": "dim_product"}


def dim_supplier(
    suppliers: DataFrame, addresses: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Enrich suppliers with `city_name` and `state_name`; both are null if either is unmatched."""
    locations = lookup_join(cities, states, "state_code", "inner")
    enriched = lookup_join(
        suppliers, addresses["address_id", "city_id", "state_code"], "address_id"
    )
    enriched = lookup_join(enriched, locations, ["city_id", "state_code"])
    return enriched.select(*suppliers.columns, "city_name", "state_name")


def load_purchasing_mart(source: Mapping[str, DataFrame], target: Target) -> Snapshot:
    """Atomically publish the three dimensions and `fact_purchases`, replacing the previous load.

    Purchases with no matching supplier or product dimension row are written unchanged to
    `purchases_quarantine` with their rejection reasons. Purchases are aggregated before the
    dimension joins, and only rejected keys are joined back to the source rows. Purchases without
    a date are grouped under a null `date_key`.
    """
    draft = target.draft(from_scratch=True)
    purchases = source["purchases"]

    def write_tables(tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            target.spark, lambda name: draft.replace(name, tables[name]), tables
        )

    location_tables = [source[name] for name in ("addresses", "cities", "states")]
    write_tables(
        {
            "dim_supplier": dim_supplier(source["suppliers"], *location_tables),
            "dim_product": dim_product(source["products"]),
            "dim_date": dim_date(target.spark, derive_calendar(purchases, "bought_at")),
        }
    )
    daily_totals = purchases.groupBy(
        *_DIMENSION_BY_KEY, date_key(day_of("bought_at")).alias("date_key")
    ).agg(
        count("*").alias("line_count"),
        checked_sum("quantity").alias("quantity"),
        F.sum(purchase_value()).cast(COST_TYPE).alias("cost"),
    )
    flagged = daily_totals
    for key, dim_name in _DIMENSION_BY_KEY.items():
        dim_keys = draft[dim_name].select(key, lit(True).alias(dim_name))
        flagged = lookup_join(flagged, dim_keys, key, skewed_like=purchases)
    reasons = names_that_hold(
        {f"parent:{k}": isnull(dim_name) for k, dim_name in _DIMENSION_BY_KEY.items()}
    )

    with briefly_materialized(
        flagged.select(*daily_totals.columns, reasons.alias(REASONS))
    ) as validated:
        rejected_keys = (
            validated.filter(size(REASONS) > 0)
            .select(*_DIMENSION_BY_KEY, REASONS)
            .distinct()
        )
        candidates = prefilter_by_keys(
            purchases, rejected_keys, list(_DIMENSION_BY_KEY)
        )
        rejected = lookup_join(
            candidates, rejected_keys, list(_DIMENSION_BY_KEY), "inner"
        )
        write_tables(
            {
                FACT_PURCHASES: validated.filter(size(REASONS) == 0).drop(REASONS),
                QUARANTINE: rejected.select(*purchases.columns, REASONS),
            }
        )
    return draft.publish()


def purchase_details(mart: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich each fact row with the supplier name, supplier location and product type."""
    fact = mart[FACT_PURCHASES]
    supplier_columns = ["legal_name", "city_name", "state_name"]
    enriched = lookup_join(
        fact,
        mart["dim_supplier"].select("supplier_id", *supplier_columns),
        "supplier_id",
    )
    product_types = mart["dim_product"].select("product_id", "type_id")
    return lookup_join(enriched, product_types, "product_id", skewed_like=fact).select(
        *_DIMENSION_BY_KEY,
        "date_key",
        *supplier_columns,
        "type_id",
        "line_count",
        "quantity",
        "cost",
    )
