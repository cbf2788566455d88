"""Revenue reconciliation between the source sale lines and the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tillhouse.functions.codes import product_type
from tillhouse.functions.dates import Calendar, day_of, month_of
from tillhouse.functions.money import (
    EXACT_AMOUNT_TYPE,
    sum_exact_amount,
    line_value,
    to_cents,
)
from tillhouse.operators.joins import lookup_join, prefilter_by_keys, union_all
from tillhouse.plans.facts import get_employee_stores
from tillhouse.sources.inline import inline_table
from tillhouse.sources.scratch import materialize

# The (grain, measure) pairs that must reconcile with the sale lines.
RECONCILED_MEASURES = (
    ("product", "amount"),
    ("product", "units"),
    ("customer", "amount"),
    ("employee_store", "amount"),
    ("employee_store", "units"),
    ("store_day", "lines"),
)
_TOTAL_COLUMNS = ("source_total", "dropped_total", "fact_total")


def reconcile_fact(
    fact: DataFrame, sales: DataFrame, products: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compare the source, dropped and fact totals for each grain and measure.

    The `residual` is the unexplained difference. It must be zero for units and lines, and at most
    half a cent per fact row for amounts.
    """
    additive_facts = fact.filter(col("grain") != "last_purchase")
    fact_totals = additive_facts.groupBy("grain").agg(
        _build_measure_map(F.sum("amount"), F.sum("quantity"), F.sum("quantity")).alias(
            "totals"
        )
    )
    all_totals = union_all(
        _source_totals(sales, products, "product_id", ["product", "customer"]),
        _source_totals(
            sales, employees, "employee_id", ["employee_store", "store_day"]
        ),
        fact_totals.select("grain", explode("totals").alias("measure", "fact_total")),
    )
    # The customer grain reuses the product grain's source total but drops no lines.
    dropped_total = when(col("grain") != "customer", col("dropped_total"))
    measures = inline_table(
        fact.sparkSession, "grain string, measure string", RECONCILED_MEASURES
    )
    residual = col("fact_total") + col("dropped_total") - col("source_total")
    return (
        measures.join(
            all_totals.withColumn("dropped_total", dropped_total),
            ["grain", "measure"],
            "left",
        )
        .groupBy("grain", "measure")
        .agg(
            *[
                coalesce(F.sum(column), lit(0)).cast(EXACT_AMOUNT_TYPE).alias(column)
                for column in _TOTAL_COLUMNS
            ]
        )
        .withColumn("residual", residual.cast(EXACT_AMOUNT_TYPE))
    )


def unloadable_revenue(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    dim_store: DataFrame,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Aggregate the lines and revenue that fail a dimension lookup, by month and `reason`.

    `customers` includes legacy customers. A line counts under every reason that applies. Each
    reason depends on one key, so the invalid keys are found first and only their lines are summed.
    """
    known_stores = dim_store.select("store_id", lit(True).alias("listed"))
    employee_stores = lookup_join(
        get_employee_stores(employees), known_stores, "store_id"
    )
    month_start = month_of("sold_at").alias("month_start")
    agg_exprs = count("*").alias("line_count"), sum_exact_amount()

    def sum_unloadable(
        key: str, lookup_df: DataFrame, missing_reason: str, invalid_reason: Column
    ) -> DataFrame:
        key_status = lookup_df.select(
            key, struct(invalid_reason.alias("reason")).alias("found")
        )
        reason = when(isnull("found"), missing_reason).otherwise(col("found.reason"))
        referenced_keys = sales.select(key).distinct().join(key_status, key, "left")
        invalid_keys = materialize(
            referenced_keys.select(key, reason.alias("reason")).dropna(subset="reason")
        )
        monthly_totals = (
            prefilter_by_keys(sales, invalid_keys, [key])
            .groupBy(key, month_start)
            .agg(*agg_exprs)
        )
        return monthly_totals.join(invalid_keys, key).drop(key)

    untyped_reason = when(product_type().isNull(), "product_untyped")
    subtotals = [
        sum_unloadable("product_id", products, "product_unknown", untyped_reason),
        sum_unloadable(
            "employee_id",
            employee_stores,
            "employee_unknown",
            when(isnull("listed"), "store_unlisted"),
        ),
        sum_unloadable(
            "customer_id", customers, "customer_unknown", lit(None).cast("string")
        ),
    ]
    if calendar:
        outside_calendar = sales.filter(~calendar.covers(day_of("sold_at"))).groupBy(
            month_start
        )
        subtotals.append(
            outside_calendar.agg(*agg_exprs, lit("outside_calendar").alias("reason"))
        )
    return (
        union_all(*subtotals)
        .groupBy("month_start", "reason")
        .agg(
            F.sum("line_count").alias("line_count"),
            to_cents(F.sum("exact_amount")).alias("amount"),
        )
    )


def _source_totals(
    sales: DataFrame, parent_df: DataFrame, key: str, grains: list[str]
) -> DataFrame:
    """Sum each measure for `grains` over all lines and over those with no match in `parent_df`."""
    totals_by_key = sales.groupBy(key).agg(
        _build_measure_map(F.sum(line_value()), F.sum("quantity"), count("*")).alias(
            "totals"
        )
    )
    return (
        totals_by_key.join(parent_df.select(key, lit(True).alias("known")), key, "left")
        .select("known", explode("totals").alias("measure", "total"))
        .groupBy("measure")
        .agg(
            F.sum("total").alias("source_total"),
            F.sum(when(isnull("known"), col("total"))).alias("dropped_total"),
        )
        .withColumn("grain", explode(lit(grains)))
    )


def _build_measure_map(amount: Column, units: Column, lines: Column) -> Column:
    values = array(*[total.cast(EXACT_AMOUNT_TYPE) for total in (amount, units, lines)])
    return map_from_arrays(lit(["amount", "units", "lines"]), values)
