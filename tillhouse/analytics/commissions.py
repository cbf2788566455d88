"""Employee sales commissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.dates import day_of, month_of
from tillhouse.functions.money import checked_cast, sum_exact_amount, to_cents
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.role_history import role_versions

# Reserve precision for the commission rate so that Spark does not round the multiplication.
_DAILY_AMOUNT_TYPE = "decimal(32,4)"


def monthly_commissions(
    sales: DataFrame, promotions: DataFrame, roles: DataFrame
) -> DataFrame:
    """Aggregate line count, revenue and commission by employee, month and role on the sale date.

    Lines before an employee's first role have a null role and earn no commission. Returns reduce
    the commission. Sales are pre-aggregated to one row per employee per day to limit join skew.
    """
    daily_sales = sales.groupBy("employee_id", day_of("sold_at").alias("day")).agg(
        count("*").alias("lines"), sum_exact_amount()
    )
    versions = role_versions(promotions).withColumnRenamed("employee_id", "holder")
    is_effective = col("day").between(col("valid_from"), coalesce("valid_to", "day"))
    rate = coalesce(
        "commission_rate", lit(0).cast(promotions.schema["commission_rate"].dataType)
    )
    commission = checked_cast(col("exact_amount"), _DAILY_AMOUNT_TYPE) * rate
    monthly_totals = (
        daily_sales.join(
            versions, (col("employee_id") == col("holder")) & is_effective, "left"
        )
        .groupBy("employee_id", month_of("day").alias("month_start"), "role_id")
        .agg(
            F.sum("lines").alias("line_count"),
            to_cents(F.sum("exact_amount")).alias("revenue"),
            to_cents(F.sum(commission)).alias("commission"),
        )
    )
    return lookup_join(monthly_totals, roles, "role_id", skewed_like=promotions).select(
        "employee_id",
        "month_start",
        "role_id",
        "role_name",
        "line_count",
        "revenue",
        "commission",
    )
