"""Customer analytics: spend rankings, cumulative spend, RFM scores and cohort retention."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    date_sub,
    desc,
    explode,
    expr,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tillhouse.functions.dates import (
    day_of,
    days_since,
    month_number,
    month_of,
    period_of,
)
from tillhouse.functions.money import (
    sum_exact_amount,
    safe_divide,
    to_cents,
    with_amount,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import exact_quantiles, top_per_group
from tillhouse.plans.dimensions import all_customers
from tillhouse.sources.scratch import materialize

NUM_SCORE_BUCKETS = 5


def top_customers(
    sales: DataFrame,
    customers: DataFrame,
    legacy_customers: DataFrame,
    count: int = 100,
) -> DataFrame:
    """Return the top `count` customers by spend, with their names, breaking ties by lowest id."""
    rank_order = [desc("total_amount"), "customer_id"]
    top = materialize(
        sales.groupBy("customer_id")
        .agg(sum_exact_amount())
        .select("customer_id", to_cents(col("exact_amount")).alias("total_amount"))
        .orderBy(*rank_order)
        .limit(count)
        .withColumn("place", row_number().over(Window.orderBy(*rank_order)))
    )
    customer_names = all_customers(
        lookup_join(customers, top, "customer_id", "left_semi"),
        lookup_join(legacy_customers, top, "customer_id", "left_semi"),
    )
    enriched = top.join(customer_names, "customer_id", "left")
    return enriched.select("place", "customer_id", "customer_name", "total_amount")


def top_customers_per_month(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` customers by spend for each month, breaking ties by lowest id."""
    rank_order = [desc("amount"), "customer_id"]
    top = top_per_group(
        _spend_per_period(sales, "month"), ["month_start"], rank_order, count
    )
    return top.select("month_start", "place", "customer_id", "amount")


def cumulative_spend(sales: DataFrame, period: str = "month") -> DataFrame:
    """Return each customer's spend and running total by week, month, quarter or year.

    Both are rounded only once. The period's first day is in `PERIOD_start`, such as `week_start`.
    """
    start_col = f"{period}_start"
    running_total = F.sum("exact_amount").over(
        Window.partitionBy("customer_id").orderBy(start_col)
    )
    return _spend_per_period(sales, period).select(
        "customer_id",
        start_col,
        "amount",
        to_cents(running_total).alias("cumulative_amount"),
    )


def leaders_by_period(sales: DataFrame, period: str, count: int = 100) -> DataFrame:
    """Return the top `count` customers by cumulative spend at the end of each period with sales.

    Totals are forward-filled, so customers are also ranked in periods after their last purchase.
    The top `count` customers active in a period set a threshold, and totals below it are pruned.
    The thresholds table is broadcast, since no calendar has more than about half a million weeks.
    """
    rank_order = [desc("cumulative_amount"), "customer_id"]
    spend = cumulative_spend(sales, period).withColumnRenamed(
        f"{period}_start", "bought_in"
    )
    next_purchase = lead("bought_in").over(
        Window.partitionBy("customer_id").orderBy("bought_in")
    )
    totals = materialize(spend.withColumn("stands_until", date_sub(next_purchase, 1)))
    thresholds = materialize(
        top_per_group(totals, ["bought_in"], rank_order, count)
        .groupBy(col("bought_in").alias("period_start"))
        .agg(when(F.count("*") == count, F.min("cumulative_amount")).alias("bar"))
    )
    last_period = lit(thresholds.agg(F.max("period_start")).first()[0]).cast("date")
    step = expr("INTERVAL 3 MONTHS" if period == "quarter" else f"INTERVAL 1 {period}")
    effective_periods = sequence(
        "bought_in", coalesce("stands_until", last_period), step
    )
    candidates = (
        totals.withColumn("period_start", explode(effective_periods))
        .join(broadcast(thresholds), "period_start")
        .filter(isnull("bar") | (col("cumulative_amount") >= col("bar")))
    )
    amount = when(col("bought_in") == col("period_start"), col("amount")).otherwise(0)
    return top_per_group(candidates, ["period_start"], rank_order, count).select(
        lit(period).alias("period"),
        "period_start",
        "place",
        "customer_id",
        amount.alias("amount"),
        "cumulative_amount",
    )


def rfm_metrics(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute `recency_days` at `as_of`, distinct `purchase_days` and `exact_amount` per customer."""
    return sales.groupBy("customer_id").agg(
        days_since(F.max(day_of("sold_at")), as_of).alias("recency_days"),
        count_distinct(day_of("sold_at")).alias("purchase_days"),
        sum_exact_amount(),
    )


def rfm_scores(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    The score rises by one for every full 20% of customers ranked strictly lower, which equals the
    number of exact quintile boundaries exceeded. Scoring therefore needs only twelve thresholds.
    """
    metrics = materialize(with_amount(rfm_metrics(sales, as_of)).drop("exact_amount"))
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("purchase_days"),
        "value_score": col("amount"),
    }
    unpivoted = metrics.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    probabilities = {
        f"fifth_{i}": Fraction(i, NUM_SCORE_BUCKETS)
        for i in range(1, NUM_SCORE_BUCKETS)
    }
    quintiles = exact_quantiles(unpivoted, ["score"], "merit", probabilities).collect()
    thresholds = {name: bounds for name, *bounds in quintiles}

    def compute_score(name: str) -> Column:
        exceeded = [
            (score_inputs[name] > bound).cast("int")
            for bound in thresholds.get(name, [])
        ]
        return sum(exceeded, lit(1))

    return metrics.withColumns({name: compute_score(name) for name in score_inputs})


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Sales are aggregated to a set of active months per customer, which stays small at any line count.
    """
    activity = sales.groupBy("customer_id").agg(
        collect_set(month_of("sold_at")).alias("months")
    )
    cohort_month = array_min("months").alias("cohort_month")
    months_since = month_number(col("month")) - month_number(col("cohort_month"))
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.select(cohort_month, explode("months").alias("month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention", safe_divide(col("active_customers"), col("cohort_size"))
        )
    )


def _spend_per_period(sales: DataFrame, period: str) -> DataFrame:
    period_start = period_of("sold_at", period).alias(f"{period}_start")
    return with_amount(
        sales.groupBy("customer_id", period_start).agg(sum_exact_amount())
    )
