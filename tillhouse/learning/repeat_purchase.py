"""Repeat purchase prediction from customer purchase history."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tillhouse.functions.dates import day_of
from tillhouse.sources.scratch import materialize

_LOOKBACK_DAYS = (30, 90, 180, 365)


def predict_repeat_purchase(
    sales: DataFrame, cutoff: date, months: int = 3
) -> DataFrame:
    """Predict each existing customer's `probability` of buying in the `months` after `cutoff`.

    A logistic regression is trained on two earlier periods whose outcomes are known at the cutoff:
    the preceding period and the same season of the previous year. Sales from the cutoff onward are
    used only to populate `bought_again`, the evaluation label.
    """
    if not 1 <= months <= 12:
        raise ValueError("the period must be 1 to 12 months long")
    examples = materialize(
        _build_examples(sales, cutoff, months, sorted({0, months, 12}))
    )
    examples = examples.withColumn(
        "features", array_to_vector(array(*_feature_columns()))
    )
    train_df = examples.filter(col("months_back") > 0)
    scoring_df = examples.filter(col("months_back") == 0)

    positive_count, train_count = train_df.agg(
        count_if("bought_again"), count("*")
    ).first()
    if 0 < positive_count < train_count:
        labelled_df = train_df.withColumn("label", col("bought_again").cast("double"))
        # With so few features, this solver needs a handful of passes where L-BFGS needs dozens.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-4
        )
        scoring_df = regression.fit(labelled_df).transform(scoring_df)
        probability = col("prediction")
    else:
        probability = lit((positive_count + 1) / (train_count + 2))
    # Round for reproducibility: further digits depend on task completion order.
    rounded_probability = F.round(probability, 6).alias("probability")
    return scoring_df.select(
        "customer_id", "recency_days", "bought_again", rounded_probability
    )


def _build_examples(
    sales: DataFrame, cutoff: date, months: int, months_back: list[int]
) -> DataFrame:
    """Build purchase history features and the `bought_again` label per customer and cutoff."""
    month_offset = col("months_back")
    age_days = datediff(add_months(lit(cutoff), -month_offset), "day")
    in_label_window = (age_days <= 0) & (
        col("day") < add_months(lit(cutoff), months - month_offset)
    )
    return (
        sales.filter(col("quantity") > 0)
        .select("customer_id", day_of("sold_at").alias("day"))
        .distinct()
        .withColumn("months_back", explode(lit(months_back)))
        .groupBy("customer_id", "months_back")
        .agg(
            F.min(when(age_days > 0, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            count_if(age_days > 0).alias("purchase_days"),
            *[
                count_if(age_days.between(1, n)).alias(f"days_in_{n}")
                for n in _LOOKBACK_DAYS
            ],
            bool_or(in_label_window).alias("bought_again"),
        )
        .filter(col("purchase_days") > 0)
    )


def _feature_columns() -> list[Column]:
    count_columns = ["recency_days", "tenure_days", "purchase_days"]
    count_columns += [f"days_in_{days}" for days in _LOOKBACK_DAYS]
    inactivity_ratio = col("recency_days") / col("tenure_days")
    return [
        *map(log1p, count_columns),
        col("recency_days") / 365,
        inactivity_ratio,
        log1p(inactivity_ratio * col("purchase_days")),
        (col("months_back") % 12 == 0).cast("double"),
    ]
