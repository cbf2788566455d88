"""Entry points that each train and apply a model on a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import CLOSING_DAY
from tillhouse.learning import demand, product_types, recommendations, segments, sellers
from tillhouse.learning.repeat_purchase import predict_repeat_purchase
from tillhouse.sources.extracts import Extracts, read_extracts

# The calendar's last quarter is held out to evaluate the predictive models.
HOLDOUT_START = date(2024, 10, 1)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segments.segment_customers(
        Extracts(spark, folder)["retail_sales"], CLOSING_DAY
    )


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the holdout quarter."""
    return predict_repeat_purchase(
        Extracts(spark, folder)["retail_sales"], HOLDOUT_START
    )


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return a four-week forecast of daily sale line counts per category, with actuals."""
    tables = read_extracts(spark, folder, "retail_sales", "products")
    return demand.demand_forecast(*tables, HOLDOUT_START)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unpurchased products per customer and flag those bought later."""
    return recommendations.backtest(
        Extracts(spark, folder)["retail_sales"], HOLDOUT_START
    )


def product_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every product's type from its name, including products that the load would drop."""
    return product_types.predict_types(*read_extracts(spark, folder, "products"))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of sale line quantities for each category."""
    return demand.price_elasticity(
        *read_extracts(spark, folder, "retail_sales", "products")
    )


def suspicious_seller_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sellers for audit by anomalous returns, prices and late entries."""
    tables = read_extracts(spark, folder, "retail_sales", "employees", "products")
    return sellers.rank_sellers_for_audit(*tables)
