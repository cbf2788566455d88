"""A retail data warehouse on Spark: ETL, data quality checks, reports, streaming and models."""

__version__ = "0.1.0"
