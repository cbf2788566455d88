"""Customer entity resolution: match duplicate records and group customers into households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, struct

from tillhouse.functions.text import comparable_name, phone_number
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.near_text import join_within_one_edit
from tillhouse.sources.scratch import materialize


def match_legacy_customers(
    legacy_customers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Fuzzy-match each legacy-only customer to the current customer with the closest name.

    Candidates are within an edit distance of one after normalizing case, accents and padding. Ties
    go to the smallest id. Only distinct names are matched, so a very common name costs no more
    than a rare one.
    """
    normalized_name = comparable_name(col("customer_name")).alias("name")
    legacy_only = legacy_customers.join(customers, "customer_id", "left_anti")
    legacy_names = materialize(
        legacy_only.select(col("customer_id").alias("legacy_id"), normalized_name)
    )
    current_names = materialize(
        customers.select("customer_id", normalized_name)
        .groupBy("name")
        .agg(F.min("customer_id").alias("customer_id"), count("*").alias("bearers"))
    )
    has_name = col("name") != ""
    candidate_pairs = join_within_one_edit(
        legacy_names.filter(has_name).select("name").distinct(),
        current_names.filter(has_name),
        "name",
    )
    best_matches = candidate_pairs.groupBy("name").agg(
        F.min(struct("edits", "customer_id")).alias("nearest"),
        F.sum("bearers").alias("candidates"),
    )
    matched_df = lookup_join(legacy_names, materialize(best_matches), "name", "inner")
    return matched_df.select(
        "legacy_id", "nearest.customer_id", "nearest.edits", "candidates"
    )


def assign_households(customers: DataFrame) -> DataFrame:
    """Assign households as the connected components of customers who share phone numbers.

    Customers with the same number are linked to the smallest id among them rather than pairwise,
    so the edge count stays linear even for a widely shared number.
    """
    phones = array(phone_number(col("home_phone")), phone_number(col("mobile_phone")))
    customer_phones = customers.select(
        "customer_id", explode(phones).alias("phone")
    ).dropna()
    shared_phones = (
        customer_phones.groupBy("phone")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup_join(customer_phones, shared_phones, "phone", "inner").select(
        "customer_id", "first_holder"
    )
    components = connected_components(edges).toDF("customer_id", "household_id")
    non_root_counts = components.groupBy("household_id").agg(
        count("*").alias("followers")
    )
    members = customers.join(components, "customer_id", "left").select(
        "customer_id", coalesce("household_id", "customer_id").alias("household_id")
    )
    household_size = (coalesce("followers", lit(0)) + 1).alias("household_size")
    members_with_counts = lookup_join(
        members, non_root_counts, "household_id", skewed_like=components
    )
    return members_with_counts.select("customer_id", "household_id", household_size)
