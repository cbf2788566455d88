"""Column expressions that map codes to groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.model.warehouse import TYPE_CATEGORIES


def map_codes(code: Column, groups: Mapping[int, Sequence[int]]) -> Column:
    """Return the ID of the first group containing `code`, or null if there is no match."""
    matches = [when(code.isin(*codes), group_id) for group_id, codes in groups.items()]
    return coalesce(*matches, lit(None).cast("bigint"))


def product_type(groups: Mapping[int, Sequence[int]] = TYPE_CATEGORIES) -> Column:
    """Map `category_id` to `type_id`, returning null for unmapped categories."""
    return map_codes(col("category_id"), groups).alias("type_id")
