"""Strict parsing of raw text, and normalization of names and phone numbers for matching.

The parsers ignore surrounding spaces (U+0020 only), accept ASCII digits only and return null for
anything else. A plain cast is more permissive: it also accepts tabs, signs and exponents.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    substring,
    trim,
    when,
)

# The operational database cannot store a date before this year.
MIN_YEAR = 1753
MIN_PHONE_LENGTH = 8

# Unlike $, \z does not match before a trailing newline.
_SLASHED_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_QUANTITY_PATTERN = r"\A-?[0-9]{1,10}\z"
_PRICE_PATTERN = r"\A-?[0-9]{1,8}(\.[0-9]{1,4})?\z"


def parse_date(raw: Column, day_first: bool = False) -> Column:
    """Parse month/day/year, or day/month/year if `day_first`. Leading zeros are optional."""
    text = trim(raw)
    iso = regexp_replace(
        text, _SLASHED_DATE_PATTERN, "$3-$2-$1" if day_first else "$3-$1-$2"
    )
    is_valid_year = substring(text, -4, 4) >= str(MIN_YEAR)
    return when(text.rlike(_SLASHED_DATE_PATTERN) & is_valid_year, iso.try_cast("date"))


def parse_quantity(raw: Column) -> Column:
    """Parse an integer of up to ten digits."""
    return when(trim(raw).rlike(_QUANTITY_PATTERN), trim(raw).try_cast("bigint"))


def parse_price(raw: Column) -> Column:
    """Parse a decimal of up to eight integer and four fractional digits; longer ones yield null."""
    return when(trim(raw).rlike(_PRICE_PATTERN), trim(raw).try_cast("decimal(12,4)"))


def stored_length(text: Column) -> Column:
    """Return the required VARCHAR length in code points, excluding trailing spaces."""
    return length(rtrim(text))


def concat_key(*columns: str) -> Column:
    """Concatenate key columns into a "|"-delimited string, treating nulls as empty strings."""
    return concat_ws("|", *[coalesce(col(c).cast("string"), lit("")) for c in columns])


def phone_number(raw: Column) -> Column:
    """Extract a phone number's digits. Placeholders (too short, one repeated digit) yield null."""
    digits = regexp_replace(raw, "[^0-9]", "")
    has_distinct_digits = replace(digits, substring(digits, 1, 1)) != ""
    return when((length(digits) >= MIN_PHONE_LENGTH) & has_distinct_digits, digits)


def comparable_name(name: Column) -> Column:
    """Normalize a name by stripping accents, lowercasing and removing extra spaces."""

    # Spark has no Unicode normalization. The UDF is local so that it is serialized with the task.
    @arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    unaccented = regexp_replace(decompose(name), r"\p{M}", "")
    return trim(regexp_replace(lower(unaccented), " +", " "))
