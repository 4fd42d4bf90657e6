"""Parse, validate and clean individual values from an export."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from adhorizon.schema import UNKNOWN

# Accepted formats. Spark's casts alone would also accept "2025", a trailing time, "1d" or "inf".
DAY_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

# Maps uppercased platform campaign types to the common taxonomy.
CAMPAIGN_TYPES = {
    "SEARCH": "Search",
    "SHOPPING": "Shopping",
    "DISPLAY": "Display",
    "VIDEO": "Video",
    "PERFORMANCE_MAX": "Performance Max",
    "SOCIAL": "Social",
}
OTHER_TYPE = "Other"
TAXONOMY = (*CAMPAIGN_TYPES.values(), OTHER_TYPE)


def is_day(text: Column) -> Column:
    """Check whether ``text`` is a valid date in yyyy-M-d format. Never returns null."""
    return text.try_cast("date").isNotNull() & text.rlike(DAY_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double. Nulls are preserved and malformed values become NaN."""
    return F.when(~text.rlike(DECIMAL_PATTERN), math.nan).otherwise(
        text.try_cast("double")
    )


def exact_number(text: Column) -> Column:
    """Return the lossless canonical form of a decimal string: sign, significant digits and order of magnitude."""
    mantissa = F.regexp_extract(text, r"[\d.]+", 0)
    digits = F.regexp_replace(mantissa, r"^[0.]+|\.", "")
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("decimal(30, 0)"),
        F.lit(0),
    )
    magnitude = (
        exponent
        + F.length(digits)
        - F.length(F.regexp_extract(mantissa, r"\.(\d*)", 1))
    )
    canonical = F.concat(
        F.regexp_extract(text, "^ *(-?)", 1),
        F.btrim(digits, F.lit("0")),
        F.lit("e"),
        magnitude,
    )
    return F.when(digits == "", "0").otherwise(canonical)


def count_distinct_numbers(texts: Column) -> Column:
    """Count distinct values in an array of decimal strings. 50 equals 50.00, and long ids stay distinct.

    Doubles distinguish all numbers of up to 15 digits, so only arrays that may exceed that use the slower exact path.
    """
    doubles = F.transform(texts, lambda text: text.try_cast("double") + 0.0)
    needs_exact = F.exists(
        texts,
        lambda text: (F.octet_length(text) > 15)
        | text.contains("e")
        | text.contains("E"),
    )
    exact_count = F.size(F.array_distinct(F.transform(texts, exact_number)))
    return F.when(needs_exact, exact_count).otherwise(F.size(F.array_distinct(doubles)))


def is_finite(number: Column) -> Column:
    """Check whether ``number`` is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def is_negative(number: Column) -> Column:
    """Check whether ``number`` is finite and negative."""
    return (number < 0) & (number > -math.inf)


def is_positive(number: Column) -> Column:
    """Check whether ``number`` is finite and positive."""
    return (number > 0) & (number < math.inf)


def clean_measure(number: Column) -> Column:
    """Replace a null, negative or non-finite measure with zero."""
    return F.when(is_positive(number), number).otherwise(0.0)


def clean_label(text: Column) -> Column:
    """Replace the series key separator ``|`` with ``-`` in an id or name. Null or empty values become ``UNKNOWN``."""
    return F.when(text != "", F.replace(text, F.lit("|"), F.lit("-"))).otherwise(
        UNKNOWN
    )


def normalise_campaign_type(label: Column) -> Column:
    """Map a platform's campaign type to the common taxonomy. Ignores case but does not trim whitespace."""
    type_map = F.map_from_arrays(
        F.lit(list(CAMPAIGN_TYPES)), F.lit(list(CAMPAIGN_TYPES.values()))
    )
    return F.coalesce(F.try_element_at(type_map, F.upper(label)), F.lit(OTHER_TYPE))
