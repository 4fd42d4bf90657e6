"""Infer the source, channel and campaign type from a file name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adhorizon.functions.values import OTHER_TYPE
from adhorizon.schema import BING_ADS, GOOGLE_ADS, META_ADS

# Keywords match as case-insensitive substrings. The first matching entry in each mapping takes precedence.
SOURCE_KEYWORDS = {
    "google": ("google",),
    "bing": ("bing", "ms_ads", "msads", "microsoft"),
    "meta": ("meta", "facebook", "fb_ads", "instagram"),
}
CHANNEL_KEYWORDS = {
    GOOGLE_ADS: ("google",),
    BING_ADS: ("bing", "microsoft", "msads"),
    META_ADS: ("meta", "facebook", "instagram", "fb"),
}
TYPE_KEYWORDS = {
    "Social": CHANNEL_KEYWORDS[META_ADS],
    "Search": CHANNEL_KEYWORDS[BING_ADS] + CHANNEL_KEYWORDS[GOOGLE_ADS],
}
SOURCES = tuple(SOURCE_KEYWORDS)

_NAME_WITH_EXTENSION = r"(?s)^(\.*+[^.].*)\.[^.]*\z"
_WORD_OR_SEPARATOR = r"\p{L}+|\P{L}+"


def _first_match(
    file_name: Column, keywords_by_label: dict[str, tuple[str, ...]]
) -> Column:
    matches = (
        F.when(file_name.rlike("(?i)" + "|".join(words)), label)
        for label, words in keywords_by_label.items()
    )
    return F.coalesce(*matches)


def _capitalise(word: Column) -> Column:
    return F.concat(
        F.initcap(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
    )


def is_csv(file_name: Column) -> Column:
    """Check whether the file name ends in ``.csv`` (case-insensitive)."""
    return file_name.rlike(r"(?i)\.csv\z")


def infer_source(file_name: Column) -> Column:
    """Infer the source platform of a CSV file. Returns null for non-CSV files and unknown platforms."""
    return F.when(is_csv(file_name), _first_match(file_name, SOURCE_KEYWORDS))


def infer_channel(file_name: Column) -> Column:
    """Infer the channel label from platform keywords, falling back to the title-cased file stem."""
    stem = F.translate(
        F.regexp_replace(file_name, _NAME_WITH_EXTENSION, "$1"), "_", " "
    )
    words = F.transform(
        F.regexp_extract_all(stem, F.lit(_WORD_OR_SEPARATOR), 0), _capitalise
    )
    return F.coalesce(
        _first_match(file_name, CHANNEL_KEYWORDS), F.array_join(words, "")
    )


def infer_fallback_type(file_name: Column) -> Column:
    """Infer the default campaign type for a file without a type column."""
    return F.coalesce(_first_match(file_name, TYPE_KEYWORDS), F.lit(OTHER_TYPE))
