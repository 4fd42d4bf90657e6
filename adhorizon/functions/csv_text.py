"""Parse CSV text whose schema is not known in advance.

Spark's built-in CSV functions require one schema for all rows and tolerate malformed quoting, but each
upload has its own schema and malformed files must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values treated as null, and the header prefix that exporters give index columns.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "null",
    "NULL",
    "None",
)
INDEX_HEADER = "Unnamed:"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_WELL_QUOTED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_BEFORE_COMMA = rf'"?((?<="){_QUOTED_CONTENT}|[^",]*+)"?,'


def split_lines(text: Column) -> Column:
    """Split text into non-empty lines, stripping any leading byte-order mark."""
    without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.array_remove(
        F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def fields_of(line: Column) -> Column:
    """The unquoted fields of a line; null if a quote is unclosed or does not enclose a whole field."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CONTENT_BEFORE_COMMA), 1
    )
    unescaped = F.transform(
        raw_fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), unescaped
    )


def parse_cell(field: Column) -> Column:
    """Convert empty fields and missing-value markers to null."""
    return F.when(~field.isin(*NULL_VALUES), field)


def is_index_header(header: Column) -> Column:
    """Check whether the header denotes a row index column."""
    return (header == "") | header.startswith(INDEX_HEADER)
