"""Parsing and type inference for CSV text stored in a column.

Uploads need to parse column values, use per-file headers and distinguish short records from those
with empty fields. Spark's CSV reader supports none of these, so parsing uses regular expressions.
All repetition is possessive, which keeps matching linear and avoids stack overflows on long input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "None",
    "NULL",
    "null",
    "#N/A",
    "<NA>",
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# An escaped quote ("") matches as the end of one quoted segment and the start of the next.
_QUOTED_SEGMENT = r'"[^"]*+"'
_FIELD = rf"(?:{_QUOTED_SEGMENT})*+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z|\A{BYTE_ORDER_MARK}){_FIELD}(?:,{_FIELD})*+"
_FIELD_BEFORE_COMMA = rf"((?:{_QUOTED_SEGMENT})*+[^,]*+),"
_OPEN_QUOTE = rf'\A(?:(?:{_QUOTED_SEGMENT})*+(?!")[^,]*+,)*+(?:{_QUOTED_SEGMENT})*+"'

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_records(content: Column | str) -> Column:
    """Split file content into records, header first, dropping line endings and empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends in an unterminated quoted field."""
    return line.rlike(_OPEN_QUOTE)


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_BEFORE_COMMA))
    return F.when(record.contains('"'), F.transform(raw, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_header(content: Column | str) -> Column:
    """Return the header's column names, or an empty array for a null or empty file."""
    header = F.regexp_extract(content, _RECORD, 0)
    return F.when(header != "", split_fields(header)).otherwise(F.array())


def null_if_missing(field: Column) -> Column:
    """Replace a field with null if it exactly matches a missing-value marker."""
    return F.when(~field.isin(*MISSING_MARKERS), field)


def is_integer(field: Column, sql_type: str = "bigint") -> Column:
    """Return whether a field is an optionally signed integer within the range of ``sql_type``."""
    return field.rlike(_INTEGER) & field.try_cast(sql_type).isNotNull()


def is_decimal(field: Column) -> Column:
    """Return whether a field is a decimal number with an optional fraction and exponent."""
    return field.rlike(_DECIMAL)


def inferred_type(value: Column, row_filter: Column | None = None) -> Column:
    """Return an aggregate that infers a column's type as ``bigint``, ``double`` or ``string``.

    Missing values must already be null. Integer columns with nulls and columns with no values are
    inferred as ``double``. If ``row_filter`` is given, only matching rows are considered.
    """
    rank = (
        F.when(is_integer(value), 0)
        .when(value.isNull() | is_decimal(value), 1)
        .otherwise(2)
    )
    max_rank = F.max(rank if row_filter is None else F.when(row_filter, rank))
    return (
        F.when(max_rank == 0, "bigint")
        .when(max_rank == 2, "string")
        .otherwise("double")
    )
