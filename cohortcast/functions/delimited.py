"""Strict parsing and type casting of semicolon-delimited lines.

Spark's CSV parser is permissive: it repairs malformed quoting, trims numbers and accepts 'NaN' or '1d'. Validation
needs strict parsing, so these expressions return null for any malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^;"]*+)'
_LINE = rf"\A{_FIELD}(?:;{_FIELD})*+\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = substring(field, lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    quoted_fields = regexp_extract_all(concat(line, lit(";")), lit(f"({_FIELD});"), 1)
    simple_split = when(~line.contains('"'), split(line, ";"))
    return simple_split.when(line.rlike(_LINE), transform(quoted_fields, unquote))


def parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    return when(text.rlike(_DATE), text.try_cast("date"))
