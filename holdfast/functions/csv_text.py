"""Strict parsing of individual RFC 4180 CSV records.

``from_csv`` silently repairs malformed quoting and pads or truncates records, so a loader that
has to quarantine such records cannot use it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from holdfast.functions.timestamps import parse_strict_date

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A-?\d++\z"
_DECIMAL_PATTERN = r"\A-?(?:\d++\.?+\d*+|\.\d++)\z"


def split_record(line: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(line.rlike(_RECORD_PATTERN), fields)


def field_text(field: Column) -> Column:
    """Unquote a field. An empty field, quoted or not, becomes null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_typed_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a number or date. Return null unless it is in plain notation and in range."""
    match data_type:
        case "date":
            return parse_strict_date(text)
        case "int" | "bigint":
            return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
        case "double":
            number = text.try_cast("double")
            return when(
                text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
            )
    raise ValueError(f"CSV fields cannot be read as {data_type}")
