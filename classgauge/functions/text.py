"""Strict parsing of CSV lines and numbers.

``from_csv`` requires one schema for all rows and tolerates malformed quoting. Prediction files
each have their own columns, and truncated records must be detected, so lines are parsed here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_non_empty_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line into unquoted, untrimmed fields. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner_text = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        F.transform(quoted_fields, unquote),
    )


def parse_decimal(field: Column) -> Column:
    """Parse a plain decimal number with an optional exponent as a double. Return null for anything else."""
    return F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))
