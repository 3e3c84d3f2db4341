"""Strict validation and field parsing for single lines of RFC 4180 CSV.

Spark's CSV reader silently repairs malformed quoting and does not report why it rejected a
record. Quarantining needs both strict parsing and a rejection reason, so each line is validated
with a single regular expression. The quantifiers are possessive, so matching takes linear time
and does not grow the stack, regardless of line length.
"""

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    trim,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType, StructType

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")


def _digits_at_most_pattern(digits: str) -> str:
    """Build a regex matching the prefix of any number of the same length that is <= ``digits``."""
    if not digits:
        return ""
    lower_digit_branch = f"[0-{int(digits[0]) - 1}]|" if digits[0] != "0" else ""
    return f"(?:{lower_digit_branch}{digits[0]}{_digits_at_most_pattern(digits[1:])})"


# Up to 18 digits always fit in 64 bits; 19 digits have to be compared with the limit.
_BIGINT_DIGITS = (
    rf"(?:[0-9]{{1,18}}+|(?={_digits_at_most_pattern(str(2**63 - 1))})[0-9]{{19}})"
)
_INTEGER = rf"(?:[+-]?0*{_BIGINT_DIGITS}|-0*{2**63})"
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_FIELD = '[^",]*+'
_ANY_FIELD = f'(?:"(?:[^"]++|"")*+"|{_PLAIN_FIELD})'
_PLAIN_INTEGER_FIELD = "[0-9]{0,18}+"
_INTEGER_FIELD = rf'(?>(?:{_INTEGER}|"{_INTEGER}?"|)(?=,|\z))'


def _matches_field_patterns(
    line: Column, patterns: list[str], plain_patterns: list[str]
) -> Column:
    """Match one pattern per field, with a fast path for the usual case: no quotes, short numbers."""
    tail_pattern = "".join(
        f"(?:,{pattern}){{{len(list(run))}}}" for pattern, run in groupby(patterns[1:])
    )
    fast_pattern = ",".join(plain_patterns)
    return line.rlike(rf"\A(?:{fast_pattern}\z|{patterns[0]}{tail_pattern}\z)")


def is_record(line: Column, schema: StructType) -> Column:
    """Check that the line is neither blank nor a header, regardless of its position in the file."""
    return (trim(line) != "") & (line != ",".join(schema.names))


def has_shape(line: Column, schema: StructType) -> Column:
    """Check that the line has valid quoting and one field per column."""
    return _matches_field_patterns(
        line, [_ANY_FIELD] * len(schema), [_PLAIN_FIELD] * len(schema)
    )


def is_well_formed(line: Column, schema: StructType) -> Column:
    """Check the quoting and field count, and that each bigint field is empty or an integer."""
    integer_flags = [field.dataType == LongType() for field in schema]
    return _matches_field_patterns(
        line,
        [_INTEGER_FIELD if is_integer else _ANY_FIELD for is_integer in integer_flags],
        [
            _PLAIN_INTEGER_FIELD if is_integer else _PLAIN_FIELD
            for is_integer in integer_flags
        ],
    )


def split_fields(line: Column) -> Column:
    """Split a validly quoted line into raw fields, keeping any enclosing quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_ANY_FIELD}),")
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_text(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. An empty field, quoted or not, is null."""
    inner = substring(field, 2, length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def field_value(field: Column, data_type: DataType) -> Column:
    """Parse a field from ``split_fields`` as ``data_type``. An empty field is null."""
    if data_type == StringType():
        return field_text(field)
    return nullif(replace(field, lit('"')), lit("")).cast(data_type.simpleString())


def outline(line: Column) -> Column:
    """Mask a line's values: ``0`` for in-range numbers, 19 nines for overflows and ``x`` for text.

    Quoting, field count and field types are preserved, so a file's schema can be inferred from
    its distinct masked lines. Even a very large file has few of these.
    """
    numbers_masked = regexp_replace(line, f"(?<![0-9]){_BIGINT_DIGITS}(?![0-9])", "0")
    text_masked = regexp_replace(numbers_masked, f'[^-+.0-9eE",]{_PLAIN_FIELD}', "x")
    overflow_pattern = f"(?<![0-9])(?!{2**63}(?![0-9]))[1-9][0-9]{{18,}}"
    return regexp_replace(text_masked, overflow_pattern, "9" * 19)


def narrowest_type(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type for ``text``; null stays null."""
    return (
        when(text.rlike(rf"\A{_INTEGER}\z"), INFERRED_TYPES.index("bigint"))
        .when(text.rlike(rf"\A{_DECIMAL}\z"), INFERRED_TYPES.index("double"))
        .when(text.isNotNull(), INFERRED_TYPES.index("string"))
    )
