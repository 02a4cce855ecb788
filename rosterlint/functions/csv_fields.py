"""Strict field splitting and type parsing for a single CSV line.

Spark's CSV parser tolerates malformed quotes and accepts values such as `1e3` or `2020-1-5`.
The audit must report these cases, so lines are parsed with string expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    VarcharType,
)

from rosterlint.functions.quoting import quote_name, quote_text
from rosterlint.functions.values import anchor_pattern, is_full_match

# Matches a quoted, unquoted or empty field. Possessive quantifiers keep matching linear and
# avoid JVM stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'

# Data type -> (required format, violation code reported on a mismatch).
_TYPE_PATTERNS = {
    IntegerType: (r"-?[0-9]+", "bad_int"),
    DecimalType: (r"-?[0-9]+(?:\.[0-9]+)?", "bad_decimal"),
    DateType: (r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "bad_date"),
}


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null on an unclosed quote or text after a closing one."""
    terminated = F.concat(line, F.lit(","))
    quoted_fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_full_match(terminated, f"(?:(?:{_FIELD_PATTERN}),)++"),
        F.transform(quoted_fields, _unquote),
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line ends inside an unclosed quoted field."""
    return is_full_match(line, rf'(?:(?:{_FIELD_PATTERN}),)*+"[^"]*+(?:""[^"]*+)*+')


def parse_typed_value(text_column: str, data_type: DataType) -> Column:
    """Parse the text as `data_type`, returning null on failure. Strings are never truncated."""
    text = quote_name(text_column)
    if isinstance(data_type, (StringType, VarcharType)):
        return F.expr(text)
    pattern, _ = _TYPE_PATTERNS[type(data_type)]
    is_well_formed = f"{text} RLIKE {quote_text(anchor_pattern(pattern))}"
    return F.expr(
        f"if({is_well_formed}, try_cast({text} AS {data_type.simpleString()}), NULL)"
    )


def type_violation(text_column: str, field: StructField) -> Column:
    """Return the violation code if the text is invalid for `field`; null if it is valid or null."""
    text = quote_name(text_column)
    value = quote_name(field.name)
    data_type = field.dataType
    if isinstance(data_type, VarcharType):
        # Check the cheap byte length first so that most values skip the character count.
        too_long = f"octet_length({text}) > {data_type.length} AND length({text}) > {data_type.length}"
        return F.expr(f"if({too_long}, 'too_long', NULL)")
    if isinstance(data_type, StringType):
        return F.expr("string(NULL)")
    _, violation = _TYPE_PATTERNS[type(data_type)]
    return F.expr(f"if({text} IS NOT NULL AND {value} IS NULL, '{violation}', NULL)")
