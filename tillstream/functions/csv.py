"""Reading the fields of one CSV line, for jobs that must see a line before they trust it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DOUBLE_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def is_hidden(file_name: Column) -> Column:
    """Senders upload under a name that starts with `_` or a dot, and rename the file when it is whole."""
    return file_name.startswith("_") | file_name.startswith(".")


def is_non_blank(line: Column | str) -> Column:
    """Whether a line holds anything but spaces."""
    return trim(line) != ""


def split_fields(line: Column) -> Column:
    """All fields of a line as an array, however many there are.

    Inside a quoted field commas are text and a doubled quote is one quote. Elsewhere a quote is text.
    """
    as_written = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    has_quoted_field = line.startswith('"') | line.contains(',"')
    return when(has_quoted_field, transform(as_written, _unquote)).otherwise(
        split(line, ",")
    )


def truncate_fields(line: Column, count: int) -> Column:
    """A line that has more than `count` fields cut after that many; any other line unchanged."""
    return regexp_replace(
        line, rf"(?s)\A((?>(?:{_QUOTED_FIELD_PATTERN}|[^,]*+),){{{count}}}).*", "$1"
    )


def _unquote(field: Column) -> Column:
    inside = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), inside).otherwise(field)


def parse_header_names(line: Column) -> Column:
    """The column names in a line that may be a header: no byte-order mark, trimmed, in lower case."""
    fields = split_fields(regexp_replace(line, r"\A\x{FEFF}", ""))
    return transform(fields, lambda name: lower(trim(name)))


def strict_cast(field: Column, data_type: DataType) -> Column:
    """A field's value, or null if it is empty or not a plain number of the given type.

    A bare cast is too lenient: it takes `12d` and `0x1p3` for doubles.
    """
    if data_type == StringType():
        return when(field != "", field)
    pattern = _DOUBLE_PATTERN if data_type == DoubleType() else _INTEGER_PATTERN
    return when(field.rlike(pattern), field.try_cast(data_type))
