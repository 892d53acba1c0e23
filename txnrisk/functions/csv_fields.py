"""Strict CSV field parsing.

Spark's built-in CSV parser repairs malformed quoting, cannot distinguish a quoted empty string from
null, and accepts padded or signed numbers, so it cannot identify the values a database would reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from txnrisk.functions.text import matches
from txnrisk.functions.time import TIME_OF_DAY_PATTERN, DATE_PATTERN
from txnrisk.schemas import LABEL, LONG, MONEY, TEXT, TIME

_NEXT_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,"]*+),'
_TYPE_PATTERNS = {
    LONG: r"-?[0-9]+",
    LABEL: r"-?[0-9]+",
    MONEY: r"-?[0-9]+(?:\.[0-9]+)?",
    TIME: f"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}",
}


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, stopping at the first field with malformed quoting."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD), 1)


def unquoted(field: Column) -> Column:
    """Unquote and unescape a raw field. Only an unquoted empty field becomes null."""
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    return F.when(matches(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type))
