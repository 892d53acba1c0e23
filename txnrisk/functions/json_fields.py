"""Strict JSON object parsing. Every parser returns null for invalid input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from txnrisk.functions.numbers import is_finite
from txnrisk.functions.text import matches
from txnrisk.functions.time import TIME_OF_DAY_PATTERN, DATE_PATTERN
from txnrisk.schemas import LONG, TEXT, TIME, build_schema

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CHECKSUM = "_checksum"
_PLAIN_INTEGER = r"0|[1-9][0-9]*"
_NUMBER = r"-?(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?"
_TIME = rf"\A({DATE_PATTERN}[T ]{TIME_OF_DAY_PATTERN})(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\z"


def parse_object_fields(
    body: Column,
    keys: Column,
    written: Sequence[str],
    variants: Sequence[str] = (),
    exact: Sequence[str] = (),
) -> Column:
    """Parse selected top-level fields into a struct, or return null unless the body is exactly one JSON object.

    Fields in ``written`` are read as raw strings regardless of JSON type. Fields in ``variants`` are read
    as variants, which are slower but let ``text`` distinguish strings from numbers.

    Spark's parser is lenient in two ways. It may skip malformed values, so ``keys`` must be the body's
    ``json_object_keys``, which is null in that case. It also ignores trailing content after the object,
    so the body is parsed as the first element of an array whose second element must hold its checksum.
    Numbers in the ``exact`` fields are quoted before parsing to stop Spark rounding them to doubles.
    """
    checksum = F.xxhash64(body)
    if exact:
        body = F.regexp_replace(
            body, rf'("(?:{"|".join(exact)})"\s*:\s*)({_NUMBER})', '$1"$2"'
        )
    wrapped = F.concat(
        F.lit("["), body, F.lit(f',{{"{_CHECKSUM}":'), checksum.cast(TEXT), F.lit("}]")
    )
    schema = build_schema(
        **dict.fromkeys(written, TEXT),
        **dict.fromkeys(variants, VariantType()),
        **{_CHECKSUM: LONG},
    )

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            keys.isNotNull() & (F.get(items, 1)[_CHECKSUM] == checksum), F.get(items, 0)
        )

    return F.transform(
        F.array(F.from_json(wrapped, ArrayType(schema), _STANDARD_JSON)),
        unwrap_if_valid,
    )[0]


def text(variant: Column, last_written: Column) -> Column:
    """Extract a JSON string. For duplicate keys, ``last_written`` is the last occurrence read as a raw string.

    A value that cannot be parsed as a variant, such as an object with duplicate keys, leaves an earlier
    value in place. Comparing against ``last_written`` rejects that stale value.
    """
    content = variant.cast(TEXT)
    is_last = F.coalesce(content == last_written, F.lit(True))
    return F.when((F.schema_of_variant(variant) == "STRING") & is_last, content)


def number(written: Column) -> Column:
    """Parse a finite JSON number, quoted or unquoted, as a double."""
    parsed = written.try_cast("double")
    return F.when(matches(written, _NUMBER) & is_finite(parsed), parsed)


def whole_number(written: Column) -> Column:
    """Parse a ``number`` as a long if it has no fractional part and fits in 64 bits."""
    integer_part, fraction, exponent = (
        F.regexp_extract(written, _NUMBER, group) for group in (1, 2, 3)
    )
    # Inspect the digits directly, since any numeric cast would round away a tiny fractional part.
    num_digits = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    is_integer = num_digits - F.length(integer_part) <= F.coalesce(
        exponent.try_cast("double"), F.lit(0.0)
    )
    value = F.when(num_digits == 0, 0).when(
        is_integer, written.try_cast("decimal(38,0)").try_cast(LONG)
    )
    return F.when(matches(written, _PLAIN_INTEGER), written.try_cast(LONG)).when(
        matches(written, _NUMBER), value
    )


def wall_clock(written: Column) -> Column:
    """Parse an ISO 8601 timestamp as wall-clock time, without applying its UTC offset."""
    return F.regexp_extract(written, _TIME, 1).try_cast(TIME)


def offset_minutes(written: Column) -> Column:
    """Return the UTC offset of a valid ISO 8601 timestamp in minutes, or null if it has none."""
    offset = F.regexp_extract(written, _TIME, 2)
    minutes = F.when(offset == "Z", 0).otherwise(
        offset.cast("interval hour to minute").cast("int")
    )
    return F.when((offset != "") & wall_clock(written).isNotNull(), minutes)
