"""Expressions for cleaning, validating and parsing raw strings."""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text to ``data_type`` if it fully matches ``pattern``; otherwise return null.

    A plain cast is too permissive: it accepts padding, exponents and partial dates.
    """
    return when(matches_pattern(text, pattern), text.try_cast(data_type))


def localized_number(text: Column) -> Column:
    """Parse a number with a comma or point as decimal separator, returning null if invalid."""
    return cast_if_matches(
        translate(text, ",", "."), r"-?[0-9]+(?:\.[0-9]+)?", "double"
    )


def is_placeholder(text: Column, placeholders: Sequence[str]) -> Column:
    """Return whether the text is one of the missing-value placeholders, ignoring ASCII case."""
    return matches_pattern(text, "(?i)" + "|".join(map(re.escape, placeholders)))


def trim_to_null(text: Column, placeholders: Sequence[str]) -> Column:
    """Trim surrounding spaces, returning null if the result is empty or a placeholder."""
    trimmed = trim(text)
    return when(~is_placeholder(trimmed, ["", *placeholders]), trimmed)


def is_json(text: Column) -> Column:
    """Return whether the entire text is exactly one valid JSON value."""
    return _parse_json_with_sentinel(
        text, StringType(), lambda last: last.contains(_END_SENTINEL)
    ).isNotNull()


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse text into a ``schema`` struct; return null unless it is a single valid JSON value."""
    schema_with_sentinel = StructType.fromDDL(schema).add(_END_SENTINEL, "boolean")
    return _parse_json_with_sentinel(
        text, schema_with_sentinel, lambda last: last[_END_SENTINEL]
    )[0].dropFields(_END_SENTINEL)


def _parse_json_with_sentinel(
    text: Column, element_type: DataType, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse text into a ``[value, sentinel]`` array, returning null if it is malformed.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array that ends with a sentinel, which is the second element only if the
    text is exactly one valid value. The sentinel's name is random, so the input cannot spoof it.
    """
    json_array = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))

    def null_if_invalid(values: Column) -> Column:
        return when((size(values) == 2) & is_sentinel(get(values, 1)), values)

    # Bind the array to a lambda argument so it is parsed once, however many fields are read.
    parsed = array(from_json(json_array, ArrayType(element_type), _STRICT_JSON_OPTIONS))
    return transform(parsed, null_if_invalid)[0]
