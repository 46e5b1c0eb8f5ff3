"""Strict JSON parsing that rejects malformed input ``from_json`` would silently accept."""

import json
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = uuid.uuid4().hex

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UP_TO_NEXT_NUMBER = rf'\G((?:[^":]++|{_STRING}|:(?!\s*+[-0-9]))*+:\s*+)({_NUMBER})'
_LOSSY_NUMBER_PATTERN = r'"\s*+:\s*+(?:-0|-?[0-9]++[.eE])'


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON object or array of ``data_type``; return null for anything else.

    ``from_json`` alone ignores trailing content and accepts an object as a single-element array.
    Parsing the text as the first of two array elements prevents both. The second element holds a
    random sentinel to detect input that closes the wrapper array early. The first field of a
    struct must be a string.
    """
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f",{json.dumps(_build_sentinel(data_type))}]")
    )
    parsed = F.from_json(wrapped_json, ArrayType(data_type), _STRICT_JSON_OPTIONS)

    def has_sentinel(values: Column) -> Column:
        return F.to_json(F.get(values, 1)).contains(_SENTINEL)

    return F.get(F.flatten(F.filter(F.array(parsed), has_sentinel)), 0)


def _build_sentinel(data_type: DataType) -> list | dict:
    if isinstance(data_type, ArrayType):
        return [_build_sentinel(data_type.elementType)]
    return {
        data_type.names[0] if isinstance(data_type, StructType) else "seal": _SENTINEL
    }


def parse_object_array(text: Column, object_type: DataType) -> Column:
    """Parse a possibly empty JSON array of objects; return null for anything else."""
    parsed = parse_json(text, ArrayType(object_type))
    return F.get(
        F.filter(F.array(parsed), lambda items: F.forall(items, F.isnotnull)), 0
    )


def quote_numbers(text: Column) -> Column:
    """Quote the numeric values of JSON object members to preserve their formatting.

    Spark reads the unquoted number ``40.50`` into a string column as ``40.5``. Quoting preserves
    the original digits. JSON whose numbers are all plain integers is returned unchanged.
    """
    quoted = F.regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')
    return F.when(text.rlike(_LOSSY_NUMBER_PATTERN), quoted).otherwise(text)
