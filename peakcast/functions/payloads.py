"""Strict parsing of JSON responses from the audio-feature service.

Spark's parser stops after the first JSON value and ignores trailing content. Both functions account for this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_extract,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_array(text: Column) -> Column:
    """Check whether the entire string is a valid JSON array. Never returns null.

    The string is wrapped in an outer array, followed by its own MD5 hash as a sentinel. The sentinel is parsed as the
    second element only if the string is exactly one JSON value.
    """
    values = from_json(
        concat(lit("["), text, lit(',"'), md5(text), lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return coalesce(text.rlike(r"\A\s*\[") & (get(values, 1) == md5(text)), lit(False))


def parse_first_record(json_array: Column, schema: str) -> Column:
    """Parse the first element of a JSON array as a struct of numeric fields. Return null if it is not an object.

    A field with a type mismatch becomes null without affecting the other fields. Mismatches include numeric strings
    and integers written with a fraction or an exponent.
    """
    return from_json(
        regexp_extract(json_array, r"(?s)\A\s*\[\s*(\{.*)", 1),
        schema,
        _STRICT_JSON_OPTIONS,
    )
