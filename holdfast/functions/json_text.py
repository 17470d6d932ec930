"""Strict parsing of JSON event metadata."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)

# Matches a flat object of non-negative integers and escape-free strings, which covers most metadata.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_MEMBER_PATTERN = (
    rf"{_SIMPLE_STRING_PATTERN}: ?(?:{_SIMPLE_STRING_PATTERN}|[1-9]\d*+|0)"
)
_SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_MEMBER_PATTERN}(?:, ?{_SIMPLE_MEMBER_PATTERN})*+\}}\z"
)

_STRING_TOKEN_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_string_member(document: Column, name: str) -> Column:
    """Extract the top-level string member ``name`` from a single valid JSON object, otherwise null.

    For duplicate keys, the first occurrence is used. Simple objects take a regex fast path, which
    is several times faster than parsing them.
    """
    return when(
        document.rlike(_SIMPLE_OBJECT_PATTERN), _extract_simple_member(document, name)
    ).otherwise(_extract_parsed_member(document, name))


def _extract_simple_member(document: Column, name: str) -> Column:
    value_with_open_quote = regexp_extract(
        document, f'"{re.escape(name)}": ?("[^"]*|)', 1
    )
    return get(split(value_with_open_quote, '"'), 1)


def _extract_parsed_member(document: Column, name: str) -> Column:
    """Extract a string member with ``from_json``, working around its lenient parsing.

    Spark's JSON functions ignore text after the first value and read ``503`` the same as ``"503"``.
    Every string is therefore prefixed with a tag to distinguish it from other types, and an untagged
    sentinel is appended, which the parser only reaches if it consumes the entire document.
    """

    def extract_member(parsed: Column) -> Column:
        value = get(parsed, 0)[_STRING_TAG + name]
        is_complete = get(parsed, 1)["end"].isNotNull()
        return when(
            is_complete & value.startswith(_STRING_TAG),
            substr(value, lit(len(_STRING_TAG) + 1)),
        )

    tagged = regexp_replace(document, _STRING_TOKEN_PATTERN, f'"{_STRING_TAG}$1"')
    wrapped = concat(lit("["), tagged, lit(',{"end":""}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    # Bind the result to a lambda argument so the document is parsed once, not once per reference.
    return transform(array(parsed), extract_member)[0]
