"""Strict parsers for text fields. Input that does not match the exact format yields null; nothing is trimmed."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

_AREA_PATTERN = r"[0-9]{1,18}"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UTC_TIME_PATTERN = _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] UTC"

# Input up to this length cannot exceed Spark's JSON parser limits on number length, name length or nesting depth.
_MAX_SAFE_JSON_LENGTH = 900
_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[][{}]', re.DOTALL)

_SENTINEL_FIELD = "_end_of_text"
_CORRUPT_RECORD_COLUMN = "corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_area(text: Column) -> Column:
    """Parse an area id of 1 to 18 ASCII digits."""
    return _null_unless_matches(text, _AREA_PATTERN).try_cast("long")


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_utc_time(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss UTC`` format as a TIMESTAMP_NTZ."""
    return F.substring_index(
        _null_unless_matches(text, _UTC_TIME_PATTERN), " UTC", 1
    ).try_cast("timestamp_ntz")


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one standard JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by a sentinel holding the text's hash. The sentinel is parsed as the
    second element only if the text was one complete value. ``from_json`` also continues past a
    malformed field, which can only be detected through the corrupt-record column.

    Input that exceeds the parser's limits also yields null; ``reparse_if_rejected`` handles that case.
    """
    sentinel = F.xxhash64(text).cast("string")
    # The parser would print the integer -0 as "0", which hides its sign from field validation.
    sign_preserved = F.regexp_replace(text, r"(:\s*-0)(?![0-9.eE])", "$1.0")
    wrapped = F.concat(
        F.lit('{"values":['),
        sign_preserved,
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        sentinel,
        F.lit('"}]}'),
    )
    element_schema = StructType(list(schema)).add(_SENTINEL_FIELD, StringType())
    wrapper_schema = (
        StructType()
        .add("values", ArrayType(element_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
            F.get(parsed["values"], 1)[_SENTINEL_FIELD] == sentinel
        )
        return F.when(is_valid, F.get(parsed["values"], 0))

    # Bind the result to a lambda variable so the JSON is parsed only once.
    return F.transform(
        F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )[0]


def reparse_if_rejected(parsed: Column, text: Column, fields: Sequence[str]) -> Column:
    """Return the string ``fields`` of ``parsed``, falling back to a parser without limits if a long ``text`` was rejected.

    Only those rare texts are sent to the Python UDF.
    """
    result_type = pa.struct([(name, pa.string()) for name in fields])

    @F.arrow_udf(", ".join(f"{name} string" for name in fields))
    def parse_without_limits(texts: pa.Array) -> pa.Array:
        records = pa.array(
            [
                _extract_string_fields(text, fields)
                for text in texts.drop_null().to_pylist()
            ],
            result_type,
        )
        not_null = texts.is_valid().to_numpy(zero_copy_only=False)
        return records.take(pa.array(not_null.cumsum() - 1, mask=~not_null))

    rejected_text = F.when(
        parsed.isNull() & (F.length(text) > _MAX_SAFE_JSON_LENGTH),
        F.make_valid_utf8(text),
    )
    parsed_fields = F.when(
        parsed.isNotNull(), F.struct(*(parsed[name].alias(name) for name in fields))
    )
    return F.coalesce(parsed_fields, parse_without_limits(rejected_text))


def _extract_string_fields(text: str, fields: Sequence[str]) -> dict[str, str] | None:
    try:
        value = _load_top_level_json(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    return {
        name: value[name].encode(errors="replace").decode()
        for name in fields
        if isinstance(value.get(name), str)
    }


def _load_top_level_json(text: str) -> object:
    """Parse JSON, keeping numbers as strings. Nested containers are validated innermost first and replaced with ``[]``."""
    decode = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_json_constant
    ).decode
    stack, offset = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1].append(text[offset : token.start()])
            stack.append([])
            offset = token.start()
        elif token[0] in ("]", "}") and len(stack) > 2:
            decode("".join(stack.pop()) + text[offset : token.end()])
            stack[-1].append("[]")
            offset = token.end()
    return decode(
        "".join(fragment for fragments in stack for fragment in fragments)
        + text[offset:]
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")
