"""Strict parsing of JSON file bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    transform_values,
    when,
    xxhash64,
    zip_with,
)

JSON_ARRAY_TYPE = "array<string>"
JSON_OBJECT_TYPE = "map<string, string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the opening quote of a string whose content may start like a JSON array or object.
_JSON_LIKE_STRING_PATTERN = r'"(?=\s*+[\[{\\])(?<!\\")'


def with_parsed_document(files: DataFrame, json_type: str) -> DataFrame:
    """Add ``document``: the body's members (see :func:`parse_json_members`), null if invalid JSON.

    Spark ignores anything after the first JSON value. To detect trailing content, the body is
    parsed as the first element of a two-element array. The second element is a sentinel holding
    the body's hash, which trailing content cannot forge.
    """
    body_hash = xxhash64("body").cast("string")
    prefix, suffix = ('["', '"]') if json_type == JSON_ARRAY_TYPE else ('{"0": "', '"}')
    wrapped = concat(lit("["), "body", lit(f",{prefix}"), body_hash, lit(f"{suffix}]"))
    sentinel = get("pair", 1)
    is_valid = (
        get(sentinel, 0) if json_type == JSON_ARRAY_TYPE else sentinel["0"]
    ) == body_hash
    document = _mask_json_like_strings(get("pair", 0), col("body"), json_type)
    return (
        files.withColumn(
            "pair", from_json(wrapped, f"array<{json_type}>", _STRICT_JSON_OPTIONS)
        )
        .withColumn("has_lookalikes", col("body").rlike(_JSON_LIKE_STRING_PATTERN))
        .withColumn("document", when(is_valid, document))
        .drop("pair")
    )


def parse_json_members(text: Column, json_type: str) -> Column:
    """Parse a nested ``JSON_ARRAY_TYPE`` or ``JSON_OBJECT_TYPE``, keeping members as JSON text.

    Spark strips the quotes from string members. Any string that could then be mistaken for an
    array or an object is replaced with null.
    """
    return _mask_json_like_strings(from_json(text, json_type), text, json_type)


def _mask_json_like_strings(members: Column, text: Column, json_type: str) -> Column:
    """Null out string members that look like JSON arrays or objects.

    They are detected by parsing again with a marker prefixed to each one. Only bodies that contain
    such strings are parsed twice.
    """
    marked = from_json(regexp_replace(text, _JSON_LIKE_STRING_PATTERN, '"!'), json_type)

    def mask_if_marked(member: Column, marked_member: Column) -> Column:
        return when(~marked_member.startswith("!"), member)

    if json_type == JSON_ARRAY_TYPE:
        masked = zip_with(members, marked, mask_if_marked)
    else:
        masked = transform(
            array(marked),
            lambda lookup: transform_values(
                members, lambda k, v: mask_if_marked(v, lookup[k])
            ),
        )[0]
    return when(col("has_lookalikes"), masked).otherwise(members)
