"""Extracting a JSON object from free text and validating it against a JSON Schema, using variant columns."""

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    is_variant_null,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from gleanery.functions.expressions import constant, find_first, let

# Maps the three-letter prefix of each Spark type that JSON parses to onto (JSON type, name used in error messages).
_TYPE_NAMES = {
    "STR": ("string", "str"),
    "BIG": ("number", "int"),
    "DEC": ("number", "float"),
    "DOU": ("number", "float"),
    "BOO": ("boolean", "bool"),
    "ARR": ("array", "list"),
    "OBJ": ("object", "dict"),
    "VOI": ("null", "NoneType"),
}

# The JSON types that each supported schema type accepts. Booleans are accepted as the numbers 1 and 0.
_ACCEPTED_TYPES = {
    "object": ["object"],
    "array": ["array"],
    "string": ["string"],
    "number": ["number", "boolean"],
    "boolean": ["boolean"],
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to parse objects with duplicate keys, as RFC 8259 permits. The last value is used."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def object_span(text: Column | str) -> Column:
    """Return the substring from the first '{' through the last '}', or null."""
    return let(
        regexp_extract(text, r"(?s)\A(?>[^{]*)(\{.*\})", 1),
        lambda span: when(span != "", span),
    )


def parse_strict(json_text: Column) -> Column:
    """Parse the text as a variant, returning null unless the entire text is a single JSON value."""
    # Spark stops parsing after the first value. Wrap the text in an array with its own hash as a sentinel:
    # if the second element is the sentinel, the first element consumed the entire text.
    sentinel = xxhash64(json_text)
    wrapped = try_parse_json(
        concat(lit("["), json_text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        )

    return let(wrapped, unwrap)


def truncate_long_numbers(json_text: Column, value: Column) -> Column:
    """Return `value`, parsed from `json_text`, with long numbers truncated so their type reflects their notation.

    Beyond 18 digits, a variant no longer shows whether a number had a fraction or an exponent.
    """
    truncated = regexp_replace(
        json_text, r'("(?:[^"\\]++|\\.)*+")|([0-9]{18})[0-9]++', "$1$2"
    )
    return when(
        value.isNotNull() & json_text.rlike("[0-9]{19}"), try_parse_json(truncated)
    ).otherwise(value)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    types = constant(
        {prefix: type_info[0] for prefix, type_info in _TYPE_NAMES.items()},
        "map<string,string>",
    )
    return types[schema_of_variant(value).substr(1, 3)]


def first_violation(value: Column, schema: Mapping) -> Column:
    """Return the error message for a variant's first schema violation, or null if it is valid.

    Supports the keywords type, required, properties and items. Validation is depth-first: a
    value's type, its required keys, its non-null properties, then its items by index. An
    unsupported schema type raises ValueError. See `truncate_long_numbers` for very long numbers.
    """
    return _find_violation(value, schema, lit("$"))


def cast_to_schema(value: Column, schema: Mapping) -> Column:
    """Cast a valid variant to the struct, array or scalar type that the schema describes."""
    return try_variant_get(value, "$", _spark_type(schema))


def _find_violation(value: Column, schema: Mapping, path: Column) -> Column:
    expected = schema.get("type")
    if expected not in (None, *_ACCEPTED_TYPES):
        raise ValueError(
            f"unsupported schema type {expected!r}; use one of {', '.join(_ACCEPTED_TYPES)}"
        )
    if expected is None:
        no_violation = lit(None).cast("string")
        return coalesce(
            _find_object_violation(value, schema, path, no_violation),
            _find_array_violation(value, schema, path, no_violation),
        )
    type_error = concat(path, lit(f": expected {expected}, got "), _type_name(value))
    if expected in ("object", "array"):
        return (
            _find_object_violation if expected == "object" else _find_array_violation
        )(value, schema, path, type_error)
    return when(~json_type(value).isin(_ACCEPTED_TYPES[expected]), type_error)


def _find_object_violation(
    value: Column, schema: Mapping, path: Column, if_no_object: Column
) -> Column:
    required = schema.get("required", ())
    properties = schema.get("properties", {})

    def validate_object(members: Column) -> Column:
        violations = [when(members.isNull(), if_no_object)]
        for key in required:
            is_missing = members.isNotNull() & ~_is_present(members[key])
            violations.append(
                when(
                    is_missing,
                    concat(path, lit(f".{key}: required field is missing/null")),
                )
            )
        for key, subschema in properties.items():
            nested_violation = _find_violation(
                members[key], subschema, concat(path, lit(f".{key}"))
            )
            violations.append(when(_is_present(members[key]), nested_violation))
        return coalesce(*violations)

    return let(try_variant_get(value, "$", "map<string,variant>"), validate_object)


def _find_array_violation(
    value: Column, schema: Mapping, path: Column, if_no_array: Column
) -> Column:
    def validate_item(item: Column, index: Column) -> Column:
        return _find_violation(
            item, schema["items"], format_string("%s[%d]", path, index)
        )

    def validate_array(items: Column) -> Column:
        violation = when(items.isNull(), if_no_array)
        if "items" not in schema:
            return violation
        return violation.otherwise(
            find_first(transform(items, validate_item), isnotnull)
        )

    return let(try_variant_get(value, "$", "array<variant>"), validate_array)


def _type_name(value: Column) -> Column:
    names = constant(
        {prefix: type_info[1] for prefix, type_info in _TYPE_NAMES.items()},
        "map<string,string>",
    )
    return names[schema_of_variant(value).substr(1, 3)]


def _is_present(value: Column) -> Column:
    return value.isNotNull() & ~is_variant_null(value)


def _spark_type(schema: Mapping) -> str:
    schema_type = schema.get("type")
    if schema_type == "object" and schema.get("properties"):
        fields = (
            f"`{key.replace('`', '``')}`:{_spark_type(field)}"
            for key, field in schema["properties"].items()
        )
        return f"struct<{','.join(fields)}>"
    if schema_type == "array":
        return f"array<{_spark_type(schema.get('items', {}))}>"
    return {"string": "string", "number": "double", "boolean": "boolean"}.get(
        schema_type, "variant"
    )
