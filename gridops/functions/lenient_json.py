"""JSON parsing for untrusted input: a field with the wrong type becomes null without affecting other fields.

Plain `from_json` coerces any value to a string for string fields, misparses what follows a malformed
array or map element, and ignores trailing content. To avoid this, arrays and maps are read as raw JSON
and parsed separately, and strings that could have been coerced from another type are type-checked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_SYNTAX = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_NON_STRING_JSON_PATTERN = r"r'^([\[{]|(true|false|-?\d+(\.\d+)?([eE][+-]?\d+)?)$)'"


class RawJson(StringType):
    """Marker type for a field with no fixed schema, which is kept as a raw JSON string."""


def parse_object(column: str, schema: StructType) -> Column:
    """Parse `column` using `schema`. Return null unless it contains exactly one complete JSON object."""
    return F.expr(
        f"if({_is_single_json_value(column, '{')}, {_read(column, schema)}, NULL)"
    )


def parse_array(column: str, element_schema: StructType) -> Column:
    """Parse `column` as an array of objects. Return null unless it contains exactly one complete JSON array."""
    return F.expr(
        f"if({_is_single_json_value(column, '[')}, {_read(column, ArrayType(element_schema))}, NULL)"
    )


def decode_json_string(column: str) -> Column:
    """Decode `column` if it contains a single JSON string, otherwise return it unchanged."""
    is_string = _is_single_json_value(column, '"')
    decoded = _from_json(f"'[' || {column} || ']'", "array<string>")
    return F.expr(f"if({is_string}, get({decoded}, 0), {column})")


def variant_text(value: Column) -> Column:
    """Return the value of a string variant, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _is_single_json_value(text: str, opening_char: str) -> str:
    """Return SQL that checks `text` is exactly one JSON value, wrapping it in an array to detect trailing content."""
    pair = _from_json(
        f"'[' || {text} || ',null]'",
        "array<struct<_:int>>" if opening_char == "{" else "array<string>",
    )
    return rf"{text} RLIKE r'^\s*\{opening_char}' AND size({pair}) = 2"


def _from_json(text: str, schema: str) -> str:
    return f"from_json({text}, '{schema}', {_STRICT_SYNTAX})"


def _read(text: str, data_type: DataType) -> str:
    """Return SQL that parses the JSON `text` as `data_type`."""
    direct_parse = _from_json(text, data_type.simpleString())
    match data_type:
        case StructType():
            raw = _from_json(text, _containers_as_text(data_type).simpleString())
            return f"transform(array({raw}), raw -> {_extract_typed_field(text, (), data_type)})[0]"
        case ArrayType(elementType=StructType() | ArrayType() as element_type):
            elementwise = f"transform({_from_json(text, 'array<string>')}, item -> {_read('item', element_type)})"
            return (
                elementwise
                if isinstance(element_type, StructType)
                else f"coalesce({direct_parse}, {elementwise})"
            )
        case MapType(valueType=value_type):
            entries = _from_json(text, "map<string,variant>")
            elementwise = f"transform_values({entries}, (k, v) -> try_cast(to_json(v) AS {value_type.simpleString()}))"
            return f"coalesce({direct_parse}, {elementwise})"
    return direct_parse


def _containers_as_text(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _containers_as_text(field.dataType))
                for field in data_type
            ]
        )
    return (
        StringType()
        if isinstance(data_type, ArrayType | MapType | RawJson)
        else data_type
    )


def _extract_typed_field(
    document: str, path: tuple[str, ...], data_type: DataType
) -> str:
    """Return SQL that extracts the value at `path` from the parsed struct `raw` as `data_type`."""
    value = ".".join(("raw", *path))
    match data_type:
        case StructType():
            fields = (
                f"{_extract_typed_field(document, (*path, field.name), field.dataType)} AS {field.name}"
                for field in data_type
            )
            return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"
        case ArrayType() | MapType():
            return _read(value, data_type)
        case StringType() if not isinstance(data_type, RawJson):
            variant_schema = (
                "".join(f"struct<{name}:" for name in path)
                + "variant"
                + ">" * len(path)
            )
            variant_value = ".".join((_from_json(document, variant_schema), *path))
            validated = (
                f"if(schema_of_variant({variant_value}) = 'STRING', {value}, NULL)"
            )
            return f"if({value} RLIKE {_NON_STRING_JSON_PATTERN}, {validated}, {value})"
    return value
