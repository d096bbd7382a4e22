"""Strict JSON parsing of log lines into nested structs.

Spark's JSON readers stop after the first value and ignore trailing content, so two records concatenated on one
line would be accepted as one. Each line is therefore parsed as the middle element of an array, between two
sentinels containing a hash of the line. Both keep their positions only if the line is exactly one JSON value.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from vanelog.functions.numbers import try_parse_number
from vanelog.schema import LONG, TEXT, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def record_schema(types_by_path: Mapping[str, DataType]) -> StructType:
    """Build a nested schema from a mapping of dotted field paths to data types."""
    flat, nested = {}, defaultdict(dict)
    for path, data_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        if subpath:
            nested[name][subpath] = data_type
        else:
            flat[name] = data_type
    return struct_of(
        **flat, **{name: record_schema(subfields) for name, subfields in nested.items()}
    )


def json_field(record: Column, path: str) -> Column:
    """Extract the field at a dotted path from a parsed record."""
    return reduce(lambda parent, name: parent[name], path.split("."), record)


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct of strings and numbers, or null unless it is exactly one strict JSON object.

    Most lines match the schema's numeric types and are parsed once, directly into those types. The rest fall
    back to a slower path via variant and string, which recovers quoted and fractional numbers and sets
    invalid ones to null.
    """
    envelope_json = _wrap_in_envelope(line)
    string_schema = _envelope_schema(_to_string_schema(schema)).simpleString()
    typed_envelope = from_json(
        envelope_json, _envelope_schema(schema), _STRICT_JSON_OPTIONS
    )
    string_envelope = try_variant_get(try_parse_json(envelope_json), "$", string_schema)
    return coalesce(
        _unwrap_envelope(typed_envelope, line, lambda record: record),
        _unwrap_envelope(
            string_envelope,
            line,
            lambda record: _cast_from_string(record, _with_sentinel_field(schema)),
        ),
    )


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return struct_of(
            **{field.name: _to_string_schema(field.dataType) for field in data_type}
        )
    return TEXT


def _cast_from_string(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return struct(
            *(
                _cast_from_string(text[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
        )
    return text if data_type == TEXT else try_parse_number(text, data_type)


def _with_sentinel_field(schema: StructType) -> StructType:
    return struct_of(schema, line_seal=LONG)


def _envelope_schema(schema: StructType) -> StructType:
    return struct_of(items=ArrayType(_with_sentinel_field(schema)), fault=TEXT)


def _wrap_in_envelope(line: Column) -> Column:
    sentinel = concat(lit('{"line_seal":'), xxhash64(line).cast("string"), lit("}"))
    return concat(
        lit('{"items":['), sentinel, lit(","), line, lit(","), sentinel, lit("]}")
    )


def _unwrap_envelope(
    envelope: Column, line: Column, convert: Callable[[Column], Column]
) -> Column:
    def extract_record(parsed: Column) -> Column:
        items = parsed["items"]
        line_hash = xxhash64(line)
        record = get(items, 1)
        sentinels_match = (get(items, 0)["line_seal"] == line_hash) & (
            get(items, 2)["line_seal"] == line_hash
        )
        return when(
            parsed["fault"].isNull() & sentinels_match & record.isNotNull(),
            convert(record),
        )

    # Bind the envelope to a lambda variable so the JSON is parsed once despite being referenced several times.
    return get(transform(array(envelope), extract_record), 0)
