"""Strict JSON parsing that validates values by JSON type alone and runs entirely in the JVM.

`from_json` is too lenient in three ways: it ignores trailing content after the first value, coerces
any value to a string, and coerces "7" to a number. It is too strict in two: it rejects numbers that
overflow their field type, and duplicate keys within a variant.

Nearly all inputs avoid these cases and take a single-parse fast path. The rest are parsed from a
tagged copy, in which the string "a" becomes "|a" and the number 7 becomes "7|". Every value can
then be read as a string that preserves its JSON type and exact digits.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tallyhouse.functions.binding import bind_once
from tallyhouse.functions.objects import STRICT_JSON
from tallyhouse.model import ANY_JSON, FLAG, INTEGER, NUMBER, TEXT, nullable_struct

_CHECKSUM_ENVELOPE = '{"values":[{"_seal":"%1$s"},%2$s,{"_seal":"%1$s"}]}'

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# An unterminated string consumes the rest of the input, and a number in key position is never
# quoted, so tagging cannot make malformed JSON valid.
_TOKEN = rf'(?s)"({_STRING_CONTENT})"?|({_NUMBER_LITERAL})(?!\s*+:)'
_TAGGED_TOKEN = rf'(?s)"(?:\|({_STRING_CONTENT})(")|([^"|]++)\|")'
_TAGGED_PATTERNS = {TEXT: r"^\|", NUMBER: r"^[-\d]", INTEGER: r"^-?\d+\|"}
# Maps a tagged value's first character to its JSON type. Any other character indicates a number.
_JSON_TYPES = {
    "t": "boolean",
    "f": "boolean",
    "|": "string",
    "[": "array",
    "{": "object",
}


def parse_json_strict(column: str, schema: StructType) -> Column:
    """Parse a JSON column, returning null unless it is one object matching the schema's JSON types.

    The result is a struct of the parsed `value` and `too_large`, which lists the `field` and
    `number` of each number that overflowed its type and was set to null. Missing fields are null,
    extra fields are allowed, and variant fields are returned as JSON strings.
    """
    text = F.col(column)

    def build_result_sql(value: str, too_large: str) -> str:
        return f"named_struct('value', {value}, 'too_large', {too_large})"

    fast_result = f"if(_value IS NULL, NULL, {build_result_sql(_variants_to_json_sql('_value', schema), 'array()')})"
    overflows = "transform(_lost, _one -> named_struct('field', _one.field, 'number', _one.number))"
    slow_result = _let(
        "_lost",
        _cast_failures_sql("_value", schema, "'$'"),
        f"if(_value IS NULL OR exists(_lost, _one -> NOT _one.fits), NULL, "
        f"{build_result_sql(_cast_tagged_sql('_value', schema), overflows)})",
    )
    fast_path = _let("_value", _strict_from_json_sql(column, schema), fast_result)
    slow_path = _let(
        "_value",
        _strict_from_json_sql(_tag_tokens_sql(column), _tagged_type(schema)),
        slow_result,
    )
    return F.coalesce(
        F.when(~_may_be_coerced(text, schema), F.expr(fast_path)), F.expr(slow_path)
    )


def element_fields(column: str, key: str) -> Column:
    """List the `field` name and `json_type` of every field, per object in the array at `key`.

    Returns null unless the column is a single well-formed JSON object containing that array.
    Duplicate keys resolve to their last value.
    """
    schema = _tagged_type(nullable_struct(**{key: ArrayType(ANY_JSON)}))
    elements = F.expr(_strict_from_json_sql(_tag_tokens_sql(column), schema))[f"|{key}"]
    type_map = F.create_map(
        *[F.lit(text) for entry in _JSON_TYPES.items() for text in entry]
    )

    def describe_field(entry: Column) -> Column:
        json_type = F.coalesce(
            type_map[F.left(entry["value"], F.lit(1))], F.lit("number")
        )
        json_type = F.when(entry["value"].isNull(), "null").otherwise(json_type)
        field = F.substr(entry["key"], F.lit(2))
        return F.struct(field.alias("field"), json_type.alias("json_type"))

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        return F.filter(
            entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
        )

    def describe_object(element: Column) -> Column:
        entries = F.reverse(F.map_entries(F.from_json(element, "map<string,string>")))
        return F.transform(bind_once(entries, deduplicate_keys), describe_field)

    return F.transform(
        F.filter(elements, lambda element: element.startswith("{")), describe_object
    )


def _let(name: str, value: str, body: str) -> str:
    """SQL equivalent of `bind_once`. These large expressions are much faster to build as SQL."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _strict_from_json_sql(text: str, schema: StructType) -> str:
    """Build `from_json` SQL that returns null unless the input parses cleanly as a single object.

    The input is wrapped in an array between two copies of its checksum. That array has three
    elements only if the input is one complete value, and an input cannot forge its own checksum.
    """
    element_schema = StructType([*schema, StructField("_seal", TEXT)])
    envelope_schema = nullable_struct(values=ArrayType(element_schema), damaged=TEXT)
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "damaged"}
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())

    checksum = "string(xxhash64(_text))"
    payload = "get(_all.values, 1)"
    wrapped = f"format_string('{_CHECKSUM_ENVELOPE}', {checksum}, _text)"
    checksums_match = (
        f"_all.values._seal = array({checksum}, {payload}._seal, {checksum})"
    )
    parsed = f"from_json({wrapped}, '{envelope_schema.json()}', map({options_sql}))"
    value = _struct_sql(payload, {name: f"{payload}.`{name}`" for name in schema.names})
    unwrapped = f"if(_all.damaged IS NULL AND {checksums_match}, {value}, NULL)"
    return _let("_text", text, _let("_all", parsed, unwrapped))


def _may_be_coerced(text: Column, schema: StructType) -> Column:
    """Return true if `from_json` would coerce a value, or a Unicode escape could hide its key."""
    invalid_start = {TEXT: '[^"n]', NUMBER: '"'}
    cases = {
        (key, invalid_start[leaf])
        for leaf in invalid_start
        for key in _find_keys_of_type(schema, leaf)
    }
    # Most quotes do not start one of these keys, so the lookahead rejects them on the first letter.
    first_chars = "".join(sorted({key[0] for key, _ in cases}))
    alternatives = "|".join(rf'{key}"\s*+:\s*+{start}' for key, start in sorted(cases))
    has_escaped_letter = text.contains(r"\u006") | text.contains(r"\u007")
    return has_escaped_letter | text.rlike(f'"(?=[{first_chars}])(?:{alternatives})')


def _find_keys_of_type(data_type: DataType, leaf: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _find_keys_of_type(data_type.elementType, leaf)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from (
                [field.name]
                if field.dataType == leaf
                else _find_keys_of_type(field.dataType, leaf)
            )


def _tag_tokens_sql(text: str) -> str:
    return f"""regexp_replace({text}, r'{_TOKEN}', '"$2|$1"')"""


def _tagged_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_tagged_type(data_type.elementType))
    if isinstance(data_type, StructType):
        return nullable_struct(
            **{f"|{field.name}": _tagged_type(field.dataType) for field in data_type}
        )
    return FLAG if data_type == FLAG else TEXT


def _variants_to_json_sql(value: str, data_type: DataType) -> str:
    """Build SQL that serializes every variant in a `data_type` value to a JSON string."""
    if data_type == ANY_JSON:
        return f"to_json({value})"
    if not any(_find_keys_of_type(data_type, ANY_JSON)):
        return value
    if isinstance(data_type, ArrayType):
        return f"transform({value}, _each -> {_variants_to_json_sql('_each', data_type.elementType)})"
    fields = {
        f.name: _variants_to_json_sql(f"{value}.{f.name}", f.dataType)
        for f in data_type
    }
    return _struct_sql(value, fields)


def _cast_tagged_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts a tagged value to `data_type`.

    Variants become JSON strings, and values that fail to cast become null.
    """
    if isinstance(data_type, ArrayType):
        return f"transform({value}, _each -> {_cast_tagged_sql('_each', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = {
            f.name: _cast_tagged_sql(f"{value}.`|{f.name}`", f.dataType)
            for f in data_type
        }
        return _struct_sql(value, fields)
    if data_type in (INTEGER, NUMBER):
        return (
            f"try_cast(substring_index({value}, '|', 1) AS {data_type.simpleString()})"
        )
    if data_type == FLAG:
        return value
    string_value = f"if(startswith({value}, '|'), substr({value}, 2), NULL)"
    if data_type == TEXT:
        return string_value
    untagged = f"regexp_replace(trim(TRAILING '|' FROM {value}), r'{_TAGGED_TOKEN}', '$2$1$2$3')"
    return f"coalesce(to_json(CAST({string_value} AS variant)), {untagged})"


def _cast_failures_sql(
    value: str, data_type: DataType, path: str, depth: int = 0
) -> str:
    """Build SQL that lists failed casts, with `fits` true where the JSON type was correct."""
    if isinstance(data_type, ArrayType):
        index = f"_index{depth}"
        failures = _cast_failures_sql(
            "_each", data_type.elementType, f"{path}, '[', {index}, ']'", depth + 1
        )
        return f"flatten(transform(coalesce({value}, array()), (_each, {index}) -> {failures}))"
    if isinstance(data_type, StructType):
        field_failures = [
            _cast_failures_sql(
                f"{value}.`|{field.name}`",
                field.dataType,
                f"{path}, '.{field.name}'",
                depth,
            )
            for field in data_type
            if field.dataType not in (FLAG, ANY_JSON)
        ]
        return f"concat({', '.join(field_failures)})"
    number = f"substring_index({value}, '|', 1)"
    type_matches = f"{value} RLIKE r'{_TAGGED_PATTERNS[data_type]}'"
    failure = f"named_struct('field', concat({path}), 'number', {number}, 'fits', {type_matches})"
    cast_failed = (
        f"{value} IS NOT NULL AND {_cast_tagged_sql(value, data_type)} IS NULL"
    )
    return f"if({cast_failed}, array({failure}), array())"


def _struct_sql(value: str, fields: dict[str, str]) -> str:
    arguments = ", ".join(f"'{name}', {field}" for name, field in fields.items())
    return f"if({value} IS NULL, NULL, named_struct({arguments}))"
