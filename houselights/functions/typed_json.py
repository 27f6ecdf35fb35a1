"""Strict JSON parsing using Spark's variant type.

``from_json`` is too lenient for raw data: it partially parses truncated documents, ignores trailing
content, coerces any field to a string, and nulls a whole array if one element has the wrong type.
Here a document is either valid or null, and a type mismatch nulls only the affected field.
"""

import re
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    assert_true,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from houselights.functions.arrays import let, prefix_scan
from houselights.functions.text import ColumnOrName

_NON_ASCII = r"\P{ASCII}|\\u"
_NOT_UTF8_MESSAGE = (
    "This JVM would damage accented text. Start it with -Dfile.encoding=UTF-8."
)

# Spark's default parser fails at this nesting depth or digit count, and on huge strings and keys.
_MIN_PARSER_LIMIT = 1000
_LEVELS_PER_LAYER = 200
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_BRACKET_OR_RUN = r'(?s)(?:"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++)++|.'
_OVERSIZED_KEY = (
    r'(?<!\\)"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){25000,}+"(?=\s*+:)'
)


class JsonType(NamedTuple):
    """The Spark type to extract a field as, and a SQL template that converts the value ``{0}``."""

    fetched_as: str
    finish: str = "{0}"


def strict_string_type(ddl: str) -> JsonType:
    """Build a type of arrays, structs and maps whose leaf values are all ``string``.

    Values are extracted as binary: any JSON value casts to string, but only strings cast to binary.
    """
    binary_ddl = re.sub(r"(?<!map<)\bstring\b", "binary", " ".join(ddl.split()))
    return JsonType(binary_ddl, f"CAST({{0}} AS {ddl})")


def record_array_type(**fields: JsonType) -> JsonType:
    """Build the type for an array of objects with the given field types."""
    fields_ddl = ", ".join(
        f"{name} {field.fetched_as}" for name, field in fields.items()
    )
    exprs = [
        f"{field.finish.format(f'item.{name}')} AS {name}"
        for name, field in fields.items()
    ]
    sql_template = f"transform({{0}}, item -> struct({', '.join(exprs)}))"
    return JsonType(f"array<struct<{fields_ddl}>>", sql_template)


def _scalar_type(data_type: str, type_predicate: str) -> JsonType:
    type_matches = f"schema_of_variant({{0}}) {type_predicate}"
    return JsonType(
        "variant", f"IF({type_matches}, try_cast({{0}} AS {data_type}), NULL)"
    )


TEXT = strict_string_type("string")
TEXT_ARRAY = strict_string_type("array<string>")
TEXT_OBJECT = strict_string_type("map<string, string>")
INTEGER = _scalar_type("bigint", "= 'BIGINT'")
BOOLEAN = _scalar_type("boolean", "= 'BOOLEAN'")
NUMBER = _scalar_type("double", "NOT IN ('STRING', 'BOOLEAN')")
TEXT_OR_INTEGER = _scalar_type("string", "IN ('STRING', 'BIGINT')")
ARRAY = JsonType("array<variant>")
OBJECT = JsonType("map<string, variant>")
ARRAY_LENGTH = JsonType("array<struct<>>", "array_size({0})")

# Maps each output column name to its field's dot-separated JSON path and type.
Members = Mapping[str, tuple[str, JsonType]]


def _member_sql(variant_col: str, root: str, path: str, json_type: JsonType) -> str:
    full_path = f"{root}.{path}" if path else root
    extract_sql = (
        f"try_variant_get({variant_col}, '{full_path}', '{json_type.fetched_as}')"
    )
    return json_type.finish.format(extract_sql)


def _split_deep_json(tokens: Column) -> Column:
    """Split a value into a JSON array of its root and deep subtrees, leaving ``[]`` placeholders.

    The result has bounded depth and is valid exactly if the input is. Unbalanced brackets give null.
    """

    def depth_delta(token: Column) -> Column:
        return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)

    def to_fragments(depth: Column, index: Column) -> Column:
        token = tokens[index]
        layer = floor(greatest(depth, depth - depth_delta(token)) / _LEVELS_PER_LAYER)

        def fragment(layer: Column, text: Column) -> Column:
            return struct(layer.alias("layer"), index.alias("at"), text.alias("text"))

        split = array(
            fragment(layer - 1, lit("[]")), fragment(layer, concat(lit(","), token))
        )
        starts_layer = (depth_delta(token) == 1) & (depth % _LEVELS_PER_LAYER == 0)
        return when(starts_layer, split).otherwise(array(fragment(layer, token)))

    ordered = sort_array(
        flatten(transform(prefix_scan(transform(tokens, depth_delta)), to_fragments))
    )
    is_balanced = (
        aggregate(tokens, lit(0), lambda depth, token: depth + depth_delta(token)) == 0
    )
    return when(
        is_balanced, concat(lit("["), array_join(ordered["text"], ""), lit("]"))
    )


def _parse_variant(text: Column) -> Column:
    """Parse the first JSON value as a variant, with a slow fallback if it may exceed parser limits.

    The fallback preserves all values within 200 nesting levels and blanks out oversized keys.
    """
    sanitized = regexp_replace(text, _OVERSIZED_KEY, '""')
    tokens = regexp_extract_all(sanitized, lit(_BRACKET_OR_RUN), 0)
    values = from_json(
        let(tokens, _split_deep_json), "array<variant>", _JSON_PARSER_OPTIONS
    )
    fallback = when(octet_length(text) > _MIN_PARSER_LIMIT, get(values, 0))
    return coalesce(try_parse_json(text), fallback)


@cache
def _parse_document(text: str) -> Column:
    # The parser stops after one value. Wrapping the text in an array forces it to continue, and the
    # second element equals the text's hash only if there is no trailing content.
    wrapped = expr(f"""concat('[', {text}, ',', string(xxhash64({text})), ',"é"]')""")

    def is_valid(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)
        # Variants decode strings in the JVM's default charset. The third element checks for UTF-8.
        is_utf8 = try_variant_get(parsed, "$[2]", "string") == "é"
        charset_check = assert_true(
            is_utf8 | ~col(text).rlike(_NON_ASCII), _NOT_UTF8_MESSAGE
        )
        return when(is_single_value, charset_check.isNull()).otherwise(False)

    # The generator blocks predicate pushdown, which would duplicate the parsing in later filters.
    return explode_outer(F.filter(transform(array(wrapped), _parse_variant), is_valid))


def with_document(df: DataFrame, text: str) -> DataFrame:
    """Add ``document``, for :func:`from_document`; null unless `text` is exactly one JSON value.

    Enables a session config so that duplicate keys resolve to the last value. Fails the job if the
    JVM's default charset would corrupt the document's text.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select("*", _parse_document(text).alias("document"))


def from_document(path: str, json_type: JsonType) -> Column:
    """Extract a field parsed by :func:`with_document`; an empty path selects the whole document."""
    return expr(_member_sql("document", "$[0]", path, json_type))


def typed(variant_col: str, json_type: JsonType) -> Column:
    """Convert a variant column, such as an element of an ARRAY or OBJECT, to `json_type`."""
    return expr(_member_sql(variant_col, "$", "", json_type))


def members(variant_col: str, schema: Members) -> list[Column]:
    """Extract one column per `schema` field from a variant column. Spark prunes unused ones."""
    return [
        expr(f"{_member_sql(variant_col, '$', *field)} AS {name}")
        for name, field in schema.items()
    ]


def to_json_string(text: ColumnOrName) -> Column:
    """Serialize text as a JSON string, and null as ``null``."""
    return regexp_replace(to_json(array(text)), r"\A\[|\]\z", "")
