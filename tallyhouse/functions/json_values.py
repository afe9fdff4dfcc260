"""Strict type conversion for parsed JSON values.

Spark's built-in casts are lenient: they coerce ``"12"``, ``3.5`` and ``true`` to integers. These
helpers return null unless the JSON value already has the expected type.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    is_variant_null,
    isnotnull,
    lit,
    map_entries,
    md5,
    regexp_count,
    regexp_replace,
    replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyhouse.functions.numbers import PRICE_TYPE

# An ISO 8601 calendar date and time with a UTC offset, in extended or basic format.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
_TIMESTAMP_BOUNDS = ("0001-01-01T00:00:00Z", "9999-12-31T23:59:59.999999Z")
# Breadth-first traversal state: ``open`` holds the nodes at the current depth, ``found`` the visited nodes.
_TRAVERSAL_STATE_SCHEMA = "struct<open: array<struct<path: string, value: variant>>, found: array<struct<path: string, text: string>>>"


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Allow duplicate JSON keys, keeping the last value. Queries must be both built and run inside this context."""
    config_key = "spark.sql.variant.allowDuplicateKeys"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def parse_object(text: Column | str, schema: str = "map<string,variant>") -> Column:
    """Parse a JSON object into a map or struct, returning null for malformed JSON, arrays and scalars."""
    return try_variant_get(try_parse_json(text), "$", schema)


def is_json(text: Column) -> Column:
    """Return whether a string is exactly one JSON value with no trailing content.

    Spark's parser stops after the first value, so the text is wrapped in an array with its hash as a final sentinel.
    """
    wrapped = parse_object(
        concat(lit("["), text, lit(',"'), md5(text), lit('"]')), "array<variant>"
    )
    return (try_variant_get(get(wrapped, 1), "$", "string") == md5(text)).eqNullSafe(
        True
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return when(isnotnull(value), coalesce(type_names[sql_type], lit("number")))


def flatten_json(text: Column, root: str) -> Column:
    """Flatten JSON into one entry per value at any depth, with its ``path`` from ``root`` and, for scalars, ``text``.

    Array elements share a path ending in ``[]``. Null input and malformed JSON return an empty array.
    """

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        members = map_entries(try_variant_get(parent.value, "$", "map<string,variant>"))
        elements = try_variant_get(parent.value, "$", "array<variant>")
        return coalesce(
            transform(
                members,
                lambda member: make_node(
                    concat_ws(".", parent.path, member.key), member.value
                ),
            ),
            transform(
                elements,
                lambda element: make_node(concat(parent.path, lit("[]")), element),
            ),
            array(),
        )

    def to_entry(node: Column) -> Column:
        value_text = coalesce(try_variant_get(node.value, "$", "string"), lit("null"))
        is_scalar = ~json_type(node.value).isin("object", "array")
        return struct(
            node.path.alias("path"), when(is_scalar, value_text).alias("text")
        )

    def visit_level(state: Column, _level: Column) -> Column:
        children = flatten(transform(state.open, get_children))
        visited = concat(state.found, transform(state.open, to_entry))
        return when(
            size(state.open) > 0, struct(children.alias("open"), visited.alias("found"))
        ).otherwise(state)

    root_nodes = F.filter(
        array(make_node(lit(root), try_parse_json(text))),
        lambda node: node.value.isNotNull(),
    )
    # The number of opening brackets and braces is an upper bound on the nesting depth.
    levels = sequence(lit(0), coalesce(regexp_count(text, lit(r"[\[{]")), lit(0)))
    return aggregate(
        levels, struct(root_nodes, array()).cast(_TRAVERSAL_STATE_SCHEMA), visit_level
    )["found"]


def has_non_null_value(value: Column) -> Column:
    """Return whether a key is present and its value is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_integer(value: Column) -> Column:
    """Extract a JSON integer as a bigint, returning null for other types or on overflow."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def as_price(value: Column) -> Column:
    """Extract a JSON number as a price, rounded half away from zero to cents; null for other types or on overflow."""
    return when(json_type(value) == "number", try_variant_get(value, "$", PRICE_TYPE))


def as_instant(value: Column) -> Column:
    """Parse an ISO 8601 JSON string into a timestamp with microsecond precision.

    Return null if the timestamp is invalid or has no time zone.
    """
    text = try_variant_get(value, "$", "string")
    extended_iso = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    with_seconds = replace(extended_iso, lit(":."), lit(":00."))
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))


def in_supported_date_range(timestamp: Column) -> Column:
    """Return whether a timestamp's UTC date has a four-digit year, as required for date partition paths."""
    return timestamp.between(
        *(lit(bound).cast("timestamp") for bound in _TIMESTAMP_BOUNDS)
    )
