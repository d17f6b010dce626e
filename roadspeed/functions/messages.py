"""Column expressions that decode and encode speed messages.

A message body is JSON text such as ``{"monitor_id":"0005","speed":"047"}``.
It yields a reading when

* the text is one complete JSON object,
* its ``monitor_id`` member is a JSON string (kept verbatim), and
* its ``speed`` member is a JSON integer, or a string that after trimming
  surrounding white space is an optional ``-`` followed by decimal digits,
  and the value fits a 32-bit signed integer.

Everything here is a built-in Spark SQL expression, with no Python on the data
path.  Text in the standard form of :func:`encode_message` is matched as it is,
any other is parsed once into a ``VARIANT``; see
:func:`roadspeed.operators.readings.classify` for how the plan keeps it to
one parse per message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a message yields no reading, in the order they are tested.
NOT_JSON = "not_json"
NO_MONITOR_ID = "no_monitor_id"
NO_SPEED = "no_speed"
BAD_SPEED = "bad_speed"
VALID = "valid"
REASONS = (NOT_JSON, NO_MONITOR_ID, NO_SPEED, BAD_SPEED)

# A speed written as text: optional minus sign, then ASCII digits, white space around them.
_SPEED_TEXT = r"^\s*+(-?[0-9]++)\s*+\z"
# A message in standard form whose id needs no unescaping.
_STANDARD = r'^\{"monitor_id":"([^"\\\x00-\x1f]*+)","speed":"(-?[0-9]++)"\}\z'
# The next bare number of a JSON text, after anything but numbers, strings being skipped whole.
_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Set before numbers that are handled as strings: a code point that Unicode keeps free of characters.
_MARK = "\ufdd0"


def parse_fields(value: Column) -> Column:
    """Map of every top-level member of the JSON object in ``value``.

    Strings are unescaped, numbers and other values keep their text as sent and
    JSON ``null`` becomes a null map value.  The map is null when ``value`` is
    not one JSON object (malformed or truncated text, arrays, bare scalars,
    further text after the object).
    """
    standard = standard_parts(value)
    return fields(value, standard["id"], standard["digits"], mark_numbers(value), parse_document(value))


def mark_numbers(value: Column) -> Column:
    """JSON text with its bare numbers as marked strings, since ``from_json`` rewrites numbers (1.50 as 1.5)."""
    return F.regexp_replace(value, _NUMBER, f'$1"{_MARK}$2"')


def fields(value: Column, monitor_id: Column, digits: Column, marked: Column, doc: Column) -> Column:
    """:func:`parse_fields` from the results of :func:`standard_parts`,
    :func:`mark_numbers` and :func:`parse_document`."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    members = F.from_json(marked, "map<string,string>", strict)
    unmarked = F.transform_values(
        members,
        lambda _, v: F.regexp_replace(F.regexp_replace(v, f"^{_MARK}", ""), f'"{_MARK}([^"]*)"', "$1"),
    )
    plain = F.when(F.contains(marked, F.lit(_MARK)), unmarked).otherwise(members)
    standard = F.create_map(F.lit("monitor_id"), monitor_id, F.lit("speed"), digits)
    return F.when(F.length(digits) > 0, standard).when(document_members(doc, value).isNotNull(), plain)


def parse_document(value: Column) -> Column:
    """The message text parsed once into a VARIANT (null when not JSON).

    The parser stops after one complete value and ignores what follows, so the
    text is parsed as the first of two array elements, the other being its
    length: only then does further text spoil the array or shift its elements.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.length(value), F.lit("]")))


def document_members(doc: Column, value: Column) -> Column:
    """The ``monitor_id`` and ``speed`` members of a parsed message as variants,
    in one struct; null when the message is not exactly one JSON object."""
    alone = (F.try_variant_get(doc, "$[1]", "bigint") == F.length(value)) & F.try_variant_get(doc, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(doc, "$[0]", "struct<monitor_id:variant,speed:variant>"))


def standard_parts(value: Column) -> Column:
    """``id`` and ``digits`` of a message written as :func:`encode_message` does.

    Such text is one JSON object that needs no parser.  ``digits`` is empty for
    messages written in any other way, which are left to :func:`parse_document`.
    """
    return F.struct(F.regexp_extract(value, _STANDARD, 1).alias("id"), standard_digits(value).alias("digits"))


def standard_digits(value: Column) -> Column:
    """The ``digits`` of :func:`standard_parts`."""
    return F.regexp_extract(value, _STANDARD, 2)


def standard_id(value: Column, digits: Column) -> Column:
    """The ``id`` of a message in standard form with these ``digits``: cut out by length, with no second match."""
    before, around = len('{"monitor_id":"'), len('{"monitor_id":"","speed":""}')
    return F.substring(value, F.lit(before + 1), F.length(value) - F.length(digits) - around)


def member_parts(members: Column) -> Column:
    """What decides the outcome of a parsed message, as one struct.

    ``is_object``, ``monitor_id`` (null unless a JSON string), ``has_speed`` and
    ``speed`` (null unless it is a 32-bit integer, bare or as text).
    """
    mid, spd = members["monitor_id"], members["speed"]
    spd_type = F.schema_of_variant(spd)
    speed_text = F.regexp_extract(F.try_variant_get(spd, "$", "string"), _SPEED_TEXT, 1)
    speed = F.when(spd_type == "STRING", speed_text.try_cast("int")).when(
        spd_type == "BIGINT", F.try_variant_get(spd, "$", "int"))
    return F.struct(
        members.isNotNull().alias("is_object"),
        F.when(F.schema_of_variant(mid) == "STRING", F.try_variant_get(mid, "$", "string")).alias("monitor_id"),
        F.coalesce(spd_type != "VOID", F.lit(False)).alias("has_speed"),
        speed.alias("speed"),
    )


def standard_member_parts(monitor_id: Column, digits: Column) -> Column:
    """The same struct as :func:`member_parts` for a message in standard form."""
    return F.struct(
        F.lit(True).alias("is_object"),
        monitor_id.alias("monitor_id"),
        F.lit(True).alias("has_speed"),
        digits.try_cast("int").alias("speed"),
    )


def outcome(is_object: Column, monitor_id: Column, has_speed: Column, speed: Column) -> Column:
    """``valid`` or the first reason in :data:`REASONS` that applies."""
    return (
        F.when(~is_object, F.lit(NOT_JSON))
        .when(monitor_id.isNull(), F.lit(NO_MONITOR_ID))
        .when(~has_speed, F.lit(NO_SPEED))
        .when(speed.isNull(), F.lit(BAD_SPEED))
        .otherwise(F.lit(VALID))
    )


def encode_speed(speed: Column) -> Column:
    """Speed as message text: at least three digits, ``-`` before negatives.

    47 gives ``047``, 1234 gives ``1234`` and -5 gives ``-005``.
    """
    magnitude = F.format_string("%03d", F.abs(speed.cast("bigint")))
    return F.when(speed < 0, F.concat(F.lit("-"), magnitude)).otherwise(magnitude)


def encode_message(monitor_id: Column, speed: Column) -> Column:
    """Canonical message text ``{"monitor_id":"ID","speed":"S"}``.

    Both members are JSON strings, in this order, without white space; the id
    is written verbatim with JSON escaping.
    """
    return F.to_json(
        F.struct(monitor_id.alias("monitor_id"), encode_speed(speed).alias("speed"))
    )
