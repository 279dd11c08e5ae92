"""Type-aware access to JSON property bags.

Event ``props`` and ``ctx`` and profile ``props`` are JSON text whose values
vary in type from row to row (``amount`` may be a number, a numeric string,
JSON null or missing). Reports must tell these apart, so every accessor here
parses the bag once into a VARIANT and checks the JSON type of a value before
casting it. A missing key and a JSON null are different: the first is SQL
NULL, the second a variant null.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; malformed text gives NULL."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def key_path(key: str) -> str:
    """A variant path selecting one top-level key, whatever characters it holds."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return '$["' + escaped + '"]'


def member(bag: Column, key: str) -> Column:
    """The variant value under ``key`` of a parsed object; NULL when absent or not an object."""
    return F.try_variant_get(bag, key_path(key), "variant")


def kind(value: Column) -> Column:
    """JSON type of a variant value: number, string, boolean, null, object or array.

    SQL NULL (a missing key) gives NULL.
    """
    s = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(s.isin(*_NUMBER_TYPES) | s.startswith("DECIMAL"), F.lit("number"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array")))


def as_number(value: Column) -> Column:
    """A variant value as DOUBLE when it is a JSON number, else NULL."""
    return F.when(kind(value) == "number", value.cast("double"))


def as_string(value: Column) -> Column:
    """A variant value as STRING when it is a JSON string, else NULL."""
    return F.when(kind(value) == "string", value.cast("string"))


def as_boolean(value: Column) -> Column:
    """A variant value as BOOLEAN when it is a JSON boolean, else NULL."""
    return F.when(kind(value) == "boolean", value.cast("boolean"))


def as_text(value: Column) -> Column:
    """The value as JSON text (strings quoted); NULL when missing or JSON null."""
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))


def as_plain_text(value: Column) -> Column:
    """Strings unquoted, other values as JSON text; NULL when missing or JSON null."""
    return F.when(kind(value) == "string", value.cast("string")).otherwise(as_text(value))


def is_set(value: Column) -> Column:
    """True when the key is present with a non-null JSON value."""
    return F.coalesce(value.isNotNull() & ~F.is_variant_null(value), F.lit(False))


def number(bag: Column, key: str) -> Column:
    return as_number(member(bag, key))


def string(bag: Column, key: str) -> Column:
    return as_string(member(bag, key))


def boolean(bag: Column, key: str) -> Column:
    return as_boolean(member(bag, key))


def typed_text(bag: Column, key: str) -> Column:
    """The JSON text of a number or string under ``key``, else NULL: for counts, which take both types."""
    v = member(bag, key)
    return F.when(kind(v).isin("number", "string"), F.to_json(v))


def text(bag: Column, key: str) -> Column:
    return as_text(member(bag, key))


def json_path(keys: list[str]) -> str | None:
    """A ``get_json_object`` path for nested keys; None when a key cannot be written in one."""
    if any(("'" in k) or ("]" in k) or ("[" in k) for k in keys):
        return None
    return "$" + "".join(f"['{k}']" for k in keys)


def _own_number_text(text: Column, key: str, value: Column) -> Column:
    """A number as the bag writes it (``12.50``, ``1e5``), which parsing loses; NULL if it can't be found.

    Of several numbers under the same key at different depths, the first with this value is taken.
    """
    name = re.escape(json.dumps(key, ensure_ascii=False))
    found = F.regexp_extract_all(text, F.lit(r"[{,]\s*" + name + r"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}]"), F.lit(1))
    return F.get(F.filter(found, lambda t: t.try_cast("double") == value.cast("double")), F.lit(0))


def written_text(text: Column, keys: list[str], value: Column) -> Column:
    """JSON text of a value as the bag writes it: strings quoted and escaped, numbers
    and objects in their written form; NULL when missing or JSON null.

    ``value`` is the parsed variant of the same member (it decides the JSON
    type); ``text`` is the bag's JSON text.
    """
    k = kind(value)
    path = json_path(keys)
    raw = F.get_json_object(text, path) if path else F.to_json(value)
    raw = F.when(k == "number", F.coalesce(_own_number_text(text, keys[-1], value), raw)).otherwise(raw)
    return F.when(k == "string", F.to_json(value)).when(k.isNotNull() & (k != "null"), raw)


def written_plain_text(text: Column, keys: list[str], value: Column) -> Column:
    """As ``written_text`` but strings unquoted."""
    k = kind(value)
    path = json_path(keys)
    raw = F.get_json_object(text, path) if path else F.to_json(value)
    raw = F.when(k == "number", F.coalesce(_own_number_text(text, keys[-1], value), raw)).otherwise(raw)
    return F.when(k == "string", value.cast("string")).when(k.isNotNull() & (k != "null"), raw)
