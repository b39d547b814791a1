"""Column builders for open JSON payloads.

A payload is parsed once into ``map<string, variant>``.  That keeps the keys in
the payload's text order (so "the later key wins" can be honoured), keeps
repeated keys, accepts ``NaN``/``Infinity`` literals, and keeps each value's
JSON type, so a heart rate sent as the text ``"72"`` is distinguishable from the
number ``72``.  Everything here is a built-in expression and runs inside the
JVM; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_TYPE = "map<string,variant>"

# Field-name aliases the generic rule would not produce (case-sensitive source
# key -> canonical name).
FIELD_ALIASES = {
    "Body Temperature": "temperature",
    "Systolic Blood Pressure": "blood_pressure_systolic",
    "Diastolic Blood Pressure": "blood_pressure_diastolic",
    "Derived_HRV": "hrv",
    "Derived_Pulse_Pressure": "pulse_pressure",
    "Derived_BMI": "bmi",
    "Derived_MAP": "map",
}

# Canonical names of the raw reading and of the fields added by enrichment.
EVENT_NUMERIC_FIELDS = [
    "heart_rate", "blood_pressure_systolic", "blood_pressure_diastolic",
    "temperature", "oxygen_saturation", "respiratory_rate",
]
KEY_SEPARATOR = "\x01"
STATUS_NULL, STATUS_OBJECT, STATUS_NOT_OBJECT, STATUS_MALFORMED = (
    "null", "object", "not_object", "malformed")


def parse_payload(value: Column) -> Column:
    """``map<string, variant>`` of a JSON object text; null for anything else.

    The text is read as the only element of an array, so that single-quoted keys
    and anything after the object make it malformed.
    """
    listed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<{PAYLOAD_TYPE}>", {"allowSingleQuotes": "false"})
    return F.get(F.transform(F.array(listed), lambda x: F.when(F.size(x) == 1, F.get(x, F.lit(0)))), F.lit(0))


def decode_status(value: Column, parsed: Column) -> Column:
    """'null', 'object', 'not_object' (valid JSON of another kind) or 'malformed'."""
    listed = F.concat(F.lit("["), value, F.lit("]"))
    return (F.when(value.isNull(), F.lit(STATUS_NULL))
            .when(parsed.isNotNull(), F.lit(STATUS_OBJECT))
            .when((F.json_array_length(listed) == 1)
                  & (F.try_parse_json(listed).isNotNull() | F.json_array_length(value).isNotNull()),
                  F.lit(STATUS_NOT_OBJECT))
            .otherwise(F.lit(STATUS_MALFORMED)))


def normalize_key(key: Column) -> Column:
    """Canonical field name: alias table first, else lowercase, ' ' -> '_', drop '(' and ')'."""
    expr = None
    for source, target in FIELD_ALIASES.items():
        expr = (F.when(key == F.lit(source), F.lit(target)) if expr is None
                else expr.when(key == F.lit(source), F.lit(target)))
    return expr.otherwise(_generic_name(key))


def _generic_name(text: Column) -> Column:
    for old, new in ((" ", "_"), ("(", ""), (")", "")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return F.lower(text)


def normalize_keys(keys: Column) -> Column:
    """``normalize_key`` of every key of an array.

    The general rule takes all keys in one pass, as one text.  Keys with an alias, or with
    the separator in them, which give more pieces than keys, are taken one by one.
    """
    aliased = F.arrays_overlap(keys, F.array(*[F.lit(k) for k in FIELD_ALIASES]))
    pieces = F.split(_generic_name(F.array_join(keys, KEY_SEPARATOR)), KEY_SEPARATOR)
    return F.get(F.transform(F.array(F.when(~aliased, pieces)), lambda names: F.when(
        F.size(names) == F.size(keys), names).otherwise(F.transform(keys, normalize_key))), F.lit(0))


def normalized_entries(parsed: Column) -> Column:
    """``array<struct<field, source_key, value>>`` in the payload's text order."""
    keys = F.map_keys(parsed)
    return F.arrays_zip(normalize_keys(keys).alias("field"), keys.alias("source_key"), F.map_values(parsed).alias("value"))


def last_entry(entries: Column, field: str, by: str = "field") -> Column:
    """The last entry whose ``by`` attribute equals ``field`` (null when none)."""
    return F.try_element_at(F.filter(entries, lambda x: x[by] == F.lit(field)), F.lit(-1))


def field_value(entries: Column, field: str) -> Column:
    """Variant value of the winning key for a canonical field (null when absent)."""
    return last_entry(entries, field)["value"]


def raw_value(entries: Column, source_key: str) -> Column:
    """Variant value of the last occurrence of an exact source key."""
    return last_entry(entries, source_key, by="source_key")["value"]


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


# Kinds of JSON value, as tagged once per field by ``value_kind``.
KIND_NULL, KIND_NUMBER, KIND_STRING, KIND_BOOLEAN, KIND_OTHER = "null", "number", "string", "boolean", "other"


def value_kind(v: Column) -> Column:
    """'null' (absent or JSON null), 'number', 'string', 'boolean' or 'other'; one type probe per value."""
    t = vtype(v)
    return (F.when(F.coalesce(t, F.lit("VOID")) == F.lit("VOID"), F.lit(KIND_NULL))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                  F.lit(KIND_NUMBER))
            .when(t == F.lit("STRING"), F.lit(KIND_STRING))
            .when(t == F.lit("BOOLEAN"), F.lit(KIND_BOOLEAN))
            .otherwise(F.lit(KIND_OTHER)))


def number_of(v: Column, kind: Column) -> Column:
    return F.when(kind == KIND_NUMBER, F.try_variant_get(v, "$", "double"))


def text_of(v: Column, kind: Column) -> Column:
    """Text the way ``str()`` renders a decoded JSON scalar (see ``as_text``), given the kind."""
    return (F.when(kind == KIND_NULL, F.lit(None).cast("string"))
            .when(kind == KIND_BOOLEAN,
                  F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
            .otherwise(v.cast("string")))


def number_or_text_of(v: Column, kind: Column) -> Column:
    return (F.when(kind == KIND_NUMBER, F.try_variant_get(v, "$", "double"))
            .when(kind == KIND_STRING, v.cast("string").try_cast("double")))


def is_json_null(v: Column) -> Column:
    """True when the key is absent or holds JSON null."""
    return F.coalesce(F.is_variant_null(v), F.lit(True)) | v.isNull()


def is_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == F.lit("STRING"), F.lit(False))


def as_number(v: Column) -> Column:
    """The value as double when it is a JSON number, else null."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_text(v: Column) -> Column:
    """The value as text, the way ``str()`` renders a decoded JSON scalar.

    Strings are returned exactly, numbers as their digits, booleans as
    ``True``/``False``; JSON null and absent give null.
    """
    t = vtype(v)
    return (F.when(is_json_null(v), F.lit(None).cast("string"))
            .when(t == F.lit("BOOLEAN"),
                  F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
            .otherwise(v.cast("string")))


def is_empty_text(v: Column) -> Column:
    return is_string(v) & (v.cast("string") == F.lit(""))


def is_numeric_zero(v: Column) -> Column:
    return F.coalesce(is_number(v) & (as_number(v) == F.lit(0.0)), F.lit(False))
