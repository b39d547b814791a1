"""Decoding and key normalization of raw sensor messages.

``decode_messages`` parses each payload once.  ``canonical_events`` then
resolves every canonical field (the later of two keys naming one field wins),
turns the patient id into text, gives every payload a message id and applies
the reading-time rules.  All of it is one narrow projection: no shuffle, no
Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions import payload as P
from wardwatch.functions import timestamps as T

# Canonical fields read from a sensor payload, besides the ids and the time.
READING_FIELDS = [
    "heart_rate", "blood_pressure_systolic", "blood_pressure_diastolic", "temperature",
    "oxygen_saturation", "respiratory_rate", "activity_level", "hrv", "bmi",
    "age", "weight_kg", "height_m", "processed_at",
]
VALIDATED_VITALS = ["heart_rate", "temperature", "oxygen_saturation"]


def default_clock() -> Column:
    return F.current_timestamp()


def dedupe_deliveries(df: DataFrame) -> DataFrame:
    """One row per (partition, offset): repeated deliveries of a message are copies.

    Call it on a narrow projection so that only small rows are shuffled.
    """
    return df.dropDuplicates(["partition", "offset"])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``payload`` (map<string, variant>, null unless an object) and ``status``."""
    parsed = messages.withColumn("payload", P.parse_payload(F.col("value")))
    return parsed.withColumn("status", P.decode_status(F.col("value"), F.col("payload")))


def generated_message_id(partition: Column, offset: Column, namespace: str = "sensor_raw") -> Column:
    """A stable UUID-shaped id derived from the message's position in its topic."""
    h = F.md5(F.concat_ws("/", F.lit(namespace), partition.cast("string"), offset.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


RAW_FALLBACK_KEYS = {"Patient ID": "_raw_patient_id", "patient id": "_raw_patient_id_lower"}
ID_FIELDS = ["patient_id", "message_id", "timestamp"]


def resolve_fields(entries: Column, fields: list[str], raw_keys: dict[str, str] | None = None) -> Column:
    """The winning (last) value of every listed field.

    Returns a struct with one variant per field (null when absent) plus, for
    each exact source key in ``raw_keys``, its last value and a presence flag.
    """
    names, keys, values = (F.reverse(entries[part]) for part in ("field", "source_key", "value"))

    def last(array: Column, name: str) -> Column:
        return F.get(values, F.array_position(array, name) - 1)

    raw_keys = raw_keys or {}
    return F.struct(*[last(names, f).alias(f) for f in fields],
                    *[last(keys, k).alias(n) for k, n in raw_keys.items()],
                    *[(F.array_position(keys, k) > 0).alias(f"{n}_present") for k, n in raw_keys.items()])


def patient_id_from(norm: Column, raw_upper: Column, upper_present: Column,
                    raw_lower: Column, lower_present: Column) -> Column:
    """The patient id as text, falling back to the raw 'Patient ID' / 'patient id' keys."""
    missing = P.is_json_null(norm) | P.is_empty_text(norm)
    fallback = F.when(upper_present, raw_upper).when(lower_present, raw_lower)
    fallback_ok = ~(P.is_json_null(fallback) | P.is_empty_text(fallback))
    return F.when(missing & fallback_ok, P.as_text(fallback)).otherwise(P.as_text(norm))


def canonical_events(decoded: DataFrame, clock: Column | None = None, carry=()) -> DataFrame:
    """One row per message with the canonical event fields resolved.

    ``decoded`` needs ``entries`` (null for payloads that are not objects).
    Columns: partition, offset, key, arrival, patient_id, message_id,
    message_id_generated, timestamp_present, timestamp, event_time,
    timestamp_imputed, ``v_<field>`` variants and typed values of the readings,
    plus any ``carry`` columns of the input.  Filter on the result only after
    an aggregation (such as ``dedupe_deliveries``), so that the optimizer does
    not copy the parsing into the filter condition.
    """
    clock = default_clock() if clock is None else clock
    fields = ID_FIELDS + READING_FIELDS
    df = decoded.select(
        F.col("partition"), F.col("offset"), F.col("key"), F.col("timestamp").alias("arrival"),
        *[F.col(c) for c in carry],
        resolve_fields(F.col("entries"), fields, RAW_FALLBACK_KEYS).alias("_f"))
    f = F.col("_f")
    # stage 1: the winning variants and one type tag per field
    df = df.select(
        "*",
        *[f[x].alias(f"v_{x}") for x in fields],
        *[P.value_kind(f[x]).alias(f"k_{x}") for x in fields])
    # stage 2: ids and typed readings
    mid_kind = F.col("k_message_id")
    generated = mid_kind == P.KIND_NULL
    typed = []
    for x in READING_FIELDS:
        v, k = F.col(f"v_{x}"), F.col(f"k_{x}")
        if x == "activity_level":
            typed.append(P.text_of(v, k).alias(x))
        elif x in VALIDATED_VITALS:
            typed.append(P.number_of(v, k).alias(x))
        else:
            typed.append(P.number_or_text_of(v, k).alias(x))
    df = df.select(
        "*",
        patient_id_from(F.col("v_patient_id"), f["_raw_patient_id"], f["_raw_patient_id_present"],
                        f["_raw_patient_id_lower"], f["_raw_patient_id_lower_present"]).alias("patient_id"),
        F.when(generated, generated_message_id(F.col("partition"), F.col("offset")))
        .otherwise(P.text_of(F.col("v_message_id"), mid_kind)).alias("message_id"),
        generated.alias("message_id_generated"),
        *typed)
    # stage 3: the reading-time rules
    df = T.with_reading_time(df, "v_timestamp", "k_timestamp", clock)
    return df.drop("_f", *[f"k_{x}" for x in fields], "v_patient_id", "v_message_id")


def _last_of_field(entries: Column) -> Column:
    """The entries without those that a later one of the same field replaces."""
    return F.filter(entries, lambda x, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda y: y["field"] == x["field"]))


def winning_fields(entries: Column) -> Column:
    """``array<struct<field, source_key>>``: each normalized field once, from its last key."""
    distinct = F.size(F.array_distinct(entries["field"])) == F.size(entries)
    kept = F.when(distinct, entries).otherwise(_last_of_field(entries))
    return F.arrays_zip(kept["field"].alias("field"), kept["source_key"].alias("source_key"))


def unmapped_fields(entries: Column) -> Column:
    """The fields that have no canonical column, as one JSON object text; null when there are none.

    The later of two keys naming one field wins, and null values are left out.
    """
    known = ID_FIELDS + READING_FIELDS
    last = _last_of_field(F.filter(entries, lambda x: ~x["field"].isin(known)))
    filled = F.filter(last, lambda x: ~P.is_json_null(x["value"]))
    text = F.to_json(F.map_from_entries(F.transform(filled, lambda x: F.struct(x["field"], x["value"]))))
    # most messages have none, which is known from the names alone
    some = F.size(F.array_except(entries["field"], F.array(*[F.lit(f) for f in known]))) > 0
    return F.when(some, F.when(text != "{}", text))


def field_rows(decoded: DataFrame) -> DataFrame:
    """One row per message and distinct normalized field, with the winning source key.

    Generated inside each row's own task (``inline`` of a per-row array), so no
    shuffle is needed to pick the winner; payloads that are not objects yield
    no rows.
    """
    return decoded.select("partition", "offset", F.inline(winning_fields(F.col("entries"))))
