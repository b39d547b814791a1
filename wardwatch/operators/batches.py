"""Column builders for batch and scored-batch messages.

Batch messages (``{patient_id, events, batch_size, timestamp}``) and scored
batches (the same plus ``predictions``) are parsed once into
``map<string, variant>``; nested events and predictions stay variants and are
read with ``try_variant_get``, so a missing or mistyped field yields null
rather than failing the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions import payload as P
from wardwatch.operators import scoring as S

CRITICAL_THRESHOLD = 0.7


def materialized(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` computed once per row, as the output of a one-element generator.

    Filters on a generator's output are never pushed below it, so later filters
    on parsed fields cannot copy an expensive parse into their condition (which
    would evaluate it once for the filter and again for the projection).
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def decode_batches(messages: DataFrame) -> DataFrame:
    """Add ``payload``, ``status`` and raw-key ``entries`` (no key normalization), each computed once."""
    df = materialized(messages, "payload", P.parse_payload(F.col("value")))
    df = df.withColumn("status", P.decode_status(F.col("value"), F.col("payload")))
    return materialized(df, "entries", F.transform(
        F.map_entries("payload"),
        lambda e: F.struct(e["key"].alias("field"), e["key"].alias("source_key"), e["value"].alias("value"))))


def field(name: str) -> Column:
    return P.field_value(F.col("entries"), name)


def array_field(name: str) -> Column:
    """A JSON array field as ``array<variant>`` (null when absent or not an array)."""
    return F.try_variant_get(field(name), "$", "array<variant>")


def resolve_patient_key(patient_id: Column, key: Column) -> Column:
    """The payload's patient_id, else the message key, else 'unknown' (empty counts as missing)."""
    return F.coalesce(F.nullif(patient_id, F.lit("")), F.nullif(key, F.lit("")), F.lit("unknown"))


def payload_patient_key() -> Column:
    return resolve_patient_key(P.as_text(field("patient_id")), F.col("key"))


def event_features(events: Column) -> Column:
    """``array<array<double>>``: the nine model inputs of each event, missing or null as 0.0."""
    return F.transform(events, lambda e: F.array(*[
        F.coalesce(F.try_variant_get(e, f"$.{f}", "double"), F.lit(0.0)) for f in S.FEATURES]))


def number_field(name: str, kind: str = "double") -> Column:
    v = field(name)
    return F.when(P.is_number(v), F.try_variant_get(v, "$", kind))


# --- predictions ---------------------------------------------------------------------

def prediction_struct(p: Column) -> Column:
    """A prediction element as ``struct<anomaly, score, risk_level>``, values as given."""
    return F.struct(F.try_variant_get(p, "$.anomaly", "boolean").alias("anomaly"),
                    F.try_variant_get(p, "$.score", "double").alias("score"),
                    F.try_variant_get(p, "$.risk_level", "string").alias("risk_level"))


def present_predictions(preds: Column) -> Column:
    """Non-null prediction elements as structs, in order."""
    return F.transform(F.filter(preds, lambda p: ~P.is_json_null(p)), prediction_struct)


def is_flagged(p: Column) -> Column:
    return F.coalesce(p["anomaly"], F.lit(False))


def is_critical(p: Column, threshold: float = CRITICAL_THRESHOLD) -> Column:
    return is_flagged(p) & (F.coalesce(p["score"], F.lit(0.0)) >= F.lit(threshold))


def critical_subset(preds: Column, threshold: float = CRITICAL_THRESHOLD) -> Column:
    return F.coalesce(F.filter(present_predictions(preds), lambda p: is_critical(p, threshold)),
                      F.array().cast(f"array<{S.PREDICTION_TYPE}>"))


def has_critical(preds: Column, threshold: float = CRITICAL_THRESHOLD) -> Column:
    return F.coalesce(F.exists(present_predictions(preds), lambda p: is_critical(p, threshold)), F.lit(False))


def has_flagged(preds: Column) -> Column:
    return F.coalesce(F.exists(present_predictions(preds), is_flagged), F.lit(False))


def size_or_zero(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)).cast("int")
