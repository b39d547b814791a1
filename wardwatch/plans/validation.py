"""Validation-stage queries over the raw sensor topic.

Every query reads ``sensor_raw_messages`` from a folder, parses each payload
once (narrow, JVM-side), projects the few columns it reports and only then
drops repeated deliveries of one (partition, offset), so the only shuffle moves
small rows rather than multi-kilobyte payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions import payload as P
from wardwatch.functions import timestamps as T
from wardwatch.operators import enrichment as E
from wardwatch.operators import normalization as N
from wardwatch.operators import validation as V
from wardwatch.sources import tables

VALIDATED_COLUMNS = [
    "partition", "offset", "key", "message_id", "patient_id", "event_time", "heart_rate",
    "blood_pressure_systolic", "blood_pressure_diastolic", "temperature", "oxygen_saturation",
    "respiratory_rate", "activity_level", "hrv", "bmi", "processed_at",
]
# Fields of the published event JSON, in order (null fields are left out).
EVENT_JSON_FIELDS = [
    "message_id", "patient_id", "timestamp", "heart_rate", "blood_pressure_systolic",
    "blood_pressure_diastolic", "temperature", "oxygen_saturation", "respiratory_rate",
    "activity_level", "hrv", "bmi", "age", "weight_kg", "height_m", "processed_at",
]


# --- building blocks ------------------------------------------------------------------
#
# Parsing is a narrow projection.  Filters on parsed fields are applied only after
# ``dedupe_deliveries`` (an aggregation), which also keeps Catalyst from copying
# the parsing into a pushed-down filter condition.

def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_topic(spark, data_dir, tables.SENSOR_RAW)


def decoded(messages: DataFrame) -> DataFrame:
    """Every message with ``payload``, ``status`` and normalized ``entries`` (null unless an object)."""
    dec = N.decode_messages(messages)
    return dec.withColumn("entries", P.normalized_entries(F.col("payload")))


def accepted() -> Column:
    """Whether a checked message is a valid event."""
    return (F.col("status") == P.STATUS_OBJECT) & F.col("valid")


def canonical(messages: DataFrame, clock: Column | None = None, carry=()) -> DataFrame:
    """Canonical fields of every message (nulls for non-objects), with its decode ``status``."""
    dec = decoded(messages)
    if "unmapped" in carry:
        dec = dec.withColumn("unmapped", N.unmapped_fields(F.col("entries")))
    return N.canonical_events(dec, clock, carry=["status", *carry])


def checked(messages: DataFrame, clock: Column | None = None,
            validators: Sequence[V.Validator] = tuple(V.DEFAULT_VALIDATORS), carry=(),
            dedupe=N.dedupe_deliveries) -> DataFrame:
    """Validated canonical fields of every message, one row per (partition, offset).

    ``dedupe`` removes repeated deliveries; streams pass a watermark-bounded one.
    ``carry`` may name ``value``, the raw payload, which is kept for messages that are
    not valid, and ``unmapped``, the event's other fields, kept for valid ones; no
    others are shuffled.
    """
    can = V.validate(canonical(messages, clock, carry), validators)
    if "value" in carry:
        can = can.withColumn("value", F.when(~accepted(), F.col("value")))
    if "unmapped" in carry:
        can = can.withColumn("unmapped", F.when(accepted(), F.col("unmapped")))
    return dedupe(can)


def objects_checked(messages: DataFrame, clock: Column | None = None,
                    validators: Sequence[V.Validator] = tuple(V.DEFAULT_VALIDATORS),
                    dedupe=N.dedupe_deliveries, carry=()) -> DataFrame:
    return checked(messages, clock, validators, carry, dedupe).filter(F.col("status") == P.STATUS_OBJECT)


def enriched_valid(messages: DataFrame, clock: Column | None = None,
                   enrichers: Sequence[E.Enricher] | None = None, dedupe=N.dedupe_deliveries, carry=()) -> DataFrame:
    """Valid events, one per (partition, offset), with the enrichers applied."""
    valid = objects_checked(messages, clock, dedupe=dedupe, carry=carry).filter(F.col("valid"))
    return E.enrich(valid, enrichers, clock)


def validated_events(messages: DataFrame, clock: Column | None = None,
                     extra: Sequence[str] = (), dedupe=N.dedupe_deliveries) -> DataFrame:
    """The validated-event record, one row per valid message (partition, offset)."""
    cols = VALIDATED_COLUMNS + [c for c in extra if c not in VALIDATED_COLUMNS]
    return enriched_valid(messages, clock, dedupe=dedupe).select(*cols)


def event_json(df: DataFrame) -> Column:
    """The event as one JSON object text, with its ``unmapped`` fields last; null fields are omitted."""
    text = F.to_json(F.struct(*[F.col(c) for c in EVENT_JSON_FIELDS]))
    more = F.concat(text.substr(F.lit(1), F.length(text) - 1), F.lit(","), F.col("unmapped").substr(F.lit(2), F.length("unmapped")))
    return F.coalesce(more, text)


# --- queries --------------------------------------------------------------------------

def sensor_stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = N.decode_messages(raw_messages(spark, data_dir)).select(
        "partition", "offset", "key", F.col("timestamp").alias("arrival"), "status")
    return N.dedupe_deliveries(df)


def normalize_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    # a message is copied whole, so copies go before its fields become rows of their own
    fields = N.winning_fields(F.col("entries")).alias("fields")
    messages = decoded(raw_messages(spark, data_dir)).select("partition", "offset", fields)
    return N.dedupe_deliveries(messages.repartition("partition", "offset")).select("partition", "offset", F.inline("fields"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized field: messages holding it, their share, and how many came from an alias."""
    dec = decoded(raw_messages(spark, data_dir))
    per_msg = N.dedupe_deliveries(dec.select("partition", "offset", "status",
                                             N.winning_fields(F.col("entries")).alias("w")))
    per_msg = per_msg.filter(F.col("status") == P.STATUS_OBJECT)
    # a leading marker row (null field, position 0) makes every object payload count once in the total
    marker = F.array(F.struct(F.lit(None).cast("string").alias("field"),
                              F.lit(None).cast("string").alias("source_key")))
    rows = per_msg.select(F.posexplode(F.concat(marker, F.col("w"))).alias("pos", "e")).select(
        "pos", "e.field", "e.source_key")
    counted = count_with_total(rows, "field", extra=[
        F.count_if(F.col("source_key") != F.col("field")).alias("aliased")]).filter(F.col("field").isNotNull())
    return counted.select("field", "messages", (F.col("messages") / F.col("total")).alias("share"), "aliased")


def normalize_patient_id(spark: SparkSession, data_dir: str) -> DataFrame:
    df = N.dedupe_deliveries(canonical(raw_messages(spark, data_dir)).select("partition", "offset", "status", "patient_id"))
    return df.filter(F.col("status") == P.STATUS_OBJECT).drop("status")


def ensure_message_id(spark: SparkSession, data_dir: str) -> DataFrame:
    df = N.dedupe_deliveries(canonical(raw_messages(spark, data_dir)).select(
        "partition", "offset", "status", "message_id", F.col("message_id_generated").alias("generated")))
    return df.filter(F.col("status") == P.STATUS_OBJECT).drop("status")


def normalize_timestamp(spark: SparkSession, data_dir: str, clock: Column | None = None) -> DataFrame:
    df = N.dedupe_deliveries(canonical(raw_messages(spark, data_dir), clock).select(
        "partition", "offset", "status", "timestamp_present", "timestamp", "event_time",
        F.col("timestamp_imputed").alias("imputed")))
    return (df.filter((F.col("status") == P.STATUS_OBJECT) & F.col("timestamp_present"))
            .drop("status", "timestamp_present"))


def epoch_millis_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    dec = decoded(raw_messages(spark, data_dir))
    v = P.raw_value(F.col("entries"), "timestamp")
    df = N.dedupe_deliveries(dec.select("partition", "offset", P.as_text(v).alias("original")))
    return df.filter(F.col("original").isNotNull()).withColumn("converted", T.epoch_text_to_iso(F.col("original")))


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    df = N.dedupe_deliveries(canonical(raw_messages(spark, data_dir)).select(
        "partition", "offset", "status", V.required_error().alias("error")))
    return df.filter(F.col("status") == P.STATUS_OBJECT).drop("status")


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    df = N.dedupe_deliveries(canonical(raw_messages(spark, data_dir)).select(
        "partition", "offset", "status", V.vital_ranges().alias("errors")))
    return df.filter(F.col("status") == P.STATUS_OBJECT).drop("status")


def validate_composite(spark: SparkSession, data_dir: str,
                       validators: Sequence[V.Validator] = tuple(V.DEFAULT_VALIDATORS)) -> DataFrame:
    df = objects_checked(raw_messages(spark, data_dir), validators=validators)
    return df.select("partition", "offset", "valid", "errors")


def outcomes(messages: DataFrame, clock: Column | None = None, keep_value: bool = False,
             dedupe=N.dedupe_deliveries) -> DataFrame:
    """Per message: status ('valid', 'rejected', 'undecodable'), errors, reason and key.

    With ``keep_value`` the raw payload of messages that are not valid is carried
    too (for the quarantine).
    """
    carry = ["value"] if keep_value else []
    can = checked(messages, clock, carry=carry, dedupe=dedupe)
    status = (F.when(F.col("status") != P.STATUS_OBJECT, F.lit("undecodable"))
              .when(F.col("valid"), F.lit("valid")).otherwise(F.lit("rejected")))
    out = can.select("partition", "offset", "key", *carry, status.alias("status"), "errors")
    return out.select("*", F.when(F.col("status") == "rejected", F.array_join("errors", ", ")).alias("reason")
                      ).withColumn("errors", F.when(F.col("status") == "rejected", F.col("errors")))


def split_valid_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes(raw_messages(spark, data_dir)).select("partition", "offset", "status", "reason")


def quarantine(messages: DataFrame, clock: Column | None = None, dedupe=N.dedupe_deliveries) -> DataFrame:
    """Rejected and undecodable messages with their raw value and reason, for a quarantine table."""
    return (outcomes(messages, clock, keep_value=True, dedupe=dedupe).filter(F.col("status") != "valid")
            .select("partition", "offset", "key", "value", "status", "reason"))


def count_with_total(exploded: DataFrame, key: str, extra=()) -> DataFrame:
    """Per ``key``: row count, plus ``total`` = the number of source messages, in one pass.

    ``exploded`` has one row per (message, key) with ``pos`` = 0 on exactly one
    row of each message.  A rollup yields the per-key groups and the grand
    total together; the total is spread over the (few) result rows.
    """
    from pyspark.sql import Window

    agg = exploded.rollup(key).agg(F.count("*").alias("messages"), F.count_if(F.col("pos") == 0).alias("_first"),
                                   *extra, F.grouping(key).alias("_g"))
    total = F.max(F.when(F.col("_g") == 1, F.col("_first"))).over(Window.partitionBy())
    return agg.withColumn("total", total).filter(F.col("_g") == 0).drop("_g", "_first")


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table: rejected and undecodable messages with raw value and reason."""
    return quarantine(raw_messages(spark, data_dir))


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rejected = objects_checked(raw_messages(spark, data_dir)).filter(~F.col("valid"))
    kinds = rejected.select(F.posexplode(F.array_distinct(F.transform("errors", V.error_kind))).alias("pos", "kind"))
    counted = count_with_total(kinds, "kind")
    return counted.select("kind", "messages", (F.col("messages") / F.col("total")).alias("share"))


def _valid_projection(spark: SparkSession, data_dir: str, cols: list, clock: Column | None = None,
                      enrichers: Sequence[E.Enricher] | None = None) -> DataFrame:
    return enriched_valid(raw_messages(spark, data_dir), clock, enrichers).select("partition", "offset", *cols)


def enrich_hrv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_projection(spark, data_dir, ["hrv"], enrichers=[E.enrich_hrv])


def enrich_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_projection(spark, data_dir, ["bmi"], enrichers=[E.enrich_bmi])


def enrich_activity_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_projection(spark, data_dir, ["activity_level"], enrichers=[E.enrich_activity_default])


def enrich_processed_at(spark: SparkSession, data_dir: str, clock: Column | None = None) -> DataFrame:
    return _valid_projection(spark, data_dir, ["processed_at"], clock,
                             enrichers=[E.processed_at_enricher(clock)])


def enrich_composite(spark: SparkSession, data_dir: str, clock: Column | None = None,
                     enrichers: Sequence[E.Enricher] | None = None) -> DataFrame:
    return _valid_projection(spark, data_dir, ["hrv", "bmi", "activity_level", "processed_at"], clock, enrichers)


def process_events(spark: SparkSession, data_dir: str, clock: Column | None = None) -> DataFrame:
    """The whole validation stage as one batch operator."""
    return validated_events(raw_messages(spark, data_dir), clock)


def event_json_encode(spark: SparkSession, data_dir: str, clock: Column | None = None) -> DataFrame:
    df = enriched_valid(raw_messages(spark, data_dir), clock, carry=["unmapped"])
    return df.select("partition", "offset", event_json(df).alias("value"))


def keyed_records(valid: DataFrame, topic: str = "validated_data") -> DataFrame:
    """Records to publish: one per source message, keyed as received."""
    return valid.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                        F.lit(topic).alias("topic"), "key", event_json(valid).alias("value"))


def identified(messages: DataFrame, dedupe=N.dedupe_deliveries) -> DataFrame:
    """The JSON objects among messages, with their position, arrival and non-empty text ``message_id``."""
    dec = decoded(messages)
    mid = P.field_value(F.col("entries"), "message_id")
    msgs = dedupe(dec.select(
        "partition", "offset", "timestamp", "status",
        F.when(P.is_string(mid) & (mid.cast("string") != F.lit("")), mid.cast("string")).alias("message_id")))
    return msgs.filter(F.col("status") == P.STATUS_OBJECT).drop("status")


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first delivery (arrival, partition, offset) of each message id.

    The per-id aggregation is partial (map-side) first, so even an id repeated
    across a large share of rows only moves one small row per task.
    """
    msgs = identified(raw_messages(spark, data_dir))
    with_id = msgs.filter(F.col("message_id").isNotNull())
    kept = first_delivery(with_id.groupBy("message_id"))
    no_id = msgs.filter(F.col("message_id").isNull()).select(
        "partition", "offset", "message_id", F.lit(0).alias("duplicates"))
    return kept.unionByName(no_id)


def first_delivery(deliveries: GroupedData) -> DataFrame:
    """Of each group, the first message by arrival, and how many others there are."""
    return deliveries.agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"), F.count("*").alias("n")).select(
        "first.partition", "first.offset", "message_id", (F.col("n") - 1).cast("int").alias("duplicates"))
