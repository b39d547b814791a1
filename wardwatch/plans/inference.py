"""Inference-service queries over batch messages (``inference_requests``).

Each batch is scored in place: its events become an ``array<array<double>>`` of
features and one vectorised UDF scores all batches of an Arrow batch together.
Nothing is exploded and regrouped, so the plan is narrow up to the final
removal of repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import batches as B
from wardwatch.operators import normalization as N
from wardwatch.operators import scoring as S
from wardwatch.session import run_folder
from wardwatch.sources import tables


def batch_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable batch messages with their events array (null when absent)."""
    msgs = B.decode_batches(tables.read_topic(spark, data_dir, tables.INFERENCE_REQUESTS))
    return msgs.filter(F.col("status") == "object").withColumn("events", B.array_field("events"))


def non_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_messages(spark, data_dir).filter(F.size("events") > 0)


def drop_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    df = non_empty_batches(spark, data_dir).select(
        "partition", "offset", F.size("events").cast("int").alias("events_count"))
    return N.dedupe_deliveries(df)


def resolve_patient_key(spark: SparkSession, data_dir: str) -> DataFrame:
    df = batch_messages(spark, data_dir).select("partition", "offset", B.payload_patient_key().alias("patient_key"))
    return N.dedupe_deliveries(df)


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = non_empty_batches(spark, data_dir).select(
        "partition", "offset", F.posexplode(B.event_features(F.col("events"))).alias("position", "features"))
    return df.dropDuplicates(["partition", "offset", "position"])


def scored_batches(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Non-empty batches with ``scores`` (one per event, in order) and ``score_failed``."""
    model = model if model is not None else S.load_network(spark, data_dir)
    df = non_empty_batches(spark, data_dir)
    scored = df.withColumn("_s", S.batch_scoring_udf(model)(B.event_features(F.col("events"))))
    return scored.withColumn("scores", F.col("_s.scores")).withColumn("score_failed", F.col("_s.failed")).drop("_s")


def _per_event_scores(batches: DataFrame) -> DataFrame:
    return batches.select("partition", "offset", F.posexplode("scores").alias("position", "score"))


def score_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _per_event_scores(scored_batches(spark, data_dir))
    return df.dropDuplicates(["partition", "offset", "position"])


def classify_scores(spark: SparkSession, data_dir: str, threshold: float = S.ANOMALY_THRESHOLD) -> DataFrame:
    df = _per_event_scores(scored_batches(spark, data_dir)).select(
        "partition", "offset", "position", S.classify(F.col("score"), threshold).alias("p"))
    return df.select("partition", "offset", "position", "p.score", "p.anomaly", "p.risk_level").dropDuplicates(
        ["partition", "offset", "position"])


def score_exported_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the parameter table's network as a model file in the shared folder, and score with that file."""
    path = run_folder(spark, "model") + "/anomaly_model.npz"
    return score_custom_model(spark, data_dir, S.write_model_file(spark, S.load_network(spark, data_dir), path))


def score_custom_model(spark: SparkSession, data_dir: str, model_path: str | None, fallback: bool = False) -> DataFrame:
    """Score with a model file.

    An unset or unreadable path is an error; with ``fallback``, the parameter
    table's network scores instead.
    """
    used_fallback = False
    try:
        if model_path is None:
            raise FileNotFoundError("no model path given")
        network = S.read_model_file(spark, model_path)
    except S.UnsupportedModelError:
        raise
    except Exception:
        if not fallback:
            raise
        network, used_fallback = S.load_network(spark, data_dir), True
    model = S.broadcast_network(spark, network)
    df = _per_event_scores(scored_batches(spark, data_dir, model))
    return df.withColumn("used_fallback", F.lit(used_fallback)).dropDuplicates(["partition", "offset", "position"])


def score_failure_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, scored by the network and by a model that always fails."""
    runs = []
    for name, model in (("network", S.load_network(spark, data_dir)), ("failing", S.failing_model)):
        b = scored_batches(spark, data_dir, model)
        preds = F.transform("scores", lambda s: S.classify(s))
        runs.append(b.select(
            F.lit(name).alias("model"), "partition", "offset", "score_failed", "scores",
            F.transform(preds, lambda p: p["anomaly"]).alias("anomalies"),
            F.transform(preds, lambda p: p["risk_level"]).alias("risk_levels")))
    return runs[0].unionByName(runs[1]).dropDuplicates(["model", "partition", "offset"])


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    b = scored_batches(spark, data_dir)
    return b.select(
        "partition", "offset", B.payload_patient_key().alias("patient_id"),
        F.size("events").cast("int").alias("batch_size"),
        F.size("events").cast("int").alias("events_count"),
        F.transform("scores", lambda s: S.classify(s)).alias("predictions"),
        B.number_field("timestamp").alias("timestamp"),
        "events", "scores")


def inference_result(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _results(spark, data_dir).select(
        "partition", "offset", "patient_id", "batch_size", "events_count", "predictions", "timestamp")
    return N.dedupe_deliveries(df)


def batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores, flags and risk levels of every batch message, by position."""
    df = _results(spark, data_dir).select(
        "partition", "offset", "patient_id", "batch_size", "scores",
        F.transform("predictions", lambda p: p["anomaly"]).alias("anomalies"),
        F.transform("predictions", lambda p: p["risk_level"]).alias("risk_levels"),
        "timestamp")
    return N.dedupe_deliveries(df)


def inference_result_records(results: DataFrame) -> DataFrame:
    """The inference_result record to publish, keyed by patient."""
    value = F.to_json(F.struct(
        F.col("patient_id"), F.col("batch_size"), F.col("events").cast("array<variant>").alias("events"),
        F.col("predictions"), F.col("timestamp")))
    return results.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                          F.lit("inference_result").alias("topic"), F.col("patient_id").alias("key"),
                          value.alias("value"))
