"""Scoring events with a small dense network.

The network is 9 inputs -> 64 (ReLU) -> 32 (ReLU) -> 1 (sigmoid).  Its weights
are a fixed, tiny table (2,753 numbers), so they are read once on the driver
after checking their size, and shipped to the workers inside the scoring UDF.
Scoring is vectorised: each Arrow batch of events becomes one NumPy matrix
product per layer, and events are scored independently of their batch.

Models can also come from a file (``.npz`` with the same tensor names).  The
file is read through Spark, so any cluster file system works, validated on the
driver (a model with more than one output is refused), and broadcast, so each
worker deserialises it once.
"""

from __future__ import annotations

import io
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.sources import tables

# Model inputs, in order.
FEATURES = [
    "heart_rate", "temperature", "oxygen_saturation", "blood_pressure_systolic",
    "blood_pressure_diastolic", "hrv", "age", "weight_kg", "height_m",
]
TENSORS = ["fc1.weight", "fc1.bias", "fc2.weight", "fc2.bias", "fc3.weight", "fc3.bias"]
ANOMALY_THRESHOLD = 0.5
MAX_PARAMETERS = 10_000_000  # refuse to ship anything larger to the workers
MAX_MODEL_BYTES = 256 * 1024 * 1024

PREDICTION_TYPE = "struct<anomaly:boolean,score:double,risk_level:string>"


class UnsupportedModelError(ValueError):
    """A readable model that cannot score events; no fallback replaces it."""


@dataclass(frozen=True)
class DenseNetwork:
    """A stack of dense layers: ReLU between layers, sigmoid at the end."""
    weights: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]

    def __post_init__(self):
        if self.weights[0].shape[1] != len(FEATURES):
            raise ValueError(f"network takes {self.weights[0].shape[1]} inputs, expected {len(FEATURES)}")
        for w, b in zip(self.weights, self.biases):
            if w.shape[0] != b.shape[0]:
                raise ValueError("weight and bias shapes disagree")
        for w_in, w_out in zip(self.weights, self.weights[1:]):
            if w_out.shape[1] != w_in.shape[0]:
                raise ValueError("layer shapes do not chain")
        if self.weights[-1].shape[0] != 1:
            raise UnsupportedModelError(f"network has {self.weights[-1].shape[0]} outputs; only single-output models score events")

    def score(self, x: np.ndarray) -> np.ndarray:
        h = np.asarray(x, dtype=np.float64)
        last = len(self.weights) - 1
        for i, (w, b) in enumerate(zip(self.weights, self.biases)):
            h = h @ w.T + b
            if i < last:
                h = np.maximum(h, 0.0)
        return 1.0 / (1.0 + np.exp(-h[:, 0]))

    @classmethod
    def from_tensors(cls, tensors: dict[str, np.ndarray]) -> DenseNetwork:
        missing = [t for t in TENSORS if t not in tensors]
        if missing:
            raise ValueError(f"model lacks tensors {missing}")
        return cls(tuple(np.asarray(tensors[f"fc{i}.weight"], dtype=np.float64) for i in (1, 2, 3)),
                   tuple(np.asarray(tensors[f"fc{i}.bias"], dtype=np.float64) for i in (1, 2, 3)))

    def tensors(self) -> dict[str, np.ndarray]:
        arrays = {}
        for i, (w, b) in enumerate(zip(self.weights, self.biases), start=1):
            arrays[f"fc{i}.weight"], arrays[f"fc{i}.bias"] = w, b
        return arrays

    def to_npz_bytes(self) -> bytes:
        buf = io.BytesIO()
        np.savez(buf, **self.tensors())
        return buf.getvalue()

    @classmethod
    def from_npz_bytes(cls, data: bytes) -> DenseNetwork:
        with np.load(io.BytesIO(data)) as z:
            return cls.from_tensors({k: z[k] for k in z.files})


def load_network(spark: SparkSession, data_dir: str) -> DenseNetwork:
    """Read the parameter table; its size is checked before anything reaches the driver."""
    params = tables.read_table(spark, data_dir, tables.MODEL_PARAMS)
    size = params.select(F.sum(F.size("values")).alias("n"), F.count("*").alias("rows")).first()
    if size["rows"] > 64 or (size["n"] or 0) > MAX_PARAMETERS:
        raise ValueError(f"parameter table too large to ship: {size['rows']} tensors, {size['n']} values")
    tensors = {}
    for row in params.select("tensor", "shape", "values").collect():
        tensors[row["tensor"]] = np.asarray(row["values"], dtype=np.float32).reshape(row["shape"])
    return DenseNetwork.from_tensors(tensors)


def read_model_file(spark: SparkSession, path: str) -> DenseNetwork:
    """Load a ``.npz`` model through Spark's file readers and validate it on the driver."""
    files = spark.read.format("binaryFile").load(path)
    meta = files.select("length").collect()
    if len(meta) != 1:
        raise ValueError(f"expected one model file at {path}, found {len(meta)}")
    if meta[0]["length"] > MAX_MODEL_BYTES:
        raise ValueError(f"model file at {path} is larger than {MAX_MODEL_BYTES} bytes")
    return DenseNetwork.from_npz_bytes(bytes(files.select("content").first()["content"]))


def write_model_file(spark: SparkSession, network: DenseNetwork, path: str) -> str:
    """Save a network as ``.npz`` through the JVM file system API (works on any cluster FS)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(network.to_npz_bytes()))
    finally:
        out.close()
    return path


def broadcast_network(spark: SparkSession, network: DenseNetwork):
    """Broadcast a network's tensors (plain arrays), so each worker loads them once."""
    return spark.sparkContext.broadcast(network.tensors())


_WORKER_MODELS: dict = {}


def resolve_model(model_or_broadcast):
    """The model itself, or the network rebuilt once per worker from a broadcast."""
    if not hasattr(model_or_broadcast, "value"):
        return model_or_broadcast
    key = id(model_or_broadcast)
    if key not in _WORKER_MODELS:
        _WORKER_MODELS[key] = DenseNetwork.from_tensors(model_or_broadcast.value)
    return _WORKER_MODELS[key]


def feature_columns(getter: Callable[[str], Column]) -> list[Column]:
    """The nine inputs in order; missing or null values are 0.0."""
    return [F.coalesce(getter(f).cast("double"), F.lit(0.0)) for f in FEATURES]


def score_udf(network_or_broadcast) -> Callable[..., Column]:
    """A vectorised UDF scoring nine feature columns with a network (or a broadcast of one)."""

    @F.pandas_udf("double")
    def score(hr: pd.Series, temp: pd.Series, o2: pd.Series, sys: pd.Series, dia: pd.Series,
              hrv: pd.Series, age: pd.Series, weight: pd.Series, height: pd.Series) -> pd.Series:
        net = resolve_model(network_or_broadcast)
        x = np.column_stack([s.to_numpy(dtype=np.float64, na_value=0.0)
                             for s in (hr, temp, o2, sys, dia, hrv, age, weight, height)])
        return pd.Series(net.score(x))

    return score


def score_columns(df: DataFrame, network_or_broadcast, getter: Callable[[str], Column] | None = None,
                  out: str = "score") -> DataFrame:
    getter = getter or F.col
    return df.withColumn(out, score_udf(network_or_broadcast)(*feature_columns(getter)))


def classify(score: Column, threshold: float = ANOMALY_THRESHOLD) -> Column:
    """``struct<anomaly, score, risk_level>``: anomalous when strictly above the threshold."""
    anomaly = score > F.lit(threshold)
    return F.struct(anomaly.alias("anomaly"), score.alias("score"),
                    F.when(anomaly, F.lit("high")).otherwise(F.lit("low")).alias("risk_level"))


BatchModel = Callable[[np.ndarray], np.ndarray]


def batch_scoring_udf(model_or_broadcast) -> Callable[[Column], Column]:
    """Score whole batches (``array<array<double>>`` of features) with failure isolation.

    A model that raises on a batch gives that batch's events the default
    prediction (score 0.0) and sets ``failed``; other batches are unaffected.
    """

    @F.pandas_udf("struct<scores:array<double>,failed:boolean>")
    def score_batches(batches: pd.Series) -> pd.DataFrame:
        model = resolve_model(model_or_broadcast)
        fn = model.score if hasattr(model, "score") else model
        mats = [np.asarray([np.asarray(e, dtype=np.float64) for e in b], dtype=np.float64).reshape(-1, len(FEATURES))
                for b in batches]
        sizes = [m.shape[0] for m in mats]
        scores, failed = [], []
        try:
            flat = np.asarray(fn(np.vstack(mats) if mats else np.zeros((0, len(FEATURES)))), dtype=np.float64)
            if flat.shape != (sum(sizes),):
                raise ValueError("model returned a wrong number of scores")
            bounds = np.cumsum([0] + sizes)
            scores = [flat[bounds[i]:bounds[i + 1]].tolist() for i in range(len(mats))]
            failed = [False] * len(mats)
        except Exception:
            for m in mats:                        # isolate the failing batches
                try:
                    s = np.asarray(fn(m), dtype=np.float64)
                    if s.shape != (m.shape[0],):
                        raise ValueError("model returned a wrong number of scores")
                    scores.append(s.tolist())
                    failed.append(False)
                except Exception:
                    scores.append([0.0] * m.shape[0])
                    failed.append(True)
        return pd.DataFrame({"scores": scores, "failed": failed})

    return score_batches


def failing_model(_: np.ndarray) -> np.ndarray:
    """A model that fails on every batch; used to exercise the default predictions."""
    raise RuntimeError("model failure")
