"""The dense network, model files, failure defaults and batch records."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_by
from wardwatch.operators import scoring as S
from wardwatch.plans import inference as I


def manual_score(net, x):
    h = np.asarray(x, float)
    h = np.maximum(h @ net.weights[0].T + net.biases[0], 0)
    h = np.maximum(h @ net.weights[1].T + net.biases[1], 0)
    return 1 / (1 + np.exp(-(h @ net.weights[2].T + net.biases[2])[:, 0]))


def test_network_from_table(spark, sf0001):
    net = S.load_network(spark, sf0001)
    x = np.random.default_rng(3).normal(80, 20, size=(50, 9))
    assert np.allclose(net.score(x), manual_score(net, x))
    assert np.allclose(net.score(x[:1]), manual_score(net, x[:1]))


def test_multi_output_refused():
    w = (np.zeros((4, 9)), np.zeros((2, 4)))
    b = (np.zeros(4), np.zeros(2))
    with pytest.raises(ValueError):
        S.DenseNetwork(w, b)


def test_model_file_round_trip(spark, sf0001, scratch_dir):
    net = S.load_network(spark, sf0001)
    path = S.write_model_file(spark, net, f"{scratch_dir}/m.npz")
    back = S.read_model_file(spark, path)
    x = np.ones((3, 9))
    assert np.allclose(back.score(x), net.score(x))


def test_scores_match_per_event(spark, sf0001):
    net = S.load_network(spark, sf0001)
    feats = rows_by(I.extract_features(spark, sf0001), "partition", "offset", "position")
    scores = rows_by(I.score_mlp(spark, sf0001), "partition", "offset", "position")
    assert feats.keys() == scores.keys()
    keys = sorted(feats)
    x = np.array([feats[k]["features"] for k in keys])
    assert x.shape[1] == 9 and not np.isnan(x).any()
    assert np.allclose([scores[k]["score"] for k in keys], net.score(x))


def test_custom_model_and_fallback(spark, sf0001, scratch_dir):
    net = S.load_network(spark, sf0001)
    path = S.write_model_file(spark, net, f"{scratch_dir}/custom.npz")
    a = rows_by(I.score_custom_model(spark, sf0001, path), "partition", "offset", "position")
    b = rows_by(I.score_mlp(spark, sf0001), "partition", "offset", "position")
    assert all(abs(a[k]["score"] - b[k]["score"]) < 1e-12 and not a[k]["used_fallback"] for k in b)
    fb = I.score_custom_model(spark, sf0001, f"{scratch_dir}/missing.npz", fallback=True)
    assert fb.filter(~F.col("used_fallback")).count() == 0
    with pytest.raises(Exception):
        I.score_custom_model(spark, sf0001, f"{scratch_dir}/missing.npz").count()
    with pytest.raises(FileNotFoundError):
        I.score_custom_model(spark, sf0001, None)
    exported = rows_by(I.score_exported_network(spark, sf0001), "partition", "offset", "position")
    assert exported == a


def test_failure_default(spark, sf0001):
    df = I.score_failure_default(spark, sf0001)
    failing = df.filter("model = 'failing'").collect()
    assert failing and all(r["score_failed"] and set(r["scores"]) == {0.0} and set(r["risk_levels"]) == {"low"}
                           for r in failing)
    network = df.filter("model = 'network'").collect()
    assert len(network) == len(failing) and not any(r["score_failed"] for r in network)


def test_inference_result_laws(spark, sf0001):
    res = I.inference_result(spark, sf0001)
    assert res.filter("size(predictions) != batch_size OR batch_size != events_count").count() == 0
    assert res.filter("exists(predictions, p -> p.anomaly != (p.score > 0.5))").count() == 0


def test_multi_output_model_file_refused_at_load(spark, sf0001, scratch_dir):
    import io

    tensors = S.load_network(spark, sf0001).tensors()
    tensors["fc3.weight"] = np.vstack([tensors["fc3.weight"], tensors["fc3.weight"]])
    tensors["fc3.bias"] = np.concatenate([tensors["fc3.bias"], tensors["fc3.bias"]])
    buf = io.BytesIO()
    np.savez(buf, **tensors)
    path = f"{scratch_dir}/two_outputs.npz"
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())
    with pytest.raises(ValueError, match="outputs"):
        S.read_model_file(spark, path)
    with pytest.raises(ValueError, match="outputs"):
        I.score_custom_model(spark, sf0001, path, fallback=True)


def test_unreadable_model_file_falls_back_on_request(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/broken.npz"
    with open(path, "wb") as fh:
        fh.write(b"not a model")  # deliberately corrupted
    with pytest.raises(Exception):
        I.score_custom_model(spark, sf0001, path)
    assert I.score_custom_model(spark, sf0001, path, fallback=True).filter("used_fallback").count() > 0
