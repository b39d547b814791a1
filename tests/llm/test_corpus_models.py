"""Text classifiers on held-out rows."""

import pandas as pd
import pytest

from wardwatch.llm import quality, toxicity
from wardwatch.llm.trees import fit_trees


@pytest.mark.parametrize(("scores", "label", "least"), [
    (quality.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_at_0_1, scores, label, least):
    got = scores(spark, data_at_0_1).toPandas()
    labels = pd.read_parquet(f"{data_at_0_1}/labels.parquet")
    held = got[got.held_out].merge(labels, on="doc_id")
    assert (held.predicted == held[label]).mean() >= least
    assert got.score.between(0, 1).all()


def test_one_class_or_no_rows_score_alike():
    import numpy as np

    x = np.arange(10.0)[:, None]
    assert len(set(fit_trees(x, np.ones(10)).score(x))) == 1
    assert fit_trees(x[:0], np.ones(0)).score(x).tolist() == [0.5] * 10
