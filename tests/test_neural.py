import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgercast.models import neural
from ledgercast.models.neural import NeuralSettings, fit_neural
from tests.samples import make_nonlinear_data, collect_predictions, make_training_df


@pytest.mark.parametrize("pooled_size", [1, 1e5])
def test_sharded_training_outperforms_mean_baseline(spark, pooled_size):
    features, labels = make_nonlinear_data(2500)
    features[0], labels[0] = features[0] * pooled_size, labels[0] * pooled_size
    model = fit_neural(
        make_training_df(spark, features, labels), NeuralSettings(epochs=30)
    )
    features, labels = make_nonlinear_data(500, seed=1)
    errors = (
        collect_predictions(model, make_training_df(spark, features, labels)) - labels
    )
    assert np.median(np.abs(errors)) < 0.3 * np.median(np.abs(labels - labels.mean()))


def test_averaged_parameters_are_independent_of_shards_per_task(spark, monkeypatch):
    train_df = make_training_df(spark, *make_nonlinear_data(1000))
    settings = NeuralSettings(epochs=2, shard_users=40)
    original_summarize = neural.summarize
    task_counts = []

    def summarize_spy(df, *args, **kwargs):
        task_counts.append(df.rdd.getNumPartitions())
        return original_summarize(df, *args, **kwargs)

    monkeypatch.setattr(neural, "summarize", summarize_spy)
    multi_shard_model = fit_neural(train_df, settings)
    assert task_counts[0] == 12
    monkeypatch.setattr(neural, "_TASK_SHARDS", 1)
    assert multi_shard_model.parameters == pytest.approx(
        fit_neural(train_df, settings).parameters, abs=1e-5
    )
    assert task_counts[2] == 20
