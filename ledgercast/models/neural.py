"""Data-parallel training of a small dense regression network, which MLlib does not provide.

In each round, every shard runs mini-batch Adam from the same initial state, and the results are averaged,
weighted by shard size (McMahan et al., 2017, "Communication-efficient learning of deep networks from
decentralized data"). Shards send back only training state, never their rows.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.models.network import Adam, Network, Random
from ledgercast.models.shards import (
    MERGE_FAN_IN,
    as_floats,
    as_matrix,
    count_tasks,
    iter_shards,
    shard_by_user,
    ship_package,
    summarize,
)
from ledgercast.operators.users import SEED, with_tail_split
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import small_table

# A shard's parameters are larger than its data, so a task trains up to this many shards and sends only their average.
_TASK_SHARDS = 64
# Call overhead dominates on a small batch, so training steps are vectorized across this many shards.
_STACK_SHARDS = 8


@dataclass(frozen=True)
class NeuralSettings:
    """Each replica trains on a shard of about ``shard_users``, and all are averaged every ``average_every`` epochs."""

    epochs: int = 100
    batch_size: int = 32
    learning_rate: float = 0.001
    seed: int = SEED
    shard_users: int = 800
    average_every: int = 4


@dataclass(frozen=True)
class _Progress:
    """Training state after a round, averaged over shards with ``n_users`` users in total.

    ``snapshots`` and ``errors`` (MAE, MSE) have one row per epoch; ``moments`` holds Adam's moment estimates.
    """

    n_users: int
    snapshots: np.ndarray
    errors: np.ndarray
    moments: np.ndarray
    steps: float

    def __add__(self, other: "_Progress") -> "_Progress":
        n_users = self.n_users + other.n_users
        pairs = zip(self._averaged(), other._averaged())
        return _Progress(
            n_users,
            *(
                left + (right - left) * (other.n_users / n_users)
                for left, right in pairs
            ),
        )

    def _averaged(self) -> tuple:
        return self.snapshots, self.errors, self.moments, self.steps


def _compute_gradients(
    network: Network,
    gradient: Network,
    features: np.ndarray,
    labels: np.ndarray,
    rng: Random,
) -> tuple[np.ndarray, np.ndarray]:
    """Fill ``gradient`` in place for a batch or stack of batches; return the errors and batch statistics."""
    outputs, trace = network.forward(features, rng)
    errors = (outputs - labels).astype(np.float32)
    network.backward(errors, trace, gradient)
    return errors, np.concatenate(network.statistics, axis=-1)


class _Replica:
    """A model replica that trains on one shard and records its parameters and losses after each epoch."""

    def __init__(
        self,
        shard: pa.RecordBatch,
        parameters: np.ndarray,
        gradients: np.ndarray,
        optimizer: Adam,
    ):
        self.features = as_matrix(shard["features"])
        self.labels = shard["label"].to_numpy()
        self._network, self._gradient = (
            Network(self.features.shape[1], vector)
            for vector in (parameters, gradients)
        )
        self._shard = shard["shard"][0].as_py()
        self._adam = optimizer
        self._snapshots = []
        self._losses = []

    def start_epoch(self, seed: int, epoch: int) -> None:
        self.random = np.random.default_rng([seed, epoch, self._shard])
        self.order, self._met = self.random.permutation(len(self.labels)), []

    def step(self, errors: np.ndarray, statistics: np.ndarray) -> None:
        self._adam.update(self._network, self._gradient)
        self._met.append((errors, statistics))

    def finish_epoch(self, batch_size: int) -> None:
        """Train on the remaining batches, then record the epoch's training MAE, MSE and parameters."""
        network = self._network
        for offset in range(len(self._met) * batch_size, len(self.order), batch_size):
            indices = self.order[offset : offset + batch_size]
            self.step(
                *_compute_gradients(
                    network,
                    self._gradient,
                    self.features[indices],
                    self.labels[indices],
                    self.random,
                )
            )
        errors, statistics = map(np.concatenate, zip(*self._met))
        # Normalize with median batch statistics at inference; the pooled account's batch would skew a mean.
        ends = np.cumsum([buffer.size for buffer in network.statistics])
        for buffer, median in zip(
            network.statistics, np.split(np.median(statistics, axis=0), ends)
        ):
            buffer[:] = median
        errors = errors[self.order.argsort()]
        self._losses.append(
            (np.abs(errors).mean(dtype=float), np.square(errors, dtype=float).mean())
        )
        self._snapshots.append(network.vector.copy())

    def progress(self) -> _Progress:
        snapshots = np.array(self._snapshots)
        losses = np.array(self._losses)
        return _Progress(
            len(self.labels), snapshots, losses, self._adam.moments, self._adam.steps
        )


def _train_stack(
    start: _Progress,
    epochs: range,
    settings: NeuralSettings,
    shards: Sequence[pa.RecordBatch],
) -> list[_Progress]:
    """Train an independent replica per shard, vectorizing across replicas while all have a full batch."""
    n_features = len(shards[0]["features"][0])
    batch_size = settings.batch_size
    stacked_network = Network(
        n_features, np.tile(start.snapshots[-1], (len(shards), 1))
    )
    gradients = Network(n_features, np.zeros_like(stacked_network.vector))
    optimizers = [
        Adam(settings.learning_rate, start.moments.copy(), round(start.steps))
        for _ in shards
    ]
    replicas = list(
        map(_Replica, shards, stacked_network.vector, gradients.vector, optimizers)
    )
    for epoch in epochs:
        for replica in replicas:
            replica.start_epoch(settings.seed, epoch)
        for end in range(batch_size, min(map(len, shards)) + 1, batch_size):
            features = np.array(
                [
                    replica.features[replica.order[end - batch_size : end]]
                    for replica in replicas
                ]
            )
            labels = np.array(
                [
                    replica.labels[replica.order[end - batch_size : end]]
                    for replica in replicas
                ]
            )
            batch_results = _compute_gradients(
                stacked_network,
                gradients,
                features,
                labels,
                [replica.random for replica in replicas],
            )
            for replica, errors, statistics in zip(replicas, *batch_results):
                replica.step(errors, statistics)
        for replica in replicas:
            replica.finish_epoch(batch_size)
    return [replica.progress() for replica in replicas]


def _train_shards(
    start: _Progress,
    epochs: range,
    settings: NeuralSettings,
    batches: Iterator[pa.RecordBatch],
) -> _Progress:
    def train_in_stacks(shards: Iterator[pa.RecordBatch]) -> Iterator[_Progress]:
        while stack := list(islice(shards, _STACK_SHARDS)):
            yield from _train_stack(start, epochs, settings, stack)

    return reduce(operator.add, train_in_stacks(iter_shards(batches)))


def _validate_shard(
    snapshots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return the sums of absolute and squared errors for each epoch's parameter snapshot."""
    sums = np.zeros((len(snapshots), 2))
    for batch in batches:
        features = as_matrix(batch["features"])
        labels = batch["label"].to_numpy()
        for epoch, parameters in enumerate(snapshots):
            errors = (
                Network(features.shape[1], parameters).forward(features)[0] - labels
            )
            sums[epoch] += np.abs(errors).sum(), errors @ errors
    return sums


@dataclass(frozen=True)
class NeuralModel:
    """A trained network. ``history`` holds training and validation loss and MSE for every epoch."""

    parameters: np.ndarray
    history: list[list[float]]

    @classmethod
    def load(cls, folder: Folder) -> "NeuralModel":
        saved = folder.require_document("neural.json", "neural model")
        return cls(np.float32(saved["parameters"]), saved["history"])

    def save(self, folder: Folder) -> None:
        folder.write_document(
            "neural.json",
            {"parameters": self.parameters.tolist(), "history": self.history},
        )

    def history_table(self, spark: SparkSession) -> DataFrame:
        schema = "epoch int, loss double, mse double, validation_loss double, validation_mse double"
        return small_table(
            spark,
            [(epoch, *row) for epoch, row in enumerate(self.history, start=1)],
            schema,
        )

    def predict(
        self, users: DataFrame, features: str = "features", output: str = "prediction"
    ) -> DataFrame:
        @F.arrow_udf("double")
        def score(vectors: pa.Array) -> pa.Array:
            matrix = as_matrix(vectors)
            return pa.array(
                Network(matrix.shape[1], self.parameters).forward(matrix)[0]
            )

        ship_package(users.sparkSession)
        return users.withColumn(output, score(features))


def fit_neural(
    users: DataFrame, settings: NeuralSettings = NeuralSettings()
) -> NeuralModel:
    """Fit ``label`` on ``features`` with MAE loss, holding out the last 20% by ``user_id`` for validation."""
    n_train, n_validation, first_validation_id = (
        with_tail_split(users.select("user_id"))
        .selectExpr(
            "count_if(split = 'train')",
            "count_if(split = 'validation')",
            "min(user_id) FILTER (WHERE split = 'validation')",
        )
        .first()
    )
    if not n_train:
        raise ValueError("There are no users to train on.")
    rows = users.select("user_id", as_floats("features"), "label")
    n_shards = math.ceil(n_train / settings.shard_users)
    n_tasks = (
        count_tasks(n_shards, _TASK_SHARDS) if n_shards > MERGE_FAN_IN else n_shards
    )
    train = shard_by_user(
        rows.filter(F.col("user_id") < first_validation_id), n_shards, n_tasks
    )
    validation = rows.filter(F.col("user_id") >= first_validation_id).drop("user_id")

    n_features = train.select(F.size("features")).first()[0]
    initial = Network.random(n_features, settings.seed).vector
    rounds = [
        _Progress(
            0,
            initial[None],
            np.zeros((0, 2)),
            np.zeros((2, len(initial)), np.float32),
            0,
        )
    ]
    for first_epoch in range(0, settings.epochs, settings.average_every):
        epochs = range(
            first_epoch, min(first_epoch + settings.average_every, settings.epochs)
        )
        rounds.append(
            summarize(
                train,
                partial(_train_shards, rounds[-1], epochs, settings),
                n_partitions=n_tasks,
            )
        )

    snapshots = np.concatenate([progress.snapshots for progress in rounds[1:]])
    validation_error_sums = summarize(validation, partial(_validate_shard, snapshots))
    history = np.hstack(
        [
            np.concatenate([progress.errors for progress in rounds]),
            validation_error_sums / n_validation,
        ]
    )
    history[:, [0, 2]] += [
        [Network(n_features, parameters).penalty()] for parameters in snapshots
    ]
    return NeuralModel(snapshots[-1], history.tolist())
