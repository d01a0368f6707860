"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

RANK = 8
LEARNING_RATE = 0.03
WEIGHT_DECAY = 1e-3
INIT_SCALE = 0.01

# Training stops when an epoch improves the mean loss by less than TOLERANCE. Small samples are repeated within an
# epoch to reach MIN_STEPS_PER_EPOCH.
TOLERANCE = 1e-3
MIN_STEPS_PER_EPOCH = 4000

# A sparse feature vector as (indices, values).
Features = tuple[np.ndarray, np.ndarray]


@dataclass
class FactorisationMachine:
    """A linear model with pairwise feature interactions, each weighted by the dot product of two ``factors`` rows."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, samples: Sequence[Features], labels: Sequence[bool], feature_count: int
    ) -> FactorisationMachine:
        """Minimise the logistic loss with stochastic gradient descent. Training is deterministic.

        With no samples, the model always predicts a probability of 0.5.
        """
        model = cls(
            0.0,
            np.zeros(feature_count, np.float32),
            np.zeros((feature_count, RANK), np.float32),
        )
        if not samples:
            return model
        rng = np.random.default_rng(0)
        model.factors[:] = rng.normal(0, INIT_SCALE, model.factors.shape)
        sample_indices = np.tile(
            np.arange(len(samples)), math.ceil(MIN_STEPS_PER_EPOCH / len(samples))
        )
        previous_loss = math.inf
        loss = math.log(2)
        epoch = 0
        while previous_loss - loss > TOLERANCE:
            epoch += 1
            learning_rate = LEARNING_RATE / epoch
            losses = [
                model._learn(*samples[i], labels[i], learning_rate)
                for i in rng.permutation(sample_indices)
            ]
            previous_loss, loss = loss, float(np.mean(losses))
        return model

    def chance(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Predict the probability of the positive class for one sample.

        The pairwise interactions total half the difference between the squared sum and the sum of squares, so the
        cost is linear in the number of features.
        """
        scaled = self.factors[indices] * values[:, None]
        interactions = (
            np.square(scaled.sum(axis=0)).sum() - np.square(scaled).sum()
        ) / 2
        return (
            1
            + math.tanh((self.bias + self.weights[indices] @ values + interactions) / 2)
        ) / 2

    def _learn(
        self, indices: np.ndarray, values: np.ndarray, label: bool, learning_rate: float
    ) -> float:
        """Run one SGD step on a sample and return its loss before the update."""
        error = self.chance(indices, values) - label
        factors = self.factors[indices]
        gradients = values[:, None] * (values @ factors - values[:, None] * factors)
        self.bias -= learning_rate * error
        self.weights[indices] -= learning_rate * (
            error * values + WEIGHT_DECAY * self.weights[indices]
        )
        self.factors[indices] = factors - learning_rate * (
            error * gradients + WEIGHT_DECAY * factors
        )
        return -math.log(max(1 - abs(error), 1e-12))
