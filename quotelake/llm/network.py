"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_TRAINING_STEPS = 3000
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-2
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999

_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)
# Clip features at this many standard deviations; more extreme values add no information.
_MAX_DEVIATION = 8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, hidden: int, seed: int
    ) -> "Network":
        """Train on a stratified 80% of the rows and calibrate the temperature on the rest.

        If either class is missing, the model always predicts the smoothed prior of label 1.
        """
        num_features = features.shape[1]
        prior_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        rng = np.random.default_rng(seed)
        first_layer = rng.normal(
            0, num_features**-0.5, (num_features, hidden)
        ), np.zeros(hidden)
        if len(np.unique(labels)) < 2:
            return cls(
                np.zeros(num_features),
                np.ones(num_features),
                *first_layer,
                np.zeros(hidden),
                prior_logit
            )

        scaling = features.mean(axis=0), features.std(axis=0) + 1e-6
        network = cls(*scaling, *first_layer, np.zeros(hidden), prior_logit)
        is_holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            class_indices = np.flatnonzero(labels == label)
            is_holdout[class_indices[_CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY]] = (
                True
            )
        network._descend(
            network._standardise(features[~is_holdout]), labels[~is_holdout], rng
        )
        logits = network.logits(features[is_holdout])
        return replace(network, temperature=fit_temperature(logits, labels[is_holdout]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            self._hidden(self._standardise(features)) @ self.output_weights
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def _standardise(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.spread, -_MAX_DEVIATION, _MAX_DEVIATION
        )

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise the cross-entropy loss with Adam, updating the weights in place."""
        weights = (
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        )
        moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            learning_rate = _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1))
            learning_rate *= (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
            gradients = self._gradients(inputs[batch], labels[batch])
            for weight, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments
            ):
                first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
                weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hidden = self._hidden(inputs)
        errors = (
            sigmoid(hidden @ self.output_weights + self.output_bias) - labels
        ) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return (
            inputs.T @ hidden_errors + _WEIGHT_DECAY * self.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * self.output_weights,
            errors.sum(keepdims=True),
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no labels.

    Targets use Laplace smoothing so that a few easy examples do not cause overconfidence.
    """
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
    return float(_TEMPERATURES[losses.argmin()])
