"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self.steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        # The tiny offset keeps unused weights' moments from decaying into slow subnormal numbers.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        self._weights -= (
            bias_corrected_rate * self._mean / (np.sqrt(self._square) + 1e-6)
        )


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one hidden ReLU layer and one output. Each layer's last row is its bias."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[1] @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, weight_decay: float
    ) -> Iterator[np.ndarray]:
        """Yield the mean cross-entropy gradients for ``hidden`` and then ``output``, including weight decay."""
        inputs, activations = self._layers(features)
        errors = (_sigmoid(activations @ self.output) - labels) / len(labels)
        yield inputs.T @ (np.outer(errors, self.output) * (activations > 0))[
            :, :-1
        ] + weight_decay * self.hidden
        yield activations.T @ errors + weight_decay * self.output

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = _add_bias_column((features - self.centre) / self.scale)
        return inputs, _add_bias_column(np.maximum(inputs @ self.hidden, 0))


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    num_steps: int = 1200,
) -> Network:
    """Fit a network on all examples. With no examples, every predicted probability is 0.5.

    The temperature is calibrated on a held-out fifth of the examples, using a second network trained on the rest.
    """
    holdout_mask = (
        np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    calibration_network = _run_gradient_descent(
        features[~holdout_mask], labels[~holdout_mask], hidden_units, num_steps
    )
    temperature = fit_temperature(
        calibration_network.logits(features[holdout_mask]), labels[holdout_mask]
    )
    return replace(
        _run_gradient_descent(features, labels, hidden_units, num_steps),
        temperature=temperature,
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    Platt's label smoothing prevents overconfidence on small samples.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    losses = [
        np.sum(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _run_gradient_descent(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, num_steps: int
) -> Network:
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    layers = rng.normal(
        0, 0.5 * num_features**-0.5, (num_features + 1, hidden_units)
    ), np.zeros(hidden_units + 1)
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), *layers)
    network = Network(
        features.mean(axis=0, dtype=float),
        features.std(axis=0, dtype=float) + 1e-3,
        *layers
    )
    optimisers = [Adam(layer) for layer in layers]
    for step in range(num_steps):
        batch_indices = rng.integers(len(labels), size=128)
        for optimiser, gradient in zip(
            optimisers,
            list(
                network.gradients(features[batch_indices], labels[batch_indices], 2e-3)
            ),
        ):
            optimiser.step(gradient, 0.01 * (1 - step / num_steps))
    return network


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
