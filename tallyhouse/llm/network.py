"""A two-layer softmax network in NumPy, trained on a bounded sample and small enough to ship to every task."""

from dataclasses import dataclass, replace

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Network:
    """A classifier with standardised inputs, one hidden ReLU layer and temperature-scaled logits."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w_hidden, b_hidden, w_output, b_output = self.layers
        hidden = np.maximum(
            (inputs - self.centre) / self.scale @ w_hidden + b_hidden, 0
        )
        return (hidden @ w_output + b_output) / self.temperature

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return softmax(self.logits(inputs.astype(np.float64)))

    def calibrated(self, inputs: np.ndarray, classes: np.ndarray) -> "Network":
        """Return a copy of the network with the temperature that minimises cross-entropy on held-out examples.

        Label smoothing depends on the sample size, so that a few easy examples do not drive the temperature to 0.
        """
        logits = self.logits(inputs.astype(np.float64)) * self.temperature
        n_classes = logits.shape[1]
        targets = (np.eye(n_classes)[classes] * len(classes) + 1) / (
            len(classes) + n_classes
        )

        def loss(temperature: float) -> float:
            return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

        return replace(
            self, temperature=float(min([1.0, *np.geomspace(0.1, 20, 200)], key=loss))
        )


def fit_network(
    inputs: np.ndarray,
    targets: np.ndarray,
    hidden_units: int,
    steps: int,
    weight_decay: float = 0.0,
    learning_rate: float = 0.01,
    batch_size: int = 256,
) -> Network:
    """Minimise cross-entropy against ``targets`` (one class distribution per row) with Adam, using a fixed seed."""
    rng = np.random.default_rng(0)
    (n_rows, n_features), n_classes = inputs.shape, targets.shape[1]
    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0)
    scale = np.where(std > 1e-6, std, 1)
    inputs = ((inputs - mean) / scale).astype(np.float32, copy=False)
    w_hidden, b_hidden, w_output, b_output = params = (
        rng.normal(0, max(n_features, 1) ** -0.5, (n_features, hidden_units)).astype(
            np.float32
        ),
        np.zeros(hidden_units, np.float32),
        rng.normal(0, hidden_units**-0.5, (hidden_units, n_classes)).astype(np.float32),
        np.zeros(n_classes, np.float32),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, steps + 1):
        rows = rng.integers(n_rows, size=batch_size)
        hidden = np.maximum(inputs[rows] @ w_hidden + b_hidden, 0)
        error = (
            softmax(hidden @ w_output + b_output) - targets[rows].astype(np.float32)
        ) / batch_size
        hidden_error = error @ w_output.T * (hidden > 0)
        gradients = (
            inputs[rows].T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(axis=0),
        )
        step_size = learning_rate * (1 - (step - 1) / steps)
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= step_size * (direction + weight_decay * param * (param.ndim == 2))
    return Network(mean, scale, params)
