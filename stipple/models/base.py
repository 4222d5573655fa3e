"""Model interfaces used by training and scoring jobs."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np


class ModelUnavailable(LookupError):
    """Raised when a model is not registered or its weights cannot be loaded."""


class Network(Protocol):
    """A stateless model architecture. Weights are always passed in as one flat vector."""

    input_type: type[np.generic]

    def encode(self, frames: np.ndarray) -> np.ndarray:
        """Encode a frame, or each frame in a batch, as a flat, weight-independent input vector."""

    def initial_weights(self, mean_target: np.ndarray, seed: int) -> np.ndarray:
        """Return initial training weights that predict the mean target."""

    def predict(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return one row of predictions per input row."""

    def loss_and_gradient(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the batch's mean squared error and its gradient with respect to the weights."""


class Scorer(Protocol):
    """A serializable callable that predicts centred coordinates from frames on executors."""

    @property
    def nbytes(self) -> int:
        """Size in bytes, checked before broadcasting."""

    def __call__(self, frames: np.ndarray) -> np.ndarray:
        """Return one output row (x0, y0, x1, y1, ...) per frame in a batch of 8-bit frames."""


@dataclass(frozen=True, eq=False)
class Model:
    """A network with fixed weights that implements ``Scorer``."""

    network: Network
    weights: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.weights.nbytes

    def __call__(self, frames: np.ndarray) -> np.ndarray:
        return self.network.predict(self.weights, self.network.encode(frames))
