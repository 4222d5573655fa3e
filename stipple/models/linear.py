"""Linear landmark model, with weights small enough to store in the registry.

A frame is tiled into ``grid`` by ``grid`` cells. The features are the standardised cell means in
row-major order, followed by a constant 1 for the intercept. Weight ``j * 136 + o`` is the
coefficient of feature ``j`` for output ``o``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stipple.constants import FRAME_SIZE, NUM_OUTPUTS
from stipple.functions import raster
from stipple.models.base import Model, ModelUnavailable

GRID_BY_WEIGHT_COUNT = {
    (grid * grid + 1) * NUM_OUTPUTS: grid
    for grid in range(1, FRAME_SIZE + 1)
    if FRAME_SIZE % grid == 0
}


@dataclass(frozen=True)
class LinearNetwork:
    """A ``Network`` with one linear layer over cell means."""

    grid: int = 14

    input_type = np.float32

    @property
    def n_features(self) -> int:
        return self.grid * self.grid + 1

    def encode(self, frames: np.ndarray) -> np.ndarray:
        features = np.ones((*frames.shape[:-2], self.n_features))
        features[..., :-1] = raster.cell_means(frames, self.grid)
        return features

    def initial_weights(self, mean_target: np.ndarray, seed: int) -> np.ndarray:
        return np.append(np.zeros((self.n_features - 1) * NUM_OUTPUTS), mean_target)

    def predict(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return inputs @ weights.reshape(self.n_features, -1)

    def loss_and_gradient(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        errors = self.predict(weights, inputs) - targets
        return float(np.mean(errors**2)), (inputs.T @ errors).ravel() * (
            2 / errors.size
        )


def linear_model(weights: Sequence[float | None] | None) -> Model:
    """Build a model from stored weights; raise ``ModelUnavailable`` if missing or invalid."""
    if weights is None or len(weights) not in GRID_BY_WEIGHT_COUNT:
        raise ModelUnavailable("the model's weights are missing or fit no grid size")
    values = np.array(weights, np.float64)
    if not np.isfinite(values).all():
        raise ModelUnavailable("the model's weights are not all finite numbers")
    return Model(LinearNetwork(GRID_BY_WEIGHT_COUNT[len(values)]), values)


@dataclass(frozen=True, eq=False)
class Moments:
    """Sample means of feature-feature products, feature-target products and squared targets.

    A linear model's loss is quadratic in its weights, so these fixed-size sufficient statistics
    give the exact loss and gradient for any weights without another pass over the images.
    """

    n_samples: int
    features: np.ndarray
    mixed: np.ndarray
    targets: np.ndarray

    def mse(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean squared error of each output."""
        weight_matrix = weights.reshape(self.mixed.shape)
        explained = (
            weight_matrix * (2 * self.mixed - self.features @ weight_matrix)
        ).sum(axis=0)
        return np.maximum(self.targets - explained, 0)

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean of ``mse`` with respect to the weights."""
        weight_matrix = weights.reshape(self.mixed.shape)
        return (self.features @ weight_matrix - self.mixed).ravel() * (
            2 / len(self.targets)
        )

    def variance(self) -> np.ndarray:
        """Return each target's population variance, which is the MSE of predicting its mean."""
        return np.maximum(self.targets - self.mixed[-1] ** 2, 0)

    def ridge(self, penalty: float) -> np.ndarray:
        """Solve for the weights that minimise ``mse`` plus an L2 penalty on non-intercept terms."""
        penalties = np.append(np.full(len(self.features) - 1, penalty), 0)
        return np.linalg.solve(self.features + np.diag(penalties), self.mixed).ravel()
