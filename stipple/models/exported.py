"""Inference with networks exported to ONNX from any framework."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stipple.constants import FRAME_SIZE, NUM_OUTPUTS
from stipple.functions import raster
from stipple.models.base import ModelUnavailable


@dataclass(frozen=True)
class ExportedNetwork:
    """An ONNX ``Scorer`` that maps standardised frames (n, 1, 224, 224) to outputs (n, 136).

    Only the serialized model is sent to executors. Python workers cache broadcast values across
    tasks, so each worker creates the inference session once.
    """

    content: bytes

    @property
    def nbytes(self) -> int:
        return len(self.content)

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one worker per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.content, options, ["CPUExecutionProvider"]
        )

    def __call__(self, frames: np.ndarray) -> np.ndarray:
        input_feed = {
            self._session.get_inputs()[0].name: raster.standardize(frames)[:, None]
        }
        (outputs,) = self._session.run(None, input_feed)
        return outputs


def load_exported_network(content: bytes) -> ExportedNetwork:
    """Load an ONNX model, validating it on blank frames to fail fast before any task starts."""
    test_network = ExportedNetwork(content)
    for batch_size in (1, 2):
        try:
            outputs = test_network(
                np.zeros((batch_size, FRAME_SIZE, FRAME_SIZE), np.uint8)
            )
        except Exception as error:
            raise ModelUnavailable(
                f"the exported network does not run: {error}"
            ) from error
        if outputs.shape != (batch_size, NUM_OUTPUTS) or outputs.dtype != np.float32:
            raise ModelUnavailable(
                f"the exported network gives {outputs.dtype} {outputs.shape}"
            )
    return ExportedNetwork(content)
