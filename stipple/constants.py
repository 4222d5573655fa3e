"""Constants that must be consistent across datasets, models and dashboards."""

# Sample geometry: keypoints per face, model output size, and side length of the model input.
NUM_POINTS = 68
NUM_OUTPUTS = 2 * NUM_POINTS
FRAME_SIZE = 224

# Base directory for relative image paths in annotation files.
IMAGE_ROOT = "faces"

# Train/validation split and the batch size for each split.
SEED = 42
TRAIN = "train"
VALID = "valid"
TRAIN_FRACTION = 0.9
BATCH_SIZES = {TRAIN: 64, VALID: 8}

# Augmentation: maximum rotation in degrees, and maximum brightness and contrast jitter.
MAX_ANGLE = 10
MAX_JITTER = 0.3

# Training hyperparameters, and the metric name for a run's lowest validation loss.
NUM_EPOCHS = 5
LEARNING_RATE = 0.0001
VALIDATION_METRIC = "MSE_Validation_loss"

# Default model registry entry for scoring jobs.
SERVED_NAME = "keypoint_net"
SERVED_VERSION = 1

# Exported candidate network, evaluated alongside the served model.
CANDIDATE_NAME = "deep_points"
CANDIDATE_VERSION = 1

# Token usage per scored image: one input token per 16x16 patch, one output token per keypoint.
INPUT_TOKENS = 196
OUTPUT_TOKENS = 68
