"""Input table readers and model loaders shared across jobs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from stipple.cluster import repartition_small_input
from stipple.models.base import Model, ModelUnavailable, Scorer
from stipple.models.linear import linear_model
from stipple.operators import registry
from stipple.operators.annotations import valid_annotations
from stipple.operators.samples import readable_images, join_images
from stipple.sources.tables import read_optional_table, read_table

log = logging.getLogger("stipple")


def read_valid_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the annotation table."""
    return valid_annotations(read_table(spark, data_dir, "face_annotations"))


def load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readable rows of the image table, partitioned for image processing."""
    return repartition_small_input(
        readable_images(read_table(spark, data_dir, "face_images")), "image_path"
    )


def read_annotations_with_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid annotations and inner join them to their readable images."""
    annotations, images = (
        read_table(spark, data_dir, t) for t in ("face_annotations", "face_images")
    )
    return join_images(valid_annotations(annotations), images, census=annotations)


def _load_scorer(
    spark: SparkSession, data_dir: str, entry: Row, weights: list[float] | None
) -> Scorer:
    if weights is not None:
        return linear_model(weights)
    networks = read_optional_table(spark, data_dir, "exported_networks")
    return registry.load_exported(networks, entry.model_name, entry.model_version)


def registered_model(
    spark: SparkSession, data_dir: str, name: str, version: int
) -> Scorer:
    """Load a model version from its registry weights, or its exported network if it has none."""
    entry = registry.find_entry(
        read_table(spark, data_dir, "model_versions"), name, version
    )
    return _load_scorer(spark, data_dir, entry, entry.weights)


def best_model(spark: SparkSession, data_dir: str, name: str, version: int) -> Scorer:
    """Load a model version from its run's best checkpoint if saved, otherwise as registered."""
    entry = registry.find_entry(
        read_table(spark, data_dir, "model_versions"), name, version
    )
    logs = (
        read_table(spark, data_dir, table) for table in ("step_log", "epoch_weights")
    )
    return _load_scorer(spark, data_dir, entry, registry.best_weights(entry, *logs))


def require_trainable(model: Scorer) -> Model:
    """Return the model, or raise ``ModelUnavailable`` for an inference-only exported network."""
    if not isinstance(model, Model):
        raise ModelUnavailable("an exported network cannot be trained here")
    return model


def load_if_available(loader: Callable[..., Scorer], *args: object) -> Scorer | None:
    """Load a model, or return None if it is unavailable so that services can still respond."""
    try:
        return loader(*args)
    except ModelUnavailable as error:
        log.error("every request will fail: %s", error)
        return None
