"""Stipple: Spark jobs for images annotated with keypoints.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``plans`` and ``streaming`` combine them into jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
