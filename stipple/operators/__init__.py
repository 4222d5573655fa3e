"""DataFrame transformations that are independent of table storage locations.

Each kind of input has a set of required columns; other columns pass through.

* Annotations: stored rows with ``crops`` and ``landmarks``, or, after validation, with ``box`` and
  ``coordinates``.
* Images: rows with ``height``, ``width`` and ``pixels``. Depending on the operator, these are
  either all stored images or only the readable ones.
* Annotated images: validated annotations joined to their images.
* Scored rows: validated annotations with a model's ``raw_output``.

Two optional columns affect operator behaviour: ``angle`` rotates a row's target points, and
``epoch`` is part of the seed for its random values.
"""
