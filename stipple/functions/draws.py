"""Deterministic pseudo-random numbers derived from a row's key.

``rand`` and ``randomSplit`` depend on how rows are partitioned. These values come from an MD5
digest of the seed, a salt and the key, so they are reproducible across task retries, file
layouts and any other engine that supports MD5.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stipple.constants import SEED


def digest(salt: str, *key: Column | str, seed: int = SEED) -> Column:
    """Hash the seed, salt and key to 32 hex digits; different salts give independent digests."""
    return F.md5(F.concat_ws("|", F.lit(f"{seed}|{salt}"), *key))


def _number(hex_digest: Column, start: int, num_digits: int) -> Column:
    return F.conv(F.substring(hex_digest, start + 1, num_digits), 16, 10).cast("long")


def digest_prefix_value(hex_digest: Column, num_digits: int) -> Column:
    """Parse the leading hex digits as an integer, which is monotonic in the full digest."""
    return _number(hex_digest, 0, num_digits)


def uniform(
    hex_digest: Column, draw_index: int = 0, low: float = 0.0, high: float = 1.0
) -> Column:
    """Draw a uniform value in ``[low, high)``. A digest provides four independent draws, 0 to 3."""
    return low + (high - low) * (
        _number(hex_digest, 8 * draw_index, 8) / float(1 << 32)
    )


def uniform_int(hex_digest: Column, limit: Column) -> Column:
    """Draw a uniform integer in ``[0, limit)``."""
    return digest_prefix_value(hex_digest, 15) % limit
