"""Hash functions for comparing wide values while shuffling only a few bytes per row."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, sha2, unhex, xxhash64


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash for detecting changes between two versions of a row.

    `xxhash64` skips nulls, so ('a', null) and (null, 'a') would collide without the null markers.
    """
    return xxhash64(*[part for name in columns for part in (isnull(name), col(name))])


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, which is wide enough to serve as a unique key at any scale."""
    return unhex(sha2(text, 256))
