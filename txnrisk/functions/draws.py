"""Seeded, deterministic random values computed by hashing a row's key.

`rand()` depends on partitioning, so it may return different values on another cluster or on a second
pass over the same rows. A hash of the key is stable. Each use has its own salt: otherwise a split made
after undersampling would reuse the same low values and leave one side without safe rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform_draw(key: Column | str, salt: str, seed: int) -> Column:
    """Hash a key to a uniform value in [0, 1). Equal keys, including nulls, get equal values."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(key_hash, 11) / float(1 << 53)


def random_bucket(key: Column | str, salt: str, seed: int, num_buckets: int) -> Column:
    """Hash a key to a uniform integer in [0, `num_buckets`) that increases monotonically with `uniform_draw`."""
    return F.floor(uniform_draw(key, salt, seed) * num_buckets).cast("int")
