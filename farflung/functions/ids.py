"""Deterministic bucketing and pseudorandom values derived from row ids."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from farflung.arguments import require_positive

# Default seed for all random sampling.
DEFAULT_SEED = 1237327


def bucket_of(id_column: Column | str, buckets: Column | int) -> Column:
    """Return the id modulo ``buckets``, always non-negative: id -7 maps to bucket 9 of 16."""
    if not isinstance(buckets, Column):
        require_positive(buckets=buckets)
    return pmod(id_column, lit(buckets)).cast("long")


def hash_bucket_of(id_column: Column | str, buckets: Column | int) -> Column:
    """Bucket by the hash of the id, which avoids skew when ids are strided or clustered."""
    return bucket_of(xxhash64(id_column), buckets)


def uniform_hash(id_column: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the id to a pseudorandom value in [0, 1) that is stable across runs and retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed).cast("long"), id_column), 11)
    return bits / float(1 << 53)
