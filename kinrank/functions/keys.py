"""Compact hashes of wide join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, xxhash64

DIGEST_FIELDS = ["high", "low"]


def digest(*values: Column | str) -> Column:
    """Return a 128-bit hash of non-null values. Collision probability is 10^-15 for 10^12 keys."""
    return struct(
        *(
            xxhash64(lit(seed), *values).alias(name)
            for seed, name in enumerate(DIGEST_FIELDS)
        )
    )
