"""Keys and hashes computed from column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for nulls in a surrogate key. Changing it would invalidate stored keys.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns cast to strings and joined with '-'. Never null."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PLACEHOLDER))
        for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def pack_key(column: str) -> Column:
    """Pack a hex surrogate key into 16 bytes, halving its shuffle size.

    Any other string is encoded as more than 16 bytes, so distinct inputs never collide.
    """
    key, digest = F.col(column), F.unhex(column)
    is_digest = (F.octet_length(key) == 32) & (F.lower(F.hex(digest)) == key)
    return F.when(is_digest, digest).otherwise(
        F.concat(F.lit(bytes(17)), key.cast("binary"))
    )


def fingerprint(*columns: str) -> Column:
    """Return a fast 64-bit hash that, unlike `xxhash64`, distinguishes (1, null) from (null, 1)."""
    return F.xxhash64(*columns, *[F.isnull(name) for name in columns])
