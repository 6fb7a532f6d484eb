"""Digests and hash-based pseudorandom values.

Each value depends only on the seed and the row's contents, so it is deterministic regardless of
partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketmill.functions.columns import ColumnOrName


def random_key(seed: int, namespace: str, *key_columns: ColumnOrName) -> Column:
    """Return a uniformly distributed 64-bit value. Different namespaces produce independent values."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *key_columns)


def random_fraction(seed: int, namespace: str, *key_columns: ColumnOrName) -> Column:
    """Return a uniformly distributed value between 0 and 1."""
    return random_key(seed, namespace, *key_columns) / 2.0**64 + 0.5


def random_order(seed: int, namespace: str, *key_columns: ColumnOrName) -> list[Column]:
    """Return pseudorandom sort keys, using 128 bits in total to avoid ties between distinct rows.

    Spark's hash functions skip nulls, so null flags are added to keep (null, 'a') and ('a', null) from colliding.
    """
    hash_inputs = [*key_columns, *map(F.isnull, key_columns)]
    return [
        random_key(seed, namespace, *hash_inputs),
        random_key(seed, f"{namespace} tie", *hash_inputs),
    ]


def digest(*text_columns: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle in place of the text. Null and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.array(*text_columns)), 256))
