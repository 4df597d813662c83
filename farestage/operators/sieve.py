"""Pre-filter wide rows so that only the few candidates for a join or aggregation are shuffled.

The relevant keys are added to a Bloom filter, stored as a broadcast table of at most ``WORDS``
rows. There are no false negatives. False positives still go through the caller's exact join or
aggregation, so a saturated filter increases run time but does not affect memory or correctness.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

from farestage.scratch import materialize

# Filter size in 64-bit words. The false positive rate is about 5% with ten million keys.
WORDS = 2**20

_HASH = "sieve_hash"
_WORD = "sieve_word"
_BITS = "sieve_bits"
_OWN_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH}, {n}) & 63))" for n in (40, 46, 52)
)


def split_repeats(
    rows: DataFrame, keys: Sequence[str], spark: SparkSession | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates on ``keys`` and rows that are definitely unique.

    ``rows`` is eagerly materialized once, preserving its order. Only one hash per row is shuffled.
    The results are bound to ``spark``, which defaults to the session of ``rows``.
    """
    hashed = materialize(
        rows.withColumn(_HASH, xxhash64(*keys)), spark, compression="zstd"
    )
    return _split_by_hash(
        hashed, hashed.groupBy(_HASH).count().filter(col("count") > 1)
    )


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches with ``lookup`` on ``keys`` and definite non-matches.

    Matching is null-safe. Both results read ``rows``, so it should already be materialized.
    """
    # Cast to the same key types, since equal numbers of different types hash differently.
    cast_keys = (col(key).try_cast(rows.schema[key].dataType) for key in keys)
    lookup_hashes = lookup.select(xxhash64(*cast_keys).alias(_HASH))
    return _split_by_hash(rows.withColumn(_HASH, xxhash64(*keys)), lookup_hashes)


def _split_by_hash(
    hashed: DataFrame, lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index = pmod(_HASH, WORDS)
    bitmask = expr(_OWN_BITS)
    bloom_filter = materialize(
        lookup_hashes.groupBy(word_index.alias(_WORD)).agg(bit_or(bitmask).alias(_BITS))
    )
    might_contain = (word_index == col(_WORD)) & (
        col(_BITS).bitwiseAND(bitmask) == bitmask
    )
    candidates, unmatched = (
        hashed.join(broadcast(bloom_filter), might_contain, how).drop(_HASH)
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched
