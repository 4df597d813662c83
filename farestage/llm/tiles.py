"""Distribute pairwise comparisons within arbitrarily large groups across bounded-size tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from farestage.scratch import materialize


def assign_tile_pairs(
    df: DataFrame, group_col: str, is_active: Column, weight: Column
) -> DataFrame:
    """Assign tile pairs so each active row is paired once with every other row in its group.

    Active and passive rows are hash-partitioned by ``node`` into separate tiles, each with a total
    ``weight`` of at most about 1; active tiles are numbered first. Each row is assigned a ``tile``
    and replicated for every (``low_tile``, ``high_tile``) pair that includes it. Passive tiles are
    never paired with each other. ``df`` is read twice, so it should already be materialized.
    """

    def count_tiles(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0.0)))

    tile_counts = df.groupBy(group_col).agg(
        count_tiles(is_active).alias("active_tiles"),
        count_tiles(~is_active).alias("passive_tiles"),
    )
    n_active = col("active_tiles")
    n_passive = col("passive_tiles")
    node_hash = xxhash64("node")
    tile = when(is_active, pmod(node_hash, n_active)).otherwise(
        n_active + pmod(node_hash, n_passive)
    )
    n_partners = when(is_active, n_active + n_passive).otherwise(n_active)
    return (
        df.join(materialize(tile_counts.filter(n_active > 0)), group_col)
        .withColumn("tile", tile)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("low_tile", least("tile", "partner"))
        .withColumn("high_tile", greatest("tile", "partner"))
        .drop("partner", "active_tiles", "passive_tiles")
    )
