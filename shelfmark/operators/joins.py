"""A many-to-many skew join that salts hot keys to distribute them across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from shelfmark.functions.sql import columns
from shelfmark.operators.lookups import lookup, materialize
from shelfmark.session import get_shuffle_partitions


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 2000
) -> DataFrame:
    """Inner join with salting, so that each tile of a join key has at most about ``tile_rows`` rows per side.

    Adaptive query execution detects skew by input bytes, so it misses keys that are small on both sides but
    produce many pairs. This join splits a hot key's pairs into a grid of tiles and replicates each input row
    across one row or column of that grid.
    """
    keys_df = left.selectExpr(*on, "true AS _left").union(
        right.selectExpr(*on, "false")
    )
    tile_counts_df = keys_df.groupBy(*on).agg(
        *columns(
            f"int(ceil(count_if(_left) / {tile_rows})) AS _left_tiles",
            f"int(ceil(count_if(NOT _left) / {tile_rows})) AS _right_tiles",
        )
    )
    hot_keys_df = materialize(
        tile_counts_df.filter("_left_tiles > 1 OR _right_tiles > 1"), row_bytes=128
    )
    if hot_keys_df.isEmpty():
        return left.join(right, list(on))

    def add_salt(df: DataFrame, hashed_salt: str, replicated_salt: str) -> DataFrame:
        return df.join(lookup(hot_keys_df), list(on), "left").select(
            *df.columns,
            pmod(F.hash(*df.columns), expr(f"greatest({hashed_salt}_tiles, 1)")).alias(
                hashed_salt
            ),
            expr(
                f"explode(sequence(0, greatest({replicated_salt}_tiles, 1) - 1))"
            ).alias(replicated_salt),
        )

    salted_keys = [*on, "_left", "_right"]
    # An explicit partition count stops adaptive query execution from coalescing the small tiles back into one task.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_dfs = (add_salt(left, "_left", "_right"), add_salt(right, "_right", "_left"))
    salted_left_df, salted_right_df = (
        df.repartition(num_partitions, *salted_keys) for df in salted_dfs
    )
    return salted_left_df.join(salted_right_df, salted_keys).drop("_left", "_right")
