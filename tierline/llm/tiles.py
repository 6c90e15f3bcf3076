"""Skew-tolerant pairwise comparison of rows within hash cells.

The rows of an oversized cell are hashed into blocks, and each pair of blocks forms a tile that can
be processed by any task. All pairs are still compared, but no task holds more than two blocks of a
cell. Tasks emit the connected components they find rather than every matching pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.runtime import materialize
from tierline.scale.joins import join_dimension

BLOCK_ROWS = 512
TILE_KEYS = ("cell", "tile")

_SAMPLES_PER_BLOCK = 32


def with_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each (``cell``, ``node``) row once per ``tile`` it belongs to within its cell.

    Any two nodes in a cell are paired in exactly one tile, either both with ``side`` 0 or with
    sides -1 and 1. Cell sizes are estimated from a sample of nodes, which affects only load
    balancing.
    """
    sample_stride = max(block_rows // _SAMPLES_PER_BLOCK, 1)
    skewed_cells_df = (
        members.where(F.pmod(F.xxhash64("node"), sample_stride) == 0)
        .groupBy("cell")
        .agg(F.ceil(F.count("*") * sample_stride / block_rows).alias("blocks"))
        .where("blocks > 1")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    replicated_df = (
        join_dimension(members, materialize(skewed_cells_df, "crowded-cells"), "cell")
        .withColumn("own", F.pmod(F.xxhash64("node", "cell"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    )
    return replicated_df.select(
        *members.columns,
        (F.least("own", "other") * n_blocks + F.greatest("own", "other")).alias("tile"),
        F.signum(F.col("own") - F.col("other")).cast("tinyint").alias("side"),
    )
